"""Near-duplicate documents by bottom-k sketches of their word shingles.

1. Each text becomes the set of its hashed word shingles; the ``k`` least hashes are its
   sketch.  Texts with equal sets are collapsed to one representative first, however many
   copies there are.
2. Inverted lists of retained values find the texts that overlap.  Of a sketch, only as many
   of its rarest values are listed as a similar text could miss, so that a passage that
   very many texts share makes no list of them unless it is most of each text.  Similar texts
   meet in many lists; of lists with the same texts, one is compared.
3. Within a list, the union of two sketches estimates their similarity.  Pairs that could
   reach the threshold connect texts to candidate groups.
4. Each candidate group is compared once on full shingle sets; only exact matches link.

Long lists and large groups are split into blocks that meet pairwise in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwork.llm.components import connected_components
from batchwork.llm.overlap import block_cells, grouped, link_batch, spanning_links
from batchwork.llm.shingles import U64, mix, shingle_sets
from batchwork.llm.staging import sift, staged

# An estimate from k values may fall this many standard deviations below the truth.
DEVIATIONS = 5.0
# Members of a list, and shingles of a candidate group, that one block holds.
LIST_BLOCK = 2048
GROUP_BLOCK = 2_000_000

SIGNATURE = "id long, n_shingles long, set_a long, set_b long, sketch array<long>"
LINK = "a long, b long"


def signatures(docs: DataFrame, width: int, k: int) -> DataFrame:
    """Per row of ``docs (id, text)``: set size, two checksums of the set, and its sketch."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, sketches = [], [], []
            for values in shingle_sets(batch.column("text"), width):
                sizes.append(len(values))
                sums.append((np.sum(mix(values), dtype=U64), np.sum(mix(values * U64(3)), dtype=U64)))
                sketches.append(values[:k].copy())
            if not sizes:
                continue
            check = np.array(sums, U64).view(np.int64)
            ends = np.concatenate(([0], np.cumsum([len(s) for s in sketches]))).astype(np.int32)
            flat = np.concatenate(sketches).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(check[:, 0]), pa.array(check[:, 1]),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                names=["id", "n_shingles", "set_a", "set_b", "sketch"])
            pa.default_memory_pool().release_unused()

    return docs.select("id", "text").mapInArrow(sign, SIGNATURE)


def least_overlap(size: Column, k: int, percent: int) -> Column:
    """How many sketch values two similar texts share at least, given one's set size.

    Exact where the other's set must fit its sketch too; else the estimate's lower bound.
    """
    kept = F.least(size, F.lit(k))
    variance = kept * (percent * (100 - percent) / 10_000)
    bound = F.floor(kept * percent / 100 - DEVIATIONS * F.sqrt(variance))
    exact = F.floor((size * percent + 99) / 100)
    return F.greatest(F.lit(1), F.when(size * 100 <= k * percent, exact).otherwise(bound))


def _distinct_lists(entries: DataFrame) -> DataFrame:
    """The ``entries (id, value, ...)`` of lists with several members, without lists that repeat another's members.

    Members are compared by their number, least and greatest id, and a sum of hashes.
    """
    lists = entries.groupBy("value").agg(
        F.count(F.lit(1)).alias("members"), F.min("id").alias("least"), F.max("id").alias("greatest"),
        F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("checksum")).filter("members > 1")
    chosen = lists.groupBy("members", "least", "greatest", "checksum").agg(F.min("value").alias("value"))
    return entries.join(chosen, "value", "left_semi")


def _rare_values(texts: DataFrame, k: int, percent: int) -> DataFrame:
    """``(id, n_shingles, sketch, value, texts)``: inverted-list entries, with the number of texts that have the value."""
    values = texts.select("id", "n_shingles", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    entries = values.join(shared, "value").groupBy("id", "n_shingles").agg(
        F.array_sort(F.collect_list(F.struct("texts", "value"))).alias("shared"))
    # Values of this text alone come first in the order and need no list.
    left = (F.size("shared") + 1 - least_overlap(F.col("n_shingles"), k, percent)).cast("int")
    listed = staged(entries.filter(left > 0).select("id", F.slice("shared", F.lit(1), left).alias("shared")), "lists")
    lists = _distinct_lists(listed.select("id", F.explode("shared").alias("entry")).select("id", "entry.value", "entry.texts"))
    return sift(texts, listed, "id").join(lists, "id").select("id", "n_shingles", "sketch", "value", "texts")


def candidate_links(texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Links between texts whose sketches leave a similarity of ``percent`` possible."""
    similarity = percent / 100
    spread = DEVIATIONS * np.sqrt(similarity * (1 - similarity))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, ["value", "cell"]):
            if table.num_rows < 2:
                continue
            ids = table.column("id").to_numpy()
            size = table.column("n_shingles").to_numpy()
            sketches = [np.asarray(s, np.int64).view(U64) for s in table.column("sketch").to_numpy()]
            # All of a set's hashes up to its reach are known.
            reach = np.array([s[-1] if n > k else U64(2**64 - 1) for s, n in zip(sketches, size, strict=True)])
            padded = np.full((len(sketches), k), U64(2**64 - 1))
            for row, s in zip(padded, sketches, strict=True):
                row[:len(s)] = s
            length = np.array([len(s) for s in sketches])

            def matches(i, others, overlaps):
                close = 100 * np.minimum(size[i], size[others]) >= percent * np.maximum(size[i], size[others])
                least = (similarity - spread / np.sqrt(k)) * np.minimum(length[i], length[others])
                result = close & (overlaps >= least)
                some, shared = others[result], overlaps[result]
                common = np.minimum(reach[i], reach[some])
                own = np.searchsorted(sketches[i], common, side="right")
                theirs = np.minimum(np.sum(padded[some] <= common[:, None], axis=1), length[some])
                union = own + theirs - shared
                slack = np.where((size[i] <= k) & (size[some] <= k), 1e-9, spread / np.sqrt(union))
                result[result] = shared >= (similarity - slack) * union
                return result

            yield link_batch(ids, spanning_links(sketches, matches))
        pa.default_memory_pool().release_unused()

    blocks = F.ceil(F.col("texts") / LIST_BLOCK)
    return (_rare_values(texts, k, percent)
            .withColumn("cell", F.explode(block_cells("id", blocks)))
            .select("value", "cell", "id", "n_shingles", "sketch")
            .repartition("value", "cell").sortWithinPartitions("value", "cell", "n_shingles", "id")
            .mapInArrow(compare, LINK))


def exact_links(docs: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the texts of each candidate group (id, component, n_shingles), on full sets."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, ["component", "cell"]):
            if table.num_rows < 2:
                continue
            ids = table.column("id").to_numpy()
            sets = [s for chunk in table.column("text").chunks for s in shingle_sets(chunk, width)]
            size = np.array([len(s) for s in sets])

            def matches(i, others, overlaps):
                return 100 * overlaps >= percent * (size[i] + size[others] - overlaps)

            yield link_batch(ids, spanning_links(sets, matches))
        pa.default_memory_pool().release_unused()

    weights = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / GROUP_BLOCK).alias("blocks"))
    members = groups.join(weights, "component").select("id", "component", "blocks", "n_shingles")
    return (sift(docs, members, "id").join(members, "id")
            .withColumn("cell", F.explode(block_cells("id", F.col("blocks"))))
            .select("component", "cell", "id", "n_shingles", "text")
            .repartition("component", "cell").sortWithinPartitions("component", "cell", "n_shingles", "id")
            .mapInArrow(compare, LINK))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80, k: int = 64) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two texts are linked when their sets of distinct ``width``-word shingles (A-Z lower-cased)
    have a Jaccard similarity of at least ``percent`` / 100.  ``component_id`` is the least id
    that links lead to, and the document with that id is the one kept.

    Null and blank texts have no shingles, link to nothing and are kept; so are rows with a
    null id, whose component is null.  An id should name one text; rows that repeat both get
    equal results.  The sketches hold ``k`` values; a link is missed only if an estimate is off
    by more than five standard deviations.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = staged(signatures(source, width, k), "signatures")
    usable = signed.filter("n_shingles > 0 and id is not null")
    texts = staged(usable.groupBy("set_a", "set_b").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")),
        "distinct-sets")
    candidates = connected_components(candidate_links(texts, k, percent))
    groups = staged(candidates.select(F.col("node").alias("id"), "component").join(
        texts.groupBy("id").agg(F.max("n_shingles").alias("n_shingles")), "id"), "candidate-groups")
    wanted = source.filter("id is not null and text is not null")
    links = exact_links(wanted, groups, width, percent)
    component = connected_components(links)
    labelled = texts.select("set_a", "set_b", "id").join(
        component.withColumnRenamed("node", "id"), "id", "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("found"))
    component_id = F.when(F.col("id").isNotNull(), F.coalesce("found", "id"))
    return signed.join(labelled, ["set_a", "set_b"], "left").select(
        F.col("id").alias(id_col), "n_shingles", component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"))
