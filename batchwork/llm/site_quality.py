"""Document quality from the text and from the sites it stands on, by hierarchical empirical Bayes.

A naive Bayes classifier gives each document's own evidence, from its words and from how it is written.  Averages over a site, and over a section
of it, add what is known of the document's neighbours.  Small groups are shrunk towards the level above:
sections towards their site, sites towards the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwork.llm.shingles import text_slices, word_hashes
from batchwork.llm.staging import staged

STYLE = ("symbols", "marks", "capitals", "distinct", "length")
MEASURES = (*STYLE, "wording")
BINS = 20
# Words are told apart by this many bits of their hash, so that what is learned of them has a fixed size.
WORD_BITS = 16
# Words are learned from about this many labelled texts at most, whose ids then fit into every task.
LEARNED_TEXTS = 100_000
# Mean log odds of a text's words that fill the scale of ``wording`` to either side.
WORDING_RANGE = 1.0
SMOOTHING = 1.0
# One measure's evidence, and the whole text's, stay within these log odds.
MOST_EVIDENCE = 8.0
LEAST_SURE = 1e-4


def distinct_words(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """For each text of a slice, the hashes of its distinct words, and how many words it has."""
    hashes, counts = word_hashes(data, offsets)
    for end, count in zip(np.cumsum(counts), counts, strict=True):
        yield np.unique(hashes[end - count:end]), int(count)


def word_slots(hashes: np.ndarray) -> np.ndarray:
    return np.unique(hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def learn_words(texts: DataFrame) -> np.ndarray:
    """The log odds of being good that a word adds, by hash slot, from ``texts (text, good)``.

    Texts are counted where they are; what is gathered has a row for each slot at most.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((2, 1 << WORD_BITS), np.int64)
        for batch in batches:
            good = batch.column("good").to_numpy(zero_copy_only=False).astype(int)
            for first, data, offsets in text_slices(batch.column("text")):
                for i, (hashes, _) in enumerate(distinct_words(data, offsets), first):
                    table[good[i], word_slots(hashes)] += 1
        used = np.flatnonzero(table.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(row[used]) for row in table)], names=["slot", "bad", "good"])

    counts = texts.select("text", "good").mapInArrow(count, "slot long, bad long, good long").groupBy("slot").agg(
        F.sum("bad"), F.sum("good")).collect()
    bad, good = texts.agg(F.count_if(~F.col("good")), F.count_if("good")).first()
    table = np.zeros((2, 1 << WORD_BITS))
    for slot, *both in counts:
        table[:, slot] = both
    odds = np.log(table[1] + SMOOTHING) - np.log(good + 2 * SMOOTHING) - np.log(table[0] + SMOOTHING) + np.log(bad + 2 * SMOOTHING)
    # Slots without any text say nothing.
    return np.where(table.any(axis=0), odds, 0.0)


def text_measures(docs: DataFrame, word_odds: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` without the text but with one binned measure (0 to 20) of it per name in MEASURES.

    Symbols, exclamation and question marks, and capitals per word; the share of distinct words; the
    mean word length; and the mean of its distinct words' ``word_odds``, where 10 is neutral.  Null and blank texts
    have 0 in all but the last, which is neutral.
    """
    kinds = [np.isin(np.arange(256), list(chars)) for chars in (b"#*$%&|<>", b"!?", bytes(range(65, 91)))]
    kept = [c for c in docs.columns if c != text_col]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, data, offsets in text_slices(batch.column(text_col)):
                found = [(len(hashes), count, word_odds[word_slots(hashes)].mean() if count else 0.0)
                         for hashes, count in distinct_words(data, offsets)]
                distinct, counts, wording = np.array(found).T
                of = np.repeat(np.arange(len(counts)), np.diff(offsets))
                sums = [np.bincount(of, kind[data], len(counts)) for kind in kinds]
                words = np.maximum(counts, 1)
                rows.append(np.stack([*(4 * s / words for s in sums), BINS * distinct / words,
                                      np.diff(offsets) / words * (counts > 0),
                                      np.round(BINS / 2 * (1 + np.clip(wording / WORDING_RANGE, -1, 1)))], 1))
            if rows:
                bins = np.minimum(np.concatenate(rows), BINS).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, bins.T.copy())],
                                                 names=[*kept, *MEASURES])

    return docs.select(*kept, text_col).mapInArrow(measure, schema + "".join(f", {m} int" for m in MEASURES))


def learn_evidence(measured: DataFrame, good: Column, measures: Sequence[str] = MEASURES) -> tuple[float, dict[str, list[float]]]:
    """Prior log odds of ``good``, and the log odds that each bin of each measure adds.

    Learned from all rows where ``good`` isn't null.  The counts that are gathered number at most
    BINS + 1 for each measure.
    """
    labelled = measured.select(good.alias("good"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("bin")) for m in measures])).alias("at")).filter(
        "good is not null")
    counts = labelled.groupBy("at.measure", "at.bin").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).collect()
    table = {m: np.full((2, BINS + 1), SMOOTHING) for m in measures}
    for measure, at, yes, no in counts:
        table[measure][:, at] += yes, no
    odds = {m: np.log(t[0] / t[0].sum()) - np.log(t[1] / t[1].sum()) for m, t in table.items()}
    some = table[measures[0]].sum(axis=1)
    return float(np.log(some[0] / some[1])), {
        m: np.clip(o, -MOST_EVIDENCE, MOST_EVIDENCE).tolist() for m, o in odds.items()}


def shrunk(scored: DataFrame, level: Sequence[str], above: Column) -> DataFrame:
    """Add ``rate``: the mean of ``own`` over the other rows of the same ``level``, shrunk towards ``above``.

    The weight of ``above`` in documents follows from how much the groups differ: the less they do, the
    more their documents say about all groups alike.
    """
    keys = [F.col(c).alias(f"_{i}") for i, c in enumerate(level)]
    groups = scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.sum("own").alias("_sum"))
    spread = groups.filter("_n > 1").agg(F.avg(F.col("_sum") / F.col("_n")), F.var_pop(F.col("_sum") / F.col("_n"))).first()
    mean, variance = spread[0] or 0.5, spread[1] or 0.0
    weight = float(np.clip(mean * (1 - mean) / max(variance, LEAST_SURE) - 1, 1, 1000))
    same = F.lit(True)
    for i, c in enumerate(level):
        same = same & F.col(c).eqNullSafe(F.col(f"_{i}"))
    rate = (F.col("_sum") - F.col("own") + weight * above) / (F.col("_n") - 1 + weight)
    return scored.join(groups, same).withColumn("rate", rate).drop("_n", "_sum", *[f"_{i}" for i in range(len(level))])


def log_odds(share: Column) -> Column:
    sure = F.greatest(F.lit(LEAST_SURE), F.least(F.lit(1 - LEAST_SURE), share))
    return F.log(sure / (1 - sure))


def probability(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def drawn(known: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows of ``known``, or all if there are fewer; reruns draw the same ``id``."""
    parts = 1_000_000
    share = min(1.0, rows / max(known.count(), 1))
    return known.filter(F.pmod(F.xxhash64("id", F.lit("draw")), F.lit(parts)) < share * parts)


def site_quality(docs: DataFrame, labels: DataFrame, levels: Sequence[str] = ("source", "lang"),
                 id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                 learned_texts: int = LEARNED_TEXTS) -> DataFrame:
    """``(id, evidence, site_rate, quality, kept)`` for every row of ``docs``.

    ``labels`` has ids with a label of 1 (good) or 0.  ``levels`` name the site and its sections, from the
    outside in; null is a site or section of its own.  ``evidence`` is the log odds that the text alone
    adds, ``site_rate`` the share of good documents expected from its neighbours, and ``quality`` the
    probability that both give together.  ``kept`` is true from 0.5.  What words say is learned from a random
    ``learned_texts`` of the labelled documents, all else from all of them.  Without labels nothing is known: all
    qualities are 0.5 and all rows are kept.
    """
    columns = [F.col(c).alias(f"level{i}") for i, c in enumerate(levels)]
    texts = docs.select(F.col(id_col).alias("id"), *columns, F.col(text_col).alias("text"))
    known = labels.filter(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col(label_col) == 1).alias("good"))
    # Words are learned from one half of the labels; the other half tells how much they say of new texts.
    half = F.pmod(F.xxhash64("id"), F.lit(2)) == 0
    word_odds = learn_words(texts.select("id", "text").join(F.broadcast(drawn(known.filter(half), learned_texts)), "id"))
    measured = staged(text_measures(texts, word_odds), "text-measures")
    prior, evidence = learn_evidence(measured.join(known, "id"), F.col("good"), STYLE)
    evidence |= learn_evidence(measured.join(known.filter(~half), "id"), F.col("good"), ["wording"])[1]
    own = sum((F.element_at(F.array(*map(F.lit, evidence[m])), F.col(m) + 1) for m in MEASURES), F.lit(0.0))
    scored = measured.withColumn("evidence", own).withColumn("own", probability(F.col("evidence") + prior))
    above = F.lit(float(1 / (1 + np.exp(-prior))))
    names = [f"level{i}" for i in range(len(levels))]
    for depth in range(1, len(levels) + 1):
        scored = shrunk(scored, names[:depth], above)
        above = F.col("rate")
    quality = probability(F.col("evidence") + log_odds(above))
    return scored.select(F.col("id").alias(id_col), "evidence", above.alias("site_rate"), quality.alias("quality"),
                         (quality >= 0.5).alias("kept"))
