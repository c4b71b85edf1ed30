"""The best documents for each of many queries, by a term-weighting score and the Best Position Algorithm.

Terms are runs of ASCII letters and digits and of any other characters beyond ASCII; A-Z count as a-z.
Only the queries' terms are indexed.  Tasks hold the documents in blocks.  Within a block, every
term has an impact list: its documents in order of what the term adds to their score.  A query
reads its terms' lists from the top.  Each document met is scored at once by direct access to
all lists, which also marks its positions there as seen.  No document that is still unseen can score more
than the impacts just past each list's unbroken run of seen positions add up to.  Once that sum is
below the worst of the best documents so far, the rest of the block is ruled out (Akbarinia et al.,
"Best Position Algorithms for Top-k Queries", 2007).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchwork.llm.staging import staged
from batchwork.llm.text import ascii_lower
from batchwork.llm.tokens import batch_parts, ragged

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# What each byte of a text becomes in a term; 0 separates terms.
TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 0
                       for b in range(256)], np.uint8)

# Queries are taken in blocks of about this many different terms of a query.
QUERY_TERMS = 500_000
# Documents are searched in blocks of about this many different terms of a document.
BLOCK_TERMS = 1_000_000
# Positions of each list that a query reads first; every further step is twice as long.
FIRST_STEP = 16

POSTINGS = "id long, n long, terms array<int>, counts array<int>"


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts after one another, and the number of terms of each text; null has none."""
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    letters = TERM_BYTES[np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)]
    offsets = offsets - offsets[0]
    inside = letters != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    borders = offsets[offsets < len(letters)]
    starts[borders] = inside[borders]
    kept = letters[inside]
    firsts = np.append((np.cumsum(inside, dtype=np.int32) - 1)[starts], len(kept)).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(firsts) - 1, pa.py_buffer(firsts), pa.py_buffer(kept))
    return terms, np.diff(np.concatenate(([0], np.cumsum(starts)))[offsets])


def index_documents(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``POSTINGS`` of ``docs (id, text)``: the number of all terms, and how often each of ``terms`` occurs.

    Terms are given by their place in ``terms``, in ascending order.
    """

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(terms, pa.string())
        for batch in batches:
            for rows in batch_parts(batch):
                found, lengths = split_terms(rows.column("text"))
                coded = found.dictionary_encode()
                places = pc.index_in(coded.dictionary, known).fill_null(-1).to_numpy(zero_copy_only=False)
                place = places.astype(np.int64)[coded.indices.to_numpy()]
                row = np.repeat(np.arange(len(lengths)), lengths)
                pairs, counts = np.unique((row * len(terms) + place)[place >= 0], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(lengths) + 1) * len(terms)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(lengths.astype(np.int64)),
                     pa.ListArray.from_arrays(ends, (pairs % max(len(terms), 1)).astype(np.int32)),
                     pa.ListArray.from_arrays(ends, counts.astype(np.int32))], names=["id", "n", "terms", "counts"])

    return docs.mapInArrow(index, POSTINGS)


class ImpactLists:
    """The impact lists of a block of documents, and each document's places in them.

    ``lengths[d]`` says how many terms document d has; ``terms`` and ``impacts`` hold them, document by document.
    """

    def __init__(self, lengths: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocabulary: int):
        owners = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        order = np.lexsort((-impacts, terms))
        self.lengths, self.terms, self.impacts = lengths, terms, impacts
        self.firsts = np.cumsum(lengths) - lengths
        self.listed, self.listed_impacts = owners[order], impacts[order]
        self.places = np.empty(len(order), np.int64)
        self.places[order] = np.arange(len(order))
        self.bounds = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.wanted = np.zeros(vocabulary, bool)
        self.met = np.zeros(len(lengths), bool)
        self.seen = np.zeros(len(order) + 1, bool)  # the last stays unseen and ends every search

    def best(self, query: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that hold the ``k`` best for the terms ``query``, and all that tie with them.

        Scores below ``floor`` are of no interest.
        """
        starts, ends = self.bounds[query], self.bounds[query + 1]
        query, starts, ends = (part[ends > starts] for part in (query, starts, ends))
        self.wanted[query] = True
        position, best_position, step = starts.copy(), starts.copy(), FIRST_STEP
        documents, scores, marked = [], np.zeros(0, np.int64), []
        while True:
            bound = np.where(best_position < ends, self.listed_impacts[np.minimum(best_position, ends - 1)], 0).sum()
            if len(scores) >= k:
                floor = max(floor, int(np.partition(scores, -k)[-k]))
            if bound == 0 or bound < floor:
                break
            read = np.minimum(step, ends - position)
            new = np.unique(self.listed[ragged(position, read)])
            new = new[~self.met[new]]
            position, step = position + read, 2 * step
            if len(new):
                self.met[new] = True
                lengths = self.lengths[new]
                held = ragged(self.firsts[new], lengths)
                used = self.wanted[self.terms[held]]
                totals = np.concatenate(([0], np.cumsum(np.where(used, self.impacts[held], 0))))
                after = np.cumsum(lengths)
                documents.append(new)
                scores = np.concatenate((scores, totals[after] - totals[after - lengths]))
                places = self.places[held[used]]
                self.seen[places] = True
                marked.append(places)
            for i in np.flatnonzero(best_position < ends):
                run = self.seen[best_position[i]:ends[i]]
                unseen = int(run.argmin())
                best_position[i] = ends[i] if run[unseen] else best_position[i] + unseen
        found = np.concatenate(documents) if documents else np.zeros(0, np.int32)
        self.wanted[query] = False
        self.met[found] = False
        for places in marked:
            self.seen[places] = False
        good = (scores > 0) & (scores >= floor)
        return found[good], scores[good]


def _search(postings: DataFrame, names: list[int | None], queries: list[np.ndarray], weights: np.ndarray,
            documents: int, terms: int, k: int) -> DataFrame:
    """``(query, id, score)``: every task's ``k`` best documents for each query.

    ``documents`` have a term at all, and ``terms`` counts all of theirs.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # For each query its best documents so far: ids, which of these are missing, and scores.
        leaders = [(np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64)) for _ in queries]

        def take(block: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(block).combine_chunks()
            ids, n, held, counts = (rows.column(name).combine_chunks() for name in rows.column_names)
            lengths = pc.list_value_length(held).to_numpy().astype(np.int64)
            held, counts = held.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            size = 10 + 90 * n.to_numpy() * documents // max(terms, 1)
            impacts = weights[held] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(size, lengths)))
            lists = ImpactLists(lengths, held, impacts, len(weights))
            missing = ids.is_null().to_numpy(zero_copy_only=False)
            ids = ids.fill_null(0).to_numpy()
            for i, query in enumerate(queries):
                led = leaders[i]
                found, scores = lists.best(query, k, int(led[2][-1]) if len(led[2]) == k else 0)
                if len(found):
                    led = [np.concatenate(both) for both in zip(led, (ids[found], missing[found], scores))]
                    order = np.lexsort((led[0], led[1], -led[2]))[:k]
                    leaders[i] = tuple(part[order] for part in led)

        block, size = [], 0
        for batch in batches:
            held = pc.list_value_length(batch.column("terms")).to_numpy()
            cuts = np.flatnonzero(np.diff((size + np.cumsum(held)) // BLOCK_TERMS, prepend=size // BLOCK_TERMS)) + 1
            first = 0
            for end in cuts.tolist():
                take([*block, batch.slice(first, end - first)])
                block, first = [], end
            if first < batch.num_rows:
                block.append(batch.slice(first))
            size += int(held.sum())
        if block:
            take(block)
        if names:
            each = np.repeat(np.arange(len(names)), [len(led[0]) for led in leaders])
            ids, missing, scores = (np.concatenate(parts) for parts in zip(*leaders))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()).take(pa.array(each)), pa.array(ids, mask=missing), pa.array(scores)],
                names=["query", "id", "score"])

    return postings.mapInArrow(search, "query long, id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """``(query, rank, id, score)``: the ``k`` documents with the highest scores above 0 for each query.

    With N documents that have a term, L terms in all, n in a document and df documents that hold a
    term, a term weighs ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``.  A document's score adds up,
    over the query's different terms,
    ``w * (1000000000 * tf div (1000 * tf + 8 * m))`` with ``m = 10 + 90 * n * N div L``.

    Equal scores rank by ascending id, missing ids last.  Repeated documents rank one after another.
    Queries with the same id, or none, are one query with all their terms; those without terms have no rows.
    All documents are read once for about every half a million query terms.
    """
    terms = F.regexp_extract_all(ascii_lower(F.coalesce(query_text_col, F.lit(""))), F.lit(TERM), F.lit(0))
    asked = staged(queries.select(F.col(query_col).cast("long").alias("query"), F.explode(terms).alias("term")).distinct(),
                   "query-terms")
    blocks = max(1, math.ceil(asked.count() / QUERY_TERMS))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = []
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).groupBy("query").agg(
            F.collect_list("term").alias("terms")).collect()
        known = sorted({term for row in rows for term in row.terms})
        place = {term: i for i, term in enumerate(known)}
        postings = staged(index_documents(texts, known), "postings")
        documents, total = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = np.zeros(len(known), np.int64)
        for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()],
                           np.int64)
        found.append(_search(postings, [row["query"] for row in rows],
                             [np.sort([place[term] for term in row.terms]) for row in rows], weights, documents, total, k))
    leaders = found[0]
    for more in found[1:]:
        leaders = leaders.unionByName(more)
    # The tasks' leaders are thinned out in groups of tasks before they meet.
    order = (F.desc("score"), F.asc_nulls_last("id"))
    leaders = leaders.withColumn("_group", F.pmod(F.spark_partition_id(), F.lit(64)))
    for keys in (("query", "_group"), ("query",)):
        leaders = leaders.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(
            F.col("rank") <= k)
    return leaders.select(F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score")
