"""Token ids in Parquet files from which single documents, ranges or just the counts can be read.

A token folder holds two tables:

``documents``
    One row per document in ascending order of its id: ``part`` (which task wrote it), the id,
    ``offset`` (token ids before it in its part), ``n_tokens`` and ``tokens`` (list of int).
    Tokens are dictionary-encoded, as a vocabulary repeats; ids and offsets are stored as small
    differences.  Row groups and pages are small, and Parquet's page index tells a reader which pages
    hold a wanted id or part, so a few documents cost a few pages, and counts cost no tokens at all.

``parts``
    One row per part: ``part``, ``start`` (token ids before it in all) and ``n_tokens``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchwork.llm.tokens import batch_parts, tokenizer_path, word_tokenizer

LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",  # differences where no dictionary is kept
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#id": "false",
    "parquet.enable.dictionary#offset": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(64 << 10),
    "parquet.page.row.count.limit": "1000",
}
DOCUMENT = "part int, id long, offset long, n_tokens long, tokens array<int>"


def encode_documents(docs: DataFrame, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """``DOCUMENT`` rows for ``docs (id, text)``, whose tasks must each hold one range of ids in order."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer_path(tokenizer))
        number, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in batch_parts(batch):
                ids, counts = encoder.encode(rows.column("text"))
                ends = np.cumsum(counts + 1)
                tokens = np.insert(ids, np.cumsum(counts), end_id).astype(np.int32)
                starts = np.concatenate(([0], ends))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(counts), number, np.int32)), rows.column("id"), pa.array(offset + starts[:-1]),
                     pa.array(np.diff(starts)), pa.ListArray.from_arrays(starts.astype(np.int32), tokens)],
                    names=["part", "id", "offset", "n_tokens", "tokens"])
                offset += int(starts[-1])

    return docs.mapInArrow(encode, DOCUMENT)


def write_tokens(docs: DataFrame, path: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer: str | None = None) -> None:
    """Write the token ids of every text, each closed with ``end_id``, to the new folder ``path``.

    Null and empty texts are just ``end_id``.  Rows without an id come first; rows with the same id
    follow each other in any order.  No rows give empty tables.  ``tokenizer`` is as in ``token_pieces``.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    encode_documents(ordered, end_id, tokenizer).write.options(**LAYOUT).parquet(f"{path}/documents")
    # One row per task of the write above.
    in_order = Window.orderBy("part")
    totals = docs.sparkSession.read.schema(DOCUMENT).parquet(f"{path}/documents").groupBy("part").agg(
        F.sum("n_tokens").alias("n_tokens"))
    totals.select("part", (F.sum("n_tokens").over(in_order) - F.col("n_tokens")).alias("start"), "n_tokens").write.parquet(
        f"{path}/parts")


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``(id, start, n_tokens, tokens)`` of every document, where ``start`` counts all token ids before it.

    Filters on the id reach the page index, and columns that aren't selected aren't read.
    """
    parts = spark.read.schema("part int, start long").parquet(f"{path}/parts")
    return spark.read.schema(DOCUMENT).parquet(f"{path}/documents").join(parts, "part").select(
        F.col("id").alias(id_col), (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "tokens")


def read_token_range(spark: SparkSession, path: str, first: int, end: int, id_col: str = "doc_id") -> DataFrame:
    """``(id, start, tokens)`` of the token ids ``first`` to ``end - 1`` of the whole folder.

    ``start`` is where a row's tokens begin; documents at the borders are cut.  Only the parts that
    the range touches are read.
    """
    parts = spark.read.schema("part int, start long, n_tokens long").parquet(f"{path}/parts")
    low, high = parts.filter((F.col("start") < end) & (F.col("start") + F.col("n_tokens") > first)).agg(
        F.min("part"), F.max("part")).first()
    documents = spark.read.schema(DOCUMENT).parquet(f"{path}/documents").filter(
        F.col("part").between(F.lit(low), F.lit(high)))
    placed = documents.join(parts.select("part", F.col("start").alias("_before")), "part").withColumn(
        "_start", F.col("_before") + F.col("offset"))
    cut = F.greatest(F.lit(first) - F.col("_start"), F.lit(0))
    kept = F.least(F.lit(end) - F.col("_start"), F.col("n_tokens")) - cut
    return placed.filter((F.col("_start") < end) & (F.col("_start") + F.col("n_tokens") > first)).select(
        F.col("id").alias(id_col), (F.col("_start") + cut).alias("start"),
        F.slice("tokens", (cut + 1).cast("int"), kept.cast("int")).alias("tokens"))


def token_checksums(tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)``: crc32 of each row's token ids as unsigned 32-bit little-endian integers."""

    def checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids = memoryview(lists.flatten().to_numpy().astype("<u4")).cast("B")
            ends = np.concatenate(([0], np.cumsum(batch.column("n_tokens").to_numpy()))).tolist()
            sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             names=["id", "start", "n_tokens", "ids_crc32"])

    rows = tokens.select(F.col(id_col).alias("id"), "start", "n_tokens", "tokens")
    return rows.mapInArrow(checksums, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col)
