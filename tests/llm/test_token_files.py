"""Token files give back what the tokenizer made of every text, whole or in parts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from batchwork.llm.token_files import read_token_range, read_tokens, token_checksums, write_tokens
from batchwork.llm.tokens import TOKENIZER_FILE

# Made-up texts: missing, empty, blank, long, repeated and with unusual characters.
TEXTS = ["plain words here", None, "", " \n\t ", "word " * 30_000, "Ωμέγα ﬁ 漢字 é x_y-z 1.5%", "plain words here", "<|endoftext|>"]


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    rows = {i * 3 - 6: tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for i, text in enumerate(TEXTS * 40)}
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "files")
    docs = spark.createDataFrame([(i * 3 - 6, text, 5, "x") for i, text in enumerate(TEXTS * 40)],
                                 "doc_id long, text string, part int, tokens string").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several parts from few rows
    write_tokens(docs, path)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return path


def test_round_trip(spark, folder, expected):
    rows = read_tokens(spark, folder).orderBy("doc_id").collect()
    assert spark.read.parquet(f"{folder}/parts").count() > 1
    assert [row.doc_id for row in rows] == sorted(expected)
    start = 0
    for row in rows:
        assert (row.tokens, row.n_tokens, row.start) == (expected[row.doc_id], len(row.tokens), start)
        start += row.n_tokens


def test_checksums(spark, folder, expected):
    sums = {row.doc_id: row.ids_crc32 for row in token_checksums(read_tokens(spark, folder)).collect()}
    assert sums == {i: zlib.crc32(np.array(ids, "<u4").tobytes()) for i, ids in expected.items()}


@pytest.mark.parametrize("first, end", [(0, 1), (3, 3), (5, 60_000), (100_000, 600_000), (1_190_000, 10**9)])
def test_ranges_cut_documents_at_their_borders(spark, folder, expected, first, end):
    stream = [token for i in sorted(expected) for token in expected[i]]
    rows = read_token_range(spark, folder, first, end).orderBy("start").collect()
    assert [token for row in rows for token in row.tokens] == stream[first:end]
    assert not rows or rows[0].start == first


def test_reads_are_selective(spark, folder):
    plan = read_tokens(spark, folder).select("doc_id", "n_tokens").filter(F.col("doc_id") == 3)
    plan = plan._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(id,3)" in plan and "tokens:array" not in plan
    files = [os.path.join(f"{folder}/documents", name) for name in os.listdir(f"{folder}/documents") if name.endswith(".parquet")]
    group = pq.ParquetFile(max(files, key=os.path.getsize)).metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["id"].encodings and "RLE_DICTIONARY" in columns["tokens.list.element"].encodings
    assert all(column.has_offset_index and column.has_column_index for column in columns.values())


def test_no_documents_and_missing_ids(spark, tmp_path):
    docs = spark.createDataFrame([(None, "one"), (None, None), (4, "two")], "doc_id long, text string")
    write_tokens(docs.filter("doc_id > 4"), str(tmp_path / "none"))
    assert read_tokens(spark, str(tmp_path / "none")).collect() == []
    assert read_token_range(spark, str(tmp_path / "none"), 0, 5).collect() == []
    write_tokens(docs, str(tmp_path / "some"))
    rows = read_tokens(spark, str(tmp_path / "some")).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, None, 4] and rows[2].start == sum(row.n_tokens for row in rows[:2])
