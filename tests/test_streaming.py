"""Streaming jobs with input files arriving in steps: restarts, replays and late data.

All input rows are made up for the tests.
"""

from __future__ import annotations

import json
import os
import pathlib

from pyspark.sql import functions as F

from batchwork.operators import keyed, logs, text
from batchwork.sources import files as sources
from batchwork.streaming import jobs
from batchwork.streaming import sources as stream_sources
from batchwork.streaming.grouped import GROUP, SIDE, keys_of
from batchwork.streaming.versioned import read_versions, write_version


def _put(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    tmp = os.path.join(folder, f".{name}.tmp")
    with open(tmp, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    os.replace(tmp, os.path.join(folder, name))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_word_count_survives_restart(spark, tmp_out):
    inbox, out, ckpt = (os.path.join(tmp_out, d) for d in ("in", "out", "ckpt"))
    _put(inbox, "a.txt", ["The cat", "the hat"])
    _put(inbox, "b.txt", ["a CAT's hat", ""])

    def run():
        lines = stream_sources.stream_lines(spark, inbox, max_files_per_trigger=1)
        jobs.word_count_stream(lines, out, ckpt).awaitTermination()

    run()
    _put(inbox, "c.txt", ["cat cat", "«new» words"])
    run()
    run()
    expected = text.word_count(sources.read_lines(spark, inbox))
    assert _rows(jobs.read_word_counts(spark, out)) == _rows(expected)


def test_replayed_version_changes_nothing(spark, tmp_out):
    out = os.path.join(tmp_out, "versions")
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "word string, count long")
    write_version(batch, out, 0)
    write_version(batch.filter(F.col("word") == "a").select("word", F.lit(5).cast("long").alias("count")), out, 1)
    write_version(batch.filter(F.col("word") == "a").select("word", F.lit(5).cast("long").alias("count")), out, 1)
    assert _rows(jobs.read_word_counts(spark, out)) == [("a", 5), ("b", 2)]
    assert read_versions(spark, out, jobs.WORD_COUNTS).count() == 3


def test_leader_merge_replay_is_idempotent(spark, tmp_out):
    out = os.path.join(tmp_out, "leaders")
    first = spark.createDataFrame([("h1", "A", 5), ("h1", "B", 3)], "hour string, title string, views long")
    second = spark.createDataFrame([("h1", "C", 5), ("h2", "D", 1)], "hour string, title string, views long")
    jobs.merge_leaders(first, 0, out, "hour", "views", jobs.HOURLY_PAGES)
    jobs.merge_leaders(second, 1, out, "hour", "views", jobs.HOURLY_PAGES)
    once = _rows(jobs.read_hourly_top_pages(spark, out))
    jobs.merge_leaders(second, 1, out, "hour", "views", jobs.HOURLY_PAGES)
    assert _rows(jobs.read_hourly_top_pages(spark, out)) == once == [
        ("h1", "A", 5), ("h1", "C", 5), ("h2", "D", 1)]


def test_hourly_top_page_revises_earlier_hour(spark, tmp_out):
    inbox, out, ckpt = (os.path.join(tmp_out, d) for d in ("in", "out", "ckpt"))
    _put(inbox, "pagecounts-20240101-120000.txt", ["en Apple 50 1", "en Zebra 50 1"])
    _put(inbox, "pagecounts-20240101-130000.txt", ["en Kiwi 9 1"])

    def run():
        lines = stream_sources.stream_lines(spark, inbox, column="line", max_files_per_trigger=1)
        jobs.hourly_top_page_stream(lines, out, ckpt).awaitTermination()

    run()
    assert _rows(jobs.read_hourly_top_pages(spark, out)) == [
        ("20240101-12", "Apple", 50), ("20240101-12", "Zebra", 50), ("20240101-13", "Kiwi", 9)]
    # A late dump for hour 12 arrives after hour 13 was processed.
    _put(inbox, "pagecounts-20240101-120000.late.txt", ["en Mango 70 1", "en Main_Page 99 1"])
    run()
    assert _rows(jobs.read_hourly_top_pages(spark, out)) == [
        ("20240101-12", "Mango", 70), ("20240101-13", "Kiwi", 9)]


def test_widest_range_pairs_late_readings(spark, tmp_out):
    inbox, out, ckpt = (os.path.join(tmp_out, d) for d in ("in", "out", "ckpt"))
    _put(inbox, "1.csv", ["S1,20240101,TMAX,100,,,,", "S2,20240101,TMAX,80,,,,", "S2,20240101,TMIN,0,,,,"])
    _put(inbox, "2.csv", ["S3,20240105,TMAX,10,,,,", "S3,20240105,TMIN,5,,,,"])

    def run():
        obs = stream_sources.stream_observations(spark, inbox, max_files_per_trigger=1)
        jobs.widest_temp_range_stream(obs, out, ckpt).awaitTermination()

    run()
    assert _rows(jobs.read_widest_temp_ranges(spark, out)) == [("20240101", "S2", 8.0), ("20240105", "S3", 0.5)]
    _put(inbox, "3.csv", ["S1,20240101,TMIN,-5,,,,", "S1,20240101,TMIN,90,,I,,"])
    run()
    assert _rows(jobs.read_widest_temp_ranges(spark, out)) == [("20240101", "S1", 10.5), ("20240105", "S3", 0.5)]


def test_keyed_upsert_stream_keeps_latest_written(spark, tmp_out):
    inbox, out, ckpt = (os.path.join(tmp_out, d) for d in ("in", "out", "ckpt"))
    schema = "id string, host string, datetime timestamp_ntz, path string, bytes int, written_at timestamp_ntz"
    base = spark.createDataFrame([("1", "a", None, "/", 10), ("2", "a", None, "/", 20)],
                                 "id string, host string, datetime timestamp_ntz, path string, bytes int")
    late_written = spark.createDataFrame([("2", "a", None, "/new", 25, None)], schema).withColumn(
        "written_at", F.lit("2024-01-02 00:00:00").cast("timestamp_ntz"))
    early_written = spark.createDataFrame([("2", "a", None, "/old", 99, None), ("3", "b", None, "/", 5, None)],
                                          schema).withColumn("written_at",
                                                             F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    late_written.write.parquet(os.path.join(inbox, "b1"))

    def run():
        batches = spark.readStream.schema(late_written.schema).option("recursiveFileLookup", "true").parquet(inbox)
        jobs.keyed_upsert_stream(batches, out, ckpt).awaitTermination()

    run()
    early_written.write.parquet(os.path.join(inbox, "b2"))
    run()
    run()
    table = jobs.read_keyed_table(spark, base, out)
    assert _rows(table.select("id", "host", "path", "bytes")) == [
        ("1", "a", "/", 10), ("2", "a", "/new", 25), ("3", "b", "/", 5)]
    folded = os.path.join(tmp_out, "folded")
    jobs.fold_keyed_changes(spark, base, out, folded)
    assert _rows(spark.read.parquet(folded).select("id", "host", "path", "bytes")) == _rows(
        table.select("id", "host", "path", "bytes"))


# Made-up log lines, including an impossible date and a deliberately malformed line.
LOG = ['a.example - - [01/Jan/2024:00:00:01 -0400] "GET /x HTTP/1.0" 200 100',
       'a.example - - [01/Jan/2024:00:00:01 -0400] "GET /x HTTP/1.0" 200 100',
       'b.example - - [31/Feb/2024:00:00:02 -0400] "GET /y HTTP/1.0" 200 7',
       'bad line']


def test_host_traffic_stream_with_quarantine(spark, tmp_out):
    inbox = os.path.join(tmp_out, "in")
    _put(inbox, "access-1.log", LOG)
    _put(inbox, "access-0.log", [LOG[0]])  # earlier requests arriving later
    paths = [os.path.join(tmp_out, d) for d in ("out", "ckpt", "quarantine", "qckpt")]
    lines = stream_sources.stream_lines(spark, inbox, column="line", max_files_per_trigger=1)
    for query in jobs.host_traffic_stream(lines, *paths):
        query.awaitTermination()
    assert _rows(jobs.read_host_traffic(spark, paths[0])) == [("a.example", 3, 300), ("b.example", 1, 7)]
    assert [r.line for r in spark.read.parquet(paths[2]).collect()] == ["bad line"]


def test_repeatable_load_gives_same_ids_and_each_row_once(spark, tmp_out):
    inbox = os.path.join(tmp_out, "in")
    _put(inbox, "access-1.log", LOG)

    def load(name):
        out, ckpt = os.path.join(tmp_out, name, "table"), os.path.join(tmp_out, name, "ckpt")
        lines = stream_sources.stream_lines(spark, inbox, column="line", max_files_per_trigger=1)
        jobs.access_log_load_stream(lines, out, ckpt).awaitTermination()
        return out

    first = load("first")
    _put(inbox, "access-2.log", [LOG[0]])
    first = load("first")
    second = load("second")
    a = _rows(jobs.read_loaded_logs(spark, first))
    b = _rows(jobs.read_loaded_logs(spark, second))
    assert a == b and len(a) == 4 and len({r[0] for r in a}) == 4
    expected = logs.parse_access_logs(sources.read_dump_lines(spark, inbox))
    assert sorted(r[1:] for r in a) == _rows(expected)
    bucketed = spark.read.parquet(first)
    assert keyed.lookup_host(bucketed, "a.example").count() == 3


def test_stream_table_reads_single_file_table(spark, sf_tiny):
    stream = stream_sources.stream_table(spark, sf_tiny, "link_lines")
    assert stream.isStreaming and stream.columns == ["line"]


def test_comment_stream_average(spark, tmp_out):
    inbox, out, ckpt = (os.path.join(tmp_out, d) for d in ("in", "out", "ckpt"))
    _put(inbox, "1.json", [json.dumps({"subreddit": "x", "score": 2_000_000_000}), json.dumps({"subreddit": "x"})])
    _put(inbox, "2.json", [json.dumps({"subreddit": "x", "score": 2_000_000_001}),
                           json.dumps({"subreddit": "y", "score": -1})])
    records = stream_sources.stream_comments(spark, inbox, max_files_per_trigger=1)
    jobs.subreddit_average_stream(records, out, ckpt).awaitTermination()
    assert _rows(jobs.read_subreddit_averages(spark, out)) == [("x", 2_000_000_000.5), ("y", -1.0)]


def test_compaction_keeps_newest_rows(spark, tmp_out):
    from batchwork.streaming.versioned import compact
    out = os.path.join(tmp_out, "versions")
    write_version(spark.createDataFrame([("a", 1), ("b", 2)], "word string, count long"), out, 0)
    write_version(spark.createDataFrame([("a", 7)], "word string, count long"), out, 1)
    target = os.path.join(tmp_out, "compacted")
    compact(spark, out, jobs.WORD_COUNTS, ["word"], target)
    assert _rows(spark.read.parquet(target)) == [("a", 7), ("b", 2)]


def test_streaming_programs_resume(spark, tmp_out):
    from batchwork import jobs as programs
    inbox = os.path.join(tmp_out, "obs")
    _put(inbox, "1.csv", ["S1,20240101,TMAX,100,,,,", "S1,20240101,TMIN,0,,,,"])
    out, ckpt = os.path.join(tmp_out, "out"), os.path.join(tmp_out, "ckpt")
    assert _rows(programs.stream_widest_temp_range(spark, inbox, out, ckpt)) == [("20240101", "S1", 10.0)]
    _put(inbox, "2.csv", ["S2,20240101,TMAX,300,,,,", "S2,20240101,TMIN,0,,,,"])
    assert _rows(programs.stream_widest_temp_range(spark, inbox, out, ckpt)) == [("20240101", "S2", 30.0)]


def test_widest_merge_replay_is_idempotent(spark, tmp_out):
    out = os.path.join(tmp_out, "widest")
    schema = "station string, date string, observation string, value int, qflag string"
    first = spark.createDataFrame([("S1", "d1", "TMAX", 50, None), ("S1", "d1", "TMAX", 50, None),
                                   ("S1", "d1", "TMIN", 10, None), ("S2", "d1", "TMAX", 40, None),
                                   ("S2", "d1", "TMIN", 10, None)], schema)
    second = spark.createDataFrame([("S2", "d1", "TMIN", 0, None)] * 3 + [("S3", "d2", "TMAX", 5, None),
                                    ("S1", "d1", "TMIN", 10, None), ("S1", "d1", "TMIN", -90, "I")], schema)

    def apply(batch, epoch):
        jobs.merge_widest(jobs.merge_extremes(batch, epoch, out), epoch, out)

    apply(first, 0)
    apply(second, 1)
    once = [tuple(r) for r in jobs.read_widest_temp_ranges(spark, out).collect()]
    apply(second, 1)
    again = [tuple(r) for r in jobs.read_widest_temp_ranges(spark, out).collect()]
    assert once == again == [("d1", "S1", 4.0)] * 4 + [("d1", "S2", 4.0)] * 3


def _damage(folder, spark, name):
    """Spoil all files of one group, so that any later read of them fails."""
    key = keys_of(spark.createDataFrame([(name,)], "name string"), "name")[0]
    spoilt = list(pathlib.Path(folder, f"{GROUP}={key}").rglob("*.parquet"))
    for path in spoilt:
        path.write_bytes(b"made-up damage")
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    assert spoilt


def test_a_batch_reads_only_the_groups_it_touches(spark, tmp_out):
    pages = "hour string, title string, views long"
    jobs.merge_leaders(spark.createDataFrame([("h1", "A", 5), ("h2", "B", 3)], pages), 0, f"{tmp_out}/pages", "hour", "views",
                       jobs.HOURLY_PAGES)
    _damage(f"{tmp_out}/pages", spark, "h1")
    for epoch in range(1, 5):
        batch = spark.createDataFrame([("h2", "C", 3), ("h3", "D", epoch)], pages)
        jobs.merge_leaders(batch, epoch, f"{tmp_out}/pages", "hour", "views", jobs.HOURLY_PAGES)
    sides = [path.name for path in pathlib.Path(f"{tmp_out}/pages").glob(f"{GROUP}=*/{SIDE}=*")]
    assert sorted(sides) == [f"{SIDE}=0"] * 3 + [f"{SIDE}=1"] * 2  # however many batches changed them

    readings = "station string, date string, observation string, value int, qflag string"
    for epoch, date in enumerate(["d1", "d2", "d2"]):
        batch = spark.createDataFrame([("S", date, "TMAX", 50 + epoch, None), ("S", date, "TMIN", 0, None)], readings)
        jobs.merge_widest(jobs.merge_extremes(batch, epoch, tmp_out), epoch, tmp_out)
        if epoch == 0:
            _damage(f"{tmp_out}/extremes", spark, "d1")
    assert _rows(jobs.read_widest_temp_ranges(spark, tmp_out)) == [("d1", "S", 5.0), ("d2", "S", 5.2), ("d2", "S", 5.2)]


def test_a_batch_reads_only_the_line_counts_of_its_files(spark, tmp_out):
    inbox, out, ckpt = (os.path.join(tmp_out, d) for d in ("in", "table", "ckpt"))

    def load(part, name):
        spark.createDataFrame([(name, LOG[0])], "file_name string, line string").write.parquet(f"{inbox}/{part}")
        lines = spark.readStream.schema("file_name string, line string").option("recursiveFileLookup", "true").parquet(inbox)
        jobs.access_log_load_stream(lines, out, ckpt).awaitTermination()

    load("1", "access-1.log")
    _damage(f"{out}-line-copies", spark, "access-1.log")
    load("2", "access-2.log")
    load("3", "access-2.log")
    assert len({row.id for row in jobs.read_loaded_logs(spark, out).collect()}) == 3
