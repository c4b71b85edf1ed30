"""Incremental jobs on Structured Streaming.

Each ``*_stream`` function starts a streaming query over a streaming
DataFrame and returns it; each ``read_*`` function reads the job's current
result from its output folder.  Every query keeps its progress and state in
``checkpoint``: stopping it at any point and starting it again with the same
checkpoint neither loses nor repeats input.  By default a query processes
all input available at start and then stops (``trigger={"availableNow":
True}``); pass e.g. ``trigger={"processingTime": "1 minute"}`` to keep it
running.

Two kinds of state are used:

* Running aggregates (word counts, subreddit sums, host traffic, the
  latest row per key) live in Spark's state store under the checkpoint;
  each micro-batch writes the keys it changed as a new version
  (:mod:`batchwork.streaming.versioned`).
* Per-group leaders (the hour's most viewed pages, the day's widest ranges)
  are stored by day (:mod:`batchwork.streaming.grouped`).  A batch
  merges its own leaders with the stored ones of the groups it touches and
  replaces those; it reads nothing of other groups.  Late data for any
  earlier group is merged the same way, so nothing late is dropped.  The
  day's widest ranges first fold each batch into per-station-day extremes
  (four numbers each), stored by day as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from batchwork.functions.numbers import mean
from batchwork.operators import comments as comment_ops
from batchwork.operators import keyed as keyed_ops
from batchwork.operators import logs as log_ops
from batchwork.operators import pageviews as page_ops
from batchwork.operators import weather as weather_ops
from batchwork.operators.text import token_occurrences
from batchwork.sinks.keyed import write_keyed
from batchwork.streaming.grouped import (add_to_groups, group_key, keys_of, read_added, read_groups,
                                         replace_groups)
from batchwork.streaming.versioned import newest, read_versions, write_version

AVAILABLE_NOW = {"availableNow": True}


def _start(df: DataFrame, output_mode: str, handler, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).foreachBatch(handler)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def _versions_of(output: str):
    def handler(batch: DataFrame, epoch: int) -> None:
        write_version(batch, output, epoch)
    return handler


# ---------------------------------------------------------------- running aggregates

WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def word_count_stream(lines: DataFrame, output: str, checkpoint: str, text: str = "value",
                      whitespace: str = "unicode", trigger: dict | None = None) -> StreamingQuery:
    """Keep ``(word, count)`` current over streaming text lines."""
    counts = token_occurrences(lines, text, whitespace).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _start(counts, "update", _versions_of(output), checkpoint, trigger)


def read_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current ``(word, count)`` rows of a word-count stream, ordered by word."""
    return newest(read_versions(spark, output, WORD_COUNTS), ["word"]).orderBy("word")


GROUP_SUMS = T.StructType([T.StructField("subreddit", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("total", T.LongType())])


def subreddit_average_stream(records: DataFrame, output: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keep the per-subreddit score count and exact sum current over streaming comment records."""
    sums = comment_ops.usable(records).groupBy("subreddit").agg(
        F.count("score").alias("n"), F.sum(F.col("score").cast("long")).alias("total"))
    return _start(sums, "update", _versions_of(output), checkpoint, trigger)


def read_subreddit_averages(spark: SparkSession, output: str) -> DataFrame:
    """Current ``(subreddit, average)`` rows, ordered by subreddit."""
    sums = newest(read_versions(spark, output, GROUP_SUMS), ["subreddit"])
    return sums.select("subreddit", mean(F.col("total"), F.col("n")).alias("average")).orderBy("subreddit")


HOST_TRAFFIC = T.StructType([T.StructField("host", T.StringType()), T.StructField("requests", T.LongType()),
                             T.StructField("bytes", T.LongType())])


def host_traffic_stream(lines: DataFrame, output: str, checkpoint: str, quarantine: str,
                        quarantine_checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep per-host request counts and bytes current; append rejected lines to ``quarantine``.

    Lines arriving out of time order are counted like any other: the
    totals have no time window, so no watermark can drop them.
    """
    traffic = log_ops.host_traffic(log_ops.parse_access_logs(lines))
    counting = _start(traffic, "update", _versions_of(output), checkpoint, trigger)
    rejected = log_ops.rejected_lines(lines).writeStream.format("parquet").option("path", quarantine)
    quarantining = rejected.option("checkpointLocation", quarantine_checkpoint).trigger(
        **(trigger or AVAILABLE_NOW)).start()
    return [counting, quarantining]


def read_host_traffic(spark: SparkSession, output: str) -> DataFrame:
    """Current ``(host, requests, bytes)`` rows."""
    return newest(read_versions(spark, output, HOST_TRAFFIC), ["host"])


# ---------------------------------------------------------------- per-group leaders

def merge_leaders(batch: DataFrame, epoch: int, output: str, group: str, value: str, schema: T.StructType,
                  stored_by: Column | None = None) -> None:
    """Fold one micro-batch into the stored per-group leaders (every row tied for the group maximum).

    Only the groups present in the batch are read and replaced.  A group's new
    leaders are the leaders of its stored leaders plus the batch's own
    leaders; rows below either maximum can never lead again, so nothing
    else needs to be kept.  ``stored_by`` puts small groups together, such as the hours of a day.
    """
    folder = group if stored_by is None else stored_by
    fresh = page_ops.top_per_group(batch.select(*schema.fieldNames()), [group], value).persist()
    try:
        stored = read_groups(batch.sparkSession, output, schema, keys_of(fresh, folder), before=epoch)
        merged = page_ops.top_per_group(stored.select(*schema.fieldNames()).unionByName(fresh), [group], value)
        replace_groups(merged, output, folder, epoch, stored)
    finally:
        fresh.unpersist()


def _leaders_of(output: str, group: str, value: str, schema: T.StructType, stored_by: Column):
    def handler(batch: DataFrame, epoch: int) -> None:
        merge_leaders(batch, epoch, output, group, value, schema, stored_by)
    return handler


HOURLY_PAGES = T.StructType([T.StructField("hour", T.StringType()), T.StructField("title", T.StringType()),
                             T.StructField("views", T.LongType())])


def hourly_top_page_stream(lines: DataFrame, output: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep every hour's tied most-viewed English pages current over streaming dump lines."""
    pages = page_ops.filter_pages(page_ops.parse_pagecounts(lines))
    return _start(pages, "append", _leaders_of(output, "hour", "views", HOURLY_PAGES, F.substring("hour", 1, 8)), checkpoint, trigger)


def read_hourly_top_pages(spark: SparkSession, output: str) -> DataFrame:
    """Current ``(hour, title, views)`` leaders, ordered by hour and title."""
    return read_groups(spark, output, HOURLY_PAGES).select(*HOURLY_PAGES.fieldNames()).orderBy("hour", "title")


STATION_DAY_EXTREMES = T.StructType([
    T.StructField("station", T.StringType()), T.StructField("date", T.StringType()),
    T.StructField("hi", T.LongType()), T.StructField("n_hi", T.LongType()),
    T.StructField("lo", T.LongType()), T.StructField("n_lo", T.LongType()),
])
WIDEST_LEADERS = T.StructType([
    T.StructField("date", T.StringType()), T.StructField("station", T.StringType()),
    T.StructField("range", T.DoubleType()), T.StructField("copies", T.LongType()),
])


def _combine(new_value: str, new_count: str, old_value: str, old_count: str, higher: bool):
    """The running extreme and its count after adding a batch's extreme (counts are per batch)."""
    new, old = F.col(new_value), F.col(old_value)
    beats = new > old if higher else new < old
    value = F.when(old.isNull() | beats, new).otherwise(old)
    count = (F.when(old.isNull() | beats, F.col(new_count))
             .when(new == old, F.col(old_count) + F.col(new_count))
             .otherwise(F.col(old_count)))
    return value, count


def merge_extremes(batch: DataFrame, epoch: int, output: str) -> DataFrame:
    """Fold one micro-batch of observations into the stored station-day extremes; returns those of its days.

    Each station-day keeps four numbers: its highest unflagged TMAX, its
    lowest unflagged TMIN and how many readings equal each.  The batch's own
    extremes (with the batch's counts) are merged with the stored ones of
    its days, which are then replaced.
    """
    spark, path, names = batch.sparkSession, f"{output}/extremes", STATION_DAY_EXTREMES.fieldNames()
    fresh = weather_ops.station_day_extremes(batch.filter("date is not null")).persist()
    try:
        keys = keys_of(fresh, "date")
        stored = read_groups(spark, path, STATION_DAY_EXTREMES, keys, before=epoch)
        previous = stored.select(
            "station", "date", *[F.col(c).alias(f"_old_{c}") for c in ("hi", "n_hi", "lo", "n_lo")])
        both = fresh.join(previous, ["station", "date"], "full")
        hi, n_hi = _combine("hi", "n_hi", "_old_hi", "_old_n_hi", higher=True)
        lo, n_lo = _combine("lo", "n_lo", "_old_lo", "_old_n_lo", higher=False)
        merged = both.select("station", "date", hi.alias("hi"), n_hi.alias("n_hi"),
                             lo.alias("lo"), n_lo.alias("n_lo"))
        replace_groups(merged, path, "date", epoch, stored)
    finally:
        fresh.unpersist()
    return read_groups(spark, path, STATION_DAY_EXTREMES, keys).select(*names)


def merge_widest(days: DataFrame, epoch: int, output: str) -> None:
    """Replace the leaders of the dates in ``days``, which has the extremes of all their station-days."""
    path = f"{output}/leaders"
    ranges = days.filter(F.col("hi").isNotNull() & F.col("lo").isNotNull()).select(
        "date", "station", ((F.col("hi") - F.col("lo")) / F.lit(10.0)).alias("range"),
        (F.col("n_hi") * F.col("n_lo")).alias("copies"))
    stored = read_groups(days.sparkSession, path, WIDEST_LEADERS, keys_of(days, "date"), before=epoch)
    replace_groups(page_ops.top_per_group(ranges, ["date"], "range"), path, "date", epoch, stored)


def widest_temp_range_stream(observations: DataFrame, output: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keep each date's widest-range stations current over streaming observations.

    The result is that of pairing every unflagged TMIN and TMAX reading of a
    station-day, but the pairs are never formed: a station-day's widest pair
    is its highest TMAX with its lowest TMIN, occurring ``n_hi * n_lo``
    times.  Every micro-batch folds its readings into those four numbers per
    station-day (stored by date under ``output/extremes``) and then into
    the per-date leaders (``output/leaders``); a reading arriving days late
    still updates its day, and no reading needs to be kept.
    """
    readings = observations.select("station", "date", "observation", "value", "qflag")

    def handler(batch: DataFrame, epoch: int) -> None:
        merge_widest(merge_extremes(batch, epoch, output), epoch, output)

    return _start(readings, "append", handler, checkpoint, trigger)


def read_widest_temp_ranges(spark: SparkSession, output: str) -> DataFrame:
    """Current ``(date, station, range)`` rows, each leader repeated by its pair count, by date and station."""
    leaders = read_groups(spark, f"{output}/leaders", WIDEST_LEADERS)
    repeated = leaders.select("date", "station", "range", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("date", "station", "range").orderBy("date", "station")


# ---------------------------------------------------------------- keyed tables

LATEST_ROWS = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("host", T.StringType()),
    T.StructField("datetime", T.TimestampNTZType()), T.StructField("path", T.StringType()),
    T.StructField("bytes", T.IntegerType()), T.StructField("written_at", T.TimestampNTZType()),
])


def keyed_upsert_stream(batches: DataFrame, output: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the latest-written row of every (host, id) over streaming upsert rows.

    The state store holds, per key, the greatest ``(written_at, bytes, path,
    datetime)`` seen so far (NULL lowest), so a row arriving after a
    later-written row of its key never wins, and replaying a batch changes
    nothing.
    """
    best = F.max(F.struct("written_at", "bytes", "path", "datetime")).alias("best")
    latest = batches.groupBy("host", "id").agg(best).select(
        "id", "host", "best.datetime", "best.path", "best.bytes", "best.written_at")
    return _start(latest, "update", _versions_of(output), checkpoint, trigger)


def read_keyed_table(spark: SparkSession, base: DataFrame, output: str) -> DataFrame:
    """The keyed table as of now: ``base`` with every streamed key replaced or added.

    The table is kept merge-on-read: the base stays untouched and the
    streamed changes are applied when it is read.  :func:`batchwork.operators.keyed.upsert`
    with the changes as batch, written to a new location, folds them into a
    new base.
    """
    changes = newest(read_versions(spark, output, LATEST_ROWS), ["host", "id"])
    return keyed_ops.upsert(base, changes, order=("written_at",))


def fold_keyed_changes(spark: SparkSession, base: DataFrame, output: str, target: str,
                       buckets: int = keyed_ops.DEFAULT_BUCKETS) -> None:
    """Write the keyed table as of now (``base`` plus the streamed changes) as a new base at ``target``.

    The running stream keeps writing changes; readers switch to the new base
    together with the changes written after it.  ``target`` must be a new
    location: a table is never rewritten while it is read.
    """
    write_keyed(read_keyed_table(spark, base, output), target, buckets=buckets)


LINE_COPIES = T.StructType([T.StructField("line_key", T.LongType()), T.StructField("copies", T.LongType())])


def access_log_load_stream(lines: DataFrame, output: str, checkpoint: str, buckets: int = keyed_ops.DEFAULT_BUCKETS,
                           trigger: dict | None = None) -> StreamingQuery:
    """Load access-log files into a keyed table with ids derived from content.

    ``id`` is fixed by the file name, the line and the line's occurrence
    number among identical lines of its file, so a rerun gives the same ids.
    How often each line came is kept beside the output by file, as a file's lines
    may arrive in several batches; a batch only reads the counts of its own files.  The checkpoint records
    which files were loaded; a batch interrupted by a stop is rewritten in
    place when the query restarts.  Rows are stored under ``host_bucket``
    folders of each batch, keeping each host's rows together.
    """
    counts = f"{output.rstrip('/')}-line-copies"

    def handler(batch: DataFrame, epoch: int) -> None:
        parsed = log_ops.parse_access_logs(batch, keep=("file_name", "line"))
        earlier = read_added(batch.sparkSession, counts, LINE_COPIES, keys_of(batch, "file_name"), before=epoch).groupBy(
            "line_key").agg(F.sum("copies").alias("copies"))
        add_to_groups(parsed.groupBy(group_key("file_name"), keyed_ops.line_key()).agg(
            F.count(F.lit(1)).alias("copies")), counts, epoch)
        rows = keyed_ops.with_content_ids(parsed, earlier=earlier).withColumn(
            keyed_ops.BUCKET_COLUMN, keyed_ops.host_bucket(F.col("host"), buckets))
        rows = rows.repartitionByRange(keyed_ops.BUCKET_COLUMN, "host", "id").sortWithinPartitions(
            keyed_ops.BUCKET_COLUMN, "host", "id")
        write_version(rows, output, epoch, partition_by=(keyed_ops.BUCKET_COLUMN,))

    return _start(lines.select("file_name", "line"), "append", handler, checkpoint, trigger)


def read_loaded_logs(spark: SparkSession, output: str) -> DataFrame:
    """The rows loaded so far by :func:`access_log_load_stream`."""
    schema = T.StructType([
        T.StructField("id", T.StringType()), T.StructField("host", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()), T.StructField("path", T.StringType()),
        T.StructField("bytes", T.LongType()), T.StructField(keyed_ops.BUCKET_COLUMN, T.IntegerType()),
    ])
    return read_versions(spark, output, schema).select("id", "host", "datetime", "path", "bytes")
