"""End-to-end batch jobs: read raw input files, compute, write the output.

Each function is one complete program of the toolkit, runnable from the
command line through ``python -m batchwork <job> ...`` (see
:mod:`batchwork.__main__`).  The ``stream_*`` programs watch a folder for
new files; they stop once the files present are processed, or keep running
with ``trigger_seconds``, and resume from their checkpoint when restarted.  Outputs are refused if they already exist
unless ``overwrite`` is set, except for the extract jobs whose output format
is defined as overwriting (JSON and CSV extracts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwork.operators import comments, graph, keyed, logs, pageviews, text, weather
from batchwork.plans.sql import run_sql, statement
from batchwork.sinks import files as sinks
from batchwork.sinks.keyed import write_keyed, write_to_store
from batchwork.sinks.pagecounts import load_pagecounts as load_dumps
from batchwork.sources import files as sources
from batchwork.streaming import jobs as streaming
from batchwork.streaming import sources as stream_sources


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def word_count(spark: SparkSession, inputs: str, output: str, whitespace: str = "unicode",
               partitions: int | None = None, overwrite: bool = False) -> None:
    """Count words of text files; write ``word count`` lines sorted by word.

    With ``whitespace="ascii"`` only ASCII blanks separate words and the
    lines are ``word<TAB>count``.
    """
    counts = text.word_count(sources.read_lines(spark, inputs), whitespace=whitespace, partitions=partitions)
    template = "%s\t%d" if whitespace == "ascii" else "%s %d"
    sinks.write_lines(counts, output, template, order_by="word", mode=_mode(overwrite))


def load_comments(spark: SparkSession, inputs: str, target: str, quarantine: str, malformed: str | None = None,
                  mode: str = "PERMISSIVE", overwrite: bool = False) -> None:
    """Read JSON comment files with the declared schema into Parquet.

    Records lacking subreddit or score go to ``quarantine`` with the same
    columns; malformed lines count as such records.  With ``malformed`` their
    raw text is written there too, one per line.

    ``mode="FAILFAST"`` stops at the first malformed line instead of reading
    it as an empty (and so quarantined) record.
    """
    records = sources.read_comments(spark, inputs, mode=mode, keep_malformed=True)
    intact = F.col(sources.MALFORMED).isNull()
    good = comments.usable(records.filter(intact)).select(*comments.COMMENT_COLUMNS)
    good.write.mode(_mode(overwrite)).parquet(target)
    bad = records.filter(~intact | F.col("subreddit").isNull() | F.col("score").isNull())
    bad.select(*comments.COMMENT_COLUMNS).write.mode(_mode(overwrite)).parquet(quarantine)
    if malformed:
        # Spark reads the raw text only next to another column.
        raw = F.coalesce(sources.MALFORMED, "id").alias("value")
        records.filter(~intact).select(raw).write.mode(_mode(overwrite)).text(malformed)


def subreddit_average(spark: SparkSession, inputs: str, output: str, fmt: str = "csv",
                      overwrite: bool = False) -> None:
    """Mean score per subreddit of JSON comment files, as headerless CSV or JSON arrays."""
    averages = comments.group_average(sources.read_comments(spark, inputs))
    if fmt == "json":
        sinks.write_json_arrays(averages, output, mode=_mode(overwrite))
    else:
        sinks.write_csv(averages, output, mode=_mode(overwrite))


def subreddit_average_rounded(spark: SparkSession, inputs: str, output: str, overwrite: bool = False) -> None:
    """Mean score per subreddit rounded to three places, as ``subreddit<TAB>average`` lines."""
    averages = comments.group_average(sources.read_comments(spark, inputs), digits=3)
    sinks.write_lines(averages, output, "%s\t%s", order_by="subreddit", mode=_mode(overwrite))


def comments_split_by_sign(spark: SparkSession, inputs: str, output: str, overwrite: bool = False) -> None:
    """Comments of subreddits containing 'e' as JSON arrays, under ``positive`` and ``negative``."""
    routed = comments.split_by_sign(sources.read_comments(spark, inputs))
    sinks.write_routes(routed, output, ["positive", "negative"], mode=_mode(overwrite))


def relative_score(spark: SparkSession, inputs: str, output: str, broadcast: bool = False,
                   overwrite: bool = False) -> None:
    """``[relative_score, author]`` JSON arrays, highest first."""
    scores = comments.relative_score(sources.read_comments(spark, inputs), broadcast=broadcast)
    sinks.write_json_arrays(scores, output, mode=_mode(overwrite))


def _pages(spark: SparkSession, inputs: str, hour_in_line: bool = False) -> DataFrame:
    lines = sources.read_dump_lines(spark, inputs)
    parsed = pageviews.parse_hourly_lines(lines) if hour_in_line else pageviews.parse_pagecounts(lines)
    return pageviews.filter_pages(parsed)


def hourly_peak_views(spark: SparkSession, inputs: str, output: str, hour_in_line: bool = False,
                      overwrite: bool = False) -> None:
    """Largest English view count per hour of dump files, as ``hour<TAB>views`` lines.

    ``hour_in_line`` reads lines whose first field is the hour instead of
    taking it from the file name.
    """
    peaks = pageviews.hourly_peak_views(_pages(spark, inputs, hour_in_line))
    sinks.write_lines(peaks, output, "%s\t%d", order_by="hour", mode=_mode(overwrite))


def hourly_top_page(spark: SparkSession, inputs: str, output: str, hour_in_line: bool = False,
                    overwrite: bool = False) -> None:
    """One top English page per hour, as ``hour (views, title)`` lines sorted by hour."""
    top = pageviews.hourly_top_page(_pages(spark, inputs, hour_in_line))
    sinks.write_lines(top, output, "%s (%d, %s)", columns=["hour", "views", "title"], order_by="hour",
                      mode=_mode(overwrite))


def hourly_top_page_ties(spark: SparkSession, inputs: str, output: str) -> None:
    """Every English page tied for its hour's maximum, as gzip JSON objects (overwrites)."""
    sinks.write_json(pageviews.hourly_top_page_ties(_pages(spark, inputs)), output, mode="overwrite")


def load_pagecounts(spark: SparkSession, inputs: str, target: str, quarantine: str) -> None:
    """Load page-view dump files into a table partitioned by hour; a file loaded again replaces its hour."""
    load_dumps(sources.read_dump_lines(spark, inputs), target, quarantine)


def weather_etl(spark: SparkSession, inputs: str, output: str, prefix: str = "CA") -> None:
    """Unflagged maxima of stations starting with ``prefix``, as gzip JSON objects (overwrites)."""
    extract = weather.weather_etl(sources.read_observations(spark, inputs), prefix=prefix)
    sinks.write_json(extract, output, mode="overwrite")


def widest_temp_range(spark: SparkSession, inputs: str, output: str, sql: bool = False) -> None:
    """Widest-range stations per date as gzip headerless CSV (overwrites); ``sql`` runs the SQL form."""
    obs = sources.read_observations(spark, inputs)
    widest = run_sql(spark, statement("widest_temp_range"), observations=obs) if sql else \
        weather.widest_temp_range(obs)
    sinks.write_csv(widest, output, mode="overwrite", compression="gzip")


def log_correlation(spark: SparkSession, inputs: str) -> DataFrame:
    """One row ``(r, r2)`` for the access-log files at ``inputs``."""
    requests = logs.parse_access_logs(sources.read_dump_lines(spark, inputs))
    return logs.log_correlation(logs.host_traffic(requests))


def load_access_logs(spark: SparkSession, inputs: str, target: str, quarantine: str | None = None,
                     overwrite: bool = False, id_mode: str = "random", store_format: str | None = None,
                     store_options: dict[str, str] | None = None) -> None:
    """Parse access-log files, give each request an id and write a keyed table.

    ``id_mode="random"`` gives every request a fresh UUID; ``"content"``
    derives it from the file name, the line and its occurrence number, so a
    rerun over the same files writes the same ids.

    With ``store_format`` the rows go through that data source connector
    (for example a replicated keyed database) instead of a Parquet table;
    ``store_options`` name the keyspace, table and connection.  Rejected
    lines are written to ``quarantine`` when given.
    """
    lines = sources.read_dump_lines(spark, inputs)
    if id_mode == "content":
        rows = keyed.with_content_ids(logs.parse_access_logs(lines, keep=("file_name", "line")))
        if store_format:
            write_to_store(rows, store_format, store_options, mode="append")
        else:
            write_keyed(rows, target, mode=_mode(overwrite))
    elif store_format:
        write_to_store(keyed.with_random_ids(logs.parse_access_logs(lines)), store_format, store_options,
                       mode="append")
    else:
        write_keyed(logs.parse_access_logs(lines), target, mode=_mode(overwrite), random_id="id")
    if quarantine:
        logs.rejected_lines(lines).write.mode(_mode(overwrite)).parquet(quarantine)


def lookup_host(spark: SparkSession, table: str, host: str) -> DataFrame:
    """All requests of one host in a loaded keyed log table."""
    return keyed.lookup_host(spark.read.parquet(table), host)


def total_bytes(spark: SparkSession, table: str) -> DataFrame:
    """Bytes served over a whole loaded keyed log table."""
    return spark.read.parquet(table).agg(F.sum(F.col("bytes").cast("long")).alias("total_bytes"))


def upsert_keyed_table(spark: SparkSession, table: str, batch: str, target: str) -> None:
    """Merge the Parquet batch at ``batch`` into the keyed table at ``table``, writing ``target``.

    The merged table always goes to a new location: a table is never
    overwritten while it is being read.
    """
    if target.rstrip("/") == table.rstrip("/"):
        raise ValueError("the merged table must be written to a new location")
    old = spark.read.parquet(table)
    merged = keyed.upsert(old.drop(keyed.BUCKET_COLUMN), spark.read.parquet(batch))
    write_keyed(merged, target)


def shortest_path(spark: SparkSession, inputs: str, output: str, start: str, end: str,
                  max_hops: int = 6, overwrite: bool = False) -> None:
    """Fewest-hop path between two nodes of adjacency-list files, one node per line under ``output/path``."""
    edges = graph.parse_adjacency(sources.read_link_lines(spark, inputs))
    sinks.write_path(graph.shortest_path(edges, start, end, max_hops=max_hops), output, mode=_mode(overwrite))


# ---------------------------------------------------------------- streaming programs

def _trigger(trigger_seconds: int | None) -> dict:
    return {"processingTime": f"{trigger_seconds} seconds"} if trigger_seconds else streaming.AVAILABLE_NOW


def _await(queries) -> None:
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()


def stream_word_count(spark: SparkSession, inbox: str, output: str, checkpoint: str,
                      trigger_seconds: int | None = None) -> DataFrame:
    """Keep word counts of text files arriving in ``inbox`` current; returns the counts when it stops."""
    lines = stream_sources.stream_lines(spark, inbox)
    _await(streaming.word_count_stream(lines, output, checkpoint, trigger=_trigger(trigger_seconds)))
    return streaming.read_word_counts(spark, output)


def stream_subreddit_average(spark: SparkSession, inbox: str, output: str, checkpoint: str,
                             trigger_seconds: int | None = None) -> DataFrame:
    """Keep mean scores per subreddit of JSON comment files arriving in ``inbox`` current."""
    records = stream_sources.stream_comments(spark, inbox)
    _await(streaming.subreddit_average_stream(records, output, checkpoint, trigger=_trigger(trigger_seconds)))
    return streaming.read_subreddit_averages(spark, output)


def stream_host_traffic(spark: SparkSession, inbox: str, output: str, checkpoint: str, quarantine: str,
                        trigger_seconds: int | None = None) -> DataFrame:
    """Keep per-host traffic of access-log files arriving in ``inbox`` current; bad lines to ``quarantine``."""
    lines = stream_sources.stream_lines(spark, inbox, column="line")
    _await(streaming.host_traffic_stream(lines, output, f"{checkpoint}/traffic", quarantine,
                                         f"{checkpoint}/quarantine", trigger=_trigger(trigger_seconds)))
    return streaming.read_host_traffic(spark, output)


def stream_hourly_top_page(spark: SparkSession, inbox: str, output: str, checkpoint: str,
                           trigger_seconds: int | None = None) -> DataFrame:
    """Keep every hour's tied top English pages of dump files arriving in ``inbox`` current."""
    lines = stream_sources.stream_lines(spark, inbox, column="line")
    _await(streaming.hourly_top_page_stream(lines, output, checkpoint, trigger=_trigger(trigger_seconds)))
    return streaming.read_hourly_top_pages(spark, output)


def stream_widest_temp_range(spark: SparkSession, inbox: str, output: str, checkpoint: str,
                             trigger_seconds: int | None = None) -> DataFrame:
    """Keep each date's widest-range stations of observation files arriving in ``inbox`` current."""
    observations = stream_sources.stream_observations(spark, inbox)
    _await(streaming.widest_temp_range_stream(observations, output, checkpoint,
                                              trigger=_trigger(trigger_seconds)))
    return streaming.read_widest_temp_ranges(spark, output)


def stream_keyed_upsert(spark: SparkSession, table: str, inbox: str, output: str, checkpoint: str,
                        trigger_seconds: int | None = None) -> DataFrame:
    """Merge Parquet upsert batches arriving in ``inbox`` into the keyed table at ``table`` (merge on read)."""
    base = spark.read.parquet(table).drop(keyed.BUCKET_COLUMN)
    batches = spark.readStream.schema(spark.read.parquet(inbox).schema).parquet(inbox)
    _await(streaming.keyed_upsert_stream(batches, output, checkpoint, trigger=_trigger(trigger_seconds)))
    return streaming.read_keyed_table(spark, base, output)


def stream_load_access_logs(spark: SparkSession, inbox: str, target: str, checkpoint: str,
                            trigger_seconds: int | None = None) -> DataFrame:
    """Load access-log files arriving in ``inbox`` into a keyed table with content-derived ids."""
    lines = stream_sources.stream_lines(spark, inbox, column="line")
    _await(streaming.access_log_load_stream(lines, target, checkpoint, trigger=_trigger(trigger_seconds)))
    return streaming.read_loaded_logs(spark, target)
