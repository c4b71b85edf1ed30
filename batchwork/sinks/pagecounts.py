"""Loading page-view dumps into a table partitioned by hour."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchwork.operators.pageviews import hour_from_file_name, malformed_pagecount_lines, parse_pagecounts

PAGECOUNTS = T.StructType([
    T.StructField("hour", T.StringType()), T.StructField("language", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("views", T.LongType()),
    T.StructField("size", T.LongType()),
])
DAILY_VIEWS = T.StructType([
    T.StructField("date", T.StringType()), T.StructField("language", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("views", T.LongType()),
    T.StructField("hours", T.LongType()), T.StructField("previous_views", T.LongType()),
])
QUARANTINE = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line", T.StringType()),
    T.StructField("hour", T.StringType()),
])


def _hours(spark: SparkSession, path: str) -> DataFrame | None:
    """``(hour)`` of every hour that the table at ``path`` has; None if there is no table."""
    try:
        return spark.read.schema("hour string").parquet(path).distinct()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _replace_hours(df: DataFrame, lines: DataFrame, path: str, order: str) -> None:
    """Write ``df`` under ``hour=...`` folders, replacing all hours that ``lines`` have.

    An hour that an earlier load wrote rows for, and that has none now, gets one row without data in their
    place; readers drop it.  Ranges of hours are dealt to all tasks, and a large hour to several.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows, written = df, _hours(df.sparkSession, path)
    if written is not None:
        loaded = lines.select(_label(F.col("file_name")).alias("hour")).distinct()
        emptied = loaded.join(written, "hour", "left_semi").join(df.select("hour").distinct(), "hour", "left_anti")
        rows = df.unionByName(emptied, allowMissingColumns=True)
    (rows.repartitionByRange(tasks, "hour", order).sortWithinPartitions("hour", order).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(path))


def _label(file_name: Column) -> Column:
    """The folder of a dump file's rows: its hour, or its name if that gives no hour."""
    return F.coalesce(hour_from_file_name(file_name), file_name)


def write_pagecount_table(lines: DataFrame, target: str) -> None:
    """Parse ``(file_name, line)`` dump rows into the hour-partitioned table at ``target``."""
    dated = lines.filter(hour_from_file_name(F.col("file_name")).isNotNull())
    _replace_hours(parse_pagecounts(dated), dated, target, "title")


def write_pagecount_quarantine(lines: DataFrame, quarantine: str) -> None:
    """Write the dump rows with fewer than three fields, and all of files without an hour, to ``quarantine``."""
    undated = lines.filter(hour_from_file_name(F.col("file_name")).isNull())
    dated = lines.filter(hour_from_file_name(F.col("file_name")).isNotNull())
    rejected = malformed_pagecount_lines(dated).unionByName(undated).select(
        "file_name", "line", _label(F.col("file_name")).alias("hour"))
    _replace_hours(rejected, lines, quarantine, "file_name")


def load_pagecounts(lines: DataFrame, target: str, quarantine: str) -> None:
    """Parse ``(file_name, line)`` dump rows into ``target``; lines that can't be placed go to ``quarantine``.

    Every dump file holds one hour, so loading a file again replaces that
    hour's rows (and its quarantined lines) instead of adding to them.
    """
    write_pagecount_table(lines, target)
    write_pagecount_quarantine(lines, quarantine)


def read_pagecounts(spark: SparkSession, target: str) -> DataFrame:
    """The loaded page-view table: ``(hour, language, title, views, size)``."""
    return spark.read.schema(PAGECOUNTS).parquet(target).filter(
        "title is not null").select(*PAGECOUNTS.fieldNames())


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The quarantined dump lines: ``(file_name, line, hour)``; ``hour`` is the file name if that gives none."""
    return spark.read.schema(QUARANTINE).parquet(quarantine).filter("line is not null")


def write_daily_views(daily: DataFrame, target: str) -> None:
    """Write :func:`batchwork.operators.pageviews.daily_views` rows to ``date=...`` folders, replacing the days they have.

    Ranges of days are dealt to all tasks, and a large day to several.
    """
    daily.repartitionByRange("date", "title").sortWithinPartitions("date", "title").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("date").parquet(target)


def read_daily_views(spark: SparkSession, target: str) -> DataFrame:
    """The daily page-view table; filters on ``date`` only open that day's folder."""
    return spark.read.schema(DAILY_VIEWS).parquet(target).select(*DAILY_VIEWS.fieldNames())
