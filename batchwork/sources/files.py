"""Readers for the raw inputs: text lines, JSON-line comments and headerless CSV.

Each reader returns the same columns as the corresponding Parquet table, so
every job runs unchanged on raw files or on loaded tables.  Paths may be
files, directories or globs; gzip input is decompressed transparently (a
gzip file cannot be split, so one file is read by one task; see
``partitions`` in the word count for rebalancing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchwork import schemas
from batchwork.operators.pageviews import legacy_hour_from_file_name, parse_pagecounts


def _file_name():
    return F.col("_metadata.file_name")


def read_lines(spark: SparkSession, path: str, column: str = "value") -> DataFrame:
    """``(file_name, <column>)``: every line of plain or gzip text files.

    ``file_name`` is the bare name of the file the line came from.
    """
    lines = spark.read.text(path)
    return lines.select(_file_name().alias("file_name"), F.col("value").alias(column))


MALFORMED = "malformed_record"


def read_comments(spark: SparkSession, path: str, mode: str = "PERMISSIVE", keep_malformed: bool = False) -> DataFrame:
    """Comment records from JSON lines, with the declared 21-field schema.

    ``PERMISSIVE`` reads a malformed line as a record of NULLs (which the
    jobs then quarantine for lacking subreddit and score); ``FAILFAST``
    stops at the first malformed line instead.  ``keep_malformed`` adds a
    ``malformed_record`` column holding the raw text of malformed lines, so
    that a quarantine keeps them intact (and so that filters pushed into the
    reader cannot skip them).
    """
    schema = schemas.COMMENTS
    reader = spark.read.option("mode", mode)
    if keep_malformed:
        schema = T.StructType([*schema.fields, T.StructField(MALFORMED, T.StringType())])
        reader = reader.option("columnNameOfCorruptRecord", MALFORMED)
    return reader.schema(schema).json(path)


def read_observations(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Weather observations from headerless CSV with the declared 8-column schema.

    Empty fields read as NULL.
    """
    reader = spark.read.schema(schemas.OBSERVATIONS).option("header", "false").option("mode", mode)
    return reader.csv(path)


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line)`` of page-view dumps or access logs, one row per line."""
    return read_lines(spark, path, column="line")


def read_link_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line)``: adjacency-list lines of a link graph."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_pageview_files(spark: SparkSession, path: str, keep_prefix: bool = False) -> DataFrame:
    """Typed page-view rows ``(hour, language, title, views, size)`` straight from dump files.

    The hour comes from each file's name: ``YYYYMMDD-HH`` by default, or, with
    ``keep_prefix``, the name without extension and last four characters
    (``pagecounts-YYYYMMDD-HH``), as earlier outputs were labelled.
    """
    lines = read_dump_lines(spark, path)
    hour = legacy_hour_from_file_name(F.col("file_name")) if keep_prefix else None
    return parse_pagecounts(lines, hour=hour)
