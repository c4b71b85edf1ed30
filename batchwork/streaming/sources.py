"""Streaming readers: new files in a folder become new rows.

The file source records in its checkpoint which files every micro-batch
read, so after a restart a file is neither read twice nor skipped.  A file
is always read whole by one micro-batch.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwork import schemas
from batchwork.sources.tables import table_path


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table ``name`` of ``folder`` with its current schema.

    A table stored as a directory is watched for new part files; a table
    stored as one file is picked out of its folder by name.
    """
    path = table_path(folder, name)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = batch.inputFiles()
    if len(files) == 1 and posixpath.basename(files[0]) == posixpath.basename(path):
        return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(folder)
    return reader.parquet(path)


def stream_lines(spark: SparkSession, path: str, column: str = "value",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """``(file_name, <column>)`` from text files as they arrive in folder ``path``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(path)
    return lines.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias(column))


def stream_comments(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Comment records from JSON-line files as they arrive, with the declared schema."""
    reader = spark.readStream.schema(schemas.COMMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(path)


def stream_observations(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Weather observations from headerless CSV files as they arrive."""
    reader = spark.readStream.schema(schemas.OBSERVATIONS).option("header", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path)
