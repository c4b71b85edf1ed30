"""Versioned output tables for streaming jobs.

Every micro-batch writes its rows to its own folder ``<table>/batch_epoch=N``,
replacing that folder if it exists.  Structured Streaming re-runs an
unfinished batch after a restart with exactly the same input, so a replayed
batch rewrites the same folder and nothing is counted twice; a finished
batch is never re-run, so nothing is lost.  Readers take, per key, the rows
of the newest batch that wrote the key.

At any scale the newest-version read is one shuffle by key; a long-running
stream can fold its versions into a new base table with :func:`compact`.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = "batch_epoch"
# Error conditions of reading a table that has no folder yet.
NOTHING_WRITTEN = ("PATH_NOT_FOUND",)


def write_version(df: DataFrame, path: str, epoch: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as batch ``epoch`` of the versioned table at ``path`` (replacing a previous attempt)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path.rstrip('/')}/{EPOCH}={epoch}")


def read_versions(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All rows of the versioned table with their ``batch_epoch``; empty if nothing was written yet.

    ``before`` keeps only batches older than that epoch, which is what a
    batch being (re)applied must merge with.
    """
    full = T.StructType([*schema.fields, T.StructField(EPOCH, T.LongType())])
    try:
        rows = spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_WRITTEN:
            raise
        rows = spark.createDataFrame([], full)
    if before is not None:
        rows = rows.filter(F.col(EPOCH) < before)
    return rows


def newest(versions: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of the newest batch that wrote each key (all of that batch's rows for the key)."""
    last = F.max(EPOCH).over(Window.partitionBy(*keys))
    return versions.withColumn("_last", last).filter(F.col(EPOCH) == F.col("_last")).drop("_last", EPOCH)


def compact(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], target: str) -> None:
    """Write the newest rows of every key to ``target`` as one plain table."""
    newest(read_versions(spark, path, schema), keys).write.mode("errorifexists").parquet(target)
