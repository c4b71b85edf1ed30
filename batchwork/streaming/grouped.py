"""State of streaming jobs that is stored by group, so that a batch reads and writes only what it touches.

A group, such as a day or a file, has a folder of its own, named by a hash.  There are two kinds of tables:

* :func:`replace_groups` keeps the current rows of every group.  Its folder has two sides.  A batch reads the newer
  side that was written before it and puts the merged rows in place of the other one.  So a table never
  holds more than two versions of a group, and a batch that stops halfway leaves the side it read intact.
* :func:`add_to_groups` only adds rows, in a folder for each batch and group.

A batch that is run again finds the same earlier rows and replaces what its first attempt wrote.  A reader that is
still at work while two later batches change the same group fails with a missing file and has to read again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchwork.streaming.versioned import EPOCH, NOTHING_WRITTEN

GROUP = "group_key"
SIDE = "side"


def group_key(group: str | Column) -> Column:
    """The name of a group's folder, safe in any file system."""
    return F.lower(F.hex(F.xxhash64(group))).alias(GROUP)


def keys_of(rows: DataFrame, group: str | Column) -> list[str]:
    """The folders of all groups in ``rows``: one short name for each day or file of a batch."""
    return [row[0] for row in rows.select(group_key(group)).distinct().collect()]


def _stored(spark: SparkSession, path: str, schema: T.StructType, keys: list[str] | None) -> DataFrame:
    """The rows of the groups in ``keys`` (all for None); other groups' folders are not even listed."""
    root = path.rstrip("/")
    wanted = root if keys is None else f"{root}/{GROUP}={{{','.join(keys)}}}"
    if keys != []:
        try:
            return spark.read.schema(schema).option("basePath", root).parquet(wanted)
        except AnalysisException as error:
            if error.getCondition() not in NOTHING_WRITTEN:
                raise
    return spark.createDataFrame([], schema)


def _write(rows: DataFrame, path: str, *partitions: str) -> None:
    rows.hint("rebalance", GROUP).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partitions).parquet(path.rstrip("/"))


def read_groups(spark: SparkSession, path: str, schema: T.StructType, keys: list[str] | None = None,
                before: int | None = None) -> DataFrame:
    """The current rows of the groups in ``keys`` (all for None), with their ``group_key`` and ``side``.

    ``before`` gives them as they were before that batch.
    """
    full = T.StructType([*schema, T.StructField(EPOCH, T.LongType()), T.StructField(GROUP, T.StringType()),
                         T.StructField(SIDE, T.IntegerType())])
    rows = _stored(spark, path, full, keys)
    if before is not None:
        rows = rows.filter(F.col(EPOCH) < before)
    newest = rows.groupBy(GROUP).agg(F.max(EPOCH).alias("_newest"))
    return rows.join(newest, GROUP).filter(F.col(EPOCH) == F.col("_newest")).select(*schema.fieldNames(), GROUP, SIDE)


def replace_groups(rows: DataFrame, path: str, group: str | Column, epoch: int, before: DataFrame) -> None:
    """Make ``rows`` all that the groups in them have, from batch ``epoch`` on.

    ``before`` is what :func:`read_groups` gave for these groups and this batch.
    """
    taken = before.select(GROUP, F.col(SIDE).alias("_taken")).distinct()
    placed = rows.withColumn(EPOCH, F.lit(epoch).cast("long")).withColumn(GROUP, group_key(group)).join(
        taken, GROUP, "left")
    _write(placed.withColumn(SIDE, 1 - F.coalesce("_taken", F.lit(1))).drop("_taken"), path, GROUP, SIDE)


def read_added(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], before: int) -> DataFrame:
    """All rows that batches before ``before`` added to the groups in ``keys``."""
    full = T.StructType([*schema, T.StructField(GROUP, T.StringType()), T.StructField(EPOCH, T.LongType())])
    return _stored(spark, path, full, keys).filter(F.col(EPOCH) < before).select(*schema.fieldNames())


def add_to_groups(rows: DataFrame, path: str, epoch: int) -> None:
    """Add ``rows``, which have their ``group_key``, as those of batch ``epoch``."""
    _write(rows.withColumn(EPOCH, F.lit(epoch).cast("long")), path, GROUP, EPOCH)
