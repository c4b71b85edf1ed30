"""Writing keyed tables, to Parquet or through a database connector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwork.operators.keyed import BUCKET_COLUMN, DEFAULT_BUCKETS, host_bucket


def keyed_layout(df: DataFrame, keys: tuple[str, ...] = ("host", "id"), buckets: int = DEFAULT_BUCKETS,
                 random_id: str | None = None) -> DataFrame:
    """``df`` with its ``host_bucket`` column, range-partitioned and sorted for a keyed write.

    Range partitioning on the bucket, the host and the other (deterministic)
    columns sizes the write tasks from a sample, so a host holding a third
    of all rows is spread over several tasks (and files) of its bucket.
    ``random_id`` names a column filled with a random UUID per row, drawn
    after the shuffle (see :func:`write_keyed`).
    """
    host = keys[0]
    spread = [c for c in df.columns if c != host]
    staged = df.withColumn(BUCKET_COLUMN, host_bucket(F.col(host), buckets))
    staged = staged.repartitionByRange(BUCKET_COLUMN, host, *spread)
    if random_id is not None:
        staged = staged.select(F.expr("uuid()").alias(random_id), *staged.columns)
    return staged.sortWithinPartitions(BUCKET_COLUMN, *keys)


def write_keyed(df: DataFrame, path: str, keys: tuple[str, ...] = ("host", "id"),
                buckets: int = DEFAULT_BUCKETS, mode: str = "errorifexists",
                random_id: str | None = None) -> None:
    """Write ``df`` as Parquet partitioned by a hash bucket of the first key.

    All rows of one host land in one ``host_bucket=N`` folder, sorted by the
    keys so that row-group statistics let a lookup skip most of the folder
    (layout: :func:`keyed_layout`).

    ``random_id`` names a column to fill with a random UUID per row.  The
    ids are drawn in the writing tasks, after the shuffle: a task rerun
    after an executor loss draws fresh ids for its own rows only, and just
    one attempt of each task is committed, so every row is written once
    with one id.  ``mode`` defaults to refusing an existing table.
    """
    staged = keyed_layout(df, keys, buckets, random_id)
    staged.write.mode(mode).partitionBy(BUCKET_COLUMN).parquet(path)


def write_to_store(df: DataFrame, format: str, options: dict[str, str] | None = None,
                   mode: str = "append") -> None:
    """Write ``df`` through a data source connector (for example a keyed database).

    The connector's own primary key decides placement and replaces rows with
    an existing key; ``format`` and ``options`` are passed through unchanged,
    e.g. ``format="org.apache.spark.sql.cassandra"`` with ``keyspace`` and
    ``table`` options when that connector is on the classpath.
    """
    df.write.format(format).options(**(options or {})).mode(mode).save()
