"""Intermediate tables on the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwork.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return a reader of it.

    Later steps then read finished files instead of repeating the work, and
    a lost executor costs only the tasks it was running.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Hash buckets that sift() broadcasts at most: a few MB, however large its inputs are.
SIFT_BUCKETS = 1 << 18


def sift(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Drop most rows of ``df`` whose ``key`` isn't in ``wanted``, before a join that would shuffle them.

    Keys are compared by hash bucket, so some others stay and the join itself is still needed.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(SIFT_BUCKETS))
    used = F.broadcast(wanted.select(bucket.alias("_bucket")).distinct())
    return df.withColumn("_bucket", bucket).join(used, "_bucket", "left_semi").drop("_bucket")
