"""Where durable intermediate data lives, and size-checked broadcasts.

Every job that has to cut lineage (iterative graph search), keep streaming
state, or stage a small lookup table writes under the shared folder that the
cluster names in ``spark.checkpoint.dir``.  That folder must be reachable by
every executor (HDFS, an object store, a shared mount), so that losing an
executor never loses the data.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A broadcast side is copied into every executor's memory; larger ones are refused.
BROADCAST_MAX_BYTES = 200_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    The folder comes from ``spark.checkpoint.dir``, or from a checkpoint
    folder already set on the SparkContext.  Only a local-mode session with
    neither gets a fresh temporary folder of its own; on a cluster a missing
    setting is an error, because a machine-local folder would not survive the
    loss of that machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="batchwork-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root, for one run of one job."""
    return f"{checkpoint_root(spark)}/batchwork/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the checkpoint root and read it again.

    Unlike a checkpoint, the result also forgets what Spark inferred about the columns' values.  In loops that
    rewrite columns every round, that knowledge grows until planning takes longer than the work.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_checked(df: DataFrame, otherwise: str, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Materialise ``df`` and mark it for broadcast, or fail if it holds more than ``max_bytes``.

    The size is summed over the checkpointed copy, so the data are not recomputed for the join.
    ``otherwise`` tells the user what to call for larger data.
    """
    staged = materialize(df)
    row = sum((F.coalesce(F.octet_length(F.col(f.name).cast("string")), F.lit(0)) for f in df.schema), F.lit(16))
    size = staged.agg(F.sum(row.cast("long"))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"{size} bytes are too many to copy to every worker (limit {max_bytes}); use {otherwise}")
    return F.broadcast(staged)
