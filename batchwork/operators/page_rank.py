"""Ranking the nodes of a link graph, with a guaranteed relative error for every node.

With M for one step along the links (nodes without links spread over all), the rank is the
sum of b + M b + M M b + ..., where b is every node's equal share of the jumps.  A round adds the next
term.  Steps keep the order of vectors: if a term is everywhere between p and q times the one two rounds
before, so is every later one.  The rest of the sum is then between p / (1 - p) and q / (1 - q) times the
latest two terms, for every node.  The rounds end once the middle of these bounds is near enough.  (Two rounds,
as in many graphs the rank swings between two sides.)  Graphs in which terms never settle end when a term is
nowhere more than the allowed part of b, as what follows then adds up to no more than that part of the rank.

The links are partitioned once by source and stay where they are; rounds only move the terms.  The links
of a source with very many are dealt over several buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwork.session import materialize

# Links of one source that share a bucket, about.
BUCKET_LINKS = 1_000_000


def page_rank(nodes: DataFrame, links: DataFrame, jump: float = 0.15, error: float = 0.001,
              partitions: int | None = None) -> DataFrame:
    """``(node, rank, links_in)`` for every node of ``nodes (node)`` and ``links (src, dst)``.

    Repeated rows and links of a node to itself change nothing.  ``jump`` is the part of a node's rank that
    every node gets an equal share of; ``error`` bounds every rank's relative error.
    """
    n = partitions or int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = materialize(links.select("src", "dst").dropDuplicates(["src", "dst"]))
    ends = distinct.select(F.col("src").alias("node")).unionByName(distinct.select(F.col("dst").alias("node")))
    used = distinct.filter("src != dst")
    leaving = used.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("links_out"))
    entering = used.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("links_in"))
    graph = materialize(nodes.select("node").unionByName(ends).distinct().join(leaving, "node", "left").join(
        entering, "node", "left").na.fill(0, ["links_out", "links_in"]))
    count, ends_here = graph.agg(F.count(F.lit(1)), F.count_if(F.col("links_out") == 0)).first()
    if not count:
        return graph.select("node", F.lit(0.0).alias("rank"), "links_in")
    buckets = F.ceil(F.col("links_out") / BUCKET_LINKS).cast("int")
    dealt = used.join(graph.filter(F.col("links_out") > BUCKET_LINKS).select(
        F.col("node").alias("src"), buckets.alias("buckets")), "src", "left").select(
        "src", F.pmod(F.xxhash64("dst"), F.coalesce("buckets", F.lit(1))).cast("int").alias("bucket"), "dst")
    kept = dealt.repartition(n, "src", "bucket").persist()
    share = jump / count
    state = graph.select("node", "links_out", "links_in", F.lit(share).alias("rank"), F.lit(share).alias("term"),
                         F.lit(0.0).alias("last"))
    idle = ends_here * share  # what the nodes without links have, which goes to all
    while True:
        spread = idle / count
        sent = state.filter("links_out > 0").select(
            F.col("node").alias("src"), (F.col("term") / F.col("links_out")).alias("part"),
            F.explode(F.sequence(F.lit(0), buckets - 1)).alias("bucket"))
        received = sent.join(kept, ["src", "bucket"]).groupBy(F.col("dst").alias("node")).agg(F.sum("part").alias("received"))
        term = (1 - jump) * (F.coalesce("received", F.lit(0.0)) + spread)
        state = materialize(state.join(received, "node", "left").select(
            "node", "links_out", "links_in", (F.col("rank") + term).alias("rank"), term.alias("term"),
            F.col("term").alias("last"), F.col("last").alias("before")))
        # A node that had nothing two terms ago and has something now leaves no upper bound.
        ratio = F.when(F.col("before") > 0, F.col("term") / F.col("before")).when(F.col("term") > 0, F.lit(float("inf")))
        latest = F.col("term") + F.col("last")
        low, high, part, most, idle = state.agg(
            F.min(ratio), F.max(ratio), F.max(latest / F.col("rank")), F.max("term"),
            F.coalesce(F.sum(F.when(F.col("links_out") == 0, F.col("term"))), F.lit(0.0))).first()
        low, high = (low or 0.0) * (1 - 1e-12), (high or 0.0) * (1 + 1e-12)  # sums are rounded
        if high < 1:
            least, greatest = low / (1 - low), high / (1 - high)
            if part * (greatest - least) / 2 <= error / 2:
                rest = (least + greatest) / 2
                break
        if most <= error / 2 * share:
            rest = 0.0
            break
    kept.unpersist()
    return state.select("node", (F.col("rank") + rest * (F.col("term") + F.col("last"))).alias("rank"), "links_in")
