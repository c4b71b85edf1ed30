"""Groups of nodes in a directed graph that can all reach each other (strongly connected components).

Two steps take turns until no links are left:

* Bypassing.  A node that only one link enters is taken out, and the links that leave it start at that link's source
  instead; likewise with the directions swapped.  It belongs to a group exactly if its only source and one of its
  targets do, which is looked up at the end, latest first.  Long chains, rings and trees shrink by a constant part
  each round, so the rounds grow with the logarithm of their length.  Neither step ever adds links.
* Labels.  Every node learns the foremost node that reaches it and the foremost that it reaches, best linked nodes
  first.  Where both are the same, that node's group is found.  Links between nodes with other labels lead from group
  to group and are dropped.

Every round's result is written to a folder under the checkpoint root.  Tables that grow with the graph are joined by
sorting, never by sending one of them everywhere: Spark judges a stored table by its compressed files, which are many
times smaller than its rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwork.session import stored

# Links of one node in one direction that share a bucket while labels spread, about.
BUCKET_LINKS = 1_000_000
# Labels are tried early, once bypassing removes less than this part of the links in a turn ...
SLOW_TURN = 0.05
# ... but given up after this many rounds, as then long chains are left, which only bypassing shortens quickly.
TRIAL_ROUNDS = 24


def _kept(df: DataFrame) -> DataFrame:
    return stored(df, "strong-components")


def _sorted_join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    return left.join(right.hint("merge"), on, how)


def _bypass(links: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """One round: the links that are left (some repeated), and ``(node, source, target)`` for those of nodes taken out.

    Only nodes with a single source are taken out, never together with that source: all whose source has
    several, and of the others those that a coin picks and whose source it doesn't.  Links from nodes that
    nothing enters are dropped, as no cycle uses them.
    """
    entered = _kept(links.groupBy(F.col("dst").alias("node")).agg(
        F.when(F.min("src") == F.max("src"), F.min("src")).alias("source")))
    single = entered.filter("source is not null")
    above = single.select(F.col("node").alias("source"), F.col("source").alias("second"))
    top = single.select(F.col("node").alias("second"), F.lit(True).alias("deep"))

    def picked(node):
        return F.xxhash64(node, F.lit(turn)).bitwiseAND(F.lit(1)) == 1

    taken = _sorted_join(_sorted_join(single, above, "source", "left"), top, "second", "left").filter(
        F.col("second").isNull() | (F.col("deep") & picked("node") & ~picked("source"))).select("node", "source")
    sources = _sorted_join(entered.select("node"), taken, "node", "left").withColumnRenamed("node", "src")
    staying = _sorted_join(links, taken.select(F.col("node").alias("dst")), "dst", "left_anti")
    moved = _kept(_sorted_join(staying, sources, "src"))
    left = moved.select(F.coalesce("source", "src").alias("src"), "dst").filter("src != dst")
    return left, moved.filter("source is not null").select(
        F.col("src").alias("node"), "source", F.col("dst").alias("target"))


def _flipped(links: DataFrame) -> DataFrame:
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _label(links: DataFrame, partitions: int, rounds: float) -> tuple[DataFrame, DataFrame] | None:
    """The links whose groups are still open, and ``(node, root)`` for the nodes of all groups found.

    None if the labels haven't settled after ``rounds`` rounds.
    """
    ends = links.select(F.col("src").alias("node"), F.lit(True).alias("onward"), F.col("dst").alias("other")).unionByName(
        links.select(F.col("dst").alias("node"), F.lit(False).alias("onward"), F.col("src").alias("other")))
    counts = ends.groupBy("node").agg(
        F.count_if("onward").alias("links_out"), F.count_if(~F.col("onward")).alias("links_in"))
    # The smaller of a node's two link counts decides, so that the largest group is usually found first.
    weight = -F.least("links_out", "links_in")
    sides = F.array(F.struct(F.lit(True).alias("onward"), F.col("links_out").alias("links")),
                    F.struct(F.lit(False).alias("onward"), F.col("links_in").alias("links")))
    buckets = F.greatest(F.lit(1), F.ceil(F.col("side.links") / BUCKET_LINKS)).cast("int")
    label = F.struct(weight.alias("weight"), F.col("node").alias("root")).alias("label")
    state = _kept(counts.select("node", F.explode(sides).alias("side"), label).select(
        "node", "side.onward", buckets.alias("buckets"), "label", F.lit(True).alias("fresh")))
    # Only the few nodes with very many links have several buckets.
    several = state.filter("buckets > 1").select("node", "onward", "buckets")
    bucket = F.pmod(F.xxhash64("other"), F.coalesce("buckets", F.lit(1))).cast("int").alias("bucket")
    kept = ends.join(several, ["node", "onward"], "left").select("node", "onward", bucket, "other").repartition(
        partitions, "node", "onward", "bucket").sortWithinPartitions("node", "onward", "bucket").persist()
    while not state.filter("fresh").isEmpty():
        if rounds <= 0:
            kept.unpersist()
            return None
        rounds -= 1
        sent = state.filter("fresh").select(
            "node", "onward", "label", F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("bucket"))
        offers = _sorted_join(sent, kept, ["node", "onward", "bucket"]).groupBy(
            F.col("other").alias("node"), "onward").agg(F.min("label").alias("offer"))
        state = _kept(_sorted_join(state, offers, ["node", "onward"], "left").select(
            "node", "onward", "buckets", F.least("label", "offer").alias("label"),
            F.coalesce(F.col("offer") < F.col("label"), F.lit(False)).alias("fresh")))
    kept.unpersist()
    labels = _kept(state.groupBy("node").agg(
        F.max(F.when(F.col("onward"), F.col("label.root"))).alias("before"),
        F.max(F.when(~F.col("onward"), F.col("label.root"))).alias("after")))
    unsure = labels.filter("before != after")
    still = _sorted_join(_sorted_join(links, unsure.withColumnRenamed("node", "src"), "src"),
                         unsure.withColumnRenamed("node", "dst"), ["dst", "before", "after"]).select("src", "dst")
    return _kept(still), labels.filter("before = after").select("node", F.col("before").alias("root"))


def strong_components(nodes: DataFrame, links: DataFrame, partitions: int | None = None) -> DataFrame:
    """``(node, component, size)`` for every node of ``nodes (node)`` and ``links (src, dst)``.

    ``component`` is the least node of those that reach ``node`` and are reached by it, itself included, and
    ``size`` their number.  Repeated rows and links of a node to itself change nothing.
    """
    n = partitions or int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = _kept(links.select("src", "dst").distinct())
    everything = nodes.select("node").unionByName(distinct.select(F.col("src").alias("node"))).unionByName(
        distinct.select(F.col("dst").alias("node"))).distinct()
    left = distinct.filter("src != dst")
    count = left.count()
    found = _kept(everything.limit(0).select("node", F.col("node").alias("root")))
    bypassed = []
    turn = 0
    tried = False
    while count:
        before = count
        for flip in (False, True):
            turn += 1
            left, taken = _bypass(_flipped(left) if flip else left, turn)
            left = _flipped(left) if flip else left
            bypassed.append(taken)
        count = left.count()
        stuck = count == before
        if count and (stuck or not tried and before - count < SLOW_TURN * before):
            labelled = _label(left, n, math.inf if stuck else TRIAL_ROUNDS)
            tried = labelled is None
            if labelled:
                left, roots = labelled
                found = found.unionByName(roots)
                count = left.count()
    for taken in reversed(bypassed):
        near = found.select(F.col("node").alias("source"), F.col("root").alias("source_root"))
        far = found.select(F.col("node").alias("target"), F.col("root").alias("target_root"))
        root = F.coalesce("source_root", "source")
        joined = _sorted_join(_sorted_join(taken, near, "source", "left"), far, "target", "left").filter(
            root == F.coalesce("target_root", "target")).select("node", root.alias("root")).distinct()
        found = _kept(found.unionByName(joined))
    rooted = _kept(_sorted_join(everything, found, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root")))
    # Stored, so that Spark can split the rows of a very large group over several tasks of the join.
    groups = _kept(rooted.groupBy("root").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("size")))
    return _sorted_join(rooted, groups, "root").select("node", "component", "size")
