"""Directed link graphs: adjacency parsing, breadth-first search and shortest paths.

The search runs as a loop of DataFrame joins driven from the driver, one
round per hop.  Each round only expands the newest frontier (nodes first
reached in the previous round), never the whole visited set.  Every
frontier is written to the reliable checkpoint folder, and the visited set
is the union of those checkpoints (rewritten as one table every few
rounds).  That keeps every round's plan small, and a lost executor only
recomputes from the last checkpoint.

The distinct edges are partitioned once by source and kept that way, so a
round only moves the frontier to them.  The edges of every source are dealt
over several buckets, and the frontier looks into all of them, so a source
with very many edges is no single task's work.  Nodes linked from everywhere
are hot keys on the target side; the candidate parents per target are reduced
with a partial aggregation before any shuffle, so a hot target costs one row
per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwork.functions.text import UNICODE_BLANKS
from batchwork.session import materialize

_BLANKS = f"[{UNICODE_BLANKS}]+"
# Buckets over which the edges of every source are dealt.
SOURCE_BUCKETS = 8
# The union of per-round frontiers is written out as one table after this many rounds.
VISITED_REWRITE_ROUNDS = 8


def _line_parts(lines: DataFrame, line: str) -> DataFrame:
    """``_p``: the pieces of every line between runs of white space, the first with its colon."""
    trimmed = F.regexp_replace(F.col(line), f"^{_BLANKS}|{_BLANKS}$", "")
    return lines.select(F.split(trimmed, _BLANKS).alias("_p"))


def _line_node() -> Column:
    first = F.col("_p")[0]
    return first.substr(F.lit(1), F.length(first) - F.lit(1))


def adjacency_nodes(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(node)`` for every line that isn't blank, also without targets."""
    return _line_parts(lines, line).filter(F.col("_p")[0] != "").select(_line_node().alias("node"))


def parse_adjacency(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(src, dst)`` for every target of every ``node: target target ...`` line.

    The line is split on runs of white space; the source is the first piece
    without its final character (the colon).  Repeated targets, repeated
    lines and self-loops are kept; a line without targets gives no rows.
    """
    targets = F.slice(F.col("_p"), F.lit(2), F.size("_p") - F.lit(1))
    return _line_parts(lines, line).select(_line_node().alias("src"), F.explode(targets).alias("dst"))


def _seed(edges: DataFrame, start, node_type) -> DataFrame:
    """The one-row search state of the start node, built by Spark (no driver-side data)."""
    spark = edges.sparkSession
    return spark.range(1).select(
        F.lit(start).cast(node_type).alias("node"),
        F.lit(0).alias("distance"),
        F.lit(None).cast(node_type).alias("parent"),
    )


def prepare_edges(edges: DataFrame, partitions: int | None = None, buckets: int = SOURCE_BUCKETS) -> DataFrame:
    """Distinct edges ``(src, bucket, dst)``, kept partitioned by source and bucket for repeated joins.

    The edges are checkpointed first: parts of the cached copy that are lost with an executor are read
    again from there.
    """
    n = partitions or int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = materialize(edges.select("src", "dst").dropDuplicates(["src", "dst"]))
    bucket = F.pmod(F.xxhash64("dst"), F.lit(buckets)).cast("int").alias("bucket")
    return distinct.select("src", bucket, "dst").repartition(n, "src", "bucket").persist()


def _expand(frontier: DataFrame, adjacency: DataFrame, buckets: int = SOURCE_BUCKETS) -> DataFrame:
    """``(dst, src)`` for every edge leaving the frontier, looked up in every bucket of its source."""
    every = F.sequence(F.lit(0), F.lit(buckets - 1))
    keyed = frontier.select(F.col("node").alias("src"), F.explode(every).alias("bucket"))
    return keyed.join(adjacency, ["src", "bucket"]).select("dst", "src")


def bfs(edges: DataFrame, start, max_hops: int = 6, stop_at=None, partitions: int | None = None,
        buckets: int = SOURCE_BUCKETS) -> DataFrame:
    """``(node, distance, parent)`` for every node within ``max_hops`` edges of ``start``.

    ``distance`` is the fewest edges from ``start`` (0 for ``start``);
    ``parent`` is NULL for ``start`` and otherwise the least node (in the
    node column's ordering) among the nodes one hop closer that link to it.
    The search stops early when a round reaches no new node, or when
    ``stop_at`` has been reached.
    """
    node_type = edges.schema["src"].dataType
    adjacency = prepare_edges(edges, partitions, buckets)
    frontier = materialize(_seed(edges, start, node_type))
    visited = frontier
    for hop in range(1, max_hops + 1):
        if stop_at is not None and not frontier.filter(
                F.col("node") == F.lit(stop_at).cast(node_type)).isEmpty():
            break
        parents = _expand(frontier, adjacency, buckets).groupBy("dst").agg(F.min("src").alias("parent"))
        fresh = parents.join(visited.select(F.col("node").alias("dst")), "dst", "left_anti")
        frontier = materialize(fresh.select(
            F.col("dst").alias("node"), F.lit(hop).alias("distance"), "parent"))
        if frontier.isEmpty():
            break
        # The visited set is the union of the checkpointed frontiers; it is
        # rewritten as one table only every few rounds, which keeps its plan
        # small without copying all visited nodes every round.
        visited = visited.unionByName(frontier)
        if hop % VISITED_REWRITE_ROUNDS == 0:
            visited = materialize(visited)
    adjacency.unpersist()
    return visited


def trace_path(tree: DataFrame, end, max_hops: int = 6) -> DataFrame:
    """``(step, node)`` from the search root to ``end``, following parents back from ``end``.

    One row carries the path along through at most ``max_hops`` joins with the distributed search
    result; nothing is collected.  Empty when ``end`` was not reached.
    """
    parent = F.coalesce("parent", "node")  # the root stays at itself
    path = tree.filter(F.col("node") == F.lit(end).cast(tree.schema["node"].dataType)).select(
        "distance", F.array("node").alias("path"), parent.alias("_at"))
    above = tree.select(F.col("node").alias("_at"), parent.alias("_next"))
    for _ in range(max_hops):
        path = F.broadcast(path).join(above, "_at").select(
            "distance", F.array_append("path", F.col("_at")).alias("path"), F.col("_next").alias("_at"))
    return path.select("distance", F.posexplode("path").alias("_back", "node")).filter("_back <= distance").select(
        (F.col("distance") - F.col("_back")).cast("int").alias("step"), "node").orderBy("step")


def shortest_path(edges: DataFrame, start, end, max_hops: int = 6, partitions: int | None = None) -> DataFrame:
    """A fewest-hop directed path ``(step, node)`` from ``start`` to ``end``; empty if none within reach."""
    return trace_path(bfs(edges, start, max_hops=max_hops, stop_at=end, partitions=partitions), end, max_hops)
