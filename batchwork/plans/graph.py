"""Queries over ``link_lines``: adjacency lists of a directed link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchwork.operators import graph as ops
from batchwork.operators import page_rank as ranks
from batchwork.operators import strong_components as components
from batchwork.sources.tables import read_table

START = "1"
END = "1000030"
MAX_HOPS = 6

_EDGES_SQL = r"""
SELECT left(p[1], length(p[1]) - 1) AS src, unnest(p[2:]) AS dst
FROM (SELECT string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS p FROM link_lines)
"""

PARSE_ADJACENCY_SQL = _EDGES_SQL

BFS_DISTANCES_SQL = f"""
WITH RECURSIVE edges AS ({_EDGES_SQL}),
walk(node, distance) AS (
  SELECT '{START}', 0
  UNION
  SELECT e.dst, w.distance + 1 FROM walk w JOIN edges e ON e.src = w.node WHERE w.distance < {MAX_HOPS}
),
dist AS (SELECT node, CAST(min(distance) AS INTEGER) AS distance FROM walk GROUP BY node)
SELECT d.node, d.distance,
       (SELECT min(e.src) FROM edges e JOIN dist p ON p.node = e.src
        WHERE e.dst = d.node AND p.distance = d.distance - 1) AS parent
FROM dist d
"""

STRONG_COMPONENTS_SQL = rf"""
WITH RECURSIVE edges AS ({_EDGES_SQL}),
nodes AS (
  SELECT regexp_extract(line, '^\s*(\S*)\S', 1) AS node FROM link_lines WHERE regexp_matches(line, '\S')
  UNION
  SELECT dst FROM edges
),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.other
)
SELECT a.node, min(a.other) AS component, count(*) AS size
FROM reach a JOIN reach b ON a.node = b.other AND a.other = b.node
GROUP BY a.node
"""


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return ops.parse_adjacency(read_table(spark, folder, "link_lines"))


def parse_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Directed edges (src, dst), one per target occurrence."""
    return _edges(spark, folder)


def bfs_distances(spark: SparkSession, folder: str, start: str = START, max_hops: int = MAX_HOPS) -> DataFrame:
    """Hop distance and chosen parent of every node within ``max_hops`` of ``start``."""
    return ops.bfs(_edges(spark, folder), start, max_hops=max_hops)


def shortest_path(spark: SparkSession, folder: str, start: str = START, end: str = END,
                  max_hops: int = MAX_HOPS) -> DataFrame:
    """A fewest-hop path from ``start`` to ``end`` as (step, node) rows."""
    return ops.shortest_path(_edges(spark, folder), start, end, max_hops=max_hops)


def page_rank(spark: SparkSession, folder: str) -> DataFrame:
    """The importance of every node, within 0.1% of its exact value, and how many nodes link to it."""
    lines = read_table(spark, folder, "link_lines")
    return ranks.page_rank(ops.adjacency_nodes(lines), ops.parse_adjacency(lines))


def strong_components(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of nodes that can all reach each other by links, named by their least node, and their sizes."""
    lines = read_table(spark, folder, "link_lines")
    return components.strong_components(ops.adjacency_nodes(lines), ops.parse_adjacency(lines))
