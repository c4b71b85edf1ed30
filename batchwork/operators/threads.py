"""Reply trees: where every comment stands in its thread, and how much hangs below it.

Every comment points to its parent.  Each round doubles how far it points: to the parent of the parent,
then four levels up, eight, and so on, until it points to a root.  So a thread of depth d takes about
log2(d) rounds, and no table of all ancestors is ever built.  The comments below grow the same way:
those within the next 2**k levels are those already counted, and what was counted for the comments
exactly 2**k levels down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwork.operators.comments import latest_versions
from batchwork.session import materialize

COMMENT_PREFIX = "t1_"


def latest_parents(comments: DataFrame, key: str = "id", parent: str = "parent_id") -> DataFrame:
    """``(key, parent)`` of the record that :func:`latest_versions` picks for every ``key``.

    Versions hardly ever differ in their parent, so whole records are compared only for those that do.
    """
    seen = comments.groupBy(key).agg(
        F.min(parent).alias("_least"), F.max(parent).alias("_greatest"),
        ((F.count(parent) > 0) & (F.count(parent) < F.count(F.lit(1)))).alias("_some_null"))
    same = ~F.col("_some_null") & F.col("_least").eqNullSafe(F.col("_greatest"))
    unclear = comments.join(seen.filter(~same).select(key), key, "left_semi").select(*comments.columns)
    return seen.filter(same).select(key, F.col("_least").alias(parent)).unionByName(
        latest_versions(unclear, key).select(key, parent))


def reply_trees(nodes: DataFrame) -> DataFrame:
    """``(id, root_id, depth, replies, descendants)`` for every row of ``nodes (id, parent)``.

    Ids are unique; a parent that is null or no row's id makes a root.  Comments on a loop of parents, or
    below one, have no root: their ``root_id``, ``depth`` and ``descendants`` are null.
    """
    ids = nodes.select(F.col("id").alias("parent"), F.col("id").alias("at"))
    # Rows without a parent are many, and would all meet in one task of the join.
    linked = materialize(nodes.filter("parent is not null").join(ids, "parent", "left").select("id", "at").unionByName(
        nodes.filter("parent is null").select("id", F.col("parent").alias("at"))))
    total = linked.count()
    # Comments whose root is known, and the others with the one ``reach`` levels above them.  Counts are
    # doubles, which are exact for trees and can't overflow on loops.
    settled = linked.filter("at is null").select("id", F.col("id").alias("root_id"), F.lit(0).alias("depth"))
    active = linked.filter("at is not null").select("id", "at", F.lit(1.0).alias("below"))
    reach, counts = 1, []
    while reach <= total and not active.isEmpty():
        more = materialize(active.groupBy("at").agg(F.sum("below").alias("more")))
        counts.append(more.withColumn("replies", F.col("more") if reach == 1 else F.lit(0.0)))
        above = settled.select(F.col("id").alias("at"), "root_id", "depth", F.lit(None).cast("string").alias("next")).unionByName(
            active.select(F.col("id").alias("at"), F.col("at").alias("next")), allowMissingColumns=True)
        moved = materialize(active.join(above, "at").join(more.withColumnRenamed("at", "id"), "id", "left").select(
            "id", "root_id", (F.col("depth") + reach).alias("depth"), F.col("next").alias("at"),
            (F.col("below") + F.coalesce("more", F.lit(0.0))).alias("below")))
        settled = settled.unionByName(moved.filter("at is null").select("id", "root_id", "depth"))
        active = moved.filter("at is not null").select("id", "at", "below")
        reach *= 2
    places = settled.unionByName(active.select("id"), allowMissingColumns=True)
    if not counts:
        return places.select("id", "root_id", "depth", F.lit(0).cast("long").alias("replies"),
                             F.lit(0).cast("long").alias("descendants"))
    below = counts[0]
    for more in counts[1:]:
        below = below.unionByName(more)
    below = below.groupBy(F.col("at").alias("id")).agg(F.sum("replies").alias("replies"), F.sum("more").alias("below"))
    descendants = F.when(F.col("root_id").isNotNull(), F.coalesce("below", F.lit(0.0)).cast("long"))
    return places.join(below, "id", "left").select(
        "id", "root_id", "depth", F.coalesce("replies", F.lit(0.0)).cast("long").alias("replies"),
        descendants.alias("descendants"))


def comment_threads(comments: DataFrame) -> DataFrame:
    """The reply trees of comment records, each comment taken in its latest version."""
    parent = F.when(F.col("parent_id").startswith(COMMENT_PREFIX), F.substring("parent_id", len(COMMENT_PREFIX) + 1, 2**31 - 1))
    return reply_trees(latest_parents(comments).select("id", parent.alias("parent")))
