"""How much the members of groups overlap, for all pairs of groups that share any.

Members who belong to the same groups are counted once together, and the pairs are formed per distinct set of
groups.  A member of very many groups would form very many pairs in one task, so large sets are
cut into blocks, and pairs of blocks are dealt to all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups in a block; two blocks form at most the square of it in pairs.
BLOCK = 500


def shared_members(belongs: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(group_a, group_b, shared)`` for all pairs of groups with a common member.

    ``belongs (group, member)`` may repeat rows; nulls belong to nothing.  ``group_a`` comes before
    ``group_b`` in code-point order.
    """
    known = belongs.filter(F.col("group").isNotNull() & F.col("member").isNotNull())
    sets = known.groupBy("member").agg(F.array_sort(F.collect_set("group")).alias("groups")).filter(
        F.size("groups") > 1).groupBy("groups").agg(F.count(F.lit(1)).alias("members"))
    blocks = F.ceil(F.size("groups") / block).cast("int")
    small = sets.filter(F.size("groups") <= block).select("members", F.col("groups").alias("a"), F.col("groups").alias("b"))
    cells = sets.filter(F.size("groups") > block).select("groups", "members", blocks.alias("blocks")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i")).select(
        "*", F.explode(F.sequence(F.col("i"), F.col("blocks") - 1)).alias("j"))

    def cut(at: str):
        return F.slice("groups", F.col(at) * block + 1, F.lit(block))

    large = cells.select("members", cut("i").alias("a"), cut("j").alias("b"))
    large = large.repartition(F.xxhash64("a", "b"))
    pairs = small.unionByName(large).select("members", "b", F.explode("a").alias("group_a")).select(
        "members", "group_a", F.explode("b").alias("group_b")).filter("group_a < group_b")
    return pairs.groupBy("group_a", "group_b").agg(F.sum("members").alias("shared"))


def subreddit_overlap(comments: DataFrame, unnamed: tuple[str, ...] = ("[deleted]",), block: int = BLOCK) -> DataFrame:
    """Authors that two subreddits share, and their part of all authors of the two.

    Columns: ``subreddit_a, subreddit_b, authors_a, authors_b, shared_authors, similarity``.  Comments by
    ``unnamed`` authors are left out, as these stand for no one person.
    """
    belongs = comments.filter(F.col("subreddit").isNotNull() & F.col("author").isNotNull() & ~F.col("author").isin(
        *unnamed)).select(F.col("subreddit").alias("group"), F.col("author").alias("member")).distinct()
    sizes = belongs.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    shared = shared_members(belongs, block)
    for side in ("a", "b"):
        shared = shared.join(sizes.select(F.col("group").alias(f"group_{side}"), F.col("size").alias(f"authors_{side}")),
                             f"group_{side}")
    union = F.col("authors_a") + F.col("authors_b") - F.col("shared")
    return shared.select(F.col("group_a").alias("subreddit_a"), F.col("group_b").alias("subreddit_b"), "authors_a",
                         "authors_b", F.col("shared").alias("shared_authors"), (F.col("shared") / union).alias("similarity"))
