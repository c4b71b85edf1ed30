"""Forum-comment jobs: group means, sign split, relative scores and de-duplication.

The functions are generic over the grouping column (``subreddit``), the
numeric column (``score``) and the carried column (``author``).

Scale notes.  Comment tables are large and one group may hold a third of all
rows.  Every aggregation here is a hash aggregation with a partial step
inside each map task, so a hot group only ships one partial row per task.
Per-group means are tiny (one row per group); joining them back to the
comments uses a broadcast when their size has been checked, and otherwise
relies on adaptive execution (runtime broadcast or skew-join splitting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchwork.functions.numbers import mean, mean_half_up
from batchwork.session import BROADCAST_MAX_BYTES, broadcast_checked

# Columns of a comment record, in declared order.
COMMENT_COLUMNS = (
    "id", "author", "author_flair_css_class", "author_flair_text", "body", "controversiality",
    "created_utc", "distinguished", "downs", "edited", "gilded", "link_id", "name", "parent_id",
    "retrieved_on", "score", "score_hidden", "subreddit", "subreddit_id", "ups", "archived",
)


def usable(df: DataFrame, key: str = "subreddit", value: str = "score") -> DataFrame:
    """Records with both the grouping column and the score present."""
    return df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())


def unusable(df: DataFrame, key: str = "subreddit", value: str = "score") -> DataFrame:
    """Records missing the grouping column or the score: the quarantine side of :func:`usable`."""
    return df.filter(F.col(key).isNull() | F.col(value).isNull())


def group_totals(df: DataFrame, key: str = "subreddit", value: str = "score") -> DataFrame:
    """``(key, n, total)``: count and exact 64-bit sum of the non-null values of every group."""
    return usable(df, key, value).groupBy(key).agg(
        F.count(value).alias("n"), F.sum(F.col(value).cast("long")).alias("total"))


def group_average(df: DataFrame, key: str = "subreddit", value: str = "score",
                  digits: int | None = None) -> DataFrame:
    """``(key, average)`` per group, ordered by key.

    ``digits`` rounds the exact mean half toward positive infinity; ``None``
    leaves it unrounded.
    """
    totals = group_totals(df, key, value)
    average = mean(F.col("total"), F.col("n")) if digits is None else mean_half_up(
        F.col("total"), F.col("n"), digits)
    return totals.select(key, average.alias("average")).orderBy(key)


def split_by_sign(df: DataFrame, key: str = "subreddit", value: str = "score",
                  keep: str = "author", contains: str = "e") -> DataFrame:
    """Rows of groups whose name contains ``contains`` (case-sensitive), routed by sign.

    ``route`` is ``positive`` for a score above zero and ``negative``
    otherwise (zero is negative).  One output table carries both routes, so
    a writer partitioned by ``route`` produces both outputs in a single scan.
    """
    rows = usable(df, key, value).filter(F.col(key).contains(contains))
    route = F.when(F.col(value) > 0, F.lit("positive")).otherwise(F.lit("negative"))
    return rows.select(route.alias("route"), key, value, keep)


def positive_means(df: DataFrame, key: str = "subreddit", value: str = "score") -> DataFrame:
    """``(key, mean)`` for the groups whose mean is above zero."""
    totals = group_totals(df, key, value)
    return totals.select(key, mean(F.col("total"), F.col("n")).alias("mean")).filter(F.col("mean") > 0)


def relative_score(df: DataFrame, key: str = "subreddit", value: str = "score", keep: str = "author",
                   broadcast: bool = False, broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
                   record: str = "id") -> DataFrame:
    """``(relative_score, keep)``: each score over its group's mean, highest first.

    Groups with a mean of zero or below are dropped.  With ``broadcast`` the
    per-group means are staged in the checkpoint folder and copied to every
    executor, so the comments are never shuffled for the join; means of more
    than ``broadcast_max_bytes`` are an error.  Without it the join is left to
    the planner, where adaptive execution can still pick a broadcast from
    the runtime size or split a skewed group.  Equal scores of one author are
    ordered by a hash of ``record``, so that many of them can be sorted in
    several tasks.
    """
    rows = usable(df, key, value).select(key, value, keep, F.xxhash64(record).alias("_tie"))
    means = positive_means(df, key, value)
    if broadcast:
        means = broadcast_checked(means, "relative_score without broadcast", broadcast_max_bytes)
    joined = rows.join(means, key, "inner")
    result = joined.select((F.col(value) / F.col("mean")).alias("relative_score"), keep, "_tie")
    return result.orderBy(F.desc("relative_score"), F.asc_nulls_first(keep), "_tie").drop("_tie")


# Hash buckets of records that need a full comparison: a broadcast of a few MB at most, however large the table is.
TIE_BUCKETS = 1 << 18


def _with_ties(df: DataFrame, key: str, order: tuple[str, ...], keep: tuple[str, ...], rest: list[str]) -> DataFrame:
    """``key``, ``order``, ``keep`` and ``_rest``, which has the other columns where a choice between records needs them.

    That is where records with equal ``key`` and ``order`` differ in ``keep``, told by 64-bit hashes, and in the others
    of the same bucket.
    """
    version = F.xxhash64(key, *order)
    kept = F.xxhash64(*keep, *[F.col(c).isNull() for c in keep])
    bucket = F.pmod("_version", F.lit(TIE_BUCKETS)).alias("_bucket")
    ties = df.select(version.alias("_version"), kept.alias("_kept")).groupBy("_version").agg(
        F.min("_kept").alias("_least"), F.max("_kept").alias("_greatest")).filter("_least < _greatest").select(
        bucket, F.lit(True).alias("_tie")).distinct()
    return df.withColumn("_version", version).withColumn("_bucket", bucket).join(F.broadcast(ties), "_bucket", "left").select(
        key, *order, *keep, F.when(F.col("_tie"), F.struct(*rest)).alias("_rest"))


def latest_versions(df: DataFrame, key: str = "id", order: tuple[str, ...] = ("retrieved_on", "score"),
                    keep: tuple[str, ...] | None = None) -> DataFrame:
    """One record per ``key``: the greatest by ``order``, then by every column in table order.

    Comparison is descending with NULL lowest, strings in code-point order
    and false before true.  ``row_number() == 1`` lets Spark keep only each
    task's best candidate per key before the shuffle.  ``keep`` names the columns
    to return with ``key`` and ``order``; the others are then left out of the
    shuffle, except for records that can't be told apart without them.
    """
    rest = [c for c in df.columns if c not in order and c != key]
    if keep is not None:
        df, rest = _with_ties(df, key, order, keep, rest), ["_rest"]
    ranking = [F.col(c).desc_nulls_last() for c in (*order, *rest)]
    window = Window.partitionBy(key).orderBy(*ranking)
    return df.withColumn("_pick", F.row_number().over(window)).filter(F.col("_pick") == 1).drop("_pick", "_rest")


def latest_scores(df: DataFrame, key: str = "id", group: str = "subreddit", value: str = "score",
                  version: str = "retrieved_on") -> DataFrame:
    """``(group, value)`` of the record that :func:`latest_versions` picks for every ``key``.

    Only these columns are ranked.  Whole records are compared just for the keys whose latest
    records tie with different groups.
    """
    narrow = df.select(key, group, value, version)
    latest = narrow.groupBy(key).agg(F.max(F.struct(version, value)).alias("_best"))
    tied = narrow.join(latest, key).filter(
        F.struct(version, value).eqNullSafe(F.col("_best"))).groupBy(key).agg(
        F.min(group).alias(group), F.max(group).alias("_other"), F.max(value).alias(value),
        (F.count(group) < F.count(F.lit(1))).alias("_some_null"))
    clear = F.col(group).isNull() | (~F.col("_some_null") & (F.col(group) == F.col("_other")))
    unclear = df.join(tied.filter(~clear).select(key), key, "left_semi").select(*df.columns)
    return tied.filter(clear).select(group, value).unionByName(latest_versions(unclear, key).select(group, value))


def score_summary(df: DataFrame, key: str = "subreddit", value: str = "score") -> DataFrame:
    """Per group in one pass: rows, scored rows, total, mean, lowest and highest score."""
    grouped = df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count(value).alias("scored"),
        F.sum(F.col(value).cast("long")).alias("total"),
        F.min(value).alias("min_score"),
        F.max(value).alias("max_score"),
    )
    return grouped.select(key, "comments", "scored", "total",
                          mean(F.col("total"), F.col("scored")).alias("average"),
                          F.col("min_score").cast("long").alias("min_score"),
                          F.col("max_score").cast("long").alias("max_score"))


def approx_median(df: DataFrame, key: str = "subreddit", value: str = "score",
                  accuracy: int = 1_000) -> DataFrame:
    """``(key, n, median_score)``: exact count and an approximate median per group.

    ``percentile_approx`` keeps a bounded-size quantile summary per group and
    per task, so even a group holding a third of all rows is summarised
    without collecting its values; the rank error is at most ``n / accuracy``.
    """
    return usable(df, key, value).groupBy(key).agg(
        F.count(value).alias("n"),
        F.percentile_approx(F.col(value).cast("long"), 0.5, accuracy).alias("median_score"))
