"""What texts are about: the words that set a group apart from others, and words that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchwork.functions.text import separator_pattern
from batchwork.operators.comments import latest_versions
from batchwork.operators.text import token_occurrences
from batchwork.session import materialize


def keywords(texts: DataFrame, group: str, text: str, n: int = 20) -> DataFrame:
    """``(group, rank, word, count, score)``: the ``n`` words most characteristic of every group.

    A word's score is its count in the group times the logarithm of (groups / groups with the word), to six
    places.  Equal scores are in code-point order of the words.  Words that all groups have are left out.
    """
    counts = materialize(token_occurrences(texts, text, keep=(group,)).groupBy(group, "word").agg(
        F.count(F.lit(1)).alias("count")))
    groups = counts.select(group).distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("groups")).filter(F.col("groups") < groups)
    scored = counts.join(spread, "word").withColumn(
        "score", F.round(F.col("count") * F.log(F.lit(groups) / F.col("groups")), 6))
    best = Window.partitionBy(group).orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n).select(
        group, "rank", "word", "count", "score")


def subreddit_keywords(comments: DataFrame, n: int = 20, missing: tuple[str, ...] = ("[deleted]", "[removed]")) -> DataFrame:
    """The ``n`` keywords of every subreddit, from the latest version of each comment whose text isn't ``missing``."""
    latest = latest_versions(comments, keep=("subreddit", "body")).filter(
        F.col("subreddit").isNotNull() & ~F.col("body").isin(*missing))
    return keywords(latest.select("subreddit", "body"), "subreddit", "body", n)


def word_pairs(lines: DataFrame, text: str = "value", whitespace: str = "unicode") -> DataFrame:
    """``(first_word, second_word, count, lift)`` for all words that directly follow each other in a line.

    ``lift`` says how much more often the pair occurs than its words would meet by chance.
    """
    words = F.filter(F.split(text, separator_pattern(whitespace)), lambda word: word != "")
    steps = lines.select(words.alias("words")).filter("size(words) > 1").select(F.explode(F.arrays_zip(
        F.slice("words", F.lit(1), F.size("words") - 1).alias("a"),
        F.slice("words", F.lit(2), F.size("words") - 1).alias("b"))).alias("step"))
    pairs = materialize(steps.groupBy(F.lower("step.a").alias("first_word"), F.lower("step.b").alias("second_word")).agg(
        F.count(F.lit(1)).alias("count")))
    total = pairs.agg(F.sum("count")).first()[0] or 0
    for side in ("first", "second"):
        sums = pairs.groupBy(f"{side}_word").agg(F.sum("count").alias(f"{side}s"))
        pairs = pairs.join(sums, f"{side}_word")
    by_chance = F.col("firsts").cast("double") * F.col("seconds")
    return pairs.select("first_word", "second_word", "count", (F.col("count") * F.lit(float(total)) / by_chance).alias("lift"))
