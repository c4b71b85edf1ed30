"""Allow and block lists for URLs, matched by hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwork.llm.text import ascii_lower

# Listed words: hosts with one of them between dots or hyphens are blocked where no rule says otherwise.
BLOCKED_HOST_WORDS = ("adult", "bets", "casino", "pills", "porn", "spam", "xxx")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _short(expression: Column) -> Column:
    """A 32-bit prefix of the expression's digest, the join key."""
    return F.conv(F.substring(F.sha2(expression, 256), 1, 8), 16, 10).cast("long")


def _folder(path: Column) -> Column:
    """``path`` up to its last slash; empty without one."""
    return F.regexp_extract(path, "(?s)^.*/", 0)


def listed_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]], blocked_words: Iterable[str]) -> DataFrame:
    """The hashed list: one entry for each rule, under its host and folder, and for each blocked word."""
    known = spark.createDataFrame(list(rules), "rule_host string, rule_path string, listed_verdict string").select(
        F.lit("place").alias("kind"), F.concat("rule_host", _folder(F.col("rule_path"))).alias("entry"),
        F.concat("rule_host", "rule_path").alias("rule"), "rule_host", "rule_path", "listed_verdict")
    words = spark.createDataFrame([(word,) for word in blocked_words], "entry string").select(
        F.lit("word").alias("kind"), "entry", F.lit(None).cast("string").alias("rule"), F.lit("").alias("rule_host"),
        F.lit("").alias("rule_path"), F.lit("block").alias("listed_verdict"))
    return known.unionByName(words).withColumn("digest", F.sha2("entry", 256)).withColumn(
        "short", _short(F.col("entry"))).drop("entry")


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], id_col: str = "page_id",
                url_col: str = "url", blocked_words: Iterable[str] = BLOCKED_HOST_WORDS) -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` are ``(host, path, verdict)``.  A rule fits its host and all subdomains, for paths
    that start with its path; of several that fit, the longest ``host + path`` wins, then the
    longest host.  Where none fits, ``rule`` is null and the verdict is ``block`` if a word of the
    host is in ``blocked_words``, else ``allow``.  Null URLs and those without ``://`` have an
    empty host and path.

    Each distinct URL is expanded into its host's suffixes with its path's folders, no more of either than
    the longest rule has, and into its host's words.  They meet the list on short hash prefixes.  Full digests
    then confirm, and so does the rest of a rule's path, after its last slash.
    """
    rules = list(rules)
    listed = listed_rules(pages.sparkSession, rules, blocked_words)
    labels = max((host.count(".") + 1 for host, _, _ in rules), default=0)
    depth = max((path.count("/") for _, path, _ in rules), default=0)
    named = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                         url_path(F.col(url_col)).alias("path"))
    slashes = F.char_length("path") - F.char_length(F.replace("path", F.lit("/"), F.lit("")))
    suffixes = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in range(1, labels + 1)]).cast("array<string>"))
    folders = F.array_compact(F.array(F.lit(""), *[
        F.when(slashes >= n, F.concat(F.substring_index("path", "/", n), F.lit("/"))) for n in range(1, depth + 1)]))
    places = named.select("host", "path").distinct()
    expressions = places.select("host", "path", F.explode(suffixes).alias("suffix")).select(
        "host", "path", F.lit("place").alias("kind"), "suffix", F.explode(folders).alias("folder")).select(
        "host", "path", "kind", F.concat("suffix", "folder").alias("expression")).unionByName(places.select(
            "host", "path", F.lit("word").alias("kind"), F.explode(F.array_distinct(F.split("host", "[.-]"))).alias("expression")))
    # The digest of a place doesn't tell where the host ends, so the host is compared as well.
    fits = (F.col("kind") == "word") | (F.col("path").startswith(F.col("rule_path")) & (
        (F.col("host") == F.col("rule_host")) | F.col("host").endswith(F.concat(F.lit("."), "rule_host"))))
    hits = expressions.withColumn("short", _short(F.col("expression"))).join(listed, ["kind", "short"]).filter(
        (F.sha2("expression", 256) == F.col("digest")) & fits)
    best = hits.groupBy("host", "path").agg(F.max(F.struct(
        F.col("rule").isNotNull().alias("is_rule"), F.char_length("rule").alias("length"),
        F.char_length("rule_host").alias("host_length"), "rule", "listed_verdict")).alias("best"))
    return named.join(best, ["host", "path"], "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.listed_verdict", F.lit("allow")).alias("verdict"))
