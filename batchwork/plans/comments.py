"""Queries over the ``comments`` table (21-field forum comment records)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwork.operators import comments as ops
from batchwork.operators import activity, communities, phrases, threads
from batchwork.session import scratch_path
from batchwork.sinks.files import read_routes, write_routes
from batchwork.plans.text import SEPARATORS_SQL
from batchwork.sources.tables import read_table

ROUTES = ("positive", "negative")
_ALL = ", ".join(ops.COMMENT_COLUMNS)
_ALL_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in ops.COMMENT_COLUMNS)

READ_COMMENTS_SQL = f"""
SELECT {_ALL} FROM comments WHERE subreddit IS NOT NULL AND score IS NOT NULL
"""

INVALID_COMMENTS_SQL = f"""
SELECT {_ALL} FROM comments WHERE subreddit IS NULL OR score IS NULL
"""

SUBREDDIT_AVERAGE_SQL = """
SELECT subreddit, CAST(sum(score) AS DOUBLE) / count(score) AS average
FROM comments WHERE subreddit IS NOT NULL AND score IS NOT NULL
GROUP BY subreddit ORDER BY subreddit
"""

SUBREDDIT_AVERAGE_ROUNDED_SQL = """
WITH t AS (
  SELECT subreddit, CAST(sum(score) AS HUGEINT) AS s, count(score) AS n
  FROM comments WHERE subreddit IS NOT NULL AND score IS NOT NULL GROUP BY subreddit
)
SELECT subreddit,
       CAST((2000 * s + n - ((2000 * s + n) % (2 * n) + 2 * n) % (2 * n)) // (2 * n) AS DOUBLE) / 1000
         AS average
FROM t ORDER BY subreddit
"""

COMMENTS_SPLIT_BY_SIGN_SQL = """
SELECT CASE WHEN score > 0 THEN 'positive' ELSE 'negative' END AS route, subreddit, score, author
FROM comments
WHERE subreddit IS NOT NULL AND score IS NOT NULL AND contains(subreddit, 'e')
"""

RELATIVE_SCORE_SQL = """
WITH means AS (
  SELECT subreddit, CAST(sum(score) AS DOUBLE) / count(score) AS mean
  FROM comments WHERE subreddit IS NOT NULL AND score IS NOT NULL GROUP BY subreddit
)
SELECT c.score / m.mean AS relative_score, c.author
FROM comments c JOIN means m ON c.subreddit = m.subreddit
WHERE c.score IS NOT NULL AND m.mean > 0
ORDER BY relative_score DESC
"""

COMMENTS_LATEST_VERSION_SQL = f"""
SELECT {_ALL} FROM (
  SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY retrieved_on DESC NULLS LAST, score DESC NULLS LAST, {_ALL_DESC}) AS pick
  FROM comments
) WHERE pick = 1
"""

SUBREDDIT_AVERAGE_LATEST_SQL = f"""
WITH latest AS ({COMMENTS_LATEST_VERSION_SQL})
SELECT subreddit, CAST(sum(score) AS DOUBLE) / count(score) AS average
FROM latest WHERE subreddit IS NOT NULL AND score IS NOT NULL
GROUP BY subreddit ORDER BY subreddit
"""

SUBREDDIT_SCORE_SUMMARY_SQL = """
SELECT subreddit, count(*) AS comments, count(score) AS scored, CAST(sum(score) AS BIGINT) AS total,
       CAST(sum(score) AS DOUBLE) / nullif(count(score), 0) AS average,
       min(score) AS min_score, max(score) AS max_score
FROM comments WHERE subreddit IS NOT NULL GROUP BY subreddit
"""

SUBREDDIT_OVERLAP_SQL = """
WITH b AS (SELECT DISTINCT subreddit AS s, author AS a FROM comments
           WHERE subreddit IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]'),
n AS (SELECT s, count(*) AS n FROM b GROUP BY s),
p AS (SELECT x.s AS sa, y.s AS sb, count(*) AS shared FROM b x JOIN b y ON x.a = y.a AND x.s < y.s GROUP BY ALL)
SELECT sa AS subreddit_a, sb AS subreddit_b, na.n AS authors_a, nb.n AS authors_b, shared AS shared_authors,
       shared / (na.n + nb.n - shared) AS similarity
FROM p JOIN n na ON na.s = sa JOIN n nb ON nb.s = sb
"""

# From the roots down, so that loops of parents are never entered; then every comment counts for all above it.
COMMENT_THREADS_SQL = f"""
WITH RECURSIVE latest AS ({COMMENTS_LATEST_VERSION_SQL}),
linked AS (SELECT c.id, p.id AS parent FROM latest c LEFT JOIN latest p ON c.parent_id = 't1_' || p.id),
tree(id, root_id, depth) AS (
  SELECT id, id, 0 FROM linked WHERE parent IS NULL
  UNION ALL
  SELECT l.id, t.root_id, t.depth + 1 FROM tree t JOIN linked l ON l.parent = t.id
),
above(id, ancestor) AS (
  SELECT l.id, l.parent FROM linked l JOIN tree USING (id) WHERE l.parent IS NOT NULL
  UNION ALL
  SELECT a.id, l.parent FROM above a JOIN linked l ON l.id = a.ancestor WHERE l.parent IS NOT NULL
),
below AS (SELECT ancestor AS id, count(*) AS n FROM above GROUP BY ancestor),
replies AS (SELECT parent AS id, count(*) AS n FROM linked WHERE parent IS NOT NULL GROUP BY parent)
SELECT l.id, t.root_id, t.depth, coalesce(r.n, 0) AS replies,
       CASE WHEN t.id IS NOT NULL THEN coalesce(b.n, 0) END AS descendants
FROM linked l LEFT JOIN tree t USING (id) LEFT JOIN replies r USING (id) LEFT JOIN below b USING (id)
"""

SUBREDDIT_ACTIVE_AUTHORS_SQL = r"""
WITH seen AS (
  SELECT DISTINCT subreddit, author, DATE '1970-01-01' + CAST(TRY_CAST(created_utc AS BIGINT) // 86400 AS INTEGER) AS date
  FROM comments
  WHERE subreddit IS NOT NULL AND author <> '[deleted]' AND regexp_full_match(created_utc, '[0-9]+')
),
days AS (
  SELECT subreddit, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM seen GROUP BY subreddit
)
SELECT d.subreddit, d.date, count(DISTINCT s.author) FILTER (WHERE s.date = d.date) AS authors_1d,
       count(DISTINCT s.author) FILTER (WHERE s.date > d.date - 7) AS authors_7d, count(DISTINCT s.author) AS authors_28d
FROM days d LEFT JOIN seen s ON s.subreddit = d.subreddit AND s.date BETWEEN d.date - 27 AND d.date
GROUP BY d.subreddit, d.date
"""

SUBREDDIT_KEYWORDS_SQL = f"""
WITH latest AS ({COMMENTS_LATEST_VERSION_SQL}),
words AS (SELECT subreddit, lower(unnest(regexp_split_to_array(body, {SEPARATORS_SQL}))) AS word FROM latest
          WHERE subreddit IS NOT NULL AND body NOT IN ('[deleted]', '[removed]')),
counts AS (SELECT subreddit, word, count(*) AS count FROM words WHERE word <> '' GROUP BY ALL),
spread AS (SELECT *, count(*) OVER (PARTITION BY word) AS d, (SELECT count(DISTINCT subreddit) FROM counts) AS n FROM counts),
scored AS (SELECT *, round(count * ln(n / d), 6) AS score FROM spread WHERE d < n)
SELECT subreddit, CAST(row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, count, score
FROM scored QUALIFY rank <= 20
"""


def read_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Comment records usable for scoring (subreddit and score present), all 21 columns."""
    return ops.usable(read_table(spark, folder, "comments").select(*ops.COMMENT_COLUMNS))


def invalid_comments(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine side of :func:`read_comments`: records lacking subreddit or score, unchanged."""
    return ops.unusable(read_table(spark, folder, "comments").select(*ops.COMMENT_COLUMNS))


def subreddit_average(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded mean score per subreddit."""
    return ops.group_average(read_table(spark, folder, "comments"))


def subreddit_average_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score per subreddit rounded to three places, halves toward positive infinity."""
    return ops.group_average(read_table(spark, folder, "comments"), digits=3)


def comments_split_by_sign(spark: SparkSession, folder: str) -> DataFrame:
    """Comments of subreddits containing a lowercase 'e', routed positive or negative by score."""
    return ops.split_by_sign(read_table(spark, folder, "comments"))


def comments_split_by_sign_files(spark: SparkSession, folder: str) -> DataFrame:
    """The sign split written as text files in two folders, and read back from there."""
    path = scratch_path(spark, "sign-split")
    write_routes(comments_split_by_sign(spark, folder), path, ROUTES)
    fields = [F.col("fields")[i] for i in range(3)]
    return read_routes(spark, path, ROUTES).select(
        "route", fields[0].alias("subreddit"), fields[1].cast("long").alias("score"), fields[2].alias("author"))


def relative_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score over subreddit mean for subreddits with a positive mean, highest first."""
    return ops.relative_score(read_table(spark, folder, "comments"))


def relative_score_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """Relative scores, joining against size-checked means copied to every executor."""
    return ops.relative_score(read_table(spark, folder, "comments"), broadcast=True)


def comments_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """One record per comment id: the latest retrieved version."""
    return ops.latest_versions(read_table(spark, folder, "comments").select(*ops.COMMENT_COLUMNS))


def subreddit_average_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score per subreddit over the latest version of each comment."""
    return ops.group_average(ops.latest_scores(read_table(spark, folder, "comments").select(*ops.COMMENT_COLUMNS)))


def subreddit_score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, scored count, total, mean, lowest and highest score per subreddit."""
    return ops.score_summary(read_table(spark, folder, "comments"))


def approx_subreddit_score_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact score count and approximate median score per subreddit."""
    return ops.approx_median(read_table(spark, folder, "comments"))


def comment_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Every comment's root, depth, direct replies and all comments below it."""
    return threads.comment_threads(read_table(spark, folder, "comments"))


def subreddit_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For all pairs of subreddits with a common author: how many, and how similar that makes them."""
    return communities.subreddit_overlap(read_table(spark, folder, "comments"))


def subreddit_active_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct authors of every subreddit by day, and over the last 7 and 28 days."""
    return activity.subreddit_active_authors(read_table(spark, folder, "comments"))


def subreddit_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 words most characteristic of every subreddit."""
    return phrases.subreddit_keywords(read_table(spark, folder, "comments").select(*ops.COMMENT_COLUMNS))
