"""Word-frequency queries over the ``text_lines`` table (file_name, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchwork.operators import phrases
from batchwork.operators import text as ops
from batchwork.sources.tables import read_table

# One run of separators in DuckDB (RE2) syntax: ASCII punctuation, Unicode
# White_Space and U+001C..U+001F.
SEPARATORS_SQL = (r"'[\x{21}-\x{2F}\x{3A}-\x{40}\x{5B}-\x{60}\x{7B}-\x{7E}\x{09}-\x{0D}\x{1C}-\x{20}"
            r"\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'")
# The same with ASCII white space only.
_SEP_ASCII_SQL = r"'[\x{21}-\x{2F}\x{3A}-\x{40}\x{5B}-\x{60}\x{7B}-\x{7E}\x{09}-\x{0D}\x{20}]+'"

_TOKENS_SQL = f"""
tokens AS (
  SELECT file_name, unnest(regexp_split_to_array(lower(value), {SEPARATORS_SQL})) AS word
  FROM text_lines
)"""

WORD_COUNT_SQL = f"""
WITH {_TOKENS_SQL}
SELECT word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY word ORDER BY word
"""

WORD_COUNT_ASCII_SQL = f"""
WITH tokens AS (
  SELECT unnest(regexp_split_to_array(lower(value), {_SEP_ASCII_SQL})) AS word FROM text_lines
)
SELECT word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY word ORDER BY word
"""

TOKENIZE_SQL = f"""
WITH arrays AS (
  SELECT file_name, line_no,
         list_filter(regexp_split_to_array(lower(value), {SEPARATORS_SQL}), lambda w: w <> '') AS ws
  FROM text_lines
)
SELECT file_name, line_no, CAST(generate_subscripts(ws, 1) AS INTEGER) AS pos, unnest(ws) AS word
FROM arrays
"""

WORD_COUNT_BY_FILE_SQL = f"""
WITH {_TOKENS_SQL}
SELECT file_name, word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY file_name, word
"""

TOP_WORDS_SQL = f"""
WITH {_TOKENS_SQL},
counts AS (SELECT word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 100
"""

WORD_PAIRS_SQL = f"""
WITH arrays AS (
  SELECT list_filter(regexp_split_to_array(value, {SEPARATORS_SQL}), lambda w: w <> '') AS ws FROM text_lines
),
pairs AS (SELECT lower(a) AS first_word, lower(b) AS second_word, count(*) AS count
          FROM (SELECT unnest(ws[:-2]) AS a, unnest(ws[2:]) AS b FROM arrays WHERE len(ws) > 1) GROUP BY ALL)
SELECT *, count * CAST(sum(count) OVER () AS DOUBLE) / (CAST(sum(count) OVER (PARTITION BY first_word) AS DOUBLE)
       * sum(count) OVER (PARTITION BY second_word)) AS lift
FROM pairs
"""


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every lower-cased word, separators being punctuation and any Unicode blank."""
    return ops.word_count(read_table(spark, folder, "text_lines").select("value"))


def word_count_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """Word count where only ASCII white space (and punctuation) separates words."""
    return ops.word_count(read_table(spark, folder, "text_lines").select("value"), whitespace="ascii")


def word_count_rebalanced(spark: SparkSession, folder: str, partitions: int = 8) -> DataFrame:
    """Word count after spreading the lines evenly over ``partitions`` partitions."""
    lines = read_table(spark, folder, "text_lines").select("value")
    return ops.word_count(lines, partitions=partitions)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence: file_name, line_no, pos, word."""
    return ops.tokenize(read_table(spark, folder, "text_lines"))


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies within each source file."""
    return ops.word_count_by_file(read_table(spark, folder, "text_lines"))


def top_words(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words with their ranks."""
    return ops.top_words(read_table(spark, folder, "text_lines").select("value"), n)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog sketch, about 0.8% standard error)."""
    return ops.approx_distinct_words(read_table(spark, folder, "text_lines").select("value"))


def word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Which words follow each other, how often, and how much more often than by chance."""
    return phrases.word_pairs(read_table(spark, folder, "text_lines"))
