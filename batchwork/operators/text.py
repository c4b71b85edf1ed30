"""Word frequencies over tables of text lines.

Input is any DataFrame with a string column of lines (``value`` by default),
for example from :func:`batchwork.sources.files.read_lines` or a Parquet table
of lines.  Counting is a plain ``groupBy().count()``: Spark aggregates
partially inside every map task, so even a word that makes up a third of
all tokens only ships one partial count per task across the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchwork.functions.numbers import approx_distinct
from batchwork.functions.text import pieces, separator_pattern


def token_occurrences(lines: DataFrame, text: str = "value", whitespace: str = "unicode",
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence: the ``keep`` columns and ``word``.

    Each word is lower-cased on its own by Unicode full case mapping; with ``"ascii"`` white space, letter by
    letter, as in :func:`tokenize`.
    """
    if whitespace == "ascii":
        exploded = lines.select(*keep, F.explode(pieces(F.col(text), whitespace)).alias("word"))
        return exploded.filter(F.col("word") != "")
    split = F.split(text, separator_pattern(whitespace))
    return lines.select(*keep, F.explode(split).alias("word")).filter(F.col("word") != "").withColumn("word", F.lower("word"))


def tokenize(lines: DataFrame, text: str = "value", whitespace: str = "unicode",
             keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One row per word occurrence with its 1-based position among the line's words.

    This is what a map-only word-count run produces.  Columns: the ``keep``
    columns, ``pos`` (int) and ``word``.  Splitting leaves empty pieces only
    at the two ends of a line, so a piece's position among the words is its
    position in the split, less one when the line starts with a separator;
    the whole step stays inside generated code.
    """
    split = lines.select(*keep, pieces(F.col(text), whitespace).alias("_p"))
    exploded = split.select(*keep, (F.col("_p")[0] == F.lit("")).alias("_lead"),
                            F.posexplode("_p").alias("_i", "word"))
    shift = F.when(F.col("_lead"), F.lit(0)).otherwise(F.lit(1))
    return exploded.filter(F.col("word") != "").select(
        *keep, (F.col("_i") + shift).cast("int").alias("pos"), "word")


def word_count(lines: DataFrame, text: str = "value", whitespace: str = "unicode",
               partitions: int | None = None) -> DataFrame:
    """``(word, count)`` for every distinct lower-cased word, ordered by word.

    ``partitions`` first spreads the lines round-robin over that many
    partitions, which evens out work when input files differ in size by
    orders of magnitude (a gzip file cannot be split by the reader).
    """
    if partitions is not None:
        lines = lines.repartition(partitions)
    occurrences = token_occurrences(lines, text, whitespace)
    counts = occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy("word")


def word_count_by_file(lines: DataFrame, text: str = "value", whitespace: str = "unicode",
                       file_col: str = "file_name") -> DataFrame:
    """``(file_name, word, count)``: word frequencies within each source file."""
    occurrences = token_occurrences(lines, text, whitespace, keep=(file_col,))
    return occurrences.groupBy(file_col, "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(lines: DataFrame, n: int = 100, text: str = "value",
              whitespace: str = "unicode") -> DataFrame:
    """The ``n`` most frequent words: ``(rank, word, count)``, count descending then word.

    The limit is a top-k: every task keeps only its best ``n`` candidates,
    so only ``n`` rows per task reach the single final ranking step.
    """
    counts = token_occurrences(lines, text, whitespace).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))
    best = counts.orderBy(F.desc("count"), F.asc("word")).limit(n)
    ranking = Window.orderBy(F.desc("count"), F.asc("word"))
    return best.select(F.row_number().over(ranking).cast("int").alias("rank"), "word", "count")


def approx_distinct_words(lines: DataFrame, text: str = "value", whitespace: str = "unicode",
                          lg_config_k: int = 14) -> DataFrame:
    """One row: a HyperLogLog sketch estimate of the number of distinct words, as double."""
    occurrences = token_occurrences(lines, text, whitespace)
    return occurrences.agg(approx_distinct(F.col("word"), lg_config_k).alias("distinct_words"))
