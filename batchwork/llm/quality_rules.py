"""Quality counts of whole texts, and a short-circuit cascade of rejection rules.

Rules are tried one after the other, and a document that one of them rejects isn't shown to
the rest.  Their order follows from a sample: first those that reject most for the work they do.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwork.llm.text import BLANKS, WORD

SYMBOLS = "#*$%&|<>"
WINDOW = 5
SAMPLE_ROWS = 2000


def window_hashes(words: Column) -> Column:
    """Hashes of all windows of five words, in order, from an array of the words' hashes."""
    windows = F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WINDOW)]))
    return F.slice(windows, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def repeated_window_words(windows: Column) -> Column:
    """Words in windows that occur twice or more, from :func:`window_hashes`.

    Only a text that has a window twice is looked at window by window.
    """
    by_hash = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("hash"), i.alias("at"))))

    def places(placed: Column) -> Column:
        """Places of the windows that equal a neighbour once sorted by hash."""
        twice = F.filter(placed, lambda w, i: F.coalesce(w["hash"] == F.get(placed, i - 1)["hash"], F.lit(False))
                         | F.coalesce(w["hash"] == F.get(placed, i + 1)["hash"], F.lit(False)))
        return F.array_sort(F.transform(twice, lambda w: w["at"]))

    # An array of one element names the sorted windows, which are then sorted only once.
    repeated = F.element_at(F.transform(F.array(by_hash), places), 1)
    covered = F.aggregate(
        repeated, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda seen, at: F.struct((seen["words"] + at + WINDOW - F.greatest(at, seen["end"])).alias("words"),
                                  (at + WINDOW).alias("end")))["words"]
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered)


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules work on; 0 for null and blank texts.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_lines``, lines with a word; ``n_dup_lines``, those equal to an earlier one;
    ``n_repeat_words``, words in 5-word windows that occur twice or more, the first time included.
    Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    flat = docs.withColumns({"_flat": F.trim(F.regexp_replace(text, BLANKS, " ")), "_lines": lines})
    flat = flat.withColumn("_words", F.transform(F.split("_flat", " "), lambda word: F.xxhash64(word)))
    flat = flat.withColumn("_windows", window_hashes(F.col("_words")))
    word_chars = F.char_length(F.replace("_flat", F.lit(" "), F.lit("")))
    counts = {
        "n_words": F.when(F.col("_flat") == "", 0).otherwise(F.char_length("_flat") - word_chars + 1),
        "word_chars": word_chars,
        "n_symbols": F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": repeated_window_words(F.col("_windows")),
    }
    return flat.withColumns({name: count.cast("long") for name, count in counts.items()}).drop("_flat", "_lines", "_words", "_windows")


class Rule(NamedTuple):
    """A rule: true for a text to reject, and how many times it reads through the whole text to tell."""

    rejects: Column
    passes: int = 0


def default_rules(text_col: str = "text") -> dict[str, Rule]:
    """Rules for prose by name."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.col("n_words")
    return {
        "too few words": Rule(words < 10),
        "repeated passages": Rule(100 * F.col("n_repeat_words") > 20 * words),
        "symbols": Rule(10 * F.col("n_symbols") > words),
        "word length": Rule((F.col("word_chars") < 2 * words) | (F.col("word_chars") > 15 * words)),
        "repeated lines": Rule(2 * F.col("n_dup_lines") > F.col("n_lines")),
        "exclamations": Rule(5 * F.regexp_count(text, F.lit("[!?]")) > words, passes=1),
        "capitals": Rule(2 * F.regexp_count(text, F.lit(r"(?<!\p{L})\p{Lu}{2,}(?!\p{L})")) > words, passes=1),
    }


def rule_order(counted: DataFrame, rules: Mapping[str, Rule], text_col: str = "text", sample_rows: int = SAMPLE_ROWS
               ) -> list[str]:
    """Names of ``rules`` by rejections for their work on the first ``sample_rows`` rows, best first.

    Work is one step a row and one for every character read, so reruns on the same rows agree.  Ties keep
    the order of ``rules``.  Only as many partitions are read as the sample needs.
    """
    length = F.coalesce(F.char_length(text_col), F.lit(0)).alias("length")
    rejects = [F.coalesce(rule.rejects, F.lit(False)).cast("int") for rule in rules.values()]
    sample = counted.select(length, F.array(*rejects).alias("rejects")).head(sample_rows)
    worth = {}
    for i, (name, rule) in enumerate(rules.items()):
        work = sum(1 + rule.passes * row.length for row in sample)
        worth[name] = sum(row.rejects[i] for row in sample) / max(work, 1)
    return sorted(rules, key=lambda name: -worth[name])


def cascade(rules: Mapping[str, Rule], order: list[str]) -> Column:
    """Name of the first rule in ``order`` that rejects a row, else null; later ones aren't evaluated."""
    verdict = F.when(rules[order[0]].rejects, F.lit(order[0]))
    for name in order[1:]:
        verdict = verdict.when(rules[name].rejects, F.lit(name))
    return verdict


def judge_quality(docs: DataFrame, text_col: str = "text", rules: Mapping[str, Rule] | None = None,
                  sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with its :func:`text_counts`, ``rejected_by`` (a rule's name or null) and ``kept``.

    ``rules`` may use all of these columns but the last two; a rule that gives null doesn't
    reject.  A text that several rules reject names the one that the order puts first.
    """
    rules = default_rules(text_col) if rules is None else rules
    counted = text_counts(docs, text_col)
    if not rules:
        return counted.withColumns({"rejected_by": F.lit(None).cast("string"), "kept": F.lit(True)})
    order = rule_order(counted, rules, text_col, sample_rows)
    return counted.withColumn("rejected_by", cascade(rules, order)).withColumn("kept", F.col("rejected_by").isNull())
