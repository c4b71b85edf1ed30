"""Finding known licences by the digest of their canonical text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwork.llm.license_texts import DIGESTS, LICENSES, SPELLINGS

# What follows the word in the sentences of licences, where no name does.
NOT_NAMES = "(?:(?:holder|owner|notice|licen[sc]e|law|line|interest|disclaimer|statement)s?|and|or|on|of|in|also|permission)"
# What follows a copyright statement: the start of a licence or notice.
OPENINGS = "|".join(phrase.replace(" ", r"\s+") for phrase in (
    "permission is (?:hereby )?granted", "permission to use", "redistribution and use", "everyone is permitted",
    "(?:this work is )?licen[sc]ed under", "released under", "all rights reserved",
    "this (?:program|library) is free", r"\w+ comes with"))
# These marks are put before every opening and at the end of every paragraph.
OPENING, PARAGRAPH = "\x01", "\x02"
# The rest of a statement, also on further lines of its paragraph, up to an opening there or right after it.
_REST = f"[^{OPENING}{PARAGRAPH}]"
_BEFORE_OPENING = rf"(?:{PARAGRAPH}\s*)?(?={OPENING})"
# A copyright word or sign with a sign, a year or a blank to fill in is a statement anywhere.  With a name
# alone it is one only at the start of a line and less than 200 characters before an opening or the end of the
# text, as licences themselves speak of "copyright holders" and have items (c).
COPYRIGHT_STATEMENT = (
    r"(?m)(?:copyright[\s:,]*(?:\(c\)|©|[\[<{]|\d\d)|©|\(c\)\s*(?:copyright|[\[<{]|\d\d))"
    rf"(?:{_REST}*+{_BEFORE_OPENING}|[^\n]*)"
    rf"|^[^\p{{L}}\p{{N}}\n(]*+(?:copyright[\s:,]++(?!{NOT_NAMES}\b)|\(c\)){_REST}{{0,200}}+(?:{_BEFORE_OPENING}|\z)")


def uncredited(text: Column) -> Column:
    """``text`` in lower case and with a line break for each copyright statement."""
    lowered = F.lower(text)
    marked = F.regexp_replace(F.regexp_replace(lowered, r"\n\s*\n", f"\n{PARAGRAPH}\n"), rf"\b(?=(?:{OPENINGS})\b)", OPENING)
    credited = lowered.contains("copyright") | lowered.contains("©") | lowered.contains("(c)")
    return F.when(credited, F.regexp_replace(marked, COPYRIGHT_STATEMENT, "\n")).otherwise(lowered)


def canonical(text: Column) -> Column:
    """:func:`uncredited` text, or lines of it, without what may differ between copies of one licence.

    Punctuation and white space are evened out; equivalent spellings become one.
    """
    # Every word gets a blank of its own on both sides, so that plain replacement finds whole words.
    out = F.concat(F.lit(" "), F.regexp_replace(text, r"[^\p{L}\p{N}]+", "  "), F.lit(" "))
    for spelling, other in SPELLINGS.items():
        out = F.replace(out, F.lit(_spaced(other)), F.lit(_spaced(spelling)))
    return F.trim(out)


def _spaced(phrase: str) -> str:
    return "".join(f" {word} " for word in phrase.split())


def license_digests(docs: DataFrame, licenses: Mapping[str, list[str]], digests: Mapping[str, list[str]]) -> DataFrame:
    """``(digest, license)`` for every text in ``licenses`` and every one of ``digests``."""
    rows = [(name, text, None) for name, texts in licenses.items() for text in texts]
    rows += [(name, None, digest) for name, given in digests.items() for digest in given]
    known = docs.sparkSession.createDataFrame(rows, "license string, text string, digest string")
    digest = F.coalesce("digest", F.sha2(canonical(uncredited(F.col("text"))), 256))
    return known.select(digest.alias("digest"), "license").dropDuplicates(["digest"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  licenses: Mapping[str, list[str]] = LICENSES,
                  digests: Mapping[str, list[str]] = DIGESTS) -> DataFrame:
    """``(id, license, notices)`` for every row of ``docs``.

    ``license`` names the licence that the whole text is, else null.  ``notices`` lists, in
    order, the licences that a line of the text is a notice of.  Every text and every line is
    looked up by the digest of its canonical form; null texts have neither.  Rows that share an id, or
    have none, each get what their own text holds.  The digests are broadcast, as they are as many as the
    given texts and digests.
    """
    known = F.broadcast(license_digests(docs, licenses, digests))
    text = uncredited(F.coalesce(F.col(text_col), F.lit("")))
    own = F.struct(F.col(id_col).alias("id"), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text"))
    kept = docs.select(own.alias("id"), text.alias("text"))
    # Canonical forms have no line breaks of their own, so each line can be taken by itself.
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(line.alias("part"), F.lit(False).alias("whole")))
    whole = F.array(F.struct(F.col("text").alias("part"), F.lit(True).alias("whole")))
    parts = kept.select("id", F.explode(F.concat(whole, lines)).alias("at")).select("id", "at.part", "at.whole")
    # A digest that can't be null needs no filter, which would work out the canonical form once more.
    digest = F.coalesce(F.sha2(canonical(F.col("part")), 256), F.lit(""))
    found = parts.withColumn("digest", digest).join(known, "digest")
    per_id = found.groupBy("id").agg(
        F.max(F.when(F.col("whole"), F.col("license"))).alias("license"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"))
    return kept.select("id").join(per_id.withColumnRenamed("id", "found_id"),
                                  F.col("id").eqNullSafe(F.col("found_id")), "left").select(
        F.col("id.id").alias(id_col), "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
