"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``; its result is written as Parquet and read again as the next
stage's ``docs``.  All but the last return the columns of ``documents``.  Documents are told apart by
``doc_id``: rows without one are never dropped as duplicates, and the mix takes each as a document of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwork.llm.exact_duplicates import exact_duplicates
from batchwork.llm.language_id import UNKNOWN, identify_languages, learn_languages
from batchwork.llm.mixing import mix_sources
from batchwork.llm.near_duplicates import near_duplicates
from batchwork.llm.queries import packed, source_weight
from batchwork.llm.staging import staged
from batchwork.llm.text import word_count
from batchwork.sources.tables import read_table

# The least probability of the likeliest language of a document that stays.
LEAST_SURE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those whose language is in doubt."""
    languages, gain = learn_languages(docs)
    named = identify_languages(docs, languages, gain)
    return named.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SURE)).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return docs.join(exact_duplicates(docs).filter("not kept").select("doc_id"), "doc_id", "left_anti").select(
        *docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return docs.join(near_duplicates(docs).filter("not kept").select("doc_id"), "doc_id", "left_anti").select(
        *docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the words."""
    # The documents go in a column of their own, so that theirs and the mix's never clash.  Only rows without
    # an id need a number, written once so that both uses below see the same one.
    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    numbered = staged(whole.filter("doc.doc_id is null").withColumn("number", F.monotonically_increasing_id()),
                      "rows-without-id")
    rows = whole.filter("doc.doc_id is not null").withColumn("number", F.lit(None).cast("long")).unionByName(numbered)
    rows = rows.select("doc", F.struct("doc.doc_id", "number").alias("row"), "doc.source")
    copies = mix_sources(rows, word_count(F.col("doc.text")), source_weight(), id_col="row").filter(
        "copies > 0").groupBy("row").agg(F.max("copies").alias("copies"))
    return rows.join(copies, "row").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packed(docs)


STAGES = [
    ("language", known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mixing", mixed),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
