"""The operations of this package over a folder of tables, one ``(spark, folder)`` function each."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchwork.llm.clustering import cluster_vectors
from batchwork.llm.exact_duplicates import exact_duplicates
from batchwork.llm.language_id import held_out, identify_languages, learn_languages
from batchwork.llm.licenses import scan_licenses
from batchwork.llm.mixing import mix_sources
from batchwork.llm.near_duplicates import near_duplicates
from batchwork.llm.packing import pack_pieces
from batchwork.llm.quality_rules import judge_quality
from batchwork.llm.ranked_search import rank_documents
from batchwork.llm.site_quality import site_quality
from batchwork.llm.staging import staged
from batchwork.llm.text import word_count
from batchwork.llm.token_counts import count_tokens
from batchwork.llm.token_files import read_tokens, token_checksums, write_tokens
from batchwork.llm.tokens import token_pieces
from batchwork.llm.url_filter import filter_urls
from batchwork.session import scratch_path
from batchwork.sources.tables import read_table

# Sources weigh 3, 1, 2, and so on again, in code-point order.
SOURCE_WEIGHTS = (3, 1, 2)

# (host, start of the path, verdict)
SITE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def source_weight() -> Column:
    """A source's weight in the mix, from its ``place`` among the sources."""
    return F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), F.col("place") % len(SOURCE_WEIGHTS) + 1)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their distinct four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), width=4)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that weighs its sources."""
    mix = mix_sources(read_table(spark, folder, "documents"), word_count(F.col("text")), source_weight())
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it.

    ``base_failed`` marks texts of fewer than ten words and those with over a fifth of their words
    in repeated passages.
    """
    judged = judge_quality(read_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The known licence that each document is, and those that its lines are notices of."""
    return scan_licenses(read_table(spark, folder, "documents"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the site rules allow or block each page's URL."""
    return filter_urls(read_table(spark, folder, "pages"), SITE_RULES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document goes when all are packed into sequences of 2048 tokens."""
    return packed(read_table(spark, folder, "documents"))


def packed(docs: DataFrame, size: int = 2048) -> DataFrame:
    """The places of the documents' pieces, with a checksum of each piece's token ids."""
    pieces = token_pieces(docs, size).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    # Written first, so that a task never needs a second Python process beside the one with the tokenizer.
    return pack_pieces(staged(pieces, "token-pieces"), size).withColumn("length", F.col("length").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    languages, gain = learn_languages(docs.filter(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), languages, gain).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document under a unigram model of a public vocabulary."""
    return count_tokens(read_table(spark, folder, "documents"))


def document_site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality from its text, its source, and its language's part of the source."""
    return site_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files, and describe every document's part as read back from there."""
    path = scratch_path(spark, "token-files")
    write_tokens(read_table(spark, folder, "documents"), path)
    return token_checksums(read_tokens(spark, path))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 16 centroids for every embedding, and how far the embeddings are from theirs."""
    assigned, centroids = cluster_vectors(read_table(spark, folder, "embeddings"), clusters=16, dims=64)
    digests = [(i, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for i, row in enumerate(centroids.tolist())]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    totals = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return assigned.join(F.broadcast(totals.join(named, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
