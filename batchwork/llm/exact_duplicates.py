"""Exact duplicates through an extendible-hash index on shared files.

The index has one entry per distinct text, under a 64-bit key.  Its directory has a cell for
every prefix of the key; cells point to buckets.  A bucket with too many entries is split by
one more bit of the key until it fits, which doubles the directory.  Buckets are therefore
contiguous ranges of keys.

The directory is worked out from the keys alone.  Then every text goes to its bucket, where texts
with the same key are compared byte by byte.  Each bucket's entries have one owner task, which chains texts
whose keys collide.  Documents find their group through their bucket, key and digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchwork.llm.staging import staged
from batchwork.llm.text import ascii_lower

# The directory never has more than 2 ** MAX_DEPTH cells, which also bounds its broadcast to about 1 MB.
MAX_DEPTH = 16
BUCKET_ENTRIES = 20_000


def _cell(depth: int) -> Column:
    return F.shiftrightunsigned("key", 64 - depth)


def directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES, max_depth: int = MAX_DEPTH) -> DataFrame:
    """``(cell, depth, bucket)``: the bucket of each used cell of the deepest directory.

    A bucket is the shortest key prefix with at most ``bucket_entries`` entries, or one of
    ``max_depth`` bits; it is named by its first cell.
    """
    cells = entries.groupBy(_cell(max_depth).alias("cell")).agg(F.count(F.lit(1)).alias("entries"))
    levels = cells.select("cell", "entries", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth"))
    prefix = F.expr(f"shiftright(cell, {max_depth} - depth)")
    sizes = levels.groupBy("depth", prefix.alias("prefix")).agg(F.sum("entries").alias("entries"))
    fits = sizes.filter((F.col("entries") <= bucket_entries) | (F.col("depth") == max_depth)).drop("entries")
    choices = levels.select("cell", "depth", prefix.alias("prefix")).join(fits, ["depth", "prefix"])
    return choices.groupBy("cell").agg(F.min("depth").alias("depth")).select(
        "cell", "depth", F.expr(f"shiftleft(shiftright(cell, {max_depth} - depth), {max_depth} - depth)")
        .alias("bucket"))


def _placed(rows: DataFrame, cells: DataFrame, max_depth: int) -> DataFrame:
    """``rows (key, ...)`` with the ``bucket`` that the directory ``cells`` has for each key."""
    return rows.withColumn("cell", _cell(max_depth)).join(F.broadcast(cells.select("cell", "bucket")), "cell").drop("cell")


def build_index(texts: DataFrame, bucket_entries: int = BUCKET_ENTRIES, max_depth: int = MAX_DEPTH
                ) -> tuple[DataFrame, DataFrame]:
    """Write the index of ``texts (id, text)``; returns its :func:`directory` and its entries.

    Entries have the columns ``(bucket, key, chain, digest, keep_id, group_size)``.  Texts whose keys collide
    follow each other as a chain under that key.  Copies are combined inside the map tasks before any
    text is shuffled, so a text with very many costs its bucket one row per task.
    """
    keyed = texts.withColumn("key", F.xxhash64("text"))
    cells = staged(directory(keyed.select("key").distinct(), bucket_entries, max_depth), "hash-directory")
    entries = _placed(keyed, cells, max_depth).groupBy("bucket", "key", "text").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).select(
        "bucket", "key", F.sha2("text", 256).alias("digest"), "keep_id", "group_size")
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("digest"))
    return cells, staged(entries.repartition("bucket").select(
        "bucket", "key", chain.alias("chain"), "digest", "keep_id", "group_size"), "hash-index")


def normalised(text: Column) -> Column:
    """The text as it is compared: null as empty, A-Z lower-cased."""
    return ascii_lower(F.coalesce(text, F.lit("")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal when identical after lower-casing A-Z; null counts as the empty text.  Of
    equal texts the row with the largest id stays (``kept``).  ``text_sha256`` is the hex digest
    of the normalised text.  In a group without any id all rows stay; rows that repeat both id
    and text are kept or dropped together.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    cells, index = build_index(texts)
    rows = texts.select("id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("digest"))
    found = _placed(rows, cells, MAX_DEPTH).join(index, ["bucket", "key", "digest"])
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.col("digest").alias("text_sha256"))
