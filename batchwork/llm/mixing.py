"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected ``target / source size`` times in the mix.  These
expectations are summed up along the source's documents, one random offset is added, and a
document is taken once for each integer that its own stretch of the sum crosses.  Of several random
offsets, a source uses the one whose documents' sizes come nearest to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchwork.llm.staging import staged

# Documents of equal size in one source are numbered in blocks of about this many rows.
BLOCK_ROWS = 10_000
# Random offsets that are tried for each source.
OFFSETS = 64


def source_targets(sizes: DataFrame, weight: Column, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``weight`` and ``target`` to ``sizes (source, source_size)``, one row per source.

    The targets share ``share`` times all sizes in proportion to ``weight``, which may use the
    columns of ``sizes`` and ``place``, the source's place in code-point order from 0, null
    last.  No target exceeds ``most`` times its source's size; the excess is shared out again
    by weight.  The table has one row per source, not per document.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    weighed = sizes.withColumn("place", F.row_number().over(in_order) - 1).withColumn("weight", weight)
    # With sources in order of how soon they fill up, each one's level is what the rest would get.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(after))
    full = F.col("level") * F.col("weight") >= most * F.col("source_size")
    # The first source that isn't full has the rest's level; those after it in a tie seem to have less.
    open_level = F.coalesce(F.max(F.when(~full, F.col("level"))).over(everything), F.lit(0.0))
    return levels.withColumn("target", F.when(full, most * F.col("source_size")).otherwise(
        open_level * F.col("weight"))).select("source", "source_size", "weight", "target")


def mix_sources(docs: DataFrame, size: Column, weight: Column, id_col: str = "doc_id", source_col: str = "source",
                share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """``(id, size, source_size, target, copies)`` for every row of ``docs``.

    ``copies`` says how often the mix takes the document: at most ``most`` rounded up, and
    as near to ``target / source_size`` as whole copies allow.  Documents are passed in order of
    size, so the sizes taken come near the target even in a small source.  The same input and
    seed give the same mix.  Null sources form a source of their own; null sizes count as 0, and a
    source without any size is not taken.

    No source passes through one task: rows are numbered within blocks of equal size, and only
    the blocks' counts are summed up per source.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    rows = staged(rows, "document-sizes")
    counts = rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("rows"))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weight, share, most)
    blocks = counts.select("source", "size", F.ceil(F.col("rows") / BLOCK_ROWS).alias("blocks"))
    same_size = F.col("source").eqNullSafe(F.col("block_source")) & (F.col("size") == F.col("block_size"))
    dealt = rows.join(blocks.select(F.col("source").alias("block_source"), F.col("size").alias("block_size"), "blocks"),
                      same_size).select("id", "source", "size", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
    in_block = Window.partitionBy("source", "size", "block").orderBy("id")
    numbered = dealt.withColumn("number", F.row_number().over(in_block))
    in_source = Window.partitionBy("source").orderBy("size", "block")
    offsets = dealt.groupBy("source", "size", "block").agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("source").alias("at_source"), F.col("size").alias("at_size"), F.col("block").alias("at_block"),
        (F.sum("rows").over(in_source) - F.col("rows")).alias("before"))
    at = (F.col("source").eqNullSafe(F.col("at_source")) & (F.col("size") == F.col("at_size"))
          & (F.col("block") == F.col("at_block")))
    placed = numbered.join(offsets, at).withColumn("place", F.col("before") + F.col("number"))
    plan = _offsets(targets, counts, seed)
    return placed.join(plan, F.col("source").eqNullSafe(F.col("target_source"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        _crossed(F.col("place") - 1, F.col("place")).cast("int").alias("copies"))


def _crossed(before: Column, upto: Column) -> Column:
    """Integers that the source's sum crosses from one place to a later one."""
    return F.floor(upto * F.col("rate") + F.col("start")) - F.floor(before * F.col("rate") + F.col("start"))


def _offsets(targets: DataFrame, counts: DataFrame, seed: int) -> DataFrame:
    """``targets`` with each source's expected copies of a document, ``rate``, and its offset, ``start``.

    What an offset takes follows from how many documents of each size a source has (``counts``).
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.col("target_source"), F.lit(seed), F.col("draw")), F.lit(1_000_003)) / 1_000_003
    drawn = targets.withColumnRenamed("source", "target_source").select(
        "target_source", "source_size", "target", rate.alias("rate"),
        F.explode(F.sequence(F.lit(1), F.lit(OFFSETS))).alias("draw")).withColumn("start", draw)
    in_source = Window.partitionBy("source").orderBy("size")
    upto = counts.select("source", "size", "rows", F.sum("rows").over(in_source).alias("upto"))
    taken = F.sum(F.col("size") * _crossed(F.col("upto") - F.col("rows"), F.col("upto")))
    tried = drawn.join(upto, F.col("source").eqNullSafe(F.col("target_source"))).groupBy(
        "target_source", "source_size", "target", "rate", "draw", "start").agg(taken.alias("taken"))
    best = F.min(F.struct(F.abs(F.col("taken") - F.col("target")), "draw", "start"))["start"]
    return tried.groupBy("target_source", "source_size", "target", "rate").agg(best.alias("start"))
