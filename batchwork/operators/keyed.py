"""Keyed log tables: request ids, upserts by key, and lookups.

A keyed table holds one row per key ``(host, id)``.  On disk it is Parquet
partitioned by a hash bucket of the host (see
:func:`batchwork.sinks.keyed.write_keyed`), so all rows of a host sit in one
bucket folder, sorted by host, and a lookup by host reads one folder and
skips row groups by their host statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets of the host column in a keyed table.
DEFAULT_BUCKETS = 64
BUCKET_COLUMN = "host_bucket"
# Rows produced from one group of identical input lines per generated chunk.
_CHUNK = 100_000


def host_bucket(host: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket number of a host: a 64-bit hash modulo the bucket count."""
    return F.pmod(F.xxhash64(host), F.lit(buckets)).cast("int")


def with_random_ids(rows: DataFrame) -> DataFrame:
    """Prefix a random version-4 UUID ``id`` to every row.

    Ids differ between runs, so identical requests stay distinct and a reload
    never reuses earlier keys.  Because the ids are random, the result must be
    written once and read back rather than recomputed, and nothing may be
    partitioned by the ids before they are stored: to write a keyed table,
    prefer :func:`batchwork.sinks.keyed.write_keyed` with ``random_id="id"``,
    which draws the ids after its shuffle.
    """
    return rows.select(F.expr("uuid()").alias("id"), *rows.columns)


def content_id(*parts: Column) -> Column:
    """A UUID-shaped id from a SHA-256 of the given parts (separated by U+0000)."""
    digest = F.sha2(F.concat_ws("\u0000", *[p.cast("string") for p in parts]), 256)
    return F.concat_ws("-", *[F.substring(digest, start, length)
                              for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def occurrences(lines: DataFrame, keys: tuple[str, ...] = ("file_name", "line")) -> DataFrame:
    """The input rows again, each with ``occurrence``: its 1-based number among identical rows.

    Identical rows are indistinguishable, so numbering them needs no order:
    the rows are counted per distinct value and regenerated with numbers
    1..count.  The regeneration is cut into chunks of at most 100,000
    numbers that are spread across tasks, so a line repeated millions of
    times does not load one task.
    """
    counts = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    chunks = counts.select(*keys, "_n", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / _CHUNK).cast("long"))).alias("_chunk"))
    spread = chunks.repartition(*keys, "_chunk")
    first = F.col("_chunk") * _CHUNK + 1
    last = F.least(F.col("_n"), (F.col("_chunk") + 1) * _CHUNK)
    return spread.select(*keys, F.explode(F.sequence(first, last)).alias("occurrence"))


def line_key(source: tuple[str, ...] = ("file_name", "line")) -> Column:
    """A 64-bit key of a source line, for counting its copies across batches."""
    return F.xxhash64(*source).alias("line_key")


def with_content_ids(parsed: DataFrame, source: tuple[str, ...] = ("file_name", "line"),
                     earlier: DataFrame | None = None) -> DataFrame:
    """Replace the ``source`` columns of parsed rows by an ``id`` fixed by their content.

    The id hashes the file name, the line and the line's occurrence number
    among identical lines of its file, so two runs over the same files give
    the same ids while identical lines still get distinct ones.  ``earlier``
    says how many copies former batches had, as ``(line_key, copies)`` with one
    row per key; numbering goes on from there.
    """
    numbered = occurrences(parsed, tuple(parsed.columns))
    payload = [c for c in parsed.columns if c not in source]
    number = F.col("occurrence")
    if earlier is not None:
        numbered = numbered.withColumn("line_key", line_key(source)).join(earlier, "line_key", "left")
        number = number + F.coalesce("copies", F.lit(0))
    return numbered.select(content_id(*[F.col(c) for c in source], number).alias("id"), *payload)


def latest_per_key(batch: DataFrame, keys: tuple[str, ...] = ("host", "id"),
                   order: tuple[str, ...] = ("written_at", "bytes", "path", "datetime")) -> DataFrame:
    """One row per key: the greatest by ``order``, each descending with NULL lowest."""
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return batch.withColumn("_pick", F.row_number().over(window)).filter(F.col("_pick") == 1).drop("_pick")


def upsert(table: DataFrame, batch: DataFrame, keys: tuple[str, ...] = ("host", "id"),
           order: tuple[str, ...] = ("written_at", "bytes", "path", "datetime")) -> DataFrame:
    """``table`` with every key of ``batch`` replaced or added by that key's latest batch row.

    Rows of ``table`` whose key is not in the batch are kept unchanged.
    Applying the same batch to the result again changes nothing.  The batch
    is usually far smaller than the table; the anti-join then runs as a
    broadcast once adaptive execution has measured the batch keys.
    """
    latest = latest_per_key(batch, keys, order).select(*table.columns)
    kept = table.join(latest.select(*keys), list(keys), "left_anti").select(*table.columns)
    return kept.unionByName(latest)


def lookup(table: DataFrame, **key) -> DataFrame:
    """Rows of ``table`` whose columns equal the given values exactly.

    On a keyed table written by :func:`batchwork.sinks.keyed.write_keyed`,
    pass ``host_bucket=host_bucket(lit(host))`` as well (or use
    :func:`lookup_host`) so that only one bucket folder is listed.
    """
    cond = F.lit(True)
    for name, value in key.items():
        cond = cond & (F.col(name) == (value if isinstance(value, Column) else F.lit(value)))
    return table.filter(cond)


def lookup_host(table: DataFrame, host: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """All rows of one host, pruning to its bucket when the table has a bucket column."""
    if BUCKET_COLUMN in table.columns:
        rows = lookup(table, **{BUCKET_COLUMN: host_bucket(F.lit(host), buckets), "host": host})
        return rows.drop(BUCKET_COLUMN)
    return lookup(table, host=host)
