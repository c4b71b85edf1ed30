"""Writers for text lines, JSON, CSV, routed outputs and paths.

Every writer takes ``mode`` and refuses an existing output by default;
overwriting must be asked for.  Sorted results keep their order across the
part files (part-00000 holds the smallest keys) because Spark writes each
range partition of a global sort to its own file.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwork.session import scratch_path


def _columns(df: DataFrame, columns) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in (columns or df.columns)]


def write_lines(df: DataFrame, path: str, template: str, columns=None, order_by=None,
                mode: str = "errorifexists", compression: str | None = None, files: int | None = None) -> None:
    """Write one ``template % row`` text line per row (``printf``-style, e.g. ``"%s %d"``).

    ``order_by`` sorts the lines across all files (part-00000 holds the
    smallest keys); ``files`` fixes the number of output files, by range
    partitioning on ``order_by`` when given.
    """
    if order_by:
        keys = [order_by] if isinstance(order_by, str) else list(order_by)
        df = (df.repartitionByRange(files, *keys) if files else df.orderBy(*keys)).sortWithinPartitions(*keys)
    elif files is not None:
        df = df.repartition(files)
    lines = df.select(F.format_string(template, *_columns(df, columns)).alias("value"))
    writer = lines.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def json_array(columns) -> Column:
    """A JSON array of the given columns' values, e.g. ``["news",1.0]``; NULL becomes ``null``."""
    return F.to_json(F.array(*[c.cast("variant") for c in columns]))


def write_json_arrays(df: DataFrame, path: str, columns=None, mode: str = "errorifexists",
                      compression: str | None = None) -> None:
    """Write each row as one positional JSON array per line."""
    lines = df.select(json_array(_columns(df, columns)).alias("value"))
    writer = lines.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists", compression: str | None = "gzip") -> None:
    """Write each row as one JSON object per line, gzip-compressed by default."""
    df.write.mode(mode).json(path, compression=compression)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", compression: str | None = None) -> None:
    """Write headerless CSV with all blanks kept, plain or compressed (e.g. ``compression="gzip"``)."""
    df.write.mode(mode).csv(path, header=False, compression=compression, ignoreLeadingWhiteSpace=False,
                            ignoreTrailingWhiteSpace=False)


def write_routes(df: DataFrame, path: str, routes: Iterable[str], route: str = "route", columns=None,
                 mode: str = "errorifexists") -> None:
    """Write each row as a JSON array under ``path/<its route>/``, with one pass over the input.

    ``routes`` names all routes.  The lines of all are first written to the shared checkpoint
    folder in a single job, and then copied to their folders.
    """
    payload = [c for c in (columns or df.columns) if c != route]
    spark, staging = df.sparkSession, scratch_path(df.sparkSession, "routes")
    df.select(F.col(route), json_array(_columns(df, payload)).alias("value")).write.partitionBy(route).parquet(staging)
    staged = spark.read.schema(f"value string, {route} string").parquet(staging)
    for name in routes:
        staged.filter(F.col(route) == name).select("value").write.mode(mode).text(f"{path.rstrip('/')}/{name}")


def read_routes(spark: SparkSession, path: str, routes: Iterable[str]) -> DataFrame:
    """``(route, fields)`` of every line under ``path/<route>/``, the array's values as strings."""
    parts = [spark.read.text(f"{path.rstrip('/')}/{name}").select(
        F.lit(name).alias("route"), F.from_json("value", "array<string>").alias("fields")) for name in routes]
    return reduce(DataFrame.unionByName, parts)


def write_path(path_rows: DataFrame, out: str, mode: str = "errorifexists") -> None:
    """Write a path as one text file under ``out/path``, one node per line in step order."""
    single = path_rows.coalesce(1).sortWithinPartitions("step")
    single.select(F.col("node").cast("string").alias("value")).write.mode(mode).text(f"{out.rstrip('/')}/path")
