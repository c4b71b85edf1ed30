"""Reading the Parquet tables that the jobs start from.

A table folder holds one ``<name>.parquet`` file or directory per table.
Parquet gives the jobs column pruning and filter pushdown for free: only the
columns a job selects are read, and equality or range filters are checked
against row-group statistics before any row is decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
