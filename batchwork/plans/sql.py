"""Running SQL text over named DataFrames."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession


def statement(name: str) -> str:
    """The text of the SQL file ``name`` shipped beside this module."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def run_sql(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """Register every keyword argument as a temporary view of that name, then run ``text``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
