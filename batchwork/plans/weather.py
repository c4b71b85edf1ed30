"""Queries over the ``observations`` table of daily weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchwork.operators import weather as ops
from batchwork.plans.sql import run_sql, statement
from batchwork.sources.tables import read_table

WEATHER_ETL_SQL = """
SELECT station, date, value / 10.0 AS tmax FROM observations
WHERE qflag IS NULL AND observation = 'TMAX' AND starts_with(station, 'CA')
"""

DAILY_TEMP_RANGE_SQL = """
SELECT lo.station, lo.date, (hi.value - lo.value) / 10.0 AS range
FROM observations lo JOIN observations hi ON lo.station = hi.station AND lo.date = hi.date
WHERE lo.qflag IS NULL AND lo.observation = 'TMIN' AND hi.qflag IS NULL AND hi.observation = 'TMAX'
"""

WIDEST_TEMP_RANGE_SQL = f"""
SELECT date, station, range FROM (
  SELECT *, max(range) OVER (PARTITION BY date) AS top
  FROM ({DAILY_TEMP_RANGE_SQL}) WHERE range IS NOT NULL
) WHERE range = top ORDER BY date, station
"""


_READINGS_SQL = """
SELECT station, date, observation, avg(DISTINCT value) / 10 AS reading FROM observations
WHERE qflag IS NULL AND observation IN ('TMAX', 'TMIN', 'PRCP') AND value <> -9999 GROUP BY ALL
"""

STATION_MONTHLY_CLIMATE_SQL = f"""
SELECT station, left(date, 6) AS month,
       avg(reading) FILTER (observation = 'TMAX') AS tmax_mean, max(reading) FILTER (observation = 'TMAX') AS tmax_highest,
       count(*) FILTER (observation = 'TMAX') AS tmax_days,
       avg(reading) FILTER (observation = 'TMIN') AS tmin_mean, min(reading) FILTER (observation = 'TMIN') AS tmin_lowest,
       count(*) FILTER (observation = 'TMIN') AS tmin_days,
       sum(reading) FILTER (observation = 'PRCP') AS prcp_total, count(*) FILTER (observation = 'PRCP') AS prcp_days
FROM ({_READINGS_SQL}) GROUP BY ALL
"""

DRY_SPELLS_SQL = f"""
SELECT station, min(date) AS start_date, max(date) AS end_date, count(*) AS days FROM (
  SELECT station, date, day - CAST(row_number() OVER (PARTITION BY station ORDER BY day) AS INTEGER) AS run
  FROM (SELECT station, date, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day, reading FROM ({_READINGS_SQL})
        WHERE observation = 'PRCP')
  WHERE day IS NOT NULL AND reading < 1
) GROUP BY station, run
"""

def weather_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Unflagged daily maxima of Canadian stations in degrees Celsius."""
    return ops.weather_etl(read_table(spark, folder, "observations"))


def daily_temp_range(spark: SparkSession, folder: str) -> DataFrame:
    """Range of every unflagged TMIN x TMAX pair per station and day."""
    return ops.daily_temp_range(read_table(spark, folder, "observations"))


def widest_temp_range(spark: SparkSession, folder: str) -> DataFrame:
    """For each date, the station or stations with the widest range."""
    return ops.widest_temp_range(read_table(spark, folder, "observations"))


def widest_temp_range_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The widest-range job as one SQL statement over a view named ``observations``."""
    return run_sql(spark, statement("widest_temp_range"),
                   observations=read_table(spark, folder, "observations"))


def station_monthly_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and extreme temperatures and total rain of every station and month, with the days they rest on."""
    return ops.monthly_climate(read_table(spark, folder, "observations"))


def dry_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive days with less than 1 mm of rain at every station."""
    return ops.dry_spells(read_table(spark, folder, "observations"))
