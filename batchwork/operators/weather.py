"""Daily weather jobs: filtered extracts and daily temperature ranges.

Input rows are observations ``(station, date, observation, value, mflag,
qflag, sflag, obstime)`` with values in tenths of a unit.  A non-NULL
``qflag`` marks a reading that failed a quality check.

Scale notes.  The range join pairs readings of one station and day, so its
keys are many and small.  The widest range per day never forms the pairs:
it aggregates each station-day's extremes, and groups by date (a handful of
very large groups) only after that, where the ``rank() == 1`` filter
becomes a per-task group limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchwork.operators.pageviews import top_per_group


def valid_observations(obs: DataFrame, element: str, prefix: str | None = None) -> DataFrame:
    """Unflagged readings of one element, optionally for stations starting with ``prefix``."""
    keep = F.col("qflag").isNull() & (F.col("observation") == element)
    if prefix is not None:
        keep = keep & F.col("station").startswith(prefix)
    return obs.filter(keep)


def weather_etl(obs: DataFrame, prefix: str = "CA", element: str = "TMAX") -> DataFrame:
    """``(station, date, tmax)``: unflagged readings of one element in whole units (value / 10)."""
    rows = valid_observations(obs, element, prefix)
    return rows.select("station", "date", (F.col("value") / F.lit(10.0)).alias("tmax"))


def daily_temp_range(obs: DataFrame) -> DataFrame:
    """``(station, date, range)`` for every unflagged TMIN x TMAX pair of a station-day.

    m minimum and n maximum readings of one station-day give m x n rows; a
    station-day missing either side gives none.  ``range`` is
    ``(max - min) / 10``, NULL when either value is NULL; negative ranges
    stay.  Both sides are pruned to four columns at the scan.
    """
    lo = valid_observations(obs, "TMIN").select("station", "date", F.col("value").alias("_lo"))
    hi = valid_observations(obs, "TMAX").select("station", "date", F.col("value").alias("_hi"))
    pairs = lo.join(hi, ["station", "date"], "inner")
    return pairs.select("station", "date", ((F.col("_hi") - F.col("_lo")) / F.lit(10.0)).alias("range"))


def station_day_extremes(obs: DataFrame) -> DataFrame:
    """``(station, date, hi, n_hi, lo, n_lo)``: each station-day's highest unflagged TMAX and lowest TMIN.

    ``n_hi`` and ``n_lo`` count the readings equal to those extremes.  Two
    hash aggregations (readings counted per value, then per station-day),
    both combining inside each map task; NULL values are ignored.
    """
    readings = obs.filter(F.col("qflag").isNull() & F.col("observation").isin("TMIN", "TMAX")
                          & F.col("value").isNotNull())
    counted = readings.groupBy("station", "date", "observation", "value").agg(F.count(F.lit(1)).alias("n"))
    is_hi, is_lo = F.col("observation") == "TMAX", F.col("observation") == "TMIN"
    return counted.groupBy("station", "date").agg(
        F.max(F.when(is_hi, F.col("value"))).alias("hi"),
        F.max_by(F.when(is_hi, F.col("n")), F.when(is_hi, F.col("value"))).alias("n_hi"),
        F.min(F.when(is_lo, F.col("value"))).alias("lo"),
        F.min_by(F.when(is_lo, F.col("n")), F.when(is_lo, F.col("value"))).alias("n_lo"),
    )


def widest_temp_range(obs: DataFrame) -> DataFrame:
    """``(date, station, range)``: every pair whose range equals its date's widest, by date and station.

    The result equals ranking all TMIN x TMAX pairs of :func:`daily_temp_range`,
    without forming them: a station-day's widest pair is always its highest
    TMAX with its lowest TMIN, and it occurs ``n_hi * n_lo`` times.  So one
    scan and two partial aggregations find each station-day's widest range,
    a per-task-limited ranking keeps each date's winners, and only the
    winning rows are generated.
    """
    days = station_day_extremes(obs).filter(F.col("hi").isNotNull() & F.col("lo").isNotNull())
    ranged = days.select("date", "station",
                         ((F.col("hi").cast("long") - F.col("lo").cast("long")) / F.lit(10.0)).alias("range"),
                         (F.col("n_hi") * F.col("n_lo")).alias("_copies"))
    winners = top_per_group(ranged, ["date"], "range")
    copies = winners.select("date", "station", "range", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return copies.select("date", "station", "range").orderBy("date", "station")


def daily_readings(obs: DataFrame, *elements: str, missing: int = -9999) -> DataFrame:
    """``(station, date, observation, reading)``: one reading per station, day and element, in whole units.

    The mean of the different unflagged values of the day, so repeated rows change nothing; ``missing`` and
    NULL are no values.
    """
    rows = obs.filter(F.col("qflag").isNull() & F.col("observation").isin(*elements) & (F.col("value") != missing))
    return rows.select("station", "date", "observation", "value").distinct().groupBy(
        "station", "date", "observation").agg((F.sum(F.col("value").cast("long")) / F.count("value") / 10).alias("reading"))


def monthly_climate(obs: DataFrame) -> DataFrame:
    """One row per station and month with a reading: mean and extreme temperatures, rain, and days of each.

    An element without readings in the month has 0 days and NULL in its other columns.
    """
    readings = daily_readings(obs, "TMAX", "TMIN", "PRCP")
    high, low, rain = (F.when(F.col("observation") == e, F.col("reading")) for e in ("TMAX", "TMIN", "PRCP"))
    return readings.groupBy("station", F.substring("date", 1, 6).alias("month")).agg(
        F.avg(high).alias("tmax_mean"), F.max(high).alias("tmax_highest"), F.count(high).alias("tmax_days"),
        F.avg(low).alias("tmin_mean"), F.min(low).alias("tmin_lowest"), F.count(low).alias("tmin_days"),
        F.sum(rain).alias("prcp_total"), F.count(rain).alias("prcp_days"))


def dry_spells(obs: DataFrame, below: float = 1.0) -> DataFrame:
    """``(station, start_date, end_date, days)``: runs of consecutive days with less than ``below`` mm of rain.

    A day without a reading ends a run; days that the calendar lacks don't count.  A station has one row a day
    here, so its days fit one task.
    """
    dry = daily_readings(obs, "PRCP").filter(F.col("reading") < below).withColumn("day", F.try_to_date("date", "yyyyMMdd"))
    in_order = Window.partitionBy("station").orderBy("day")
    # Within a run, the day and its number grow alike.
    numbered = dry.filter("day is not null").withColumn("run", F.date_sub("day", F.row_number().over(in_order)))
    return numbered.groupBy("station", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("days")).drop("run")
