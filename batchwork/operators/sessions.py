"""Visits of hosts to a site: their requests between pauses, and the steps from page to page.

Requests of one host within a slot as long as the greatest pause always belong together.  So requests
are combined by host and slot first, in every task that has some, and only slots are put in order.
However many requests a host sends, it has at most 48 slots of half an hour a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAUSE_MINUTES = 30


def _slot(minutes: int) -> Column:
    return F.window("datetime", f"{minutes} minutes")["start"].alias("slot")


def _pauses(previous: Column, at: Column, minutes: int) -> Column:
    """Whether a new visit starts at a time, given the time of the request before."""
    return previous.isNull() | (at > previous + F.make_dt_interval(mins=F.lit(minutes)))


def host_sessions(requests: DataFrame, minutes: int = PAUSE_MINUTES) -> DataFrame:
    """``(host, session_start, session_end, requests, bytes)``, one row per visit.

    A visit ends where more than ``minutes`` pass without a request.  Requests without a ``datetime`` are
    left out.
    """
    slots = requests.filter("datetime is not null").groupBy("host", _slot(minutes)).agg(
        F.min("datetime").alias("first"), F.max("datetime").alias("last"), F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").alias("bytes"))
    in_order = Window.partitionBy("host").orderBy("slot")
    starts = _pauses(F.lag("last").over(in_order), F.col("first"), minutes).cast("int")
    return slots.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_order)).groupBy(
        "host", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("requests").alias("requests"),
        F.sum("bytes").alias("bytes")).drop("session")


def next_pages(requests: DataFrame, minutes: int = PAUSE_MINUTES) -> DataFrame:
    """``(from_path, to_path, steps, hosts, share)``: which page follows which within a visit.

    Requests at the same time are in code-point order of their paths.  ``share`` is the part of all steps
    from ``from_path``.
    """
    in_slot = Window.partitionBy("host", "slot").orderBy("datetime", "path")
    whole_slot = in_slot.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Steps within slots and between them both start here, so that requests are parsed and shuffled once.
    known = requests.filter("datetime is not null").select("host", _slot(minutes), "datetime", "path").select(
        "host", "datetime", "path", F.lag("datetime").over(in_slot).alias("before"), F.lag("path").over(in_slot).alias("from_path"),
        F.last("datetime").over(whole_slot).alias("last"), F.last("path").over(whole_slot).alias("last_path"))
    inside = known.filter("before is not null").select("host", "from_path", "path")
    # From the last request of a slot to the first of the next one.
    in_order = Window.partitionBy("host").orderBy("datetime")
    between = known.filter("before is null").select(
        "host", "datetime", "path",
        F.lag("last").over(in_order).alias("before"), F.lag("last_path").over(in_order).alias("from_path")).filter(
        ~_pauses(F.col("before"), F.col("datetime"), minutes)).select("host", "from_path", "path")
    by_host = inside.unionByName(between).groupBy("from_path", F.col("path").alias("to_path"), "host").agg(
        F.count(F.lit(1)).alias("steps"))
    steps = by_host.groupBy("from_path", "to_path").agg(F.sum("steps").alias("steps"), F.count(F.lit(1)).alias("hosts"))
    leaving = by_host.groupBy("from_path").agg(F.sum("steps").alias("leaving"))
    return steps.join(leaving, "from_path").select(
        "from_path", "to_path", "steps", "hosts", (F.col("steps") / F.col("leaving")).alias("share"))
