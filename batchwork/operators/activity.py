"""Who is active when: distinct members of groups over trailing days, and how many visitors come back.

Both start from the distinct days or weeks of every member, so that repeated records change nothing and a hot
group or host is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECONDS_A_DAY = 86_400
TRAILING_DAYS = (1, 7, 28)


def utc_date(epoch_seconds: Column) -> Column:
    """The UTC date of epoch seconds written in ASCII digits; NULL for any other text."""
    seconds = F.when(epoch_seconds.rlike(r"^[0-9]+\z"), epoch_seconds.try_cast("long"))
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / SECONDS_A_DAY).try_cast("int"))


def active_members(seen: DataFrame, days: tuple[int, ...] = TRAILING_DAYS) -> DataFrame:
    """``(group, date, active_<n>d, ...)``: distinct members of the ``n`` days that end with each date.

    ``seen (group, member, date)`` may repeat rows.  Every date from a group's first to its last has a row.

    No member is copied to all the windows it counts in.  Seen on a date, a member starts to count then and stops
    ``n`` days later, unless it is seen again before.  The sum of starts and stops up to a date is its count.
    """
    by_member = Window.partitionBy("group", "member").orderBy("date")
    known = seen.dropna(subset=["group", "member", "date"]).select("group", "member", "date").distinct()
    spans = known.withColumn("again", F.lead("date").over(by_member))
    names = [f"active_{n}d" for n in days]
    # A member seen again before it would stop only counts from then on anew: one stop, one start, on the same date.
    events = spans.select("group", F.explode(F.array(
        F.struct("date", *[F.lit(1).alias(name) for name in names]),
        *[F.struct(F.least(F.date_add("date", n), "again").alias("date"),
                   *[F.lit(-1 if n == m else 0).alias(name) for m, name in zip(days, names, strict=True)]) for n in days],
    )).alias("event")).groupBy("group", "event.date").agg(*[F.sum(f"event.{name}").alias(name) for name in names])
    calendar = known.groupBy("group").agg(F.min("date").alias("first"), F.max("date").alias("last")).select(
        "group", F.explode(F.sequence("first", "last")).alias("date"))
    so_far = Window.partitionBy("group").orderBy("date")
    return calendar.join(events, ["group", "date"], "left").select(
        "group", "date", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in names])


def subreddit_active_authors(comments: DataFrame, unnamed: tuple[str, ...] = ("[deleted]",)) -> DataFrame:
    """``(subreddit, date, authors_1d, authors_7d, authors_28d)`` for all dates between a subreddit's first and last.

    Comments by ``unnamed`` authors are left out, as these stand for no one person.
    """
    seen = comments.filter(~F.col("author").isin(*unnamed)).select(
        F.col("subreddit").alias("group"), F.col("author").alias("member"), utc_date(F.col("created_utc")).alias("date"))
    return active_members(seen).select(
        F.col("group").alias("subreddit"), "date", *[F.col(f"active_{n}d").alias(f"authors_{n}d") for n in TRAILING_DAYS])


def visitor_retention(requests: DataFrame) -> DataFrame:
    """``(cohort_week, week, cohort_hosts, active_hosts, retention)``: how many of each week's new hosts come back.

    Weeks are named by their Monday.  Every cohort has a row for each week from its own to the last with a request.
    """
    day = F.to_date("datetime")
    hosts = requests.filter("datetime is not null").groupBy("host").agg(
        F.collect_set(F.date_sub(day, F.weekday(day))).alias("weeks"))
    cells = hosts.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")).groupBy(
        "cohort_week", "week").agg(F.count(F.lit(1)).alias("active_hosts"))
    # From here on there is one row for each pair of weeks at most.
    cohorts = cells.withColumn("last", F.max("week").over(Window.partitionBy())).filter("week = cohort_week").select(
        "cohort_week", F.col("active_hosts").alias("cohort_hosts"),
        F.explode(F.sequence("cohort_week", "last", F.expr("interval 7 days"))).alias("week"))
    active = F.coalesce("active_hosts", F.lit(0))
    return cohorts.join(cells, ["cohort_week", "week"], "left").select(
        "cohort_week", "week", "cohort_hosts", active.alias("active_hosts"), (active / F.col("cohort_hosts")).alias("retention"))
