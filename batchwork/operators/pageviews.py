"""Hourly page-view jobs: parsing dump lines, filtering pages, per-hour maxima.

Input rows are ``(file_name, line)``: one line of an hourly dump file
``pagecounts-YYYYMMDD-HHMMSS.gz``, whose name gives the hour.  Lines hold
``language title views size`` separated by spaces.

Scale notes.  There are only 24 hours a day, so grouping by hour gives few,
very large groups.  Per-hour maxima are hash aggregations with a partial
step in every map task, and the top-page queries use ``row_number`` /
``rank`` filters that Spark turns into a per-task group limit before the
shuffle: each task ships only its own leaders (and their ties) per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchwork.functions.numbers import approx_distinct

# Hour label of a dump file: pagecounts-20290701-120000.gz gives 20290701-12 (any extension).
HOUR_FROM_FILE = r"pagecounts-(\d{8}-\d{2})\d{4}(?:\.[^/]*)?$"
DIGITS = r"^[0-9]+\z"


def hour_from_file_name(file_name: Column) -> Column:
    """``YYYYMMDD-HH`` from a dump file name; NULL when the name has another form."""
    return F.nullif(F.regexp_extract(file_name, HOUR_FROM_FILE, 1), F.lit(""))


def legacy_hour_from_file_name(file_name: Column) -> Column:
    """The file name without its extension and without the last four characters of the stem.

    ``pagecounts-20290701-120000.gz`` gives ``pagecounts-20290701-12``: the
    label an earlier version of the job produced, prefix included.
    """
    stem = F.regexp_replace(file_name, r"\.[^.]*$", "")
    return stem.substr(F.lit(1), F.length(stem) - F.lit(4))


def _count(field: Column) -> Column:
    """A field as long when it consists of ASCII digits only, else NULL."""
    return F.when(field.rlike(DIGITS), field.try_cast("long"))


def parse_pagecounts(lines: DataFrame, line: str = "line", file_name: str = "file_name",
                     hour: Column | None = None) -> DataFrame:
    """``(hour, language, title, views, size)`` for every line with at least three fields.

    Fields are separated by runs of ASCII spaces; leading and trailing
    spaces are ignored.  ``views`` and ``size`` are NULL unless all digits.
    ``hour`` overrides how the hour label is derived from the file name.

    The split runs once per line: it is produced by a one-row generator, so
    the optimizer cannot copy the regex split into every later filter on
    language, title or views (which would split each line about six times).
    """
    hour_col = hour if hour is not None else hour_from_file_name(F.col(file_name))
    fields = F.split(F.btrim(F.col(line), F.lit(" ")), " +")
    parsed = lines.select(F.inline(F.array(F.struct(hour_col.alias("hour"), fields.alias("_f")))))
    return parsed.filter(F.size("_f") >= 3).select(
        "hour",
        F.get("_f", 0).alias("language"),
        F.get("_f", 1).alias("title"),
        _count(F.get("_f", 2)).alias("views"),
        _count(F.get("_f", 3)).alias("size"),
    )


def parse_hourly_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(hour, language, title, views, size)`` from lines that carry the hour as their first field.

    This is the ``hour language title views size`` layout of pre-joined
    dumps.  Fields are separated by runs of white space; lines with fewer
    than four fields are dropped, and counts that are not all digits are
    NULL, as in :func:`parse_pagecounts`.
    """
    blanks = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]+"
    fields = F.split(F.regexp_replace(F.col(line), f"^{blanks}|{blanks}$", ""), blanks)
    parsed = lines.select(F.inline(F.array(F.struct(fields.alias("_f")))))
    return parsed.filter(F.size("_f") >= 4).select(
        F.get("_f", 0).alias("hour"),
        F.get("_f", 1).alias("language"),
        F.get("_f", 2).alias("title"),
        _count(F.get("_f", 3)).alias("views"),
        _count(F.get("_f", 4)).alias("size"),
    )


def malformed_pagecount_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Input rows whose line has fewer than three fields: the quarantine side of the parser."""
    fields = F.split(F.btrim(F.col(line), F.lit(" ")), " +")
    return lines.filter(F.size(fields) < 3)


def filter_pages(pages: DataFrame, language: str = "en",
                 exclude_titles: tuple[str, ...] = ("Main_Page",),
                 exclude_prefixes: tuple[str, ...] = ("Special:",)) -> DataFrame:
    """``(hour, title, views)`` of one language, without excluded titles or prefixes.

    All comparisons are exact and case-sensitive; rows without a view count
    are dropped.
    """
    keep = (F.col("language") == language) & F.col("views").isNotNull()
    if exclude_titles:
        keep = keep & ~F.col("title").isin(*exclude_titles)
    for prefix in exclude_prefixes:
        keep = keep & ~F.col("title").startswith(prefix)
    return pages.filter(keep).select("hour", "title", "views")


def hourly_peak_views(pages: DataFrame) -> DataFrame:
    """``(hour, views)``: the largest view count of every hour, ordered by hour."""
    return pages.groupBy("hour").agg(F.max("views").alias("views")).orderBy("hour")


def hourly_top_page(pages: DataFrame) -> DataFrame:
    """``(hour, title, views)``: one most-viewed page per hour, the greatest title among ties."""
    best = Window.partitionBy("hour").orderBy(F.desc("views"), F.desc("title"))
    top = pages.withColumn("_pick", F.row_number().over(best)).filter(F.col("_pick") == 1)
    return top.select("hour", "title", "views").orderBy("hour")


def top_per_group(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Every row whose ``value`` equals the maximum of its group (all ties kept).

    Rows with a NULL key or value are dropped first, so that an all-NULL
    group cannot rank first.
    """
    present = df
    for c in [*keys, value]:
        present = present.filter(F.col(c).isNotNull())
    window = Window.partitionBy(*keys).orderBy(F.desc(value))
    return present.withColumn("_rank", F.rank().over(window)).filter(F.col("_rank") == 1).drop("_rank")


def hourly_top_page_ties(pages: DataFrame) -> DataFrame:
    """``(hour, title, views)``: every row tied for its hour's maximum, ordered by hour and title."""
    return top_per_group(pages, ["hour"], "views").select("hour", "title", "views").orderBy("hour", "title")


def approx_distinct_titles(pages: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``(hour, distinct_titles)``: HyperLogLog sketch estimate of distinct titles per hour."""
    return pages.groupBy("hour").agg(approx_distinct(F.col("title"), lg_config_k).alias("distinct_titles"))


def daily_views(pages: DataFrame) -> DataFrame:
    """``(date, language, title, views, hours, previous_views)``: every page's views of a day.

    ``hours`` counts the hours with a line for the page; ``previous_views`` are its views on the calendar day
    before, NULL if it had no line then.  Lines without an hour or a count are left out.
    """
    hourly = pages.filter(F.col("hour").isNotNull() & F.col("views").isNotNull()).groupBy("hour", "language", "title").agg(
        F.sum("views").alias("views"))
    daily = hourly.groupBy(F.substring("hour", 1, 8).alias("date"), "language", "title").agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("hours"))
    # A page has one row a day here, so the day before is at most one row back.
    day = F.try_to_date("date", "yyyyMMdd")
    in_order = Window.partitionBy("language", "title").orderBy(day)
    before = F.lag(F.struct(day.alias("day"), "views")).over(in_order)
    return daily.withColumn("_before", before).select(
        "date", "language", "title", "views", "hours",
        F.when(F.col("_before.day") == F.date_sub(day, 1), F.col("_before.views")).alias("previous_views"))


def trending_pages(pages: DataFrame, top: int = 20, usual_days: int = 7) -> DataFrame:
    """``(date, rank, title, views, usual_views, growth)``: the pages that grew most over the days before.

    ``usual_views`` is the mean of a page's views on the ``usual_days`` calendar days before; days without a
    line count as 0.  Dates are ranked only if all these days are in ``pages``, as missing dumps would look like
    growth.  Pages of equal growth share a rank, so there can be more than ``top``.
    """
    day = F.unix_date(F.try_to_date(F.substring("hour", 1, 8), "yyyyMMdd"))
    daily = pages.groupBy(F.substring("hour", 1, 8).alias("date"), day.alias("day"), "title").agg(
        F.sum("views").alias("views")).filter("day is not null")
    # One row for each date: small enough for one task, however many pages there are.
    before = Window.orderBy("day").rangeBetween(-usual_days, -1)
    complete = pages.select(day.alias("day")).distinct().filter("day is not null").withColumn(
        "_days", F.count(F.lit(1)).over(before)).filter(F.col("_days") == usual_days).select("day")
    lately = F.coalesce(F.sum("views").over(Window.partitionBy("title").orderBy("day").rangeBetween(-usual_days, -1)), F.lit(0))
    # Whole numbers keep ties exact.
    grown = daily.withColumn("_lately", lately).withColumn("_growth", usual_days * F.col("views") - F.col("_lately")).filter(
        "_growth > 0").join(complete, "day", "left_semi")
    ranked = grown.withColumn("rank", F.rank().over(Window.partitionBy("date").orderBy(F.desc("_growth"))))
    return ranked.filter(F.col("rank") <= top).select(
        "date", "rank", "title", "views", (F.col("_lately") / usual_days).alias("usual_views"),
        (F.col("_growth") / usual_days).alias("growth"))
