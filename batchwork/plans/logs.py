"""Queries over ``access_log_lines`` (file_name, line) and the keyed ``log_table``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwork.operators import activity, keyed, logs as ops, sessions
from batchwork.session import scratch_path
from batchwork.sinks.keyed import write_keyed
from batchwork.sources.tables import read_table

# Whole-line shape of an accepted log line in DuckDB (RE2) syntax; \S is ASCII-blank based there,
# and the tables hold ASCII log lines only.
_LOG_RE = r"""'^(\S+) - - \[(\S+) [+-][0-9]+\] "[A-Z]+ (\S+) HTTP/[0-9]\.[0-9]" [0-9]+ ([0-9]+)$'"""

# Accepted lines with their source columns kept.
PARSED_LINES_SQL = f"""
SELECT file_name, line,
       regexp_extract(line, {_LOG_RE}, 1) AS host,
       try_strptime(regexp_extract(line, {_LOG_RE}, 2), '%d/%b/%Y:%H:%M:%S') AS datetime,
       regexp_extract(line, {_LOG_RE}, 3) AS path,
       TRY_CAST(regexp_extract(line, {_LOG_RE}, 4) AS BIGINT) AS bytes
FROM access_log_lines WHERE regexp_matches(line, {_LOG_RE})
"""

PARSE_ACCESS_LOGS_SQL = f"SELECT host, datetime, path, bytes FROM ({PARSED_LINES_SQL})"

REJECTED_LOG_LINES_SQL = f"""
SELECT file_name, line FROM access_log_lines WHERE NOT regexp_matches(line, {_LOG_RE})
"""

HOST_TRAFFIC_SQL = f"""
SELECT host, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
FROM ({PARSE_ACCESS_LOGS_SQL}) GROUP BY host
"""

_SESSIONS_SQL = f"""
SELECT *, sum(starts) OVER (PARTITION BY host ORDER BY datetime, path ROWS UNBOUNDED PRECEDING) AS session FROM (
  SELECT *, CASE WHEN datetime <= lag(datetime) OVER (PARTITION BY host ORDER BY datetime, path) + INTERVAL 30 MINUTE
                 THEN 0 ELSE 1 END AS starts
  FROM ({PARSE_ACCESS_LOGS_SQL}) WHERE datetime IS NOT NULL
)
"""

HOST_SESSIONS_SQL = f"""
SELECT host, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS bytes
FROM ({_SESSIONS_SQL}) GROUP BY host, session
"""

NEXT_PAGES_SQL = f"""
SELECT from_path, to_path, count(*) AS steps, count(DISTINCT host) AS hosts,
       count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share
FROM (SELECT host, path AS to_path, lag(path) OVER (PARTITION BY host, session ORDER BY datetime, path) AS from_path
      FROM ({_SESSIONS_SQL}))
WHERE from_path IS NOT NULL GROUP BY from_path, to_path
"""

VISITOR_RETENTION_SQL = f"""
WITH seen AS (SELECT DISTINCT host, CAST(date_trunc('week', datetime) AS DATE) AS week
              FROM ({PARSE_ACCESS_LOGS_SQL}) WHERE datetime IS NOT NULL),
hosts AS (SELECT host, min(week) AS cohort_week FROM seen GROUP BY host),
cohorts AS (SELECT cohort_week, count(*) AS cohort_hosts FROM hosts GROUP BY cohort_week),
grid AS (SELECT *, CAST(unnest(generate_series(cohort_week, (SELECT max(week) FROM seen), INTERVAL 7 DAY)) AS DATE) AS week
         FROM cohorts)
SELECT g.cohort_week, g.week, g.cohort_hosts, count(s.host) AS active_hosts, count(s.host) / g.cohort_hosts AS retention
FROM grid g LEFT JOIN (SELECT * FROM seen JOIN hosts USING (host)) s USING (cohort_week, week)
GROUP BY g.cohort_week, g.week, g.cohort_hosts
"""

_RESPONSE_RE = _LOG_RE.replace(' [0-9]+ ([0-9]+)$', ' ([0-9]+) ([0-9]+|-)$')

PATH_ERRORS_SQL = f"""
SELECT path, count(*) AS requests, count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       count(DISTINCT host) FILTER (WHERE status BETWEEN 400 AND 599) AS hosts
FROM (SELECT regexp_extract(line, {_RESPONSE_RE}, 1) AS host, regexp_extract(line, {_RESPONSE_RE}, 3) AS path,
             TRY_CAST(regexp_extract(line, {_RESPONSE_RE}, 4) AS INTEGER) AS status
      FROM access_log_lines WHERE regexp_matches(line, {_RESPONSE_RE}))
GROUP BY path HAVING hosts > 0
"""

_PEARSON = """
SELECT CASE WHEN sx > 0 AND sy > 0 THEN cov / (sx * sy) END AS r,
       CASE WHEN sx > 0 AND sy > 0 THEN (cov / (sx * sy)) * (cov / (sx * sy)) END AS r2
FROM (SELECT covar_pop(x, y) AS cov, stddev_pop(x) AS sx, stddev_pop(y) AS sy FROM per_host)
"""

LOG_CORRELATION_SQL = f"""
WITH per_host AS (
  SELECT CAST(requests AS DOUBLE) AS x, CAST(coalesce(bytes, 0) AS DOUBLE) AS y FROM ({HOST_TRAFFIC_SQL})
)
{_PEARSON}
"""

HOST_TRAFFIC_FROM_TABLE_SQL = """
SELECT host, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes FROM log_table GROUP BY host
"""

LOG_CORRELATION_FROM_TABLE_SQL = f"""
WITH per_host AS (
  SELECT CAST(requests AS DOUBLE) AS x, CAST(coalesce(bytes, 0) AS DOUBLE) AS y
  FROM ({HOST_TRAFFIC_FROM_TABLE_SQL})
)
{_PEARSON}
"""

TOTAL_BYTES_SQL = "SELECT CAST(sum(bytes) AS BIGINT) AS total_bytes FROM log_table"

KEYED_UPSERT_SQL = """
WITH latest AS (
  SELECT id, host, datetime, path, bytes FROM (
    SELECT *, row_number() OVER (PARTITION BY host, id ORDER BY written_at DESC NULLS LAST,
        bytes DESC NULLS LAST, path DESC NULLS LAST, datetime DESC NULLS LAST) AS pick
    FROM log_upserts
  ) WHERE pick = 1
)
SELECT t.* FROM log_table t ANTI JOIN latest l ON t.host = l.host AND t.id = l.id
UNION ALL
SELECT * FROM latest
"""

TOTAL_BYTES_AFTER_UPSERT_SQL = f"""
SELECT CAST(sum(bytes) AS BIGINT) AS total_bytes FROM ({KEYED_UPSERT_SQL})
"""

KEYED_LOOKUP_HOST = "gw1.proxy-alpha.example.net"

KEYED_LOOKUP_SQL = f"SELECT * FROM log_table WHERE host = '{KEYED_LOOKUP_HOST}'"


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return ops.parse_access_logs(read_table(spark, folder, "access_log_lines"))


def parse_access_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Host, wall-clock time, path and bytes of every line of the accepted shape."""
    return _requests(spark, folder)


def rejected_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Input rows whose line the parser rejects."""
    return ops.rejected_lines(read_table(spark, folder, "access_log_lines"))


def host_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and total bytes per host."""
    return ops.host_traffic(_requests(spark, folder))


def log_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation across hosts of request count and total bytes."""
    return ops.log_correlation(ops.host_traffic(_requests(spark, folder)))


def approx_distinct_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct requesting hosts."""
    return ops.approx_distinct_hosts(_requests(spark, folder))


def approx_bytes_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response bytes."""
    return ops.approx_bytes_percentiles(_requests(spark, folder))


def host_traffic_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and total bytes per host of the keyed log table."""
    return ops.host_traffic(read_table(spark, folder, "log_table"))


def log_correlation_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """Request-count versus bytes correlation across the hosts of the keyed log table."""
    return ops.log_correlation(ops.host_traffic(read_table(spark, folder, "log_table")))


def total_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes served over the whole keyed log table."""
    table = read_table(spark, folder, "log_table")
    return table.agg(F.sum(F.col("bytes").cast("long")).alias("total_bytes"))


def keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed log table after merging the ``log_upserts`` batch by (host, id)."""
    return keyed.upsert(read_table(spark, folder, "log_table"), read_table(spark, folder, "log_upserts"))


def total_bytes_after_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes served over the keyed log table after the upsert."""
    merged = keyed_upsert(spark, folder)
    return merged.agg(F.sum(F.col("bytes").cast("long")).alias("total_bytes"))


def keyed_lookup(spark: SparkSession, folder: str, host: str = KEYED_LOOKUP_HOST) -> DataFrame:
    """All rows of one host in the keyed log table."""
    return keyed.lookup_host(read_table(spark, folder, "log_table"), host)


def load_access_logs(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Parse the log lines, give each request a random UUID, write a keyed table and read it back.

    ``target`` defaults to a new folder under the checkpoint root; an
    existing table there is never overwritten.
    """
    target = target or scratch_path(spark, "access-log-table")
    write_keyed(_requests(spark, folder), target, random_id="id")
    return spark.read.parquet(target).select("id", "host", "datetime", "path", "bytes")


def host_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of every host, which end after 30 minutes without a request."""
    return sessions.host_sessions(_requests(spark, folder))


def next_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which page follows which within a visit, how often and for how many hosts."""
    return sessions.next_pages(_requests(spark, folder))


def path_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Paths with failed requests: how many, of which kind, and for how many hosts."""
    return ops.path_errors(read_table(spark, folder, "access_log_lines"))


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each week's new hosts are active again in every later week."""
    return activity.visitor_retention(_requests(spark, folder))
