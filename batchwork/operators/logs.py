"""Access-log jobs: parsing, quarantine, per-host traffic and its correlation.

Input rows are ``(file_name, line)``.  One host may send a large share of
all requests; per-host totals are hash aggregations with a partial step in
every map task, so the hot host costs one partial row per task.  The
correlation is a global aggregate over the per-host rows: each task folds
its hosts into a fixed-size buffer, and only those buffers meet at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwork.functions.logs import RESPONSE_LINE, is_log_line, log_fields, log_time, response_fields
from batchwork.functions.numbers import approx_distinct


def parse_access_logs(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """``(host, datetime, path, bytes)`` for every line of the accepted shape.

    Lines of any other shape are dropped (see :func:`rejected_lines`).  An
    impossible date keeps its row with a NULL ``datetime``.  ``keep`` names
    input columns to carry along in front.
    """
    accepted = lines.filter(is_log_line(F.col(line)))
    fields = accepted.select(*keep, log_fields(F.col(line)).alias("_f"))
    return fields.select(
        *keep,
        F.col("_f")[0].alias("host"),
        log_time(F.col("_f")[1]).alias("datetime"),
        F.col("_f")[2].alias("path"),
        F.col("_f")[3].try_cast("long").alias("bytes"),
    )


def rejected_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """The input rows whose line does not have the accepted shape, unchanged."""
    return lines.filter(~is_log_line(F.col(line)))


def host_traffic(requests: DataFrame, host: str = "host", size: str = "bytes") -> DataFrame:
    """``(host, requests, bytes)``: request count and exact byte total per host.

    ``bytes`` is NULL for a host none of whose rows has a byte count.
    """
    return requests.groupBy(host).agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.col(size).cast("long")).alias("bytes"))


def path_errors(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(path, requests, client_errors, server_errors, hosts)`` for every path with a failed request.

    ``hosts`` is the exact number of hosts whose requests failed.  Unlike :func:`parse_access_logs`, lines
    without a byte count are kept.  Counts are combined by path and host first, so that neither a hot path
    nor its hosts meet in one task.
    """
    fields = lines.filter(F.col(line).rlike(RESPONSE_LINE)).select(response_fields(F.col(line)).alias("_f"))
    status = F.col("_f")[2].try_cast("int")
    seen = fields.groupBy(F.col("_f")[1].alias("path"), F.col("_f")[0].alias("host")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status.between(500, 599)).alias("server_errors"))
    failed = F.col("client_errors") + F.col("server_errors") > 0
    return seen.groupBy("path").agg(
        F.sum("requests").alias("requests"), F.sum("client_errors").alias("client_errors"),
        F.sum("server_errors").alias("server_errors"), F.count_if(failed).alias("hosts")).filter("hosts > 0")


def pearson(df: DataFrame, x: str | Column, y: str | Column) -> DataFrame:
    """One row ``(r, r2)``: Pearson correlation of ``x`` and ``y`` over all rows, and its square.

    Both are NULL with fewer than two rows or when either column is
    constant.  Population covariance and standard deviations are merged with
    numerically stable updates, so large byte totals do not cancel out.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    stats = df.select(xc.cast("double").alias("_x"), yc.cast("double").alias("_y")).agg(
        F.covar_pop("_x", "_y").alias("_cov"),
        F.stddev_pop("_x").alias("_sx"),
        F.stddev_pop("_y").alias("_sy"),
        (F.min("_x") < F.max("_x")).alias("_x_varies"),
        (F.min("_y") < F.max("_y")).alias("_y_varies"),
    )
    # Merged deviations of a constant column may be slightly above zero, so its range decides.
    varies = F.col("_x_varies") & F.col("_y_varies") & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    r = F.when(varies, F.col("_cov") / (F.col("_sx") * F.col("_sy")))
    return stats.select(r.alias("r")).select("r", (F.col("r") * F.col("r")).alias("r2"))


def log_correlation(traffic: DataFrame) -> DataFrame:
    """Correlation across hosts of request count and byte total (a missing total counts as 0)."""
    return pearson(traffic, "requests", F.coalesce(F.col("bytes"), F.lit(0)))


def approx_distinct_hosts(requests: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One row: HyperLogLog sketch estimate of the number of distinct hosts."""
    return requests.agg(approx_distinct(F.col("host"), lg_config_k).alias("distinct_hosts"))


def approx_bytes_percentiles(requests: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """One row ``(n, p50, p90, p99)`` of response sizes; rank error at most ``n / accuracy``."""
    q = F.percentile_approx(F.col("bytes"), [0.5, 0.9, 0.99], accuracy)
    stats = requests.agg(F.count("bytes").alias("n"), q.alias("_q"))
    return stats.select("n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])
