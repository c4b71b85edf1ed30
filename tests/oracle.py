"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 3}g}")
    if isinstance(v, Decimal):
        return _norm(float(v), digits)
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    return v


def normalize(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_df, folder: str, sql: str, digits: int = 6, ordered_by: list[str] | None = None):
    """The Spark result and the DuckDB result hold the same rows (as multisets)."""
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert list(spark_df.columns) == d_cols, (spark_df.columns, d_cols)
    s, d = normalize(s_rows, digits), normalize(d_rows, digits)
    if s != d:
        only_s = list((s - d).items())[:5]
        only_d = list((d - s).items())[:5]
        raise AssertionError(f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; "
                             f"only in spark: {only_s}; only in duckdb: {only_d}")
    if ordered_by:
        idx = [spark_df.columns.index(c) for c in ordered_by]
        keys = [tuple(r[i] for i in idx) for r in s_rows]
        assert keys == sorted(keys, key=lambda k: tuple((x is not None, x) for x in k)), "rows out of order"
    return s_rows
