"""Compare a Spark job's result with a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = (
    "deployments",
    "logger_readings",
    "calibration_runs",
    "tank_readings",
    "reference_samples",
    "position_fixes",
    "sites",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row, key_idx):
    return tuple(
        (0, "") if row[i] is None else (1, str(row[i]) if isinstance(row[i], (datetime, date)) else row[i])
        for i in key_idx
    )


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, tables_dir: str, sql: str, keys: list[str], rel=1e-9, abs_=1e-9):
    s_cols = spark_df.columns
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    assert d_cols == s_cols, f"columns differ: spark {s_cols} duckdb {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} duckdb {len(d_rows)}"
    key_idx = [s_cols.index(k) for k in keys]
    s_sorted = sorted(s_rows, key=lambda r: _key(r, key_idx))
    d_sorted = sorted(d_rows, key=lambda r: _key(r, key_idx))
    bad = []
    for s, d in zip(s_sorted, d_sorted):
        for c, a, b in zip(s_cols, s, d):
            if not same_value(a, b, rel, abs_):
                bad.append((c, a, b, s))
                break
        if len(bad) >= 5:
            break
    assert not bad, "values differ (column, spark, duckdb, row):\n" + "\n".join(map(str, bad))
