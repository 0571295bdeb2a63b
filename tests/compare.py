"""Helpers to run reference SQL on DuckDB and compare its rows with a Spark result.

Rows are compared as Python values so that NULL and NaN stay distinct.
"""

from __future__ import annotations

import datetime
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ["tick_lines", "tick_records", "ema_records", "advisory_records", "latency_lines", "price_points",
          "watch_entries", "signal_records"]


def duck(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, datetime.date):
        return ("date", v.isoformat())
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    return v


def _close(a, b, rel: float) -> bool:
    if a == b:
        return True
    if isinstance(a, bool) or isinstance(b, bool):
        return False
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(float(a)) or math.isinf(float(b)):
            return float(a) == float(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel) for k in a)
    return False


def assert_same(spark_df: DataFrame, ref: tuple[list[str], list[tuple]], key: list[str], rel: float = 1e-9) -> None:
    cols = spark_df.columns
    ref_cols, ref_rows = ref
    assert sorted(cols) == sorted(ref_cols), (cols, ref_cols)
    order = [ref_cols.index(c) for c in cols]
    a = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    b = [tuple(_norm(r[i]) for i in order) for r in ref_rows]
    k = [cols.index(c) for c in key]
    a.sort(key=lambda r: repr([r[i] for i in k]))
    b.sort(key=lambda r: repr([r[i] for i in k]))
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
