"""Comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["order_feed", "order_corrections", "feed_lines"]


def duckdb_conn(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v if v is not None else 0) for v in row)


def _sortable(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)):
            out.append((1, round(float(v), 6)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def same_value(a, b, rel=1e-9, abs_=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    return a == b


def compare_rows(spark_rows, ref_rows, ordered: bool = False, rel=1e-9, abs_=1e-6) -> list[str]:
    """Differences between two row lists, as messages (empty when equal)."""
    s = [tuple(_norm(v) for v in r) for r in spark_rows]
    d = [tuple(_norm(v) for v in r) for r in ref_rows]
    problems = []
    if len(s) != len(d):
        problems.append(f"row count {len(s)} != reference {len(d)}")
    if not ordered:
        s = sorted(s, key=_sortable)
        d = sorted(d, key=_sortable)
    for i, (a, b) in enumerate(zip(s, d)):
        if len(a) != len(b) or not all(same_value(x, y, rel, abs_) for x, y in zip(a, b)):
            problems.append(f"row {i}: {a} != reference {b}")
            if len(problems) > 8:
                break
    return problems
