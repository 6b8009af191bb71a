"""Compare a Spark result with rows from DuckDB as multisets, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("ticket_log", "ticket_changes", "sensor_readings", "devices", "products", "order_headers", "order_lines")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.3g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, repr(type(x)), _coarse(x) if x is not None else 0) for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def compare_rows(got, expected, rel: float = 1e-9):
    """Multiset comparison; doubles match within a relative tolerance. Returns a message or None."""
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    expected = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    if len(got) != len(expected):
        g, e = Counter(got), Counter(expected)
        return (f"{len(got)} rows, expected {len(expected)}; extra e.g. {list((g - e))[:3]}; "
                f"missing e.g. {list((e - g))[:3]}")
    bad = [(x, y) for x, y in zip(got, expected) if not _close(x, y, rel)]
    if bad:
        return f"{len(bad)} rows differ, e.g. got/expected {bad[:3]}"
    return None


def assert_same_rows(spark_df, sql: str, tables_dir: str, rel: float = 1e-9):
    con = duck(tables_dir)
    rel_ = con.sql(sql)
    expected_cols = [c.lower() for c in rel_.columns]
    got_cols = [c.lower() for c in spark_df.columns]
    assert got_cols == expected_cols, f"columns differ: {got_cols} vs {expected_cols}"
    message = compare_rows(spark_rows(spark_df), rel_.fetchall(), rel)
    assert message is None, message
