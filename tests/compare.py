"""Order-free comparison of query results, tolerant of float summation order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

TABLES = ("input_files", "text_lines", "number_lines", "job_requests", "run_events")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    # Floats are rounded only for matching rows up; values are compared below.
    return tuple(round(x, 6) if isinstance(x, float) else x for x in row)


def normalize(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isinf(a) and a == b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected):
    a = sorted(normalize(actual), key=lambda r: repr(_key(r)))
    e = sorted(normalize(expected), key=lambda r: repr(_key(r)))
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if all(_close(x, y) for x, y in zip(a, e)):
        return
    missing = Counter(map(_key, e)) - Counter(map(_key, a))
    extra = Counter(map(_key, a)) - Counter(map(_key, e))
    raise AssertionError(f"rows differ; missing {list(missing)[:5]} extra {list(extra)[:5]}")


def duckdb_connection(root: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
