"""Helpers that compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "shipments",
    "area_codes",
    "mode_codes",
    "industry_codes",
    "commodity_codes",
    "state_codes",
    "calibration_margins",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "__float__") and not isinstance(value, (int, float, bool)):
        return float(value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual_cols, actual, expected_cols, expected, rel: float = 1e-9, ordered_by=None):
    """Multiset equality with a relative tolerance on floating point values."""
    assert list(actual_cols) == list(expected_cols), (actual_cols, expected_cols)
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    float_cols = {
        i for i in range(len(actual_cols)) if any(isinstance(r[i], float) for r in a + e)
    }

    def key(row):
        return _sort_key(tuple(None if i in float_cols else v for i, v in enumerate(row)) + tuple(
            round(row[i], 6) if isinstance(row[i], float) else row[i] for i in sorted(float_cols)
        ))

    for ra, rb in zip(sorted(a, key=key), sorted(e, key=key)):
        assert all(_close(x, y, rel) for x, y in zip(ra, rb)), (ra, rb)
    if ordered_by:
        idx = [list(actual_cols).index(c) for c in ordered_by]
        seq = [tuple(r[i] for i in idx) for r in a]
        assert seq == sorted(seq, key=_sort_key), "rows are not in the expected order"


def compare_with_sql(df, folder: str, sql: str, rel: float = 1e-9):
    cols, rows = duckdb_rows(folder, sql)
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(df.columns, actual, cols, rows, rel=rel)
