"""Comparison of query results: Spark DataFrames against pandas frames from DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("site_catalog", "site_updates", "collect_runs", "bronze_landings", "silver_obs", "gold_obs", "archive_replies")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
        return tuple(v) if isinstance(v, list) else v
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        row = []
        for v in rec:
            if v is pd.NaT:
                v = None
            elif not isinstance(v, (list, tuple)) and not hasattr(v, "tolist") and v is not None:
                try:
                    if pd.isna(v) and not isinstance(v, float):
                        v = None
                except (TypeError, ValueError):
                    pass
            row.append(_norm(v))
        out.append(tuple(row))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(_day(v) if _is_midnight(v) else v)) for v in row)


def _is_midnight(v) -> bool:
    return isinstance(v, dt.datetime) and v.time() == dt.time(0)


def _day(v):
    return v.date() if isinstance(v, dt.datetime) else v


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.date) and isinstance(b, dt.date) and (
        isinstance(a, dt.datetime) != isinstance(b, dt.datetime)
    ):
        return _day(a) == _day(b)
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same_rows(actual_cols, actual, expected_cols, expected, key: list[str] | None = None, rel: float = 1e-9):
    assert list(actual_cols) == list(expected_cols), (actual_cols, expected_cols)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if key:
        idx = [list(actual_cols).index(k) for k in key]

        def kf(r):
            return _sort_key([r[i] for i in idx])
    else:
        kf = _sort_key
    a_sorted = sorted(actual, key=kf)
    e_sorted = sorted(expected, key=kf)
    for ra, re_ in zip(a_sorted, e_sorted):
        ok = all(_same(x, y, rel) for x, y in zip(ra, re_))
        assert ok, f"row differs:\n spark {ra}\n duck  {re_}"
