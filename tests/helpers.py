"""Helpers for comparing Spark results with brute-force and DuckDB results."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def naive_utc(series: pd.Series) -> pd.Series:
    s = pd.to_datetime(series)
    if getattr(s.dt, "tz", None) is not None:
        s = s.dt.tz_convert("UTC").dt.tz_localize(None)
    return s.astype("datetime64[us]")


def rows(df: pd.DataFrame, key: list[str]) -> list[tuple]:
    return [tuple(r) for r in df.sort_values(key).itertuples(index=False)]


def same_value(a, b, tol: float = 1e-9) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
        except (TypeError, ValueError):
            return False
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str], tol: float = 1e-9) -> None:
    got = got.reset_index(drop=True)
    want = want[list(got.columns)].reset_index(drop=True)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g = got.sort_values(key, na_position="first").astype(object).where(lambda d: d.notna(), None)
    w = want.sort_values(key, na_position="first").astype(object).where(lambda d: d.notna(), None)
    for (i, a), (_, b) in zip(g.iterrows(), w.iterrows()):
        for col in got.columns:
            assert same_value(a[col], b[col], tol), f"column {col}: {a.to_dict()} != {b.to_dict()}"
