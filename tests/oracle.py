"""Helpers comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "eventide" / "plans" / "sql"
TABLES = ("interactions", "activity_lines", "published_bursts", "events")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64")
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else v)
        else:
            out[c] = out[c].astype("float64") if out[c].isna().any() else out[c].astype("int64")
    out = out.astype(object).where(out.notna(), None)
    key = out.map(lambda v: (0, "") if v is None else (1, str(v)) if isinstance(v, str) else (1, repr(float(v))))
    order = sorted(range(len(out)), key=lambda i: tuple(key.iloc[i]))
    return out.iloc[order].reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = normalise(actual)
    e = normalise(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    mismatch = [(i, a.iloc[i].tolist(), e.iloc[i].tolist()) for i in range(len(a)) if [_n(x) for x in a.iloc[i]] != [_n(x) for x in e.iloc[i]]]
    assert not mismatch, f"{len(mismatch)} rows differ, first: {mismatch[:3]}"


def _n(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return float(v)
