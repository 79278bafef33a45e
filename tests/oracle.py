"""Run reference SQL in DuckDB over the same Parquet tables and compare frames."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "flow_records",
    "csv_files",
    "csv_lines",
    "verdicts",
    "analyst_labels",
    "fold_predictions",
    "detector_scores",
    "model_versions",
    "feature_glossary",
)


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.floating, float)):
        f = float(v)
        return None if math.isnan(f) and False else f
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _same(a, b, rel, abs_):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a) and b is None):
        if isinstance(a, float) and isinstance(b, float):
            return math.isnan(a) and math.isnan(b)
        return (a is None or (isinstance(a, float) and math.isnan(a))) and (
            b is None or (isinstance(b, float) and math.isnan(b))
        )
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        import datetime as _dt

        if not isinstance(a, _dt.datetime) or not isinstance(b, _dt.datetime):
            return str(a)[:10] == str(b)[:10]
        return str(a)[:19] == str(b)[:19]
    return a == b


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    row = [None if isinstance(v, float) and math.isnan(v) else v for v in row]
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, (int, float)) else f"{v:.6g}") for v in row)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-6, abs_=1e-9, key=None):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    a_rows = rows_of(actual, cols)
    e_rows = rows_of(expected, cols)
    if key:
        idx = [cols.index(k) for k in key]
        a_rows.sort(key=lambda r: _key([r[i] for i in idx]))
        e_rows.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        a_rows.sort(key=_key)
        e_rows.sort(key=_key)
    for ra, re_ in zip(a_rows, e_rows):
        assert all(_same(x, y, rel, abs_) for x, y in zip(ra, re_)), f"\nspark : {ra}\nduckdb: {re_}"
