"""Helpers to compare a job's DataFrame with a reference result."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

PANEL_TABLES = (
    "market_history", "serving_feed", "price_bars", "forecast_bank",
    "signal_runs", "trade_calendar", "feature_sets",
)


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every panel table registered as a view under its name."""
    con = duckdb.connect()
    for t in PANEL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf[list(columns)].astype(object).where(pdf[list(columns)].notna(), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(left: pd.DataFrame, right: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-9) -> str | None:
    """None when both frames hold the same rows (any order, floats within tolerance), else a reason."""
    cols = list(left.columns)
    if sorted(cols) != sorted(right.columns):
        return f"columns differ: {cols} vs {list(right.columns)}"
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted(rows_of(left, cols), key=lambda r: _key(_rounded(r)))
    b = sorted(rows_of(right, cols), key=lambda r: _key(_rounded(r)))
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if x is None or y is None:
                if x is not y and not (x is None and y is None):
                    return f"{c}: {x!r} vs {y!r} in {ra}"
                continue
            if isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                    return f"{c}: {x!r} vs {y!r} in {ra}"
            elif x != y:
                return f"{c}: {x!r} vs {y!r} in {ra}"
    return None


def _rounded(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)
