"""Path-dependent jobs against plain sequential loops over each series."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tidemark.plans.indicators import price_kdj
from tidemark.plans.linear import online_linear_replay
from tidemark.sources.tables import history, price_bars


def _data(data_root, dataset):
    path = f"{data_root}/{dataset}"
    if not os.path.isdir(path):
        path = f"{os.path.dirname(data_root)}/{dataset}"
    if not os.path.isdir(path):
        pytest.skip(f"no {dataset} tables")
    return path


def _held_ema(values, rate):
    """EMA seeded by the first non-null value; a null input keeps the previous value."""
    out, y = [], None
    for v in values:
        if v is not None and not np.isnan(v):
            y = v if y is None else rate * v + (1.0 - rate) * y
        out.append(np.nan if y is None else y)
    return np.array(out, dtype=float)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_price_kdj_matches_a_loop(spark, data_root, dataset):
    data = _data(data_root, dataset)
    got = price_kdj(spark, data).toPandas().set_index(["series_id", "date_id"]).sort_index()
    bars = price_bars(spark, data).toPandas().sort_values(["series_id", "date_id"])
    assert len(got) == len(bars)
    for sid, b in bars.groupby("series_id"):
        lo = b["low"].rolling(9, min_periods=1).min().to_numpy()
        hi = b["high"].rolling(9, min_periods=1).max().to_numpy()
        rsv = 100.0 * (b["close"].to_numpy() - lo) / (hi - lo + 1e-10)
        k = _held_ema(rsv, 1.0 / 3.0)
        d = _held_ema(k, 1.0 / 3.0)
        g = got.loc[sid].loc[b["date_id"].to_numpy()]
        np.testing.assert_allclose(g["rsv"].to_numpy(dtype=float), rsv, rtol=1e-9, atol=1e-9, equal_nan=True)
        np.testing.assert_allclose(g["k"].to_numpy(dtype=float), k, rtol=1e-9, atol=1e-9, equal_nan=True)
        np.testing.assert_allclose(g["d"].to_numpy(dtype=float), d, rtol=1e-9, atol=1e-9, equal_nan=True)
        np.testing.assert_allclose(g["j"].to_numpy(dtype=float), 3 * k - 2 * d, rtol=1e-9, atol=1e-8,
                                   equal_nan=True)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_online_linear_replay_matches_a_loop(spark, data_root, dataset):
    data = _data(data_root, dataset)
    eta, alpha = 0.001, 0.001
    got = online_linear_replay(spark, data).toPandas().set_index(["series_id", "date_id"]).sort_index()
    h = history(spark, data).select("series_id", "date_id", "E1", "M3", "S2", "forward_returns").toPandas()
    h = h.sort_values(["series_id", "date_id"])
    assert len(got) == len(h)
    for sid, rows in h.groupby("series_id"):
        u = rows[["E1", "M3", "S2"]].fillna(0.0).to_numpy()
        y = rows["forward_returns"].fillna(0.0).to_numpy()
        w, b, want = np.zeros(3), 0.0, []
        for t in range(len(rows)):
            want.append(float(u[t] @ w) + b)
            if t >= 1:
                e = float(u[t - 1] @ w) + b - y[t - 1]
                w = (1.0 - eta * alpha) * w - eta * e * u[t - 1]
                b -= eta * e
        g = got.loc[sid].loc[rows["date_id"].to_numpy(), "forecast"].to_numpy()
        np.testing.assert_allclose(g, want, rtol=1e-9, atol=1e-15)
