"""Indicator jobs against plain pandas computations over each series in date order."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from tidemark import schema
from tidemark.plans import indicators
from tidemark.sources.tables import history


def _data(data_root, dataset):
    path = f"{data_root}/{dataset}"
    if not os.path.isdir(path):
        path = f"{os.path.dirname(data_root)}/{dataset}"
    if not os.path.isdir(path):
        pytest.skip(f"no {dataset} tables")
    return path


def _series(spark, data, cols):
    h = history(spark, data).select("series_id", "date_id", *cols).toPandas()
    return h.sort_values(["series_id", "date_id"]).groupby("series_id")


def _ema(values, rate):
    """Seeded by the first non-null value; afterwards a null counts as 0."""
    out, y = [], None
    for v in values:
        missing = v is None or np.isnan(v)
        if y is None:
            y = None if missing else v
        else:
            y = rate * (0.0 if missing else v) + (1.0 - rate) * y
        out.append(np.nan if y is None else y)
    return np.array(out, dtype=float)


def _close(got, want, tol=1e-9):
    np.testing.assert_allclose(np.asarray(got, dtype=float), np.asarray(want, dtype=float),
                               rtol=tol, atol=tol, equal_nan=True)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_ema_indicators(spark, data_root, dataset):
    data = _data(data_root, dataset)
    got = indicators.ema_indicators(spark, data).toPandas().set_index(["series_id", "date_id"]).sort_index()
    for sid, rows in _series(spark, data, [schema.RETURN]):
        x = rows[schema.RETURN].shift(1).to_numpy()
        e5, e12, e26 = (_ema(x, 2.0 / (s + 1.0)) for s in (5, 12, 26))
        macd = e12 - e26
        signal = _ema(macd, 2.0 / 10.0)
        g = got.loc[sid].loc[rows["date_id"].to_numpy()]
        for name, want in [("ema_5", e5), ("ema_12", e12), ("ema_26", e26), ("cross_5_26", e5 - e26),
                           ("cross_12_26", e12 - e26), ("macd", macd), ("macd_signal", signal),
                           ("macd_hist", macd - signal)]:
            _close(g[name], want)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rsi_bollinger(spark, data_root, dataset):
    data = _data(data_root, dataset)
    got = indicators.rsi_bollinger(spark, data).toPandas().set_index(["series_id", "date_id"]).sort_index()
    for sid, rows in _series(spark, data, [schema.RETURN]):
        x = rows[schema.RETURN].shift(1)
        d = (x - x.shift(1)).fillna(0.0)
        gain = d.clip(lower=0).rolling(14, min_periods=1).mean()
        loss = (-d).clip(lower=0).rolling(14, min_periods=1).mean()
        rsi = 100.0 - 100.0 / (1.0 + gain / (loss + 1e-10))
        rsi[np.arange(len(rsi)) < 13] = np.nan
        m = x.rolling(20, min_periods=20).mean()
        sd = x.rolling(20, min_periods=20).std(ddof=1)
        up, lo = m + 2 * sd, m - 2 * sd
        g = got.loc[sid].loc[rows["date_id"].to_numpy()]
        _close(g["rsi"], rsi, 1e-7)
        high = g["rsi_high"].to_numpy(dtype=object)
        assert all((h is None) if np.isnan(r) else (h == (r > 70)) for h, r in zip(high, rsi.to_numpy()))
        _close(g["bb_width"], (up - lo) / (m + 1e-10), 1e-6)
        _close(g["bb_pos"], (x - lo) / (up - lo + 1e-10), 1e-6)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rolling_standardize_features(spark, data_root, dataset):
    data = _data(data_root, dataset)
    feats = list(schema.FEATURE_COLUMNS)
    got = indicators.rolling_standardize_features(spark, data).toPandas()
    got = got.set_index(["series_id", "date_id"]).sort_index()
    for sid, rows in _series(spark, data, feats):
        g = got.loc[sid].loc[rows["date_id"].to_numpy()]
        counts = np.minimum(np.arange(1, len(rows) + 1), 252)
        for c in feats:
            v = rows[c].fillna(0.0)
            mean = v.rolling(252, min_periods=1).mean()
            sd = v.rolling(252, min_periods=2).std(ddof=1)
            want = np.where(counts >= 30, (v - mean) / (sd + 1e-8), 0.0)
            np.testing.assert_allclose(g[f"z_{c}"].to_numpy(dtype=float), want, rtol=1e-6, atol=1e-6)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_blend_weight_schedules(spark, data_root, dataset):
    data = _data(data_root, dataset)
    got = indicators.blend_weight_schedules(spark, data).toPandas().set_index(["series_id", "date_id"]).sort_index()
    for sid, rows in _series(spark, data, [schema.RETURN]):
        x = rows[schema.RETURN].shift(1)
        vol = {n: x.rolling(n, min_periods=n).std(ddof=1) for n in (5, 22, 66)}
        mom = x.rolling(22, min_periods=22).mean()
        bull = (mom > 0.003) & (vol[22] < 0.008)
        bear = (mom < -0.003) | (vol[22] > 0.012)
        w_regime = np.where(bull, 0.3, np.where(bear, 0.6, 0.5))
        ratio = (vol[5] / (vol[66] + 1e-8)).to_numpy()
        w_ratio = np.where(ratio > 1.3, 0.7, np.where(ratio < 0.8, 0.2, 0.4))
        w_shock, seen = [], []
        for r in ratio:
            if np.isnan(r):
                w_shock.append(0.4)
                continue
            seen.append(r)
            window = np.array(seen[-100:])
            if len(window) < 21:
                w_shock.append(0.4)
                continue
            z = (r - window.mean()) / (window.std(ddof=1) + 1e-8)
            w_shock.append(0.7 if z > 2 else 0.2 if z < -1 else 0.4)
        g = got.loc[sid].loc[rows["date_id"].to_numpy()]
        np.testing.assert_array_equal(g["w_regime"].to_numpy(dtype=float), w_regime)
        np.testing.assert_array_equal(g["w_ratio"].to_numpy(dtype=float), w_ratio)
        np.testing.assert_array_equal(g["w_shock"].to_numpy(dtype=float), np.array(w_shock))


def test_rolling_standardize_keeps_its_digits_far_from_zero(spark):
    rng = np.random.default_rng(5)
    steady = 1e6 + rng.normal(size=1200)
    drifting = np.linspace(0, 1e6, 1200) + rng.normal(size=1200)
    rows = pd.DataFrame({"series_id": 1, "date_id": np.arange(1200), "steady": steady, "drifting": drifting})
    got = indicators.rolling_standardize(spark.createDataFrame(rows), ["steady", "drifting"]).toPandas().sort_values("date_id")
    for name in ("steady", "drifting"):
        for place in (10, 29, 251, 252, 253, 700, 1199):
            frame = rows[name].to_numpy()[max(0, place - 251) : place + 1].astype(np.longdouble)
            want = (frame[-1] - frame.mean()) / (frame.std(ddof=1) + 1e-8) if place >= 29 else 0
            assert got[f"z_{name}"].iloc[place] == pytest.approx(float(want), abs=1e-9)
