"""Per-series linear jobs against direct refits with NumPy, and preparation jobs against loops."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from tidemark import schema
from tidemark.plans import history as history_jobs
from tidemark.plans import linear, preparation
from tidemark.sources.tables import history

FEATS = ["E1", "M3", "S2"]


def _data(data_root, dataset):
    path = f"{data_root}/{dataset}"
    if not os.path.isdir(path):
        path = f"{os.path.dirname(data_root)}/{dataset}"
    if not os.path.isdir(path):
        pytest.skip(f"no {dataset} tables")
    return path


def _training(spark, data):
    h = history(spark, data).select("series_id", "date_id", *FEATS, schema.RETURN).toPandas()
    h = h.dropna(subset=[*FEATS, schema.RETURN]).sort_values(["series_id", "date_id"])
    return h.groupby("series_id")


def _ridge(x, y, alpha):
    xt = np.column_stack([np.ones(len(y)), x])
    pen = alpha * np.eye(xt.shape[1])
    pen[0, 0] = 0.0
    return np.linalg.solve(xt.T @ xt + pen, xt.T @ y)


def _predict(theta, x):
    return theta[0] + x @ theta[1:]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_ridge_loo_selection_matches_refits(spark, data_root, dataset):
    data = _data(data_root, dataset)
    got = linear.ridge_loo_selection(spark, data).toPandas().set_index(["series_id", "alpha"]).sort_index()
    checked = 0
    for sid, rows in _training(spark, data):
        if len(rows) < 10:
            continue
        x, y = rows[FEATS].to_numpy(), rows[schema.RETURN].to_numpy()
        loo = {}
        for alpha in (0.1, 1.0, 10.0, 100.0):
            errs = []
            for i in range(len(y)):
                keep = np.arange(len(y)) != i
                theta = _ridge(x[keep], y[keep], alpha)
                errs.append((y[i] - _predict(theta, x[i])) ** 2)
            loo[alpha] = float(np.mean(errs))
            assert got.loc[(sid, alpha), "loo_mse"] == pytest.approx(loo[alpha], rel=1e-6)
        best = min(loo, key=lambda a: (loo[a], a))
        chosen = got.loc[sid]
        assert chosen.index[chosen["chosen"].to_numpy(dtype=bool)].tolist() == [best]
        checked += 1
    assert checked > 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_tune_ridge_penalty_matches_fold_refits(spark, data_root, dataset):
    data = _data(data_root, dataset)
    got = linear.tune_ridge_penalty(spark, data).toPandas()
    alphas = [10 ** (-3 + 6 * j / 49) for j in range(50)]
    checked = 0
    for sid, rows in _training(spark, data):
        n = len(rows)
        m = n // 6
        mine = got[got["series_id"] == sid].sort_values("alpha")
        if m < 10:
            assert mine.empty
            continue
        x, y = rows[FEATS].to_numpy(), rows[schema.RETURN].to_numpy()
        want = []
        for alpha in alphas:
            mses = []
            for j in range(1, 6):
                start = n - (6 - j) * m
                theta = _ridge(x[:start], y[:start], alpha)
                test = slice(start, start + m)
                mses.append(np.mean((y[test] - _predict(theta, x[test])) ** 2))
            want.append(np.mean(mses))
        np.testing.assert_allclose(mine["alpha"].to_numpy(), alphas, rtol=1e-12)
        np.testing.assert_allclose(mine["mean_mse"].to_numpy(), want, rtol=1e-6)
        best = alphas[int(np.argmin(want))]
        assert mine.loc[mine["best"], "alpha"].tolist() == pytest.approx([best])
        checked += 1
    assert checked > 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_fit_lasso_per_series_meets_optimality(spark, data_root, dataset):
    data = _data(data_root, dataset)
    alpha = 1e-4
    got = linear.fit_lasso_per_series(spark, data).toPandas().set_index("series_id")
    checked = 0
    for sid, rows in _training(spark, data):
        if len(rows) < 10:
            assert sid not in got.index
            continue
        x, y = rows[FEATS].to_numpy(), rows[schema.RETURN].to_numpy()
        r = got.loc[sid]
        b, w = r["intercept"], np.array([r["w_E1"], r["w_M3"], r["w_S2"]])
        resid = y - b - x @ w
        grad = -(x.T @ resid) / len(y)
        assert abs(resid.mean()) < 1e-9
        for g, wi in zip(grad, w):
            if wi != 0:
                assert g + alpha * np.sign(wi) == pytest.approx(0.0, abs=1e-8)
            else:
                assert abs(g) <= alpha + 1e-8
        checked += 1
    assert checked > 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_ewm_fill_matches_a_loop(spark, data_root, dataset):
    data = _data(data_root, dataset)
    cols = list(schema.E_COLUMNS)
    got = preparation.ewm_fill(spark, data).toPandas().set_index(["series_id", "date_id"]).sort_index()
    h = history(spark, data).select("series_id", "date_id", *cols).toPandas().sort_values(["series_id", "date_id"])
    for sid, rows in h.groupby("series_id"):
        g = got.loc[sid].loc[rows["date_id"].to_numpy()]
        for c in cols:
            v = rows[c].to_numpy(dtype=float)
            want, num, den = [], 0.0, 0.0
            for value in v:
                if np.isnan(value):
                    want.append(num / den if den > 0 else np.nan)
                else:
                    want.append(value)
                # Age every earlier value by one row, then add this one at age 1 for the next row.
                num, den = num / 3.0, den / 3.0
                if not np.isnan(value):
                    num, den = num + value / 3.0, den + 1.0 / 3.0
            np.testing.assert_allclose(g[c].to_numpy(dtype=float), want, rtol=1e-9, atol=1e-12, equal_nan=True)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_encode_categoricals_indexes_text_order_then_null(spark, data_root, dataset):
    data = _data(data_root, dataset)
    cols = list(schema.D_COLUMNS)
    got = history_jobs.encode_categoricals(spark, data).toPandas().set_index(["series_id", "date_id"]).sort_index()
    h = history(spark, data).select("series_id", "date_id", *cols).toPandas().set_index(["series_id", "date_id"])
    h = h.sort_index()
    for c in cols:
        values = sorted({str(int(v)) for v in h[c].dropna()})
        index = {v: float(i) for i, v in enumerate(values)}
        want = [len(values) * 1.0 if pd.isna(v) else index[str(int(v))] for v in h[c]]
        np.testing.assert_array_equal(got[f"{c}_idx"].to_numpy(dtype=float), np.array(want))
