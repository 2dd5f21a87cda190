"""The ridge allocation strategy against a direct NumPy fit per series."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tidemark.plans.linear import RIDGE_FEATURES, ridge_allocation_strategy
from tidemark.sources.tables import history, serving


def _data(data_root, dataset):
    path = f"{data_root}/{dataset}"
    if not os.path.isdir(path):
        path = f"{os.path.dirname(data_root)}/{dataset}"
    if not os.path.isdir(path):
        pytest.skip(f"no {dataset} tables")
    return path


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("skip, min_rows", [(1006, 30), (50, 30)])
def test_matches_numpy_ridge_per_series(spark, data_root, dataset, skip, min_rows):
    data = _data(data_root, dataset)
    feats = list(RIDGE_FEATURES)
    got = ridge_allocation_strategy(spark, data, skip=skip, min_rows=min_rows).toPandas()
    got = got.set_index(["series_id", "date_id"]).sort_index()

    h = history(spark, data).select("series_id", "date_id", *feats, "forward_returns").toPandas()
    s = serving(spark, data).select("series_id", "date_id", *feats).toPandas()
    assert len(got) == len(s)
    checked = 0
    for sid, rows in s.groupby("series_id"):
        hist = h[h["series_id"] == sid].sort_values("date_id").iloc[skip:]
        train = hist[hist["forward_returns"].notna()]
        out = got.loc[sid].loc[rows["date_id"].to_numpy()]
        if len(train) < min_rows:
            assert (out["position"] == 1.0).all()
            assert out["forecast"].isna().all()
            continue
        means = train[feats].mean().fillna(0.0)
        x = train[feats].fillna(means).to_numpy()
        xt = np.column_stack([np.ones(len(x)), x])
        pen = np.eye(len(feats) + 1)
        pen[0, 0] = 0.0
        theta = np.linalg.solve(xt.T @ xt + pen, xt.T @ train["forward_returns"].to_numpy())
        xs = rows.set_index("date_id")[feats].fillna(means).loc[out.index].to_numpy()
        f = theta[0] + xs @ theta[1:]
        np.testing.assert_allclose(out["forecast"].to_numpy(), f, rtol=1e-6, atol=1e-12)
        np.testing.assert_allclose(out["position"].to_numpy(), np.clip(150.0 * f + 1.0, 0.0, 2.0), rtol=1e-6)
        checked += 1
    if skip == 50:
        assert checked > 0
