"""Random-cut forests and the lasso path against exact or brute-force results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from tidemark.operators.lasso_path import descend, lasso_path
from tidemark.plans import selection


def _frame(spark, x, y):
    table = pd.DataFrame(x, columns=[f"x{k}" for k in range(x.shape[1])]).assign(y=y)
    return spark.createDataFrame(table).repartition(3)


@pytest.mark.parametrize("seed", range(12))
def test_lasso_path_equals_coordinate_descent(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(1, 12))
    x = rng.normal(size=(60, size)) @ rng.normal(size=(size, size))
    if seed % 3 == 0:
        x[:, 0] = 0
    if seed % 4 == 0 and size > 2:
        x[:, 2] = x[:, 1]
    y = x @ rng.normal(size=size) + rng.normal(size=60)
    x, y = x - x.mean(0), y - y.mean()
    gram, pull = x.T @ x / 60, x.T @ y / 60
    penalties = [10.0**k for k in np.linspace(-3, 2, 15)]
    for penalty, weights in zip(penalties, lasso_path(gram, pull, penalties), strict=True):
        want = descend(gram, pull, penalty, tolerance=1e-13)
        cost = [w @ gram @ w / 2 - pull @ w + penalty * np.abs(w).sum() for w in (weights, want)]
        assert cost[0] == pytest.approx(cost[1], abs=1e-9 * max(1, abs(cost[1])))
        if not (seed % 4 == 0 and size > 2):
            np.testing.assert_allclose(weights, want, atol=1e-6)


def test_selection_finds_the_features_behind_the_returns(spark, data_root):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(900, 20))
    errors, best, weights = selection.search_lasso(x, x[:, 3] - 2 * x[:, 7] + 0.1 * rng.normal(size=900))
    assert errors[best] == errors.min() < 0.02
    assert set(np.argsort(-np.abs(weights))[:2]) == {3, 7}

    got = selection.select_lasso_features(spark, f"{data_root}/sf0.01").toPandas()
    assert not got.isna().any().any()
    assert (got.groupby("series_id").size() == 43).all() and (got.groupby("series_id")["alpha"].nunique() == 1).all()
    assert ((got["weight"] != 0) == got["selected"]).all()


def test_standardised_columns():
    x = np.array([[1.0, 5.0, np.nan], [3.0, 5.0, np.nan], [np.nan, 5.0, np.nan]])
    assert selection.standardised(x).tolist() == [[-1, 0, 0], [1, 0, 0], [0, 0, 0]]
