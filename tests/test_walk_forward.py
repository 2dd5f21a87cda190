"""Walk-forward evaluation against plain refits of every fold."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tidemark.operators.walk_forward import FoldScheme, RidgeAllocation, fold_positions


def _refit(rows: np.ndarray, returns: np.ndarray, tested: np.ndarray) -> np.ndarray:
    """Ridge with penalty 1 and a free intercept, solved as one least-squares problem."""
    with np.errstate(invalid="ignore"):
        fill = np.where(np.isnan(rows).all(0), 0.0, np.nansum(rows, 0) / np.maximum((~np.isnan(rows)).sum(0), 1))
    rows, tested = np.where(np.isnan(rows), fill, rows), np.where(np.isnan(tested), fill, tested)
    penalty = np.column_stack([np.zeros(rows.shape[1]), np.eye(rows.shape[1])])
    design = np.vstack([np.column_stack([np.ones(len(rows)), rows]), penalty])
    solved = np.linalg.lstsq(design, np.concatenate([returns, np.zeros(rows.shape[1])]), rcond=None)[0]
    return np.clip(150 * (solved[0] + tested @ solved[1:]) + 1, 0, 2)


def test_both_schemes_equal_plain_refits(spark):
    # Made-up series: one feature far from 0, one never seen before row 60, many gaps.
    rng = np.random.default_rng(9)
    features, parts = ["a", "b", "c"], []
    for series, size in ((1, 200), (2, 131), (3, 30)):
        x = rng.normal(size=(size, 3)) * [1, 0.5, 2] + [0, 1000, 0]
        y = 0.004 * x[:, 0] + 0.002 * rng.normal(size=size)
        x[rng.random(x.shape) < 0.2] = np.nan
        x[:60, 2] = np.nan
        parts.append(pd.DataFrame(x, columns=features).assign(series_id=series, date_id=np.arange(size) * 3, y=y))
    data = pd.concat(parts, ignore_index=True)
    schemes = {"end": FoldScheme(40, 25, from_end=True), "start": FoldScheme(50, 20, from_end=False)}
    rows = spark.createDataFrame(data.sample(frac=1, random_state=1)).replace(float("nan"), None)
    got = fold_positions(rows, features, "y", schemes, lambda: RidgeAllocation(3), skip=10).toPandas()
    expected = []
    for series, own in data.groupby("series_id"):
        x, y, size = own[features].to_numpy(), own["y"].to_numpy(), len(own)
        starts = [("end", size - 25 * k, 25) for k in range(1, 20) if size - 25 * k > 40]
        starts += [("start", start, 20) for start in range(50, size, 20)]
        for scheme, start, length in starts:
            test = slice(start, min(size, start + length))
            for day, position in zip(own["date_id"].to_numpy()[test], _refit(x[10:start], y[10:start], x[test]), strict=True):
                expected.append((scheme, series, day, start, position))
    keys = ["scheme", "series_id", "date_id"]
    expected = pd.DataFrame(expected, columns=[*keys, "train_rows", "position"]).sort_values(keys)
    got = got.sort_values(keys)
    assert got[[*keys, "train_rows"]].to_numpy().tolist() == expected[[*keys, "train_rows"]].to_numpy().tolist()
    np.testing.assert_allclose(got["position"], expected["position"], atol=1e-6)
    assert got["position"].nunique() > 50


@pytest.mark.parametrize("rows", [0, 40, 41, 66])
def test_folds_of_short_series(rows):
    assert all(40 < start < end <= rows for start, end in FoldScheme(40, 25, from_end=True).folds(rows))
    assert FoldScheme(40, 25, from_end=False).folds(rows) == [(s, min(rows, s + 25)) for s in (40, 65) if s < rows]
