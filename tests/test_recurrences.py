"""Path-dependent recurrences replayed per key against plain Python loops."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.functions.sizing import utility_position_py
from tidemark.operators.recurrences import online_linear_forecasts, turnover_terms


def test_online_linear_forecast_first_then_step(spark):
    rng = np.random.default_rng(5)
    n = 60
    u = rng.normal(size=(n, 2))
    y = rng.normal(0, 0.01, n)
    rows = [(1, i, float(u[i, 0]), float(u[i, 1]), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "series_id long, date_id long, a double, b double, y double")
    got = [r.forecast for r in online_linear_forecasts(df, ["a", "b"], "y", eta=0.05, alpha=0.01).orderBy("date_id").collect()]
    w, b, want = np.zeros(2), 0.0, []
    for t in range(n):
        want.append(float(u[t] @ w + b))
        if t >= 1:
            e = u[t - 1] @ w + b - y[t - 1]
            w = (1 - 0.05 * 0.01) * w - 0.05 * e * u[t - 1]
            b = b - 0.05 * e
    assert np.allclose(got, want, atol=1e-15)
    assert got[0] == 0.0 and got[1] == 0.0


def test_turnover_terms_follow_the_anchor(spark):
    rows = []
    rng = np.random.default_rng(2)
    for d in range(30):
        valid = d % 7 != 3
        rows.append((1, d, "alpha", valid, float(rng.normal(0, 0.01)), 0.0001, -0.02, 0.00005, 1.1))
    df = spark.createDataFrame(
        rows, "series_id long, date_id long, family string, valid boolean, median double, var double, "
        "cvar double, tail_var double, naive double")
    got = [r.term for r in turnover_terms(df).orderBy("date_id").collect()]
    last = before = 0.4
    for (_, d, _, valid, mu, var, cvar, tv, naive), term in zip(rows, got):
        if not valid:
            assert term == 1.0
            continue
        w = utility_position_py(mu, var, cvar, tv, (last + before) / 2)
        assert term == pytest.approx(0.9 * w + 0.1 * naive, abs=1e-15)
        before, last = last, w


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_online_linear_blocks_equal_the_sequential_replay(spark, block):
    from tidemark.operators.recurrences import online_linear_path

    # Made-up series for the test: day gaps leave some blocks empty and others with one row.
    rng = np.random.default_rng(9)
    rows, expected = [], {}
    for sid, n in ((1, 80), (2, 33)):
        days = np.cumsum(rng.integers(1, 6, size=n))
        u = rng.normal(size=(n, 2))
        y = rng.normal(0, 0.5, n)
        rows += [(sid, int(days[i]), float(u[i, 0]), float(u[i, 1]), float(y[i])) for i in range(n)]
        f, _, _ = online_linear_path(u, y, 0.05, 0.01)
        expected.update({(sid, int(days[i])): f[i] for i in range(n)})
    df = spark.createDataFrame(rows, "series_id long, date_id long, a double, b double, y double")
    got = {(r.series_id, r.date_id): r.forecast
           for r in online_linear_forecasts(df, ["a", "b"], "y", eta=0.05, alpha=0.01, block=block).collect()}
    assert got.keys() == expected.keys()
    for key, want in expected.items():
        assert got[key] == pytest.approx(want, rel=1e-9, abs=1e-13)
