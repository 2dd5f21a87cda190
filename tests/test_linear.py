"""Per-group linear fits from Gram sums against direct NumPy solutions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators.linear import gram_table, lasso_solution, ridge_inverses, solve_groups, system


def make_rows(spark, n=120, seed=0, groups=(1, 2)):
    rng = np.random.default_rng(seed)
    rows, data = [], {}
    for g in groups:
        x = rng.normal(size=(n, 3))
        y = 0.001 + x @ np.array([0.002, -0.001, 0.0005]) + rng.normal(0, 0.002, n)
        data[g] = (x, y)
        rows += [(g, i, *map(float, x[i]), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "g long, t long, a double, b double, c double, y double")
    return df, data


def ridge_numpy(x, y, alpha):
    xt = np.column_stack([np.ones(len(y)), x])
    pen = alpha * np.eye(4)
    pen[0, 0] = 0
    return np.linalg.solve(xt.T @ xt + pen, xt.T @ y)


@pytest.mark.parametrize("kind, alpha", [("ols", 0.0), ("ridge", 1.0), ("ridge", 100.0)])
def test_fits_match_numpy(spark, kind, alpha):
    df, data = make_rows(spark)
    grams = gram_table(df, ["g"], ["a", "b", "c"], "y")
    sol = {r.g: r for r in solve_groups(grams, ["g"], 3, [alpha], kind).collect()}
    for g, (x, y) in data.items():
        want = ridge_numpy(x, y, alpha)
        got = [sol[g].intercept, sol[g].w0, sol[g].w1, sol[g].w2]
        assert np.allclose(got, want, rtol=1e-9, atol=1e-12)


def test_rank_deficient_design_gives_nulls(spark):
    rows = [(1, i, float(i), 2.0 * i, 1.0, float(i) * 0.1) for i in range(20)]
    df = spark.createDataFrame(rows, "g long, t long, a double, b double, c double, y double")
    sol = solve_groups(gram_table(df, ["g"], ["a", "b", "c"], "y"), ["g"], 3, [0.0], "ols").collect()[0]
    assert sol.intercept is None and sol.w0 is None


def test_lasso_satisfies_optimality_conditions(spark):
    df, data = make_rows(spark, n=300)
    grams = gram_table(df, ["g"], ["a", "b", "c"], "y").collect()
    alpha = 5e-4
    for row in grams:
        m, rhs = system(row.asDict(), 3)
        theta = lasso_solution(m, rhs, alpha)
        x, y = data[row.g]
        resid = y - theta[0] - x @ theta[1:]
        grad = x.T @ resid / len(y)
        for j in range(3):
            if abs(theta[j + 1]) > 1e-12:
                assert grad[j] == pytest.approx(alpha * np.sign(theta[j + 1]), abs=1e-9)
            else:
                assert abs(grad[j]) <= alpha + 1e-9
        assert abs(resid.mean()) < 1e-12


def test_leave_one_out_from_leverage_matches_refits(spark):
    df, data = make_rows(spark, n=40, groups=(1,))
    alphas = [0.1, 10.0]
    inv = ridge_inverses(gram_table(df, ["g"], ["a", "b", "c"], "y"), ["g"], 3, alphas).collect()[0]
    x, y = data[1]
    xt = np.column_stack([np.ones(len(y)), x])
    for k, a in enumerate(alphas):
        theta = np.array(inv.theta[k])
        ainv = np.array(inv.inverse[k]).reshape(4, 4)
        h = np.einsum("ij,jk,ik->i", xt, ainv, xt)
        fast = np.mean(((y - xt @ theta) / (1 - h)) ** 2)
        slow = np.mean([
            (y[i] - xt[i] @ ridge_numpy(np.delete(x, i, 0), np.delete(y, i), a)) ** 2 for i in range(len(y))
        ])
        assert fast == pytest.approx(slow, rel=1e-9)


def test_gram_sums_are_partition_independent(spark):
    df, _ = make_rows(spark)
    one = gram_table(df.coalesce(1), ["g"], ["a", "b", "c"], "y").orderBy("g").collect()
    many = gram_table(df.repartition(7), ["g"], ["a", "b", "c"], "y").orderBy("g").collect()
    for r1, r2 in zip(one, many):
        for k in r1.asDict():
            assert r1[k] == pytest.approx(r2[k], rel=1e-12)
    assert df.where(F.col("g") == 1).count() == 120


def test_per_row_penalty_is_alpha_times_rows(spark):
    df, data = make_rows(spark, n=90, groups=(1, 2, 3))
    grams = gram_table(df, ["g"], ["a", "b", "c"], "y")
    sol = {r.g: r for r in solve_groups(grams, ["g"], 3, [0.05], "ridge", per_row=True).collect()}
    for g, (x, y) in data.items():
        want = ridge_numpy(x, y, 0.05 * len(y))
        got = [sol[g].intercept, sol[g].w0, sol[g].w1, sol[g].w2]
        assert np.allclose(got, want, rtol=1e-9, atol=1e-12)
        assert sol[g].alpha == 0.05


def test_online_seed_is_the_optimum_sgd_approaches(spark):
    from tidemark.operators.recurrences import online_linear_path

    # Made-up series for the test: many passes of the online step over the
    # rows approach the batch ridge fit with penalty alpha * N.
    rng = np.random.default_rng(5)
    n, alpha, eta = 60, 0.01, 0.01
    x = rng.normal(size=(n, 3))
    y = 0.5 + x @ np.array([1.0, -2.0, 0.5]) + rng.normal(0, 0.1, n)
    df = spark.createDataFrame([(1, i, *map(float, x[i]), float(y[i])) for i in range(n)],
                               "g long, t long, a double, b double, c double, y double")
    seed = solve_groups(gram_table(df, ["g"], ["a", "b", "c"], "y"), ["g"], 3, [alpha], "ridge",
                        per_row=True).first()
    w, b = np.zeros(3), 0.0
    for _ in range(4000):
        # One pass: the path steps on rows 0 .. n-2, so append row 0 to step on every row.
        xs, ys = np.vstack([x, x[:1]]), np.append(y, y[0])
        _, w, b = online_linear_path(xs, ys, eta, alpha, w, b)
    assert np.allclose([b, *w], [seed.intercept, seed.w0, seed.w1, seed.w2], atol=0.05)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_fit_online_seed_matches_numpy_per_series(spark, data_root, dataset):
    import os

    from tidemark.plans.linear import fit_online_seed
    from tidemark.sources.tables import history

    data = f"{data_root}/{dataset}"
    if not os.path.isdir(data):
        data = f"{os.path.dirname(data_root)}/{dataset}"
    if not os.path.isdir(data):
        pytest.skip(f"no {dataset} tables")
    got = {r.series_id: r for r in fit_online_seed(spark, data, alpha=0.001).collect()}
    rows = history(spark, data).select("series_id", "E1", "M3", "S2", "forward_returns").toPandas()
    rows = rows[rows["forward_returns"].notna()]
    checked = 0
    for sid, part in rows.groupby("series_id"):
        if len(part) < 10:
            assert sid not in got
            continue
        x = part[["E1", "M3", "S2"]].fillna(0.0).to_numpy()
        want = ridge_numpy(x, part["forward_returns"].to_numpy(), 0.001 * len(part))
        r = got[sid]
        assert np.allclose([r.intercept, r.w_E1, r.w_M3, r.w_S2], want, rtol=1e-7, atol=1e-12)
        checked += 1
    assert checked > 0
