"""Position rules: worked examples and the closed-form utility maximiser."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions.numeric import bound_position, parse_number
from tidemark.functions.sizing import (
    linear_signal,
    utility_position,
    utility_position_py,
    volatility_target,
)


def one(spark, expr, **cols):
    df = spark.createDataFrame([tuple(cols.values())], ", ".join(f"{k} double" for k in cols))
    return df.select(expr.alias("v")).collect()[0].v


def test_linear_signal_examples(spark):
    assert one(spark, linear_signal("f", 400, 1), f=0.0025) == 2.0
    assert one(spark, linear_signal("f", 400, 1), f=-0.01) == 0.0
    assert one(spark, linear_signal("f", 400, 1), f=None) is None


def test_volatility_target_example(spark):
    raw = one(spark, volatility_target("f", "v"), f=0.01, v=0.005)
    assert raw == pytest.approx(101.0)
    assert one(spark, bound_position(volatility_target("f", "v")), f=0.01, v=0.005) == 2.0


def test_bound_position_edges(spark):
    assert one(spark, bound_position("p"), p=float("nan")) == 1.0
    assert one(spark, bound_position("p"), p=None) == 1.0
    assert one(spark, bound_position("p"), p=float("inf")) == 2.0
    assert one(spark, bound_position("p"), p=float("-inf")) == 0.0
    assert one(spark, bound_position("p"), p=2.0) == 2.0


def utility(w, mu, var, cvar, tv, m):
    return (mu * w - 0.1486 * var * w * w + 0.001 * cvar * w - 0.2766 * tv * w * w
            - 0.01999 * (w - m) ** 2 - 0.0001 * max(0.0, w - 1.2) - 0.00049 * max(0.0, 1 - w) ** 2)


def test_closed_form_utility_matches_fine_grid():
    rng = np.random.default_rng(11)
    grid = np.linspace(0, 2, 200001)
    for _ in range(200):
        mu = rng.normal(0, 0.01)
        var = abs(rng.normal(0, 0.0002))
        cvar = rng.normal(-0.02, 0.01)
        tv = abs(rng.normal(0, 0.0001))
        m = rng.uniform(0, 2)
        vals = [utility(w, mu, var, cvar, tv, m) for w in grid[::100]]
        coarse = grid[::100][int(np.argmax(vals))]
        lo, hi = max(0, coarse - 0.01), min(2, coarse + 0.01)
        fine = grid[(grid >= lo) & (grid <= hi)]
        best = fine[int(np.argmax([utility(w, mu, var, cvar, tv, m) for w in fine]))]
        assert utility_position_py(mu, var, cvar, tv, m) == pytest.approx(best, abs=2e-5)


def test_column_and_scalar_utility_agree(spark):
    expr = utility_position("mu", "var", "cvar", "tv", "m")
    for args in [(0.01, 0.0001, -0.02, 0.00005, 0.4), (-0.02, 0.0004, -0.05, 0.0002, 1.5), (0.3, 0.0, 0.0, 0.0, 1.0)]:
        got = one(spark, expr, mu=args[0], var=args[1], cvar=args[2], tv=args[3], m=args[4])
        assert got == pytest.approx(utility_position_py(*args), abs=1e-12)


# Delivered feed cells, invented for the test: padded, scientific and junk tokens.
@pytest.mark.parametrize(
    "text, value",
    [(" 1.5 ", 1.5), ("\t-2e-3", -0.002), ("3.", 3.0), (".5", 0.5), ("NA", None), ("nan", None),
     ("-", None), ("#N/A", None), ("null", None), ("n/a", None), ("1,5", None), ("1.2.3", None),
     ("--", None), ("", None), (None, None), ("inf", None)],
)
def test_parse_number(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_number("t").alias("v")).collect()[0].v
    assert got == (pytest.approx(value) if value is not None else None)


def test_nan_text_never_becomes_nan(spark):
    df = spark.createDataFrame([("NaN",), ("nan",)], "t string")
    assert df.select(parse_number("t").alias("v")).where(F.col("v").isNotNull()).count() == 0
