"""Window operators against straightforward sequential definitions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators.windows import carry, ema, frame, rolling_mean, rolling_std, rsi, span_alpha

X = [None, 0.01, -0.02, 0.03, 0.0, 0.02]


def series_frame(spark, values, series=1):
    rows = [(series, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id long, date_id long, x double")


def column(df, name):
    return [r[name] for r in df.orderBy("series_id", "date_id").collect()]


def approx_list(values, expected, tol=1e-7):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None
        else:
            assert v == pytest.approx(e, abs=tol)


def test_rolling_mean_and_sd_need_full_frames(spark):
    df = series_frame(spark, X).withColumns({"m": rolling_mean("x", 3), "s": rolling_std("x", 3)})
    approx_list(column(df, "m"), [None, None, None, 0.00666667, 0.00333333, 0.01666667])
    approx_list(column(df, "s"), [None, None, None, 0.02516611, 0.02516611, 0.01527525])


def test_ema_span_3(spark):
    df = ema(series_frame(spark, X), "x", "y", span_alpha(3))
    approx_list(column(df, "y"), [None, 0.01, -0.005, 0.0125, 0.00625, 0.013125])


def test_rsi_known_values(spark):
    df = series_frame(spark, X).withColumn("r", rsi("x", 3))
    # Expected values are stated to four decimals; the 1e-10 guard moves them by about 2e-7.
    approx_list(column(df, "r"), [None, None, 0.0, 62.5, 45.4545, 70.0], tol=1e-4)


def test_rsi_flat_series_is_zero(spark):
    df = series_frame(spark, [0.01] * 20).withColumn("r", rsi("x", 14))
    vals = column(df, "r")
    assert vals[:13] == [None] * 13
    assert all(v == pytest.approx(0.0) for v in vals[13:])


@pytest.mark.parametrize("span", [5, 26, 200])
@pytest.mark.parametrize("nulls", ["zero", "hold"])
def test_ema_matches_sequential_loop_on_long_series(spark, span, nulls):
    rng = np.random.default_rng(span)
    values = [None, None] + [float(v) for v in rng.normal(0, 0.01, 5000)]
    for k in range(100, 5000, 997):
        values[k] = None
    a = span_alpha(span)
    expected, y = [], None
    for v in values:
        if y is None:
            y = v
        elif v is None:
            y = y * (1 - a) if nulls == "zero" else y
        else:
            y = a * v + (1 - a) * y
        expected.append(y)
    df = ema(series_frame(spark, values), "x", "y", a, nulls=nulls)
    got = column(df, "y")
    assert [g is None for g in got] == [e is None for e in expected]
    err = max(abs(g - e) for g, e in zip(got, expected) if e is not None)
    assert err < 1e-15


def test_series_do_not_mix(spark):
    a = series_frame(spark, [0.01, 0.02, 0.03], series=1)
    b = series_frame(spark, [5.0, 6.0, 7.0], series=2)
    out = ema(a.unionByName(b), "x", "y", 0.5).where("series_id = 1")
    approx_list(column(out, "y"), [0.01, 0.015, 0.0225])


def test_pandas_equivalence_without_nulls(spark):
    vals = [float(v) for v in np.random.default_rng(3).normal(size=400)]
    got = column(ema(series_frame(spark, vals), "x", "y", span_alpha(12)), "y")
    want = pd.Series(vals).ewm(span=12, adjust=False).mean().tolist()
    assert np.allclose(got, want, atol=1e-14)


def test_carried_columns_come_back_in_place(spark):
    df = spark.createDataFrame([(1, 2, None, 5.0), (1, 1, 7, 4.0), (2, 1, 8, None)], "series_id long, date_id long, a int, y double")
    got = carry(df, ["a", "not there"], lambda rows: rows.withColumn("n", F.count("y").over(frame(2))).where("y > 0 or y is null").drop("y"))
    assert got.dtypes == [("series_id", "bigint"), ("date_id", "bigint"), ("a", "int"), ("n", "bigint")]
    assert sorted(map(tuple, got.collect()), key=str) == [(1, 1, 7, 1), (1, 2, None, 2), (2, 1, 8, 0)]
