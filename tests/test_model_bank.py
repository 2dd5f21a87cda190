"""The quantile model bank: save and load by name, and the forecasts it produces."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression
from pyspark.sql import functions as F

from tidemark.plans import models


def _toy_rows(spark):
    # Made-up rows for the test: the label depends on two features plus noise.
    rng = np.random.default_rng(11)
    n = 400
    x1, x2 = rng.normal(size=n), rng.normal(size=n)
    y = 0.002 * x1 - 0.001 * x2 + 0.003 * rng.standard_t(3, size=n)
    pdf = pd.DataFrame({"series_id": np.repeat([1, 2], n // 2), "date_id": np.tile(np.arange(n // 2), 2),
                        "x1": x1, "x2": x2, "y": y})
    df = spark.createDataFrame(pdf)
    return VectorAssembler(inputCols=["x1", "x2"], outputCol="features").transform(df)


def _fit_family(rows):
    median = GBTRegressor(featuresCol="features", labelCol="y", lossType="absolute", maxIter=5, maxDepth=3,
                          seed=1).fit(rows)
    resid = median.transform(rows).withColumn("e", F.col("y") - F.col("prediction")).drop("prediction")
    leaves = DecisionTreeRegressor(featuresCol="features", labelCol="abs_e", maxDepth=2, leafCol="leaf").fit(
        resid.withColumn("abs_e", F.abs("e"))
    )
    levels = F.array(*[F.lit(q) for q in models.TAIL_LEVELS])
    offsets = leaves.transform(resid).groupBy("leaf").agg(F.percentile("e", levels).alias("tail_offsets"))
    variance = LinearRegression(featuresCol="features", labelCol="l", regParam=0.1).fit(
        resid.withColumn("l", F.log(F.col("e") * F.col("e") + F.lit(1e-6)))
    )
    return {"median": median, "leaves": leaves, "variance": variance, "leaf_quantiles": offsets}


def test_bank_round_trip_gives_the_same_forecasts(spark, scratch_dir):
    rows = _toy_rows(spark)
    fitted = _fit_family(rows)
    bank_dir = os.path.join(scratch_dir, "bank_round_trip")
    for role in ("median", "leaves", "variance"):
        fitted[role].write().overwrite().save(f"{bank_dir}/alpha/{role}")
    fitted["leaf_quantiles"].write.mode("overwrite").parquet(f"{bank_dir}/alpha/leaf_quantiles")

    loaded = models.load_model_bank(spark, bank_dir, ["alpha"])
    key = ["series_id", "date_id"]
    got = models.bank_forecasts(loaded, rows).toPandas().sort_values(key).reset_index(drop=True)
    want = models.bank_forecasts({"alpha": fitted}, rows).toPandas().sort_values(key).reset_index(drop=True)
    assert len(got) == rows.count()
    np.testing.assert_array_equal(got["median"], want["median"])
    np.testing.assert_array_equal(got["log_variance"], want["log_variance"])
    np.testing.assert_array_equal(np.stack(got["tail_quantiles"]), np.stack(want["tail_quantiles"]))


def test_missing_family_or_role_is_an_error(spark, scratch_dir):
    rows = _toy_rows(spark)
    fitted = _fit_family(rows)
    bank_dir = os.path.join(scratch_dir, "bank_partial")
    fitted["median"].write().overwrite().save(f"{bank_dir}/alpha/median")
    with pytest.raises(FileNotFoundError, match="leaves"):
        models.load_model_bank(spark, bank_dir, ["alpha"])
    with pytest.raises(FileNotFoundError, match="beta"):
        models.load_model_bank(spark, bank_dir, ["beta"])


def test_bank_job_quantiles_never_cross(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.01"
    out = os.path.join(scratch_dir, "bank_job")
    got = models.quantile_variance_models(spark, data, out_dir=out).toPandas()
    assert len(got) > 0
    assert set(got["family"]) == set(models.FAMILY_PRESETS)
    assert not got.duplicated(["series_id", "date_id", "family"]).any()
    q = np.stack(got["tail_quantiles"])
    assert q.shape[1] == len(models.TAIL_LEVELS)
    assert (np.diff(q, axis=1) >= 0).all()
    reloaded = models.load_model_bank(spark, out)
    assert set(reloaded) == set(models.FAMILY_PRESETS)
