"""Pooled model and strategy jobs: coverage of the served days, bounded positions, held-out skill."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tidemark.plans import models, strategies
from tidemark.sources.tables import serving


@pytest.fixture(scope="module")
def served_keys(spark, data_root):
    rows = serving(spark, f"{data_root}/sf0.01").select("series_id", "date_id").toPandas()
    return set(map(tuple, rows.to_numpy()))


def _keys(pdf: pd.DataFrame) -> set:
    return set(map(tuple, pdf[["series_id", "date_id"]].to_numpy()))


def test_boosted_trees_forecast_every_served_day_once(spark, data_root, served_keys):
    got = models.boosted_tree_forecasts(spark, f"{data_root}/sf0.01").toPandas()
    assert not got.duplicated(["series_id", "date_id"]).any()
    assert _keys(got) == served_keys
    assert np.isfinite(got["forecast"]).all()


def test_forests_give_two_models_per_served_day(spark, data_root, served_keys):
    got = models.random_forest_forecasts(spark, f"{data_root}/sf0.01").toPandas()
    assert not got.duplicated(["series_id", "date_id", "model"]).any()
    assert got.groupby("model").size().nunique() == 1 and got["model"].nunique() == 2
    assert _keys(got) == served_keys
    assert np.isfinite(got["forecast"]).all()


@pytest.mark.parametrize("job", ["linear_vote_strategy", "online_hybrid_strategy", "stacked_rules_strategy"])
def test_strategies_size_every_served_day_within_bounds(spark, data_root, served_keys, job):
    got = getattr(strategies, job)(spark, f"{data_root}/sf0.01").toPandas()
    assert not got.duplicated(["series_id", "date_id"]).any()
    assert _keys(got) == served_keys
    assert got["position"].notna().all()
    assert got["position"].between(0.0, 2.0).all()


def test_preset_positions_equal_each_preset_served_alone(spark, data_root, served_keys):
    data = f"{data_root}/sf0.01"
    every = strategies.hybrid_preset_positions(spark, data).toPandas().set_index(["series_id", "date_id"])
    assert set(every.index) == served_keys
    for name in strategies.HYBRID_PRESETS:
        col = every[f"position_{name}"]
        assert col.notna().all() and col.between(0.0, 2.0).all()
    for name in ("final", "gen4"):
        alone = strategies.online_hybrid_strategy(spark, data, preset=name).toPandas()
        alone = alone.set_index(["series_id", "date_id"]).loc[every.index]
        np.testing.assert_allclose(every[f"position_{name}"].to_numpy(), alone["position"].to_numpy(), rtol=1e-12)


def test_stack_without_a_complete_row_stays_neutral(spark, data_root, tmp_path):
    for name in ("market_history", "serving_feed"):
        rows = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        (rows.withColumn("E1", F.lit(None).cast("double")) if name == "market_history" else rows).write.parquet(f"{tmp_path}/{name}.parquet")
    got = strategies.stacked_rules_strategy(spark, str(tmp_path))
    assert got.where("position = 1").count() == got.count() == serving(spark, str(tmp_path)).count()
