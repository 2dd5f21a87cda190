"""Hand-worked cases: short series, long gaps, constant features, and results that live side by side."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators.linear import gram_table, solve_groups
from tidemark.plans import history, indicators, preparation, signals
from tidemark.plans.forecasts import best_thresholds
from tidemark.streaming import ingest


def _write_history(spark, data_root, folder, rows):
    """A market history with the given columns; all others are null, market and load time are made up."""
    schema = spark.read.parquet(f"{data_root}/sf0.001/market_history.parquet").schema
    made = rows.withColumns({"market": F.lit("MK01"), "loaded_at": F.timestamp_seconds(F.lit(0)), "risk_free_rate": F.lit(0.0)})
    columns = [
        (F.col(field.name) if field.name in made.columns else F.lit(None)).cast(field.dataType).alias(field.name) for field in schema
    ]
    made.select(columns).write.parquet(f"{folder}/market_history.parquet")


def test_regimes_skip_the_first_rows_of_the_tail(spark, data_root, tmp_path):
    lengths = spark.createDataFrame([(1, 20), (2, 60), (3, 100), (4, 150)], "series_id long, length int")
    rows = lengths.select("series_id", F.explode(F.sequence(F.lit(1), "length")).alias("date_id"), F.lit(0.0).alias("forward_returns"))
    _write_history(spark, data_root, str(tmp_path), rows)
    found = indicators.regime_distribution(spark, str(tmp_path)).where("regime = 'SIDEWAYS'").orderBy("series_id").collect()
    assert [row["n_rows"] for row in found] == [0, 38, 78, 78]
    assert [row["pct"] for row in found] == [None, 100.0, 100.0, 100.0]


def test_smoothed_fill_reaches_over_long_gaps(spark, data_root, tmp_path):
    rows = spark.range(2010).select(
        F.lit(1).alias("series_id"), F.col("id").alias("date_id"), F.lit(0.0).alias("forward_returns"), F.expr("if(id < 2, id * 4.0, null)").alias("E1")
    )
    _write_history(spark, data_root, str(tmp_path), rows)
    filled = preparation.ewm_fill(spark, str(tmp_path)).where("date_id > 1").agg(F.min("E1"), F.max("E1"), F.count("E1")).first()
    assert tuple(filled) == (pytest.approx(3.0), pytest.approx(3.0), 2008)  # (4 + 0 / 3) / (1 + 1 / 3)


@pytest.mark.parametrize("constant", [0.7, 0.0])
def test_constant_feature_has_no_least_squares_fit(spark, constant):
    rows = spark.range(3000).select(F.lit(1).alias("g"), F.lit(constant).alias("a"), F.sin("id").alias("b"), F.cos("id").alias("y"))
    fit = solve_groups(gram_table(rows, ["g"], ["a", "b"], "y"), ["g"], 2, [0.0], kind="ols").first()
    assert fit["n_rows"] == 3000
    assert fit["intercept"] is None
    assert fit["w1"] is None


def test_tuning_finds_two_different_levels(spark):
    rows = spark.range(4000).select(((F.col("id") % 200 - 50) / 20000).alias("f"))
    rows = rows.withColumn("r", (F.when(F.col("f") > 0, 0.3).otherwise(0.0) + F.when(F.col("f") > 0.0025, 1.2).otherwise(0.0)) / 2)
    best = best_thresholds(rows, trials=800).first()
    assert abs(best["level_4"] - 0.3) < 0.2
    assert abs(best["level_5"] - 1.2) < 0.25
    assert abs(best["tau"] - 0.0025) < 0.001


def test_results_of_two_folders_stay_apart(spark, data_root):
    for job, table in ((signals.export_run_signals, "signal_runs"), (history.ingest_market_history, "market_history")):
        first = job(spark, f"{data_root}/sf0.01")
        count = first.count()
        second = job(spark, f"{data_root}/sf0.001")
        assert first.count() == count
        assert second.count() < spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").count() + 1


def test_streams_read_folders_by_uri(spark, data_root, tmp_path, monkeypatch):
    feed = spark.read.parquet(f"{data_root}/sf0.001/serving_feed.parquet")
    feed.repartition(2).write.parquet(f"{tmp_path}/serving_feed.parquet")
    by_path = ingest.stream_serving_ingest(spark, str(tmp_path)).count()
    by_uri = ingest.stream_serving_ingest(spark, f"file://{tmp_path}").count()
    assert by_path > 0
    monkeypatch.chdir(os.path.dirname(tmp_path))
    assert by_uri == by_path == ingest.stream_serving_ingest(spark, f"file://{tmp_path}").count()
