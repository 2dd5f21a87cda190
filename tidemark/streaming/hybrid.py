"""The hybrid strategy over an arriving feed: features, regime weights and positions per served row.

Every micro-batch saves its arrivals, then runs the batch job's own windows over
each series' last history rows and the days served so far, and writes the rows
that are new. Batch and stream share all code, so they agree however history and
feed are split into files. The history is read when a run starts; what a
micro-batch needs of it (400 rows a series, and the starting weights of the
linear model) is saved once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.online import linear_forecasts
from tidemark.plans.hybrid import LINEAR_MODELS, REGIME, hybrid_rows, hybrid_state, hybrid_training, with_regimes
from tidemark.plans.models import MODEL_FEATURES, fit_boosted
from tidemark.plans.strategies import preset_positions
from tidemark.sources.tables import history, series_window
from tidemark.streaming.runner import job_dirs, read_batches, run_until_caught_up, table_stream, write_batch

LAGS = (1, 2, 3, 5, 10, 22)
FEATURES = (
    [f"lag_fr_{k}" for k in LAGS] + [f"lag_rf_{k}" for k in LAGS]
    + ["x", "mom_5", "vol_5", "vol_22", "vol_66", "ema_5", "ema_12", "ema_26",
       "cross_5_26", "cross_5_12", "macd", "rsi", "vol_ratio", "flash"]
)
#: History rows per series that the windows of a served row can reach: 252 to scale, 66 before them.
RECENT = 400


def _serve(spark: SparkSession, base_dir: str, job: str, build: Callable[[DataFrame], DataFrame], schema: str,
           max_files: int | None) -> DataFrame:
    """Run ``build`` on the hybrid rows after every micro-batch of the feed and keep the rows of new days."""
    checkpoint, out = job_dirs(spark, job, base_dir)
    from_end = F.row_number().over(series_window(F.col("date_id").desc()))
    recent = history(spark, base_dir).withColumn("_from_end", from_end).where(F.col("_from_end") <= RECENT).drop("_from_end")
    recent.write.mode("overwrite").parquet(f"{out}/recent/market_history.parquet")
    arrived = f"{out}/arrived/serving_feed.parquet"

    def advance(batch: DataFrame, number: int) -> None:
        write_batch(batch, arrived, number)
        first = spark.read.parquet(arrived).groupBy("series_id", "date_id").agg(F.min("batch_id").alias("first"))
        fresh = first.where(F.col("first") == number)
        rows = build(hybrid_rows(spark, f"{out}/recent", f"{out}/arrived"))
        write_batch(rows.join(fresh, ["series_id", "date_id"], "left_semi"), f"{out}/rows", number)

    run_until_caught_up(table_stream(spark, base_dir, "serving_feed", max_files).writeStream.foreachBatch(advance), checkpoint)
    return read_batches(spark, f"{out}/rows", StructType.fromDDL(schema)).drop("batch_id")


def stream_feature_state(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """Hybrid features for every served row as it arrives, as the batch job computes them."""
    columns = ", ".join(["series_id long", "date_id long", *(f"{name} double" for name in FEATURES)])
    return _serve(spark, base_dir, "stream_feature_state",
                  lambda rows: rows.where("served").select("series_id", "date_id", *FEATURES), columns, max_files)


def stream_regime_weights(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """Per served row: regime, its persistence and the regime, ratio and shock blend weights.

    The served ratios and labels start empty and grow with the served rows only.
    """
    columns = ", ".join(["series_id long", "date_id long", "regime string", *(f"{name} double" for name in REGIME[1:])])
    return _serve(spark, base_dir, "stream_regime_weights",
                  lambda rows: with_regimes(rows.where("served")).select("series_id", "date_id", *REGIME), columns, max_files)


def stream_online_hybrid(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """Positions of the final hybrid for every served row as it arrives.

    Boosted trees and the linear model's starting weights are fitted on the
    history when a run starts; the linear model then learns from every served day.
    """
    past = hybrid_rows(spark, base_dir).where("not served").checkpoint()
    trees = fit_boosted(hybrid_training(past))
    models = {"rolling": LINEAR_MODELS["rolling"]}
    seeds = linear_forecasts(past, MODEL_FEATURES, "label", models, only_fit=True).checkpoint()

    def build(rows: DataFrame) -> DataFrame:
        state = hybrid_state(rows.join(seeds, "series_id", "left").checkpoint(), models)
        return preset_positions(state, trees, "final")

    columns = "series_id long, date_id long, linear_forecast double, tree_forecast double, w_linear double, forecast double, position double"
    return _serve(spark, base_dir, "stream_online_hybrid", build, columns, max_files)
