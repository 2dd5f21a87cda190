"""The hybrid strategy's served rows: indicators, regimes, blend weights and online linear forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.functions.numeric import div
from tidemark.functions.sizing import ratio_weight, regime_label, regime_weight, shock_weight
from tidemark.operators.indicators import nonnull_zscore
from tidemark.operators.online import WARM_UP, OnlineModel, linear_forecasts
from tidemark.operators.windows import carry, rolling_mean
from tidemark.plans.models import MODEL_FEATURES, Y, timeline, training, with_indicators
from tidemark.sources.tables import history, series_window, with_row_index

#: The linear halves of the hybrid presets.
LINEAR_MODELS = {
    "rolling": OnlineModel(rolling=True, alpha=0.001),
    "standard": OnlineModel(rolling=False, alpha=0.001),
    "standard_light": OnlineModel(rolling=False, alpha=0.0001),
    "standard_strong": OnlineModel(rolling=False, alpha=0.01),
}
REGIME = ["regime", "persistence", "ratio_5_66", "shock_z", "w_regime", "w_ratio", "w_shock"]


def hybrid_rows(spark: SparkSession, base_dir: str, feed_dir: str | None = None) -> DataFrame:
    """History and served rows with all model inputs; ``feed_dir`` may hold the served rows elsewhere.

    Indicators count an unknown return as 0; the column ``label`` keeps it unknown.
    """
    return _with_inputs(timeline(spark, base_dir, feed_dir, in_sequence=True))


def history_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history alone, with the columns of :func:`hybrid_rows`."""
    rows = history(spark, base_dir).select("series_id", "date_id", *schema.D_COLUMNS, *schema.FEATURE_COLUMNS, Y, schema.RATE)
    return _with_inputs(rows.withColumn("source", F.lit("history")))


def _with_inputs(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("label", F.col(Y)).na.fill(0.0, [Y, schema.RATE])
    return with_indicators(rows, {"mom_22": rolling_mean("x", 22), "served": F.col("source") == "serving"})


def hybrid_training(rows: DataFrame) -> DataFrame:
    """The history rows that the trees learn from: all but the first of each series, whose windows are not full."""
    return training(carry(rows, MODEL_FEATURES, with_row_index).where((F.col("row_index") >= WARM_UP) & F.col("label").isNotNull()))


def hybrid_linear_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts of the final hybrid's linear half for every served row.

    The model is fitted on the rolling-scaled history of its series and takes one
    step for every served day whose return has become known.
    """
    found = linear_forecasts(hybrid_rows(spark, base_dir), MODEL_FEATURES, "label", {"forecast": LINEAR_MODELS["rolling"]})
    return found.select("series_id", "date_id", "forecast")


def with_regimes(served: DataFrame) -> DataFrame:
    """Add regime, its persistence over the last 50 served rows, and the three blend weight schedules.

    The volatility ratio's z-score looks at the last 100 served rows, not at the history.
    """
    ratio = F.when(F.col("vol_66") > 0, div(F.col("vol_5"), F.col("vol_66") + F.lit(1e-8)))
    served = served.withColumns({"regime": regime_label("mom_22", "vol_22"), "ratio_5_66": ratio})
    served = nonnull_zscore(served, "ratio_5_66", "shock_z", n=100, min_count=21)
    last = series_window().rowsBetween(-49, 0)
    same = F.coalesce(*(
        F.when(F.col("regime") == label, F.avg((F.col("regime") == label).cast("double")).over(last))
        for label in ("BULL", "BEAR", "SIDEWAYS")))
    return served.withColumns({
        "persistence": same, "w_regime": regime_weight("regime"),
        "w_ratio": ratio_weight("ratio_5_66", 1.3, 0.8), "w_shock": shock_weight("shock_z"),
    })


def hybrid_state(rows: DataFrame, models: dict[str, OnlineModel]) -> DataFrame:
    """Served rows with regimes and one linear forecast per model, from saved :func:`hybrid_rows`."""
    linear = linear_forecasts(rows, MODEL_FEATURES, "label", models)
    return with_regimes(rows.where("served")).join(linear, list(schema.KEYS) + [schema.TIME])
