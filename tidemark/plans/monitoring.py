"""Reports on what the served days brought: strategies, forecasts, features and leaderboards.

A served day's own labels arrive with the next served day of its series. The
reports compare them with the positions and forecasts that were made before.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.functions.numeric import bound_position, finite_or_null
from tidemark.functions.sizing import complete_quantiles, decode_variance, threshold_exposure
from tidemark.operators.scoring import adjusted_sharpe, score_columns, score_parts
from tidemark.plans.forecasts import TAIL_PERCENTS, softmax_rule_blend, tail_risk_positions, weighted_rule_blend
from tidemark.plans.serving import backfill_labels, volatility_target_positions
from tidemark.session import output_dir
from tidemark.sources.tables import family_forecast, forecasts, history, serving, signals

DAY = ["series_id", "date_id"]


def realised_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served days whose return and risk-free rate have both become known."""
    return backfill_labels(serving(spark, base_dir)).na.drop(subset=[schema.RETURN, schema.RATE])


def excess_rule_positions(spark: SparkSession, base_dir: str, level: float = 0.60013, tau: float = 9.437e-5) -> DataFrame:
    """``level`` on served days whose forecast beats the latest known risk-free rate by more than ``tau``, else 0."""
    rate = serving(spark, base_dir).select(*DAY, F.coalesce("lagged_risk_free_rate", F.lit(0.0)).alias("rate"))
    known = rate.join(family_forecast(spark, base_dir), DAY)
    return known.select(*DAY, threshold_exposure(F.col("f") - F.col("rate"), level, tau).alias("position"))


#: Position rules by name; each gives one position per series and day.
STRATEGIES = {
    "six_rules": weighted_rule_blend,
    "softmax": softmax_rule_blend,
    "vol_target": volatility_target_positions,
    "tail_risk": tail_risk_positions,
    "excess_rule": excess_rule_positions,
}


def served_strategy_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of every position rule, and of holding the market, on each series' served days.

    Days without a position count as fully invested.
    """
    days = realised_days(spark, base_dir)
    for name, rule in STRATEGIES.items():
        days = days.join(rule(spark, base_dir).select(*DAY, F.col("position").alias(name)), DAY, "left")
    positions = F.array(*[
        F.struct(F.lit(name).alias("strategy"), bound_position(position).alias("position"))
        for name, position in {"hold": F.lit(1.0), **{name: F.col(name) for name in STRATEGIES}}.items()
    ])
    rows = days.select("series_id", *schema.LABELS[:2], F.inline(positions))
    scored = adjusted_sharpe(rows, ["series_id", "strategy"])
    return scored.select("series_id", "strategy", F.col("_n").alias("n_rows"), "sharpe", "vol_penalty", "return_penalty", "score")


def forecast_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often served excess returns fell below each forecast quantile, per model family.

    A calibrated family has ``share_below`` near the level and ``variance_ratio``
    near 1. ``mean_loss`` is the quantile loss, which ranks families at one level.
    """
    realised = serving(spark, base_dir).select(
        "series_id", (F.col("date_id") - 1).alias("date_id"), F.col(f"lagged_{schema.EXCESS}").alias("y")
    ).where("y is not null")
    bank = forecasts(spark, base_dir).where(
        F.col("median").isNotNull() & F.col("log_variance").isNotNull() & complete_quantiles("tail_quantiles")
    )
    levels = F.array(*[
        F.struct(F.lit(percent).alias("level_pct"), quantile.alias("q"))
        for percent, quantile in [*((p, F.col("tail_quantiles")[p - 1]) for p in TAIL_PERCENTS), (50, F.col("median"))]
    ])
    rows = bank.join(realised, DAY).select("family", "y", "median", decode_variance("log_variance").alias("variance"), F.inline(levels))
    missed, share = F.col("y") - F.col("q"), F.col("level_pct") / 100
    return rows.groupBy("family", "level_pct").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((missed <= 0).cast("double")).alias("share_below"),
        F.avg(F.when(missed >= 0, missed * share).otherwise(-missed * (1 - share))).alias("mean_loss"),
        F.try_divide(F.avg(F.pow(F.col("y") - F.col("median"), 2)), F.avg("variance")).alias("variance_ratio"),
    )


def distribution_distance(left: np.ndarray, right: np.ndarray) -> float | None:
    """Largest gap between the cumulative shares of two samples; None if either is empty."""
    if not len(left) or not len(right):
        return None
    left, right = np.sort(left), np.sort(right)
    points = np.concatenate([left, right])
    gaps = np.searchsorted(left, points, "right") / len(left) - np.searchsorted(right, points, "right") / len(right)
    return float(np.abs(gaps).max())


def _series_drift(known: pd.DataFrame, served: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for name in schema.NAMEABLE_COLUMNS if len(served) else ():
        sides = [side[name].dropna().to_numpy(float) for side in (known, served)]
        missing = [1 - len(values) / len(side) if len(side) else None for values, side in zip(sides, (known, served), strict=True)]
        rows.append((served["series_id"].iloc[0], name, len(known), len(served), *missing, distribution_distance(*sides)))
    return pd.DataFrame(rows, columns=["series_id", "feature", "history_rows", "served_rows", "history_missing", "served_missing", "distance"])


def serving_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each feature of the served days lies from the same series' history.

    ``distance`` is the largest gap between the two cumulative distributions (0
    to 1). The calendar bounds a series' rows, so both sides of one series meet
    in one task, and neither table is copied per feature.
    """
    columns = ["series_id", *schema.NAMEABLE_COLUMNS]
    known, served = (table(spark, base_dir).select(*columns).groupBy("series_id") for table in (history, serving))
    return known.cogroup(served).applyInPandas(
        _series_drift,
        "series_id long, feature string, history_rows long, served_rows long, history_missing double, served_missing double, distance double",
    )


def run_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final, bounded position of every run and day, with the day's labels where the history has them."""
    labels = history(spark, base_dir).select(*DAY, schema.RETURN, schema.RATE)
    submitted = signals(spark, base_dir).select("run_id", "strategy", *DAY, bound_position("signal").alias("position"))
    return submitted.join(labels, DAY, "left").withColumn("known", F.col(schema.RETURN).isNotNull() & F.col(schema.RATE).isNotNull())


def leaderboard_stability(spark: SparkSession, base_dir: str, percents=(8, 14, 20)) -> DataFrame:
    """Ranks of the strategies on the first 8, 14 or 20% of their runs' days, and on the rest."""
    run = ["run_id", "strategy", "series_id"]
    days = run_positions(spark, base_dir).where("known")
    days = days.withColumns({
        "place": F.row_number().over(Window.partitionBy(*run).orderBy("date_id")),
        "size": F.count(F.lit(1)).over(Window.partitionBy(*run)),
    }).withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
    days = days.withColumn("shown", F.col("place") <= F.floor(F.col("percent") * F.col("size") / 100))
    scored = adjusted_sharpe(days, [*run, "percent", "shown"]).groupBy(*run, "percent").agg(
        F.max(F.when(F.col("shown"), F.col("score"))).alias("shown_score"),
        F.max(F.when(~F.col("shown"), F.col("score"))).alias("rest_score"),
    )
    board = scored.na.drop(subset=["shown_score", "rest_score"]).groupBy("percent", "strategy").agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("shown_score").alias("shown_score"), F.avg("rest_score").alias("rest_score")
    )
    ranks = {f"{part}_rank": F.rank().over(Window.partitionBy("percent").orderBy(F.desc(f"{part}_score"))) for part in ("shown", "rest")}
    return board.withColumns(ranks)


def blend_submitted_runs(spark: SparkSession, base_dir: str, least_days: int = 22, out_dir: str | None = None) -> DataFrame:
    """One position per series and day from all runs that submitted one, weighted by their scores so far.

    A run's weight grows with the exponential of its score on earlier days; until
    it has ``least_days`` of them the score counts as 0. Writes every run's
    weight per day.
    """
    out = out_dir or output_dir(spark, "blend_submitted_runs", base_dir)
    earlier = Window.partitionBy("run_id", "series_id").orderBy("date_id").rowsBetween(Window.unboundedPreceding, -1)
    parts = score_parts("position", where=F.col("known"))
    rows = run_positions(spark, base_dir).withColumns({name: part.over(earlier) for name, part in parts.items()})
    score = F.when(F.col("_n") >= least_days, finite_or_null("score"))
    rows = rows.select("run_id", *DAY, "position", "_n", *score_columns()).withColumn("past_score", F.coalesce(score, F.lit(0.0)))
    day = Window.partitionBy(*DAY)
    rows = rows.withColumn("share", F.exp(F.col("past_score") - F.max("past_score").over(day)))
    weights = rows.select("run_id", *DAY, "position", "past_score", (F.col("share") / F.sum("share").over(day)).alias("weight"))
    weights.write.mode("overwrite").parquet(f"{out}/weights")
    blended = F.sum(F.col("weight") * F.col("position"))
    return spark.read.parquet(f"{out}/weights").groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.least(F.greatest(blended, F.min("position")), F.max("position")).alias("position"),
        F.max("weight").alias("top_weight"),
    )
