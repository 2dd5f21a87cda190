"""The tail-risk strategy: from features over a bank of distribution forecasts to positions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.operators.quantile_forest import QuantileForest, fit_quantile_forest, load_forest, with_distribution
from tidemark.operators.recurrences import turnover_terms
from tidemark.plans.forecasts import family_positions, tail_rows
from tidemark.plans.history import resolve_feature_sets
from tidemark.plans.models import TAIL_LEVELS, fit_concurrently
from tidemark.session import output_dir
from tidemark.sources.tables import history, serving

#: The three model families: many shallow trees, deeper ones on few features, and large leaves.
FOREST_FAMILIES = {
    "alpha": {"numTrees": 60, "maxDepth": 5, "minInstancesPerNode": 50, "featureSubsetStrategy": "onethird", "seed": 1},
    "beta": {"numTrees": 40, "maxDepth": 7, "minInstancesPerNode": 30, "featureSubsetStrategy": "sqrt", "seed": 2},
    "gamma": {"numTrees": 40, "maxDepth": 4, "minInstancesPerNode": 100, "featureSubsetStrategy": "all", "subsamplingRate": 0.5, "seed": 3},
}


def tail_features(spark: SparkSession, base_dir: str, name: str = "tail_sel") -> tuple[str, ...]:
    """History columns that a named feature list resolves to, in order."""
    listed = resolve_feature_sets(spark, base_dir).where(F.col("matched") & (F.col("set_name") == name))
    return tuple(row["canonical"] for row in listed.orderBy("rank").collect())


def train_tail_bank(spark: SparkSession, base_dir: str, bank_dir: str, features: tuple[str, ...]) -> None:
    """Train every family on all history rows with an excess return and save it as ``<bank_dir>/<family>``."""
    rows = history(spark, base_dir).select(*features, schema.EXCESS).where(F.col(schema.EXCESS).isNotNull()).checkpoint()
    if rows.isEmpty():
        raise ValueError("no history row has an excess return to learn from")
    fit_concurrently([
        lambda name=name, settings=settings: fit_quantile_forest(rows, features, schema.EXCESS, **settings).save(f"{bank_dir}/{name}")
        for name, settings in FOREST_FAMILIES.items()
    ])


def bank_distributions(rows: DataFrame, bank: dict[str, QuantileForest]) -> DataFrame:
    """Forecast-bank rows of every input row and family."""
    names = ("series_id", "date_id")
    return reduce(DataFrame.unionByName, (
        with_distribution(rows, forest, TAIL_LEVELS).select(*names, F.lit(family).alias("family"), "median", "tail_quantiles", "log_variance")
        for family, forest in bank.items()
    ))


def tail_risk_strategy(spark: SparkSession, base_dir: str, bank_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Forecast the return distribution of every served row, per model family, and size its position.

    Trains the families on the history and saves them as a bank, unless
    ``bank_dir`` names one that an earlier run saved. Missing features count as
    0, so every served row has all forecasts. The position weighs the families'
    medians against their tail risk and turnover; it is the same in all rows of a day.
    """
    out = out_dir or output_dir(spark, "tail_risk_strategy", base_dir)
    features = tail_features(spark, base_dir)
    if bank_dir is None:
        bank_dir = f"{out}/bank"
        train_tail_bank(spark, base_dir, bank_dir, features)
    bank = {family: load_forest(spark, f"{bank_dir}/{family}", features) for family in FOREST_FAMILIES}
    bank_distributions(serving(spark, base_dir), bank).write.mode("overwrite").parquet(f"{out}/forecasts")
    forecasts = spark.read.parquet(f"{out}/forecasts")
    positions = family_positions(turnover_terms(tail_rows(forecasts, need_variance=True)))
    return forecasts.join(positions.select("series_id", "date_id", "position"), ["series_id", "date_id"])
