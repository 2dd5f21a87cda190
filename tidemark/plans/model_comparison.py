"""Comparison of tree model families: refit as time passes, and measured on the days that follow."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.operators import folds
from tidemark.operators.boosting import Booster, BoosterFit, fit_boosters, forecast_column, random_forest
from tidemark.operators.extra_trees import ExtraTrees, fit_extra_trees
from tidemark.plans.models import fit_concurrently
from tidemark.plans.tail_risk import tail_features
from tidemark.session import output_dir
from tidemark.sources.tables import history

BOOSTED = Booster(trees=300, rate=0.05, depth=5, column_share=0.8)
FOREST = random_forest(trees=100, depth=10, least_rows=3, node_share=1 / 3)
EXTRA = ExtraTrees(trees=100, depth=10, least_rows=3)


def dated_folds(rows: DataFrame, k: int = 5) -> DataFrame:
    """Add ``fold``: the last ``k`` of k + 1 equal stretches of days test in turn (1 to k), earlier days are 0.

    The calendar bounds the number of different days, so they are numbered in one
    task and broadcast.
    """
    days = folds.indexed(rows.select("date_id").distinct(), keys=())
    days = days.select("date_id", F.coalesce(folds.expanding_fold(k, first=1), F.lit(0)).alias("fold"))
    return rows.join(F.broadcast(days), "date_id")


def family_forecasts(rows: DataFrame, features: tuple[str, ...], label: str, k: int = 5) -> DataFrame:
    """Forecasts of every test row by each model family, learned from the rows of earlier folds alone.

    ``rows`` is read many times, so it should be a saved or checkpointed table. Its
    features have no nulls. Returns the rows' keys, fold and label with one column
    per family.
    """
    test_folds = range(1, k + 1)
    fits = [BoosterFit(settings, leave_out=tuple(range(fold, k + 1))) for settings in (BOOSTED, FOREST) for fold in test_folds]
    models = fit_boosters(rows, features, label, fits, "fold")
    boosted, forests = models[:k], models[k:]
    earlier = [rows.where(F.col("fold") < fold) for fold in test_folds]
    extra = fit_concurrently([lambda part=part: fit_extra_trees(part, features, label, EXTRA) for part in earlier])
    means = [part.agg(F.avg(label)).first()[0] for part in earlier]
    parts = []
    for place, fold in enumerate(test_folds):
        part = rows.where(F.col("fold") == fold)
        parts.append(part.select(
            "series_id", "date_id", "fold", F.col(label).alias("realised"),
            forecast_column(part, forests[place], features).alias("forest"),
            forecast_column(part, boosted[place], features).alias("boosted"),
            forecast_column(part, extra[place], features).alias("extra"),
            F.lit(means[place]).alias("mean"),
        ))
    return reduce(DataFrame.unionByName, parts)


def compare_forecast_models(spark: SparkSession, base_dir: str, feature_set: str = "stack29", out_dir: str | None = None) -> DataFrame:
    """Mean squared error of boosted trees, two kinds of forest and the plain mean on five later stretches of days.

    All series are learned together; missing features count as 0. Writes the
    forecasts of every test row. Without six different days there is nothing to compare.
    """
    out = out_dir or output_dir(spark, "compare_forecast_models", base_dir)
    features = tail_features(spark, base_dir, feature_set)
    rows = history(spark, base_dir).where(F.col(schema.RETURN).isNotNull())
    rows = rows.select("series_id", "date_id", schema.RETURN, *[F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name) for name in features])
    rows = dated_folds(rows).checkpoint()
    sizes = {row["fold"]: row["count"] for row in rows.groupBy("fold").count().collect()}
    if set(sizes) <= {0}:
        return spark.createDataFrame([], "fold int, family string, train_rows long, test_rows long, mse double")
    family_forecasts(rows, features, schema.RETURN).write.mode("overwrite").parquet(f"{out}/forecasts")
    long = spark.read.parquet(f"{out}/forecasts").unpivot(["fold", "realised"], ["boosted", "forest", "extra", "mean"], "family", "forecast")
    trained = F.create_map(*[F.lit(value) for fold in range(1, 6) for value in (fold, sum(n for other, n in sizes.items() if other < fold))])
    errors = long.groupBy("fold", "family").agg(F.count(F.lit(1)).alias("test_rows"), F.avg(F.pow(F.col("forecast") - F.col("realised"), 2)).alias("mse"))
    return errors.select("fold", "family", trained[F.col("fold")].cast("long").alias("train_rows"), "test_rows", "mse")
