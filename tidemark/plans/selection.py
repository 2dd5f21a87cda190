"""Feature selection: which features a series' returns depend on, by a lasso tuned over time."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.operators.lasso_path import lasso_path
from tidemark.session import output_dir
from tidemark.sources.tables import history

#: Penalties that the search compares, from 0.0001 to 10.
LASSO_PENALTIES = tuple(10 ** (-4 + 5 * step / 49) for step in range(50))
#: Weights below this size count as 0.
LEAST_WEIGHT = 1e-7


def standardised(x: np.ndarray) -> np.ndarray:
    """Columns less their mean over their population spread, from their known values; unknown values and constant columns are 0."""
    known = ~np.isnan(x)
    count = np.maximum(known.sum(0), 1)
    away = np.where(known, x - np.where(known, x, 0).sum(0) / count, 0)
    spread = np.sqrt((away**2).sum(0) / count)
    constant = np.where(known, x, -np.inf).max(0) <= np.where(known, x, np.inf).min(0)
    return np.where(constant | (spread == 0), 0, away / np.where(spread == 0, 1, spread))


def _fits(x: np.ndarray, y: np.ndarray, penalties: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
    """Intercept and weights at every penalty."""
    away = x - x.mean(0)
    weights = lasso_path(away.T @ away / len(x), away.T @ (y - y.mean()) / len(x), penalties)
    return y.mean() - weights @ x.mean(0), weights


def search_lasso(x: np.ndarray, y: np.ndarray, penalties: Sequence[float] = LASSO_PENALTIES, folds: int = 5) -> tuple[np.ndarray, int, np.ndarray]:
    """Mean error at every penalty over the last ``folds`` blocks of rows, the best one's place, and its weights from all rows.

    Every block is forecast from all rows before it. Errors within a billionth of
    the least count as equal, and the smallest penalty wins.
    """
    test = len(x) // (folds + 1)
    errors = []
    for start in range(len(x) - folds * test, len(x), test):
        intercepts, weights = _fits(x[:start], y[:start], penalties)
        missed = y[start : start + test, None] - intercepts - x[start : start + test] @ weights.T
        errors.append((missed**2).mean(0))
    mean = np.mean(errors, axis=0)
    ties = np.flatnonzero(mean <= mean.min() * (1 + 1e-9))
    best = int(min(ties, key=lambda place: penalties[place]))
    return mean, best, _fits(x, y, penalties)[1][best]


def _search_series(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("date_id")
    columns = ["series_id", "errors", "alpha", "weights"]
    if len(rows) // 6 < 10:
        return pd.DataFrame([], columns=columns)
    x = standardised(rows[list(schema.FEATURE_COLUMNS)].to_numpy(float))
    errors, best, weights = search_lasso(x, rows[schema.RETURN].to_numpy(float))
    weights = np.where(np.abs(weights) < LEAST_WEIGHT, 0.0, weights)
    return pd.DataFrame([(rows["series_id"].iloc[0], errors, LASSO_PENALTIES[best], weights)], columns=columns)


def select_lasso_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weight of every feature in each series' tuned lasso, and whether it was selected.

    A series needs 60 rows with a return. Its rows are bounded by the calendar,
    so one task holds them whole. Writes the mean error of every series and penalty.
    """
    out = out_dir or output_dir(spark, "select_lasso_features", base_dir)
    rows = history(spark, base_dir).select("series_id", "date_id", schema.RETURN, *schema.FEATURE_COLUMNS)
    found = rows.where(F.col(schema.RETURN).isNotNull()).groupBy("series_id").applyInPandas(
        _search_series, "series_id long, errors array<double>, alpha double, weights array<double>"
    )
    found.write.mode("overwrite").parquet(f"{out}/searches")
    found = spark.read.parquet(f"{out}/searches")
    penalties = F.array(*map(F.lit, LASSO_PENALTIES))
    errors = found.select("series_id", F.inline(F.arrays_zip(penalties.alias("alpha"), F.col("errors").alias("mean_error"))).alias("alpha", "mean_error"))
    errors.write.mode("overwrite").parquet(f"{out}/errors")
    features = F.array(*map(F.lit, schema.FEATURE_COLUMNS))
    return found.select(
        "series_id", "alpha", F.inline(F.arrays_zip(features.alias("feature"), F.col("weights").alias("weight"))).alias("feature", "weight")
    ).select("series_id", "feature", "alpha", "weight", (F.col("weight") != 0).alias("selected"))
