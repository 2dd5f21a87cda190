"""Model-input preparation: imputation, smoothed fill, scaling and splits.

Statistics learned from training rows (means, deviations, quartiles) are window
aggregates over each series' partition, so they reach every row of the series
without a join, and the history's partitioning by series is reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.operators import folds
from tidemark.operators.windows import decayed_sums
from tidemark.sources.tables import history

E = schema.E_COLUMNS


def _series():
    return Window.partitionBy("series_id")


def ewm_fill_columns(df: DataFrame, cols, com: float = 0.5) -> DataFrame:
    """Fill a null with the exponentially weighted mean of earlier values, weight (1/(1+com))...

    Weight decay^age with decay = com / (1 + com) (1/3 for com = 0.5), age = rows
    back. Two decayed sums per column -- of the values and of a presence flag --
    give the weighted mean at the column's last value; it does not change over a
    gap, so it is carried through gaps of any length. Nulls before a column's
    first value stay null.
    """
    decay = com / (1.0 + com)
    staged = df.withColumn("_step", F.row_number().over(Window.partitionBy("series_id").orderBy("date_id")) - 1)
    sums = {}
    for c in cols:
        sums[f"_num_{c}"] = F.col(c)
        sums[f"_den_{c}"] = F.col(c).isNotNull().cast("double")
    staged = decayed_sums(staged, sums, decay, "_step")
    before = Window.partitionBy("series_id").orderBy("date_id").rowsBetween(Window.unboundedPreceding, 0)
    filled = {
        c: F.coalesce(
            F.col(c),
            F.last(F.when(F.col(c).isNotNull(), F.col(f"_num_{c}") / F.col(f"_den_{c}")), True).over(before),
        )
        for c in cols
    }
    return staged.withColumns(filled).drop("_step", *sums)


def ewm_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """E1-E20 with each gap filled by the exponentially weighted mean (weight 1/3 per row back) of earlier values."""
    h = history(spark, base_dir).select("series_id", "date_id", *E)
    return ewm_fill_columns(h, E).select("series_id", "date_id", *E)


def mean_impute(spark: SparkSession, base_dir: str, skip: int = 1006) -> DataFrame:
    """Fill nulls with the series' mean over its training rows (rows after the first ``skip``)."""
    h = folds.indexed(history(spark, base_dir).select("series_id", "date_id", *E))
    train = F.col(folds.I) >= skip
    return h.select(
        "series_id", "date_id",
        *[F.coalesce(F.col(c), F.avg(F.when(train, F.col(c))).over(_series())).alias(c) for c in E],
    )


def standard_scale(spark: SparkSession, base_dir: str, frac: float = 0.99) -> DataFrame:
    """(v - mean) / sd with the series' training mean and population sd; zero spread divides by 1."""
    h = folds.indexed(history(spark, base_dir).select("series_id", "date_id", *E))
    train = F.col(folds.I) < F.floor(F.col(folds.N) * F.lit(frac))
    out = []
    for c in E:
        v = F.when(train, F.col(c))
        sd = F.stddev_pop(v).over(_series())
        scale = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
        out.append(((F.col(c) - F.avg(v).over(_series())) / scale).alias(f"z_{c}"))
    return h.select("series_id", "date_id", *out)


def robust_scale(spark: SparkSession, base_dir: str, frac: float = 0.99) -> DataFrame:
    """(v - median) / (Q3 - Q1) from the series' training rows; interpolated quartiles.

    Exact percentiles per series: each series holds at most one row per
    calendar day, which bounds what one group aggregates.
    """
    h = folds.indexed(history(spark, base_dir).select("series_id", "date_id", *E))
    train = F.col(folds.I) < F.floor(F.col(folds.N) * F.lit(frac))
    qs = h.groupBy("series_id").agg(
        *[F.percentile(F.when(train, F.col(c)), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"_q_{c}") for c in E]
    )
    j = h.join(qs, "series_id")
    out = []
    for c in E:
        q = F.col(f"_q_{c}")
        iqr = q[2] - q[0]
        scale = F.when(iqr.isNull() | (iqr == 0), F.lit(1.0)).otherwise(iqr)
        out.append(((F.col(c) - q[1]) / scale).alias(f"r_{c}"))
    return j.select("series_id", "date_id", *out)


# ---------------------------------------------------------------- splits


def _indexed_keys(spark, base_dir):
    return folds.with_fold_context(history(spark, base_dir).select("series_id", "date_id"))


def chronological_split(spark: SparkSession, base_dir: str, frac: float = 0.99) -> DataFrame:
    """Row index and train / holdout part per row: the first floor(N frac) rows of each series train."""
    h = folds.indexed(history(spark, base_dir).select("series_id", "date_id"))
    return h.select("series_id", "date_id", F.col(folds.I).alias("row_index"),
                    folds.chronological_part(frac).alias("part"))


def random_holdout(spark: SparkSession, base_dir: str, frac: float = 0.01, seed: int = 42) -> DataFrame:
    """Seeded holdout flag per row: ceil(N frac) rows of each series chosen by a hash rank, not by time."""
    h = history(spark, base_dir).select("series_id", "date_id")
    return folds.random_holdout(h, frac, seed).select("series_id", "date_id", "holdout")


def _fold_bounds(rows: DataFrame) -> DataFrame:
    return folds.fold_table(rows).select(
        "series_id", "fold", "train_start", "train_end", "test_start", "test_end"
    )


def expanding_folds(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Expanding-window folds: m = N div (k + 1); fold j tests the (j+1)-th of the last k blocks."""
    rows = _indexed_keys(spark, base_dir).withColumn("fold", folds.expanding_fold(k))
    return _fold_bounds(rows)


def walk_forward_folds(spark: SparkSession, base_dir: str, min_train: int = 1500, test: int = 120) -> DataFrame:
    """Walk-forward folds anchored at the series' end; fold 0 is the newest."""
    rows = _indexed_keys(spark, base_dir).withColumn("fold", folds.walk_forward_fold(min_train, test))
    return _fold_bounds(rows)


def contiguous_folds(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Fold block per row: each series cut into ``k`` contiguous, unshuffled blocks in date order."""
    h = folds.indexed(history(spark, base_dir).select("series_id", "date_id"))
    return h.select("series_id", "date_id", folds.contiguous_block(k).alias("block"))
