"""Per-series linear return models: least squares, ridge, lasso, penalty choice and online replay.

Fits run on per-series Gram sums (``tidemark.operators.linear``), so a fit is
one aggregate over the training rows plus a tiny solve per series on the
executors. Penalty searches and time-series folds reuse the same sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.functions.numeric import clip
from tidemark.operators import folds
from tidemark.operators.linear import (
    expanding_penalty_search,
    gram_table,
    linear_forecast,
    ridge_inverses,
    solve_groups,
)
from tidemark.operators.recurrences import online_linear_forecasts
from tidemark.sources.tables import history, serving, with_row_index

FEATURES = ("E1", "M3", "S2")
Y = schema.RETURN


def training_rows(spark: SparkSession, base_dir: str, features=FEATURES) -> DataFrame:
    """History rows with a label and every feature present."""
    h = history(spark, base_dir).select("series_id", "date_id", *features, Y)
    ok = F.col(Y).isNotNull()
    for c in features:
        ok = ok & F.col(c).isNotNull()
    return h.where(ok)


def _coefficients(sol: DataFrame, features=FEATURES) -> list:
    return [F.col("intercept")] + [F.col(f"w{i}").alias(f"w_{c}") for i, c in enumerate(features)]


def fit_ols_per_series(spark: SparkSession, base_dir: str, min_rows: int = 10) -> DataFrame:
    """Least squares with intercept per series on E1, M3, S2; rank-deficient designs give nulls."""
    grams = gram_table(training_rows(spark, base_dir), ["series_id"], FEATURES, Y)
    sol = solve_groups(grams, ["series_id"], len(FEATURES), [0.0], "ols", min_rows)
    return sol.select(
        "series_id", "n_rows", *_coefficients(sol),
        (F.col("train_sse") / F.col("n_rows")).alias("train_mse"),
    )


def fit_ridge_per_series(spark: SparkSession, base_dir: str, alpha: float = 1.0, min_rows: int = 10) -> DataFrame:
    """Ridge per series, intercept unpenalised, no scaling."""
    grams = gram_table(training_rows(spark, base_dir), ["series_id"], FEATURES, Y)
    sol = solve_groups(grams, ["series_id"], len(FEATURES), [alpha], "ridge", min_rows)
    return sol.select("series_id", "n_rows", *_coefficients(sol))


def fit_lasso_per_series(spark: SparkSession, base_dir: str, alpha: float = 1e-4, min_rows: int = 10) -> DataFrame:
    """Lasso per series (SSE / 2N + alpha |w|_1), intercept unpenalised, by coordinate descent."""
    grams = gram_table(training_rows(spark, base_dir), ["series_id"], FEATURES, Y)
    sol = solve_groups(grams, ["series_id"], len(FEATURES), [alpha], "lasso", min_rows)
    return sol.select("series_id", "n_rows", *_coefficients(sol))


# Ridge penalties compared by leave-one-out error.
LOO_ALPHAS = (0.1, 1.0, 10.0, 100.0)


def ridge_loo_selection(spark: SparkSession, base_dir: str, alphas=LOO_ALPHAS, min_rows: int = 10) -> DataFrame:
    """Exact leave-one-out error of ridge per series and penalty, and the chosen penalty.

    For a ridge fit the error without row i is e_i / (1 - h_i), with h_i the
    row's leverage under the penalised normal matrix. One join on series_id
    brings every penalty's coefficients and inverse to the rows; no row is
    copied per penalty and no model is refitted per row.
    """
    rows = training_rows(spark, base_dir)
    grams = gram_table(rows, ["series_id"], FEATURES, Y)
    inv = ridge_inverses(grams, ["series_id"], len(FEATURES), alphas, min_rows)
    j = rows.join(inv, "series_id")
    xt = [F.lit(1.0)] + [F.col(c) for c in FEATURES]
    k1 = len(xt)
    errs = []
    for a in range(len(alphas)):
        theta = F.col("theta")[a]
        inverse = F.col("inverse")[a]
        fit = sum(theta[i] * xt[i] for i in range(k1))
        lev = sum(xt[i] * xt[j] * inverse[i * k1 + j] for i in range(k1) for j in range(k1))
        e = F.col(Y) - fit
        errs.append(F.try_divide(e, F.lit(1.0) - lev))
    agg = j.groupBy("series_id").agg(*[F.avg(e * e).alias(f"_a{k}") for k, e in enumerate(errs)])
    long = agg.select(
        "series_id",
        F.explode(F.array(*[
            F.struct(F.lit(float(a)).alias("alpha"), F.col(f"_a{k}").alias("loo_mse"))
            for k, a in enumerate(alphas)
        ])).alias("s"),
    ).select("series_id", "s.alpha", "s.loo_mse")
    w = Window.partitionBy("series_id").orderBy(F.col("loo_mse").asc_nulls_last(), "alpha")
    return long.withColumn("chosen", (F.row_number().over(w) == 1) & F.col("loo_mse").isNotNull())


def penalty_grid(n: int = 50, lo_exp: float = -3.0, hi_exp: float = 3.0) -> list[float]:
    return [10 ** (lo_exp + (hi_exp - lo_exp) * j / (n - 1)) for j in range(n)]


def tune_ridge_penalty(spark: SparkSession, base_dir: str, k: int = 5, alphas=None,
                       min_test: int = 10) -> DataFrame:
    """Time-series cross-validated ridge penalty per series from 50 log-spaced values.

    Fold j = 1 ... k tests the j-th of the last k blocks of m = N div (k + 1)
    rows and trains on everything before it; see
    :func:`tidemark.operators.linear.expanding_penalty_search`.
    """
    rows = folds.indexed(training_rows(spark, base_dir))
    mean = expanding_penalty_search(rows, ["series_id"], FEATURES, Y, alphas or penalty_grid(), "ridge", k, min_test)
    w = Window.partitionBy("series_id").orderBy(F.col("mean_mse").asc_nulls_last(), "alpha")
    return mean.withColumn("best", (F.row_number().over(w) == 1) & F.col("mean_mse").isNotNull())


def online_linear_replay(spark: SparkSession, base_dir: str, eta: float = 0.001, alpha: float = 0.001) -> DataFrame:
    """Replay the online linear model day by day: forecast first, then one step on yesterday's row."""
    h = history(spark, base_dir).select("series_id", "date_id", *FEATURES, Y)
    return online_linear_forecasts(h, FEATURES, Y, eta, alpha)


def fit_online_seed(spark: SparkSession, base_dir: str, alpha: float = 0.001, min_rows: int = 10) -> DataFrame:
    """Batch fit that seeds the online linear model: per series, ridge with penalty alpha * N.

    The online step w <- (1 - eta alpha) w - eta e u is stochastic gradient
    descent on e^2 / 2 + alpha |w|^2 / 2 per row, so over a series' N labelled
    rows it approaches min SSE + alpha N |w|^2 (intercept unpenalised). Features
    and rows are those of the online model: E1, M3, S2 with null as 0, on every
    row with a return. Presets use alpha 0.01, 1e-4 or 1e-3.
    """
    h = history(spark, base_dir).where(F.col(Y).isNotNull()).select(
        "series_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FEATURES], Y
    )
    grams = gram_table(h, ["series_id"], FEATURES, Y)
    sol = solve_groups(grams, ["series_id"], len(FEATURES), [alpha], "ridge", min_rows, per_row=True)
    return sol.select("series_id", "n_rows", *_coefficients(sol))


# The ridge allocation strategy's 14 features.
RIDGE_FEATURES = ("E3", "E14", "E20", "M3", "M12", "P6", "P8", "P10", "P11", "P13", "S4", "S5", "S11", "V2")


def ridge_allocation_strategy(spark: SparkSession, base_dir: str, skip: int = 1006, alpha: float = 1.0,
                              mult: float = 150.0, min_rows: int = 30) -> DataFrame:
    """Per-series ridge forecast of returns from 14 features, sized for the serving rows.

    Training rows are each series' rows after its first ``skip``; missing
    features take the series' training mean (0 when the column is all null),
    in training and serving alike. Series with fewer than ``min_rows`` training
    rows hold the neutral position 1.
    """
    feats = list(RIDGE_FEATURES)
    h = with_row_index(history(spark, base_dir).select("series_id", "date_id", *feats, Y))
    is_train = (F.col("row_index") >= skip) & F.col(Y).isNotNull()
    # Training means as a window over the series: the history is already
    # partitioned by series, so imputing, the Gram aggregate and the per-series
    # mean table all reuse that one shuffle and one scan.
    whole_series = Window.partitionBy("series_id")
    staged = h.select(
        "series_id", is_train.alias("_train"), Y, *feats,
        *[F.coalesce(F.avg(F.when(is_train, F.col(c))).over(whole_series), F.lit(0.0)).alias(f"_m_{c}")
          for c in feats],
    )
    train = staged.where("_train").select(
        "series_id", Y, *[F.coalesce(F.col(c), F.col(f"_m_{c}")).alias(c) for c in feats]
    )
    means = staged.groupBy("series_id").agg(*[F.first(f"_m_{c}").alias(f"_m_{c}") for c in feats])

    grams = gram_table(train, ["series_id"], feats, Y)
    sol = solve_groups(grams, ["series_id"], len(feats), [alpha], "ridge", min_rows)
    s = serving(spark, base_dir).select("series_id", "date_id", *feats).join(means, "series_id", "left")
    s = s.select("series_id", "date_id", *[F.coalesce(F.col(c), F.col(f"_m_{c}"), F.lit(0.0)).alias(c) for c in feats])
    j = s.join(sol.drop("alpha", "train_sse"), "series_id", "left")
    forecast = F.when(F.col("intercept").isNotNull(), linear_forecast(feats))
    return j.select(
        "series_id", "date_id", forecast.alias("forecast"),
        F.coalesce(clip(forecast * F.lit(mult) + F.lit(1.0)), F.lit(1.0)).alias("position"),
    )
