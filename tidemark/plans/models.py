"""Pooled Spark ML forecasters: boosted trees, forests, stacking, quantile bank and searches.

One model is trained over the rows of every series at once (Spark ML trains
trees with distributed histogram aggregation), on the raw features plus the
hybrid indicators. Serving rows get their indicators from one timeline per
series -- history followed by the served days, whose returns are recovered from
the next served day's lagged labels -- so every feature uses only what was
known on its day.

Boosters have the sizes that the strategies were designed with, hundreds to a
thousand trees; :mod:`tidemark.operators.boosting` grows them side by side.
"""

from __future__ import annotations

import math
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressionModel,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.operators import folds
from tidemark.operators.boosting import (
    Booster,
    BoosterFit,
    TreeModel,
    booster_errors,
    fit_boosters,
    forecast_column,
    forecast_from_array,
    load_booster,
    save_booster,
)
from tidemark.operators.extra_trees import ExtraTrees, fit_extra_trees
from tidemark.operators.indicators import with_lagged_return
from tidemark.operators.online import WARM_UP
from tidemark.operators.windows import carry, rolling_mean, rolling_std
from tidemark.plans.indicators import hybrid_features
from tidemark.plans.serving import backfill_labels
from tidemark.session import output_dir
from tidemark.sources.tables import history, serving, with_row_index

Y = schema.RETURN

# Boosted-tree settings: the hybrid's 1,000 slow trees and the stack's three boosters.
BOOSTERS = {
    "hybrid": Booster(trees=1000, rate=0.01, depth=5, row_share=0.8, column_share=0.5, l1=0.1, leaves=31),
    "stack_a": Booster(trees=500, rate=0.05, depth=6, column_share=0.8),
    "stack_b": Booster(trees=500, rate=0.05, depth=6),
    "stack_c": Booster(trees=500, rate=0.01, depth=6),
}
STACK = ("stack_a", "stack_b", "stack_c")

# Settings of the random forest, and of the forest whose trees cut at random places.
FOREST = dict(numTrees=100, maxDepth=15, minInstancesPerNode=3, featureSubsetStrategy="sqrt", bootstrap=True)
EXTRA_TREES = ExtraTrees(trees=100, depth=10, least_rows=3)

INDICATORS = ("lag_fr_1", "lag_fr_2", "lag_fr_3", "lag_fr_5", "lag_fr_10", "lag_fr_22",
              "lag_rf_1", "lag_rf_2", "lag_rf_3", "lag_rf_5", "lag_rf_10", "lag_rf_22",
              "mom_5", "vol_5", "vol_22", "vol_66", "ema_5", "ema_26", "cross_5_26", "macd",
              "rsi", "vol_ratio", "flash")
RAW = schema.D_COLUMNS + schema.FEATURE_COLUMNS
#: Every column but ids and labels.
MODEL_FEATURES = RAW + INDICATORS


def timeline(spark: SparkSession, base_dir: str, feed_dir: str | None = None, in_sequence: bool = False) -> DataFrame:
    """History rows followed by served days, one row per (series, date), with a source tag.

    A served day's own labels come from the next served day's lagged labels, so
    the indicators of later rows can use them. History wins where both exist.
    The serving feed is read from ``feed_dir`` if given. ``in_sequence`` gives what
    a model sees that is served row by row: only days after the history, each
    labelled by the row that follows it, even if days between them are missing.
    """
    h = history(spark, base_dir).select(
        "series_id", "date_id", *schema.D_COLUMNS, *schema.FEATURE_COLUMNS, Y, schema.RATE
    ).withColumn("source", F.lit("history"))
    s_typed = serving(spark, feed_dir or base_dir)
    if in_sequence:
        ends = h.groupBy("series_id").agg(F.max("date_id").alias("last_day"))
        s_typed = s_typed.join(ends, "series_id", "left").where(F.col("last_day").isNull() | (F.col("date_id") > F.col("last_day")))
    labels = backfill_labels(s_typed, next_day_only=not in_sequence)
    s = s_typed.select("series_id", "date_id", *schema.D_COLUMNS, *schema.FEATURE_COLUMNS).join(
        labels, ["series_id", "date_id"], "left"
    ).withColumn("source", F.lit("serving"))
    s = s.join(h.select("series_id", "date_id"), ["series_id", "date_id"], "left_anti")
    return h.unionByName(s)


def model_table(spark: SparkSession, base_dir: str, feed_dir: str | None = None) -> DataFrame:
    """Every timeline row with zero-filled raw features and the final hybrid indicators."""
    return with_indicators(timeline(spark, base_dir, feed_dir))


def with_indicators(rows: DataFrame, more: dict[str, Column] | None = None) -> DataFrame:
    """Timeline rows with zero-filled raw features and the final hybrid indicators, and ``more`` columns built on these."""
    return carry(rows.na.fill(0, RAW), RAW, lambda narrow: hybrid_features(narrow).withColumns(more or {}))


def saved_model_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model table written once to the shared checkpoint folder.

    Training and scoring both read it, so the window pipeline behind the
    indicators runs once, and a lost executor re-reads the saved table instead
    of recomputing the pipeline.
    """
    return model_table(spark, base_dir).select(
        "series_id", "date_id", "source", *MODEL_FEATURES, Y, schema.RATE
    ).checkpoint()


def assembler(features=MODEL_FEATURES, out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep")


def training(table: DataFrame) -> DataFrame:
    return table.where((F.col("source") == "history") & F.col(Y).isNotNull())


def fit_boosted(train: DataFrame, booster: Booster = BOOSTERS["hybrid"], seed: int = 7, features=MODEL_FEATURES,
                label: str = Y) -> TreeModel:
    """One booster trained on the rows of every series."""
    return fit_boosters(train, features, label, [BoosterFit(booster, seed)])[0]


def boosted_tree_forecasts(spark: SparkSession, base_dir: str, booster: Booster = BOOSTERS["hybrid"]) -> DataFrame:
    """Boosted regression trees (1,000 by default) trained on the history, forecasting every serving row."""
    table = saved_model_table(spark, base_dir)
    model = fit_boosted(training(table), booster)
    served = table.where(F.col("source") == "serving")
    return served.select("series_id", "date_id", forecast_column(served, model, MODEL_FEATURES).alias("forecast"))


def random_forest_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """A random forest and a forest of trees with random cuts (``extra_trees``) forecasting each serving row's return."""
    table = saved_model_table(spark, base_dir)
    train, served = training(table), table.where(F.col("source") == "serving")
    forest, extra = fit_concurrently([
        lambda: Pipeline(stages=[assembler(), RandomForestRegressor(featuresCol="features", labelCol=Y, seed=11, **FOREST)]).fit(train),
        lambda: fit_extra_trees(train, MODEL_FEATURES, Y, EXTRA_TREES, seed=11),
    ])
    names = ["series_id", "date_id"]
    return forest.transform(served).select(*names, F.lit("forest").alias("model"), F.col("prediction").alias("forecast")).unionByName(
        served.select(*names, F.lit("extra_trees").alias("model"), forecast_column(served, extra, MODEL_FEATURES).alias("forecast"))
    )


def fit_stack(table: DataFrame, features, label: str, k: int, boosters: dict[str, Booster], fold: str = "block"):
    """Three boosters stacked under a linear model of their out-of-fold forecasts.

    ``fold`` numbers the blocks 0 to k - 1; a base model never sees the block it
    forecasts. Returns the boosters refitted on all rows by name, the linear
    model over ``meta_features``, and the rows with their out-of-fold forecasts.
    """
    fits = {
        (block, name): BoosterFit(booster, seed, leave_out=() if block is None else (block,))
        for block in (None, *range(k)) for seed, (name, booster) in enumerate(boosters.items(), 1)
    }
    fitted = dict(zip(fits, fit_boosters(table, features, label, list(fits.values()), fold), strict=True))
    oof = None
    for block in range(k):
        part = table.where(F.col(fold) == block)
        part = part.withColumns({name: forecast_column(part, fitted[block, name], features) for name in boosters})
        oof = part if oof is None else oof.unionByName(part)
    oof = VectorAssembler(inputCols=list(boosters), outputCol="meta_features").transform(oof.drop(*features)).checkpoint()
    meta = LinearRegression(featuresCol="meta_features", labelCol=label, regParam=0.0).fit(oof)
    return {name: fitted[None, name] for name in boosters}, meta, oof


def stack_forecast(df: DataFrame, bases: dict[str, TreeModel], meta: LinearRegressionModel, features) -> Column:
    """Forecast of the refitted boosters under their linear model."""
    parts = [F.lit(float(weight)) * forecast_column(df, model, features)
             for weight, model in zip(meta.coefficients, bases.values(), strict=True)]
    return sum(parts, F.lit(float(meta.intercept)))


def stacked_forecasts(spark: SparkSession, base_dir: str, k: int = 3, boosters: dict[str, Booster] | None = None) -> DataFrame:
    """Out-of-fold booster forecasts feed a linear meta model; the boosters are then refitted on all rows.

    Folds are contiguous, unshuffled blocks of each series (block j of every
    series forms fold j). Returns, per history row, the out-of-fold forecasts,
    their stacked forecast, and that of the refitted stack.
    """
    boosters = boosters or {name: BOOSTERS[name] for name in STACK}
    table = carry(training(saved_model_table(spark, base_dir)), MODEL_FEATURES, folds.indexed).withColumn("block", folds.contiguous_block(k))
    table = table.select("series_id", "date_id", "block", *MODEL_FEATURES, Y).checkpoint()
    bases, meta, oof = fit_stack(table, MODEL_FEATURES, Y, k, boosters)
    refitted = table.select("series_id", "date_id", stack_forecast(table, bases, meta, MODEL_FEATURES).alias("refitted_forecast"))
    out = meta.transform(oof).select(
        "series_id", "date_id", "block", *boosters, F.col("prediction").alias("meta_forecast"), F.col(Y).alias("realised"))
    return out.join(refitted, ["series_id", "date_id"])


# Quantile levels of the model bank's lower tail: 0.01, 0.02, ..., 0.20.
TAIL_LEVELS = tuple(round(0.01 * k, 2) for k in range(1, 21))

# Sketch accuracy of the per-leaf residual quantiles: rank error at most 1 / accuracy.
LEAF_QUANTILE_ACCURACY = 10_000

# Three model families: the booster of the median, and the depth of the tree that groups its errors.
FAMILY_PRESETS = {
    "alpha": dict(median=Booster(trees=100, rate=0.1, depth=3, least_rows=1, median=True), leaves=3),
    "beta": dict(median=Booster(trees=100, rate=0.05, depth=4, least_rows=1, median=True), leaves=4),
    "gamma": dict(median=Booster(trees=100, rate=0.1, depth=5, least_rows=1, median=True), leaves=2),
}


def quantile_variance_models(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             holdout_frac: float = 0.99) -> DataFrame:
    """Per family: a median model, twenty lower-tail quantiles and a log-variance model.

    The median is a boosted model with absolute loss. A shallow tree on the
    absolute residuals groups rows into leaves, and the residual percentiles at
    each tail level within a leaf, added to the median, give quantiles that can
    never cross. The variance model learns log(e^2 + 1e-6). Models and the leaf
    quantile table are written as a model bank, read back by name, and the
    result is the loaded bank's forecasts for each series' holdout rows, in the
    forecast-bank layout.
    """
    out = out_dir or output_dir(spark, "quantile_variance_models", base_dir)
    table = carry(training(model_table(spark, base_dir)), MODEL_FEATURES, folds.indexed)
    table = table.withColumn("part", folds.chronological_part(holdout_frac))
    table = table.select("series_id", "date_id", "part", *MODEL_FEATURES, Y).checkpoint()
    train, hold = table.where(F.col("part") == "train"), table.where(F.col("part") == "holdout")
    medians = dict(zip(FAMILY_PRESETS, fit_boosters(
        train, MODEL_FEATURES, Y, [BoosterFit(preset["median"], seed=13) for preset in FAMILY_PRESETS.values()]), strict=True))
    # The fits below read the residuals many times, so these are saved once for all families.
    resid = assembler().transform(train.withColumns({fam: F.col(Y) - forecast_column(train, model, MODEL_FEATURES) for fam, model in medians.items()}))
    resid = resid.select("features", *medians).checkpoint()

    def family(fam, preset):
        errors = resid.select("features", F.col(fam).alias("e"), F.abs(fam).alias("abs_e"))
        leaf_tree = DecisionTreeRegressor(featuresCol="features", labelCol="abs_e", maxDepth=preset["leaves"],
                                          minInstancesPerNode=20, leafCol="leaf")
        leaves = leaf_tree.fit(errors)
        # A leaf pools rows of every series, so its residual quantiles come from a
        # mergeable sketch (rank error 1e-4) instead of holding all its values in one task.
        levels = F.array(*[F.lit(q) for q in TAIL_LEVELS])
        leaf_q = leaves.transform(errors).groupBy("leaf").agg(
            F.percentile_approx("e", levels, LEAF_QUANTILE_ACCURACY).alias("tail_offsets")
        )
        variance = LinearRegression(featuresCol="features", labelCol="log_e2", regParam=0.1).fit(
            errors.withColumn("log_e2", F.log(F.col("e") * F.col("e") + F.lit(1e-6)))
        )
        base = f"{out}/{fam}"
        save_booster(spark, medians[fam], f"{base}/median")
        leaves.write().overwrite().save(f"{base}/leaves")
        variance.write().overwrite().save(f"{base}/variance")
        leaf_q.write.mode("overwrite").parquet(f"{base}/leaf_quantiles")

    fit_concurrently([(lambda f=fam, p=preset: family(f, p)) for fam, preset in FAMILY_PRESETS.items()])
    bank_forecasts(load_model_bank(spark, out), assembler().transform(hold)).write.mode("overwrite").parquet(f"{out}/forecasts")
    return spark.read.parquet(f"{out}/forecasts")


# Roles of one family in a model bank folder: <bank>/<family>/<role>.
BANK_MODELS = {"median": GBTRegressionModel, "leaves": DecisionTreeRegressionModel, "variance": LinearRegressionModel}


def _load_role(spark: SparkSession, role: str, path: str):
    """A saved model; a median may be a table of trees or a Spark ML model."""
    if role == "median":
        try:
            return load_booster(spark, path)
        except AnalysisException:  # no table there
            pass
    return BANK_MODELS[role].load(path)


def load_model_bank(spark: SparkSession, bank_dir: str, families=tuple(FAMILY_PRESETS)) -> dict:
    """Read back the models of each family by role; a missing family or role is an error.

    Returns {family: {"median", "leaves", "variance": fitted models,
    "leaf_quantiles": DataFrame of tail offsets per leaf}}.
    """
    bank = {}
    for fam in families:
        parts = {}
        for role in BANK_MODELS:
            path = f"{bank_dir.rstrip('/')}/{fam}/{role}"
            try:
                parts[role] = _load_role(spark, role, path)
            except Exception as err:
                raise FileNotFoundError(f"model bank {bank_dir} has no {role} model for family {fam!r}") from err
        try:
            parts["leaf_quantiles"] = spark.read.parquet(f"{bank_dir.rstrip('/')}/{fam}/leaf_quantiles")
        except Exception as err:
            raise FileNotFoundError(f"model bank {bank_dir} has no leaf quantiles for family {fam!r}") from err
        bank[fam] = parts
    return bank


def bank_forecasts(bank: dict, rows: DataFrame) -> DataFrame:
    """Forecast-bank rows for every input row and family: median, 20 tail quantiles, log variance.

    ``rows`` carries series_id, date_id and the assembled ``features`` vector.
    The per-leaf offset table has one row per tree leaf, so joining it is small.
    """
    out = None
    for fam, m in bank.items():
        if isinstance(m["median"], TreeModel):
            pred = rows.withColumn("median", forecast_from_array(rows, m["median"], vector_to_array("features")))
        else:
            pred = m["median"].transform(rows).withColumnRenamed("prediction", "median")
        pred = m["leaves"].transform(pred).drop("prediction")
        pred = m["variance"].transform(pred).withColumnRenamed("prediction", "log_variance")
        pred = pred.join(m["leaf_quantiles"], "leaf", "left").select(
            "series_id", "date_id", F.lit(fam).alias("family"), "median",
            F.transform("tail_offsets", lambda o: o + F.col("median")).alias("tail_quantiles"),
            "log_variance",
        )
        out = pred if out is None else out.unionByName(pred)
    return out


# ---------------------------------------------------------------- searches


def _trials(n: int, seed: int, space: dict) -> list[dict]:
    """A seeded list of candidates; ("log", lo, hi) samples log-uniformly, ("int", lo, hi) integers."""
    rnd = random.Random(seed)
    out = []
    for t in range(n):
        c = {"trial": t}
        for name, (kind, lo, hi) in space.items():
            if kind == "log":
                c[name] = math.exp(rnd.uniform(math.log(lo), math.log(hi)))
            elif kind == "int":
                c[name] = rnd.randint(lo, hi)
            else:
                c[name] = rnd.uniform(lo, hi)
        out.append(c)
    return out


def fit_concurrently(jobs, parallelism: int = 4):
    """Run independent Spark ML fits concurrently from a small thread pool."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda job: job(), jobs))


BOOSTER_SPACE = {"stepSize": ("log", 0.01, 0.15), "maxDepth": ("int", 4, 10), "leaves": ("int", 20, 100)}


def tune_booster_settings(spark: SparkSession, base_dir: str, trials: int = 20, seed: int = 42,
                          frac: float = 0.99, trees: int = 50) -> DataFrame:
    """Random search of booster rate, leaves and depth by error on all rows of a chronological holdout."""
    table = carry(training(model_table(spark, base_dir)), MODEL_FEATURES, folds.indexed)
    table = table.withColumn("held", (folds.chronological_part(frac) == "holdout").cast("int"))
    table = table.select("series_id", "date_id", "held", *MODEL_FEATURES, Y).checkpoint()
    cands = _trials(trials, seed, BOOSTER_SPACE)
    fits = [BoosterFit(Booster(trees, c["stepSize"], c["maxDepth"], leaves=c["leaves"]), seed, leave_out=(1,), measure_on=1) for c in cands]
    errors = booster_errors(table, [MODEL_FEATURES] * trials, Y, fits, "held")
    found = spark.createDataFrame(
        [(c["trial"], c["stepSize"], c["maxDepth"], c["leaves"], error) for c, error in zip(cands, errors, strict=True)],
        "trial int, step_size double, max_depth int, leaves int, mse double",
    )
    best = F.row_number().over(Window.orderBy(F.col("mse").asc_nulls_last(), "trial")) == 1
    return found.withColumn("best", best)


WINDOW_SPACE = {
    "short": ("int", 3, 10), "mid": ("int", 15, 30), "long": ("int", 50, 80),
    "stepSize": ("log", 0.005, 0.1), "maxDepth": ("int", 3, 7), "leaves": ("int", 15, 63), "l1": ("log", 0.01, 1.0),
    "subsample": ("uniform", 0.5, 0.9), "colsample": ("uniform", 0.4, 0.9),
}


def tune_feature_windows(spark: SparkSession, base_dir: str, trials: int = 20, k: int = 3, seed: int = 42,
                         trees: int = 500) -> DataFrame:
    """Joint random search over indicator windows and booster settings by expanding-fold error.

    Each candidate's volatility and momentum windows are built as columns of the
    same table, so all candidates share one scan and one set of folds; the fits
    run side by side.
    """
    t = timeline(spark, base_dir).where(F.col("source") == "history")
    cands = _trials(trials, seed, WINDOW_SPACE)
    extra = {}
    for c in cands:
        for role in ("short", "mid", "long"):
            n = c[role]
            extra[f"vol_{n}"] = rolling_std("x", n)
            if role != "long":
                extra[f"mom_{n}"] = rolling_mean("x", n)

    def prepared(narrow: DataFrame) -> DataFrame:
        narrow = with_lagged_return(narrow).withColumns(extra).where(F.col(Y).isNotNull()).na.fill(0, ["x", *extra])
        narrow = with_row_index(narrow).where(F.col("row_index") >= WARM_UP)
        return folds.indexed(narrow).withColumn("fold", F.coalesce(folds.expanding_fold(k), F.lit(-1)))

    t = carry(t.na.fill(0, RAW), RAW, prepared)
    cols = [f"vol_{c[r]}" for c in cands for r in ("short", "mid", "long")]
    cols += [f"mom_{c[r]}" for c in cands for r in ("short", "mid")]
    cols = sorted(set(cols))
    base = [*schema.D_COLUMNS, *schema.FEATURE_COLUMNS, "x"]
    t = t.select("series_id", "date_id", "fold", Y, *base, *cols).checkpoint()

    fits, inputs = [], []
    for c in cands:
        booster = Booster(trees, c["stepSize"], c["maxDepth"], c["subsample"], c["colsample"], c["l1"], leaves=c["leaves"])
        for fold in range(k):
            fits.append(BoosterFit(booster, seed, leave_out=tuple(range(fold, k)), measure_on=fold))
            inputs.append([*base, *sorted({f"vol_{c['short']}", f"vol_{c['mid']}", f"vol_{c['long']}",
                                           f"mom_{c['short']}", f"mom_{c['mid']}"})])
    errors = booster_errors(t, inputs, Y, fits, "fold")
    res = spark.createDataFrame(
        [(c["trial"], error) for c, error in zip([c for c in cands for _ in range(k)], errors, strict=True)],
        "trial int, mse double",
    )
    per_trial = res.groupBy("trial").agg(F.avg("mse").alias("mean_fold_mse"))
    params = spark.createDataFrame(
        [(c["trial"], c["short"], c["mid"], c["long"], c["stepSize"], c["maxDepth"], c["leaves"], c["l1"],
          c["subsample"], c["colsample"]) for c in cands],
        "trial int, short_window int, mid_window int, long_window int, step_size double, max_depth int, leaves int, "
        "l1 double, subsample double, colsample double",
    )
    out = params.join(per_trial, "trial", "left")
    w = Window.orderBy(F.col("mean_fold_mse").asc_nulls_last(), "trial")
    return out.withColumn("best", F.row_number().over(w) == 1)

