"""End-to-end strategies: linear vote, final hybrid and stacked rules, sized for serving rows.

Each strategy is a composition of the library's operators: features, fits and
position rules run as Spark jobs keyed by series (linear models) or pooled over
all series (tree models). All three return one bounded position per served
(series_id, date_id).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.functions.numeric import bound_position, clip
from tidemark.functions.sizing import (
    RULE_WEIGHTS,
    crash_guard,
    linear_signal,
    ratio_weight,
    regime_limits,
    rsi_damping,
    rule_signals,
    volatility_target,
)
from tidemark.operators import folds
from tidemark.operators.boosting import Booster, TreeModel, forecast_column
from tidemark.operators.linear import expanding_penalty_search, gram_table
from tidemark.plans.forecasts import UNTUNED_THRESHOLDS, best_thresholds, best_weights, threshold_rules
from tidemark.plans.history import derived_columns
from tidemark.plans.hybrid import LINEAR_MODELS, hybrid_rows, hybrid_state, hybrid_training
from tidemark.plans.linear import penalty_grid
from tidemark.plans.models import (
    BOOSTERS,
    MODEL_FEATURES,
    STACK,
    fit_boosted,
    fit_stack,
    model_table,
    stack_forecast,
)
from tidemark.plans.preparation import ewm_fill_columns
from tidemark.sources.tables import history, serving

# ---------------------------------------------------------------- linear vote

# The linear vote's inputs: eleven raw features and the five derived ones.
VOTE_FEATURES = ("E2", "E3", "I2", "P8", "P9", "P10", "P12", "P13", "S1", "S2", "S5", "U1", "U2", "U3", "U4", "U5")
# Vote weights of ridge, lasso and least squares; they sum to 1.
VOTE_WEIGHTS = {"ridge": 0.5, "lasso": 0.3, "ols": 0.2}


def _vote_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """History and served rows on shared columns, derived features added and gaps smoothed."""
    raw = [c for c in VOTE_FEATURES if not c.startswith("U")]
    need = sorted(set(raw) | {"I1", "I7", "I9", "M11"})
    h = history(spark, base_dir).select(
        "series_id", "date_id", *need, F.col(schema.EXCESS).alias("label"), F.lit("history").alias("source")
    )
    s = serving(spark, base_dir).select(
        "series_id", "date_id", *need, F.lit(None).cast("double").alias("label"), F.lit("serving").alias("source")
    )
    s = s.join(h.select("series_id", "date_id"), ["series_id", "date_id"], "left_anti")
    both = h.unionByName(s)
    derived = {k: v for k, v in derived_columns().items() if k.startswith("U")}
    both = both.withColumns(derived)
    return ewm_fill_columns(both, VOTE_FEATURES)


def linear_vote_strategy(spark: SparkSession, base_dir: str, k: int = 5, mult: float = 400.0) -> DataFrame:
    """Derived features, smoothed fill, robust scaling, tuned ridge and lasso with least squares, voted.

    Per series: complete training rows are robust-scaled with their own
    quartiles; ridge (1e-3 ... 1e3) and lasso (1e-4 ... 10) penalties are chosen
    by expanding time-series folds on Gram sums; the three fits vote 0.5 / 0.3 /
    0.2 and the excess-return forecast becomes clip(400 f + 1, 0, 2). Series
    without a model hold the neutral position 1.
    """
    feats = list(VOTE_FEATURES)
    # Quartiles, folds, fits and served rows all read the filled frame, so its windows run once.
    frame = _vote_frame(spark, base_dir).select("series_id", "date_id", "source", "label", *feats).checkpoint()
    complete = F.col("label").isNotNull()
    for c in feats:
        complete = complete & F.col(c).isNotNull()
    train = frame.where((F.col("source") == "history") & complete)
    levels = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    quart = train.groupBy("series_id").agg(*[F.percentile(c, levels).alias(f"_q_{c}") for c in feats])

    def scaled(df):
        j = df.join(quart, "series_id")
        cols = []
        for c in feats:
            q = F.col(f"_q_{c}")
            iqr = q[2] - q[0]
            cols.append(((F.col(c) - q[1]) / F.when(iqr.isNull() | (iqr == 0), F.lit(1.0)).otherwise(iqr)).alias(c))
        return j.select("series_id", "date_id", "label", *cols)

    train_s = folds.indexed(scaled(train)).checkpoint()
    choices = {}
    for kind, grid in (("ridge", penalty_grid(50, -3, 3)), ("lasso", penalty_grid(50, -4, 1))):
        mean = expanding_penalty_search(train_s, ["series_id"], feats, "label", grid, kind, k, min_test=5)
        w = Window.partitionBy("series_id").orderBy(F.col("mean_mse").asc_nulls_last(), "alpha")
        choices[kind] = mean.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
            "series_id", F.col("alpha").alias(f"{kind}_alpha")
        )
    grams = gram_table(train_s, ["series_id"], feats, "label").join(choices["ridge"], "series_id").join(
        choices["lasso"], "series_id"
    )
    nf = len(feats)
    gram_cols = [c for c in grams.columns if c.startswith("g_")]

    def fit(batches):
        import numpy as np

        from tidemark.operators.linear import lasso_solution, ridge_solution, system

        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                m, rhs = system({c: row[c] for c in gram_cols}, nf)
                ridge = ridge_solution(m, rhs, row["ridge_alpha"])
                ols = ridge_solution(m, rhs, 0.0)
                lasso = lasso_solution(m, rhs, row["lasso_alpha"])
                if ridge is None or ols is None or lasso is None:
                    continue
                theta = (VOTE_WEIGHTS["ridge"] * ridge[0] + VOTE_WEIGHTS["lasso"] * np.asarray(lasso)
                         + VOTE_WEIGHTS["ols"] * ols[0])
                out.append((row["series_id"], row["ridge_alpha"], row["lasso_alpha"], [float(v) for v in theta]))
            yield pd.DataFrame(out, columns=["series_id", "ridge_alpha", "lasso_alpha", "theta"])

    models = grams.mapInPandas(fit, "series_id long, ridge_alpha double, lasso_alpha double, theta array<double>")
    served = scaled(frame.where(F.col("source") == "serving").withColumn("label", F.lit(None).cast("double")))
    keys = frame.where(F.col("source") == "serving").select("series_id", "date_id")
    j = keys.join(served.join(models, "series_id"), ["series_id", "date_id"], "left")
    theta = F.col("theta")
    forecast = theta[0]
    for i, c in enumerate(feats):
        forecast = forecast + theta[i + 1] * F.coalesce(F.col(c), F.lit(0.0))
    return j.select(
        "series_id", "date_id", "ridge_alpha", "lasso_alpha", forecast.alias("forecast"),
        F.coalesce(linear_signal(forecast, mult, 1.0), F.lit(1.0)).alias("position"),
    )


# ---------------------------------------------------------------- final hybrid


# Hybrid presets: the linear model, its blend weight schedule, the volatility used
# for sizing with its floor, and the guards applied after sizing, in order.
HYBRID_PRESETS = {
    "final": {"linear": "rolling", "weight": "shock", "vol": ("vol_5", 1e-5), "guards": ("rsi",)},
    "v5": {"linear": "standard", "weight": "shock", "vol": ("vol_5", 1e-5), "guards": ("rsi",)},
    "v4": {"linear": "standard", "weight": "ratio_5_66", "vol": ("vol_5", 1e-5), "guards": ("rsi",)},
    "lean": {"linear": "standard_light", "weight": "ratio_5_22", "vol": ("vol_22", 1e-6), "guards": ("flash",)},
    "gen4": {"linear": "standard_light", "weight": "regime", "vol": ("vol_22", 1e-6), "guards": ("regime", "crash_deep")},
    "gen3": {"linear": "standard_strong", "weight": "fixed", "vol": ("vol_22", 1e-6), "guards": ("crash",)},
}


def _hybrid_weight(kind: str):
    if kind == "shock":
        return F.col("w_shock")
    if kind == "ratio_5_66":
        return F.col("w_ratio")
    if kind == "ratio_5_22":
        return ratio_weight("flash", hi=1.2, lo=None)
    if kind == "regime":
        return F.col("w_regime")
    return F.lit(0.4)


def online_hybrid_strategy(spark: SparkSession, base_dir: str, preset: str = "final",
                           booster: Booster = BOOSTERS["hybrid"]) -> DataFrame:
    """The hybrid strategy served row by row; ``final`` by default, earlier presets on request.

    A linear model on scaled inputs starts from a fit on the series' history and
    takes one step per served day. Boosted trees trained on the history of all
    series are blended in by the preset's weight schedule (volatility shock,
    volatility ratios, regime, or fixed); the blend is sized by volatility target
    and passed through the preset's guards and bounds.
    """
    rows = hybrid_rows(spark, base_dir).checkpoint()
    linear = HYBRID_PRESETS[preset]["linear"]
    state = hybrid_state(rows, {linear: LINEAR_MODELS[linear]})
    return preset_positions(state, fit_boosted(hybrid_training(rows), booster), preset)


def preset_positions(state: DataFrame, trees: TreeModel, preset: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Forecasts, blend weight and bounded position of one preset for served rows with their state, and columns to keep."""
    state = state.withColumn("tree_forecast", forecast_column(state, trees, MODEL_FEATURES))
    w, blend, position = _preset_columns(preset)
    return state.select(
        "series_id", "date_id", F.col(HYBRID_PRESETS[preset]["linear"]).alias("linear_forecast"), "tree_forecast",
        w.alias("w_linear"), blend.alias("forecast"), position.alias("position"), *keep,
    )


def hybrid_preset_positions(spark: SparkSession, base_dir: str, presets=tuple(HYBRID_PRESETS),
                            booster: Booster = BOOSTERS["hybrid"]) -> DataFrame:
    """Positions of every hybrid preset per served row, from one tree fit and one pass over the series."""
    rows = hybrid_rows(spark, base_dir).checkpoint()
    state = hybrid_state(rows, LINEAR_MODELS)
    state = state.withColumn("tree_forecast", forecast_column(state, fit_boosted(hybrid_training(rows), booster), MODEL_FEATURES))
    return state.select(
        "series_id", "date_id", *LINEAR_MODELS, "tree_forecast",
        *[_preset_columns(name)[2].alias(f"position_{name}") for name in presets],
    )


def _preset_columns(preset: str):
    """(linear weight, blended forecast, bounded position) columns of one preset."""
    spec = HYBRID_PRESETS[preset]
    w = _hybrid_weight(spec["weight"])
    blend = w * F.col(spec["linear"]) + (F.lit(1.0) - w) * F.col("tree_forecast")
    vol_col, floor = spec["vol"]
    p = volatility_target(blend, F.when(F.col(vol_col) > 0, F.col(vol_col)), floor=floor)
    stress = F.try_divide(F.col("vol_22"), F.col("vol_66")) * (F.lit(1.0) - F.lit(10.0) * F.coalesce("mom_22", F.lit(0.0)))
    for guard in spec["guards"]:
        if guard == "rsi":
            p = rsi_damping(p, "rsi")
        elif guard == "flash":
            p = F.when(F.col("flash") > 1.2, F.least(p, F.lit(1.5))).otherwise(p)
        elif guard == "regime":
            p = regime_limits(p, "regime", stress)
        elif guard == "crash_deep":
            p = crash_guard(p, "mom_22", limit=-0.025, to=0.9)
        elif guard == "crash":
            p = crash_guard(p, "mom_22", limit=-0.01, to=1.0)
    return w, blend, clip(p)


# ---------------------------------------------------------------- stacked rules

# The stack's 29 inputs: E1-E20 and nine more features.
STACK_FEATURES = schema.E_COLUMNS + ("I2", "P8", "P9", "P10", "P12", "P13", "S1", "S2", "S5")


def stacked_rules_strategy(spark: SparkSession, base_dir: str, k: int = 3, holdout: float = 0.99,
                           trials: int = 30, seed: int = 42, boosters: dict[str, Booster] | None = None) -> DataFrame:
    """Final stack: boosters stacked under a linear meta model, six rules, tuned thresholds and weights.

    Complete history rows train three boosters out of fold (contiguous blocks)
    and a least-squares meta model on their forecasts; the last 1 % of each
    series is held out to tune the threshold rules and the six rule weights by
    error against realised returns; the bases are refitted on all training rows
    and the tuned blend sizes every served row. Without a complete row there is
    nothing to learn, and every position is the neutral 1; without held-out rows
    the rules keep their usual levels and weights.
    """
    feats = list(STACK_FEATURES)
    cols = [*schema.D_COLUMNS, *schema.FEATURE_COLUMNS, *schema.LABELS]
    h = history(spark, base_dir)
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    rows = folds.indexed(h.where(complete).select("series_id", "date_id", *feats, schema.RETURN))
    rows = rows.withColumn("part", folds.chronological_part(holdout)).withColumn("block", folds.contiguous_block(k))
    rows = rows.select("series_id", "date_id", "part", "block", *feats, F.col(schema.RETURN).alias("y")).checkpoint()
    if rows.where(F.col("part") == "train").isEmpty():
        neutral = serving(spark, base_dir).select("series_id", "date_id", F.lit(None).cast("double").alias("f"))
        return neutral.withColumns({"threshold_position": F.lit(1.0), "position": F.lit(1.0)})
    bases, meta, _ = fit_stack(
        rows.where(F.col("part") == "train"), feats, "y", k, boosters or {name: BOOSTERS[name] for name in STACK})
    held = rows.where(F.col("part") == "holdout")
    hold = held.select(stack_forecast(held, bases, meta, feats).alias("f"), F.col("y").alias("r")).checkpoint()
    # The winners return to the driver as plain parameters; the weights are tuned on the tuned rules.
    levels = best_thresholds(hold, trials, seed).first() or dict(zip(("level_4", "level_5", "tau"), UNTUNED_THRESHOLDS, strict=True))
    six = _tuned_rules(levels)
    weights = best_weights(hold, six, trials, seed).first() or {f"w{place}": weight for place, weight in enumerate(RULE_WEIGHTS, 1)}

    served = model_table(spark, base_dir).where(F.col("source") == "serving")
    fs = served.select("series_id", "date_id", stack_forecast(served, bases, meta, feats).alias("f"))
    tuned = (six[3] + six[4]) / 2
    position = bound_position(sum(F.lit(weights[f"w{place + 1}"]) * rule for place, rule in enumerate(six)))
    return fs.select("series_id", "date_id", "f", tuned.alias("threshold_position"), position.alias("position"))


def _tuned_rules(levels) -> list:
    """The six exposure rules with tuned levels and threshold of the fourth and fifth."""
    six = list(rule_signals("f"))
    six[3], six[4] = threshold_rules("f", *(F.lit(levels[name]) for name in ("level_4", "level_5", "tau")))
    return six
