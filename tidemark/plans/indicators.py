"""Indicator jobs: lags, rolling statistics, EMAs, RSI, regimes and blend weights.

All of them read the clean history and run per-series windows. The history is
hash-partitioned by series once (in the cleaning step); every window below
clusters by the same key, so the plans keep that single exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.functions.numeric import div
from tidemark.functions.sizing import ratio_weight, regime_label, regime_weight, shock_weight
from tidemark.operators import indicators as ind
from tidemark.operators.windows import kdj, lag_features as add_lags
from tidemark.operators.windows import bollinger
from tidemark.sources.tables import history, price_bars, series_window


def _h(spark, base_dir, *cols) -> DataFrame:
    return history(spark, base_dir).select("series_id", "date_id", *cols)


def lag_features(spark: SparkSession, base_dir: str, lags=(1, 2, 3, 5, 10, 22)) -> DataFrame:
    """Returns and rates of the previous 1, 2, 3, 5, 10 and 22 rows of each series."""
    h = _h(spark, base_dir, schema.RETURN, schema.RATE)
    names = {schema.RETURN: "fr", schema.RATE: "rf"}
    out = add_lags(h, lags=lags, names=names)
    return out.select(
        "series_id", "date_id", *[f"lag_{n}_{k}" for n in ("fr", "rf") for k in lags]
    )


def rolling_return_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling means (5, 10, 22 rows), sample volatilities (5, 10, 22, 66 rows) and the 22-row z-score of the lagged return."""
    h = ind.return_stats(ind.with_lagged_return(_h(spark, base_dir, schema.RETURN)))
    return h.select(
        "series_id", "date_id", "mom_5", "mom_10", "mom_22",
        "vol_5", "vol_10", "vol_22", "vol_66", "zscore_22",
    )


def rolling_standardize(df: DataFrame, cols, n: int = 252, min_rows: int = 30,
                        prefix: str = "z_", keys=schema.KEYS) -> DataFrame:
    """Standardise columns by their trailing n-row mean and sample sd, after zero fill.

    z = (v - mean) / (sd + 1e-8) once the frame holds ``min_rows`` rows, else 0.

    A sliding aggregate would re-read all n rows of the frame for every row and
    column. Instead rows are cut into blocks of n: the frame is the current
    block's prefix plus the tail of the previous block, and both come from
    running sums inside a block (previous block total minus its prefix up to the
    same offset). Every term is O(1) per row, and all columns share the same three
    window specs. A block's sums are taken about its first value, and those of the
    previous block are moved to it, so no digits are lost when values lie far from 0.
    """
    t = schema.TIME
    ordered = Window.partitionBy(*keys).orderBy(t)
    filled = df.na.fill(0.0, list(cols)).withColumn("_i", F.row_number().over(ordered) - 1)
    staged = filled.withColumns({"_blk": F.floor(F.col("_i") / n), "_off": F.col("_i") % n})
    in_block = Window.partitionBy(*keys, "_blk").orderBy(t).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumns({f"_ref_{c}": F.first(c).over(in_block) for c in cols})
    away = {c: F.col(c) - F.col(f"_ref_{c}") for c in cols}
    staged = staged.withColumns(
        {f"_p1_{c}": F.sum(away[c]).over(in_block) for c in cols}
        | {f"_p2_{c}": F.sum(away[c] * away[c]).over(in_block) for c in cols}
    )
    staged = staged.withColumn("_end", F.col("_off") == n - 1)
    # Blocks number the rows in date order, so (block, date) is the same row
    # order as date alone; stating it that way lets this window reuse the sort
    # of the in-block sums instead of sorting the wide rows again.
    by_block = Window.partitionBy(*keys).orderBy("_blk", t)
    before = by_block.rowsBetween(Window.unboundedPreceding, -1)
    has_prev = F.col("_blk") > 0
    tails = {}
    for c in cols:
        for m in ("_p1_", "_p2_"):
            carry = F.last(F.when(F.col("_end"), F.col(f"{m}{c}")), True).over(before)
            tails[f"{m}t_{c}"] = F.when(has_prev, carry - F.lag(f"{m}{c}", n).over(by_block)).otherwise(F.lit(0.0))
        moved = F.lag(f"_ref_{c}", n).over(by_block) - F.col(f"_ref_{c}")
        tails[f"_by_{c}"] = F.when(has_prev, moved).otherwise(F.lit(0.0))
    staged = staged.withColumns(tails)
    size = F.least(F.col("_i") + 1, F.lit(n)).cast("double")
    out = {}
    for c in cols:
        tail, by, rows = F.col(f"_p1_t_{c}"), F.col(f"_by_{c}"), F.lit(n - 1) - F.col("_off")
        s1 = F.col(f"_p1_{c}") + tail + rows * by
        s2 = F.col(f"_p2_{c}") + F.col(f"_p2_t_{c}") + by * (2 * tail + rows * by)
        mean = s1 / size
        var = F.greatest((s2 - s1 * mean) / (size - 1), F.lit(0.0))
        z = div(away[c] - mean, F.sqrt(var) + F.lit(1e-8))
        out[f"{prefix}{c}"] = F.when(F.col("_i") + 1 >= min_rows, z).otherwise(F.lit(0.0))
    helpers = ["_i", "_blk", "_off", "_end"] + [f"{m}{c}" for c in cols for m in ("_ref_", "_p1_", "_p2_", "_p1_t_", "_p2_t_", "_by_")]
    return staged.withColumns(out).drop(*helpers)


def rolling_standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature, zero-filled, standardised by its trailing 252-row mean and sample spread (0 before 30 rows)."""
    h = _h(spark, base_dir, *schema.FEATURE_COLUMNS)
    out = rolling_standardize(h, schema.FEATURE_COLUMNS)
    return out.select("series_id", "date_id", *[f"z_{c}" for c in schema.FEATURE_COLUMNS])


def ema_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """EMAs of the lagged return (spans 5, 12, 26), their crossovers, and MACD with its signal line and histogram."""
    h = ind.ema_set(ind.with_lagged_return(_h(spark, base_dir, schema.RETURN)))
    return h.select(
        "series_id", "date_id", "ema_5", "ema_12", "ema_26", "cross_5_26",
        "cross_12_26", "macd", "macd_signal", "macd_hist",
    )


def rsi_bollinger(spark: SparkSession, base_dir: str) -> DataFrame:
    """14-row RSI of the lagged return with its high and low flags, and 20-row Bollinger band width and position."""
    h = ind.rsi_set(ind.with_lagged_return(_h(spark, base_dir, schema.RETURN)))
    h = bollinger(h, ind.X, 20, 2.0)
    return h.select("series_id", "date_id", "rsi", "rsi_high", "rsi_low", "bb_width", "bb_pos")


def price_kdj(spark: SparkSession, base_dir: str, n: int = 9) -> DataFrame:
    """Stochastic K, D and J lines of each series' daily bars over ``n`` bars."""
    bars = price_bars(spark, base_dir)
    return kdj(bars, n).select("series_id", "date_id", "rsv", "k", "d", "j")


def volatility_stress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volatility ratios (22/66, 5/22, 5/66), rising-volatility flag, market stress and trend strength."""
    h = ind.with_lagged_return(_h(spark, base_dir, schema.RETURN))
    h = ind.volatility_ratios(ind.return_stats(h, moms=(22,), vols=(5, 22, 66)))
    return h.select(
        "series_id", "date_id", "vol_ratio", "flash", "ratio_5_66",
        "vol_rising", "stress", "trend_strength",
    )


def rate_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily change of the risk-free rate, its 5- and 22-row means, and whether the 22-row mean is positive."""
    h = ind.rate_trend(_h(spark, base_dir, schema.RATE))
    return h.select("series_id", "date_id", "rf_diff", "rf_mom_5", "rf_mom_22", "rate_rising")


def classify_regime(spark: SparkSession, base_dir: str) -> DataFrame:
    """BULL, BEAR or SIDEWAYS from 22-row momentum and volatility of the lagged return, with the regime's persistence."""
    h = ind.classify_regime(ind.with_lagged_return(_h(spark, base_dir, schema.RETURN)))
    return h.select("series_id", "date_id", "regime", "persistence")


def regime_distribution(spark: SparkSession, base_dir: str, last: int = 100, skip: int = 22) -> DataFrame:
    """Count and share of each regime over the last ``last`` rows of every series without their first ``skip``.

    Zero counts are kept, also for series that have no rows left (their share is
    null): each series is paired with the three labels, and the row counts are
    summed as conditional counts instead of joined.
    """
    h = ind.with_lagged_return(_h(spark, base_dir, schema.RETURN))
    h = h.withColumns(
        {"_m": ind.rolling_mean(ind.X, 22), "_v": ind.rolling_std(ind.X, 22)}
    ).withColumn("regime", regime_label("_m", "_v"))
    h = h.withColumn("_from_end", F.row_number().over(series_window(F.col("date_id").desc())))
    h = h.withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy("series_id")))
    considered = F.col("_from_end") <= F.least("_size", F.lit(last)) - skip
    counts = h.groupBy("series_id").agg(
        F.count_if(considered).alias("_n"),
        *[F.count_if(considered & (F.col("regime") == r)).alias(r) for r in ("BULL", "BEAR", "SIDEWAYS")],
    )
    long = counts.unpivot(["series_id", "_n"], ["BULL", "BEAR", "SIDEWAYS"], "regime", "n_rows")
    return long.select(
        "series_id", "regime", "n_rows",
        F.try_divide(F.lit(100.0) * F.col("n_rows"), F.col("_n")).alias("pct"),
    )


def hybrid_features(h: DataFrame, keys=schema.KEYS) -> DataFrame:
    """The hybrid's feature set, then zero fill of every added column.

    ``h`` must hold series_id, date_id and both labels. The label lags are the
    model inputs; the labels themselves stay for training.
    """
    df = add_lags(h, lags=(1, 2, 3, 5, 10, 22), names={schema.RETURN: "fr", schema.RATE: "rf"}, keys=keys)
    df = ind.return_stats(ind.with_lagged_return(df, keys=keys), moms=(5,), vols=(5, 22, 66), keys=keys)
    df = ind.ema_set(df, keys=keys).drop("cross_12_26", "macd_signal", "macd_hist")
    df = ind.rsi_set(df, keys=keys).drop("rsi_high", "rsi_low")
    df = df.withColumns(
        {
            "vol_ratio": div(F.col("vol_22"), F.col("vol_66") + F.lit(1e-8)),
            "flash": div(F.col("vol_5"), F.col("vol_22") + F.lit(1e-8)),
        }
    )
    return df.na.fill(0.0, [c for c in df.columns if c not in h.columns])


def hybrid_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final hybrid's feature table: label lags, volatilities, momentum, EMA cross,
    RSI, MACD and volatility ratios per history row, zero-filled."""
    h = _h(spark, base_dir, schema.RETURN, schema.RATE)
    return hybrid_features(h).drop(schema.RETURN, schema.RATE)


# Columns of the three earlier hybrids' feature tables. gen4 has every column but vol_ratio.
GEN3_FEATURES = (
    *(f"lag_{label}_{k}" for label in "rf" for k in (1, 2, 3, 5, 10)), "vol_5", "vol_22", "mom_5", "mom_22", "zscore_22",
)
LEAN_FEATURES = (*GEN3_FEATURES[:-1], "ema_12", "ema_26", "macd", "rsi", "vol_ratio")
PRESET_COLUMNS = (
    *(f"lag_{label}_{k}" for label in "rf" for k in (1, 2, 3, 5, 10, 22)),
    "vol_5", "vol_10", "vol_22", "vol_66", "vol_regime", "mom_5", "mom_10", "mom_22", "zscore_22",
    "ema_5", "ema_12", "ema_26", "cross_5_12", "cross_12_26", "macd", "macd_signal", "macd_hist",
    "rsi", "rsi_high", "rsi_low", "bb_upper", "bb_lower", "bb_width", "bb_pos", "kdj_k", "kdj_d", "kdj_j",
    "rf_diff", "rf_mom_5", "rf_mom_22", "rate_rising", "stress_index", "trend_strength", "vol_ratio",
)
EARLIER_PRESETS = {"gen3": GEN3_FEATURES, "gen4": PRESET_COLUMNS[:-1], "lean": LEAN_FEATURES}


def hybrid_feature_presets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature tables of the three earlier hybrids, one row per preset and history row.

    All presets share one pass over the history. A column outside a row's preset
    is null; inside it, warm-up rows and other missing values are 0. Returns carry
    no high and low bars, so the stochastic lines sit at their midpoint of 50.
    """
    h = _h(spark, base_dir, schema.RETURN, schema.RATE).na.fill(0.0)
    h = add_lags(h, names={schema.RETURN: "r", schema.RATE: "f"})
    h = ind.volatility_ratios(ind.return_stats(ind.with_lagged_return(h)))
    h = h.withColumns({
        "vol_regime": F.col("vol_rising"), "stress_index": F.col("stress"), "vol_ratio": F.col("flash"),
        **{f"kdj_{line}": F.lit(50.0) for line in "kdj"},
    })
    h = ind.rate_trend(bollinger(ind.rsi_set(ind.ema_set(h)), ind.X, bands=True))
    kinds = dict(h.dtypes)
    h = h.withColumn("preset", F.explode(F.array(*map(F.lit, EARLIER_PRESETS))))

    def filled(name: str):
        value = F.col(name).cast("int") if kinds[name] == "boolean" else F.col(name)
        users = [preset for preset, columns in EARLIER_PRESETS.items() if name in columns]
        return F.when(F.col("preset").isin(users), F.coalesce(value, F.lit(0))).alias(name)

    return h.select("preset", "series_id", "date_id", *map(filled, PRESET_COLUMNS))


def blend_weight_schedules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear-model blend weight per row under the regime, ratio and shock schedules."""
    h = ind.with_lagged_return(_h(spark, base_dir, schema.RETURN))
    h = ind.return_stats(h, moms=(22,), vols=(5, 22, 66))
    h = h.withColumns(
        {
            "regime": regime_label("mom_22", "vol_22"),
            "ratio": div(F.col("vol_5"), F.col("vol_66") + F.lit(1e-8)),
        }
    )
    h = ind.nonnull_zscore(h, "ratio", "shock_z", n=100, min_count=21)
    return h.select(
        "series_id", "date_id",
        regime_weight("regime").alias("w_regime"),
        ratio_weight("ratio", 1.3, 0.8).alias("w_ratio"),
        shock_weight("shock_z").alias("w_shock"),
    )


def cumulative_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running growth of one unit: prod(1 + r) up to each row, null returns as 0.

    ``product`` over a growing frame is updated row by row, so the cost is
    linear in the series length.
    """
    h = _h(spark, base_dir, schema.RETURN)
    w = series_window().rowsBetween(Window.unboundedPreceding, 0)
    growth = F.product(F.lit(1.0) + F.coalesce(F.col(schema.RETURN), F.lit(0.0))).over(w)
    return h.select("series_id", "date_id", growth.alias("growth"))
