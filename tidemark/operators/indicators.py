"""Indicator blocks on lagged returns, the inputs of the hybrid strategies.

Indicators run on x = the previous row's forward return, never on the current
label, so every value is known before the day it describes. Each block adds
columns to a history-shaped DataFrame keyed by (series_id, date_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.functions.numeric import div
from tidemark.functions.sizing import regime_label
from tidemark.operators.windows import (
    ema,
    frame,
    lagged,
    rolling_mean,
    rolling_std,
    rsi,
    span_alpha,
)

X = "x"


def with_lagged_return(df: DataFrame, name: str = X, keys=schema.KEYS) -> DataFrame:
    """x = forward return of the previous row of the series."""
    return df.withColumn(name, lagged(schema.RETURN, 1, keys))


def return_stats(df: DataFrame, moms=(5, 10, 22), vols=(5, 10, 22, 66), x: str = X,
                 keys=schema.KEYS) -> DataFrame:
    """Rolling momentum (mean) and volatility (sample sd) of x, and its 22-row z-score."""
    cols = {f"mom_{n}": rolling_mean(x, n, keys=keys) for n in moms}
    cols.update({f"vol_{n}": rolling_std(x, n, keys=keys) for n in vols})
    df = df.withColumns(cols)
    if 22 in moms and 22 in vols:
        df = df.withColumn(
            "zscore_22", div(F.col(x) - F.col("mom_22"), F.col("vol_22") + F.lit(1e-8))
        )
    return df


def volatility_ratios(df: DataFrame) -> DataFrame:
    """Ratios of short to long volatility, market stress and trend strength."""
    v5, v22, v66, m22 = (F.col(c) for c in ("vol_5", "vol_22", "vol_66", "mom_22"))
    eps = F.lit(1e-8)
    return df.withColumns(
        {
            "vol_ratio": div(v22, v66 + eps),
            "flash": div(v5, v22 + eps),
            "ratio_5_66": div(v5, v66 + eps),
            "vol_rising": v22 > v66,
            "stress": div(v22, v66) * (F.lit(1.0) - F.lit(10.0) * m22),
            "trend_strength": div(F.abs(m22), v22 + eps),
        }
    )


def ema_set(df: DataFrame, spans=(5, 12, 26), x: str = X, keys=schema.KEYS) -> DataFrame:
    """EMAs of x, their crossovers, and MACD with its signal line and histogram."""
    df = ema(df, x, {f"ema_{span}": span_alpha(span) for span in spans}, nulls="zero", keys=keys)
    out = {}
    if 5 in spans and 26 in spans:
        out["cross_5_26"] = F.col("ema_5") - F.col("ema_26")
    if 5 in spans and 12 in spans:
        out["cross_5_12"] = F.col("ema_5") - F.col("ema_12")
    if 12 in spans and 26 in spans:
        out["cross_12_26"] = F.col("ema_12") - F.col("ema_26")
        out["macd"] = F.col("ema_12") - F.col("ema_26")
    df = df.withColumns(out)
    if "macd" in out:
        df = ema(df, "macd", "macd_signal", span_alpha(9), nulls="zero", keys=keys)
        df = df.withColumn("macd_hist", F.col("macd") - F.col("macd_signal"))
    return df


def rsi_set(df: DataFrame, n: int = 14, x: str = X, keys=schema.KEYS) -> DataFrame:
    df = df.withColumn("rsi", rsi(x, n, keys))
    return df.withColumns({"rsi_high": F.col("rsi") > 70, "rsi_low": F.col("rsi") < 30})


def rate_trend(df: DataFrame, keys=schema.KEYS) -> DataFrame:
    """Change of the (unlagged) risk-free rate and its 5- and 22-row means."""
    df = df.withColumn("rf_diff", F.col(schema.RATE) - lagged(schema.RATE, 1, keys))
    df = df.withColumns(
        {
            "rf_mom_5": rolling_mean("rf_diff", 5, keys=keys),
            "rf_mom_22": rolling_mean("rf_diff", 22, keys=keys),
        }
    )
    return df.withColumn("rate_rising", F.col("rf_mom_22") > 0)


def classify_regime(df: DataFrame, n: int = 22, x: str = X, keys=schema.KEYS,
                    persistence: int = 50) -> DataFrame:
    """BULL / BEAR / SIDEWAYS from n-row momentum and volatility, plus its persistence.

    Persistence is the share of the last ``persistence`` rows (current included)
    that carry the current label, computed from three windowed label counts.
    """
    df = df.withColumns(
        {"_rm": rolling_mean(x, n, keys=keys), "_rv": rolling_std(x, n, keys=keys)}
    )
    df = df.withColumn("regime", regime_label("_rm", "_rv")).drop("_rm", "_rv")
    w = frame(persistence, keys)
    total = F.count(F.lit(1)).over(w)
    same = (
        F.when(F.col("regime") == "BULL", F.sum((F.col("regime") == "BULL").cast("int")).over(w))
        .when(F.col("regime") == "BEAR", F.sum((F.col("regime") == "BEAR").cast("int")).over(w))
        .otherwise(F.sum((F.col("regime") == "SIDEWAYS").cast("int")).over(w))
    )
    return df.withColumn("persistence", same / total)


def nonnull_zscore(df: DataFrame, source: str, out: str, n: int = 100, min_count: int = 21,
                   keys=schema.KEYS) -> DataFrame:
    """z-score of a value among its last n non-null values (current included).

    Null values are skipped rather than counted: rows are numbered by how many
    non-null values precede them and the frame is a range over that number.
    Null when fewer than ``min_count`` values are available or the value is null.
    """
    from pyspark.sql import Window

    ordered = Window.partitionBy(*keys).orderBy(schema.TIME)
    df = df.withColumn(
        "_nn", F.count(F.col(source)).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    )
    w = Window.partitionBy(*keys).orderBy("_nn").rangeBetween(-(n - 1), 0)
    cnt = F.count(F.col(source)).over(w)
    z = div(F.col(source) - F.avg(source).over(w), F.stddev_samp(source).over(w) + F.lit(1e-8))
    return df.withColumn(out, F.when(F.col(source).isNotNull() & (cnt >= min_count), z)).drop("_nn")
