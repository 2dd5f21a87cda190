"""Jobs over daily price bars: cleaning, total-return check and tail alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.functions.numeric import div
from tidemark.sources.tables import history, price_bars


def clean_price_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """One bar per (series_id, date_id) with a consistency flag.

    valid: close, high and low present, low <= high, low <= close <= high and
    close > 0 (swapped high and low fail it).
    """
    bars = price_bars(spark, base_dir)
    c, h, lo = F.col("close"), F.col("high"), F.col("low")
    valid = c.isNotNull() & h.isNotNull() & lo.isNotNull() & (lo <= h) & (lo <= c) & (c <= h) & (c > 0)
    return bars.select(
        "series_id", "date_id", "open", "high", "low", "close", "dividend", "volume",
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def total_returns(bars: DataFrame) -> DataFrame:
    """(next close + next dividend) / close - 1 when the next bar is the next day.

    The next bar in date order is the only candidate for day d + 1, so a lead
    over the series window replaces a self-join.
    """
    w = Window.partitionBy("series_id").orderBy("date_id")
    is_next = F.lead("date_id").over(w) == F.col("date_id") + 1
    gross = div(F.lead("close").over(w) + F.lead("dividend").over(w), F.col("close"))
    tr = F.when(is_next & (F.col("close") > 0), gross - F.lit(1.0))
    return bars.select("series_id", "date_id", tr.alias("tr"))


def price_return_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap between total returns from bars and the history's forward returns, per series."""
    tr = total_returns(price_bars(spark, base_dir))
    h = history(spark, base_dir).select("series_id", "date_id", schema.RETURN)
    j = tr.join(h, ["series_id", "date_id"])
    gap = F.when(F.col("tr").isNotNull() & F.col(schema.RETURN).isNotNull(),
                 F.abs(F.col("tr") - F.col(schema.RETURN)))
    return j.groupBy("series_id").agg(
        F.count(gap).alias("n_pairs"),
        F.avg(gap).alias("mean_abs_gap"),
        F.max(gap).alias("max_abs_gap"),
    )


def align_price_tails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair the j-th last bar with the j-th last history row of each series."""
    from_end = Window.partitionBy("series_id").orderBy(F.col("date_id").desc())
    bars = price_bars(spark, base_dir).select(
        "series_id", F.row_number().over(from_end).cast("long").alias("j"), F.col("date_id").alias("bar_date_id")
    )
    h = history(spark, base_dir).select(
        "series_id", F.row_number().over(from_end).cast("long").alias("j"), F.col("date_id").alias("hist_date_id")
    )
    return bars.join(h, ["series_id", "j"]).select(
        "series_id", "j", "bar_date_id", "hist_date_id",
        (F.col("bar_date_id") == F.col("hist_date_id")).alias("same_date"),
    )
