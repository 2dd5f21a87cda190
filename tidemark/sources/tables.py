"""Readers for the panel's Parquet tables and the clean views built on them.

Every job starts from one of these views, so the cleaning rules live in one
place:

* history: one current version per (series, day) -- the latest load wins, exact
  repeats count once -- with NaN and infinities turned into null;
* serving feed: delivered text parsed into typed rows, first arrival kept;
* price bars, forecasts and submitted signals: repeats removed by their own rule.

All readers take the data folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.functions.numeric import finite_or_null, parse_flag, parse_integral, parse_number
from tidemark.session import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


# ---------------------------------------------------------------- history


def clean_history(raw: DataFrame) -> DataFrame:
    """Current version of every (series_id, date_id): the row loaded last.

    Rows equal in (series_id, date_id, loaded_at) are copies, so keeping one row
    per key by latest ``loaded_at`` also drops exact repeats. The input is
    hash-partitioned by series once; the dedupe window and every later
    per-series window reuse that partitioning and its sort order, so a chain of
    history operators costs a single shuffle. A series holds at most one row per
    calendar day, which bounds every per-series partition.
    """
    by_key = Window.partitionBy("series_id", "date_id").orderBy(F.col("loaded_at").desc())
    doubles = {f.name for f in raw.schema.fields if f.dataType.typeName() == "double"}
    # Keys are never null; stating it here makes every branch that derives from
    # the history scan the same, so Spark reuses one shuffle across self-joins.
    current = (
        raw.where(F.col("series_id").isNotNull() & F.col("date_id").isNotNull())
        .repartition("series_id")
        .withColumn("_version", F.row_number().over(by_key))
        .where(F.col("_version") == 1)
        .drop("_version")
    )
    return current.select(
        *[finite_or_null(c).alias(c) if c in doubles else F.col(c) for c in raw.columns]
    )


def history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean history H of the market panel."""
    return clean_history(read_table(spark, base_dir, "market_history"))


def series_window(*order, keys=schema.KEYS):
    """Rows of one series in date order; frames count rows, not days."""
    return Window.partitionBy(*keys).orderBy(*(order or (schema.TIME,)))


def with_row_index(df: DataFrame, name: str = "row_index", keys=schema.KEYS) -> DataFrame:
    """0-based position of each row in its series by date."""
    return df.withColumn(name, (F.row_number().over(series_window(keys=keys)) - 1).cast("long"))


def with_series_length(df: DataFrame, name: str = "n_rows", keys=schema.KEYS) -> DataFrame:
    return df.withColumn(name, F.count(F.lit(1)).over(Window.partitionBy(*keys)))


# ---------------------------------------------------------------- serving feed


def type_serving_columns(raw: DataFrame) -> DataFrame:
    """Parse the text columns of the serving feed into typed columns."""
    cols = [F.col(c) for c in ("series_id", "date_id", "arrival_id", "arrived_at")]
    cols += [parse_integral(c).alias(c) for c in schema.D_COLUMNS]
    cols += [parse_number(c).alias(c) for c in schema.FEATURE_COLUMNS]
    cols += [parse_flag("is_scored").alias("is_scored")]
    cols += [parse_number(c).alias(c) for c in schema.LAGGED_LABELS]
    return raw.select(*cols)


def first_arrivals(raw: DataFrame) -> DataFrame:
    """Per (series_id, date_id) the delivery with the smallest arrival_id."""
    w = Window.partitionBy("series_id", "date_id").orderBy("arrival_id")
    return (
        raw.where(F.col("series_id").isNotNull() & F.col("date_id").isNotNull())
        .repartition("series_id")
        .withColumn("_arrival", F.row_number().over(w))
        .where(F.col("_arrival") == 1)
        .drop("_arrival")
    )


def serving(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed serving rows, one per (series_id, date_id), first arrival kept."""
    return type_serving_columns(first_arrivals(read_table(spark, base_dir, "serving_feed")))


# ---------------------------------------------------------------- price bars

PRICE_COLUMNS = ("open", "high", "low", "close")


def clean_price_rows(raw: DataFrame) -> DataFrame:
    """One bar per (series_id, date_id): most non-null prices, then largest close.

    Exact repeats are identical, so whichever copy ranks first is the same row.
    """
    filled = sum(F.col(c).isNotNull().cast("int") for c in PRICE_COLUMNS)
    w = Window.partitionBy("series_id", "date_id").orderBy(
        filled.desc(), F.col("close").desc_nulls_last()
    )
    return (
        raw.where(F.col("series_id").isNotNull() & F.col("date_id").isNotNull())
        .repartition("series_id")
        .withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def price_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_price_rows(read_table(spark, base_dir, "price_bars"))


# ---------------------------------------------------------------- forecasts


def clean_forecasts(raw: DataFrame) -> DataFrame:
    """One forecast per (series_id, date_id, family): exact copies once, smallest median."""
    w = Window.partitionBy("series_id", "date_id", "family").orderBy(
        F.col("median").asc_nulls_last(), F.col("log_variance").asc_nulls_last()
    )
    return (
        raw.where(F.col("series_id").isNotNull() & F.col("date_id").isNotNull())
        .repartition("series_id")
        .withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_forecasts(read_table(spark, base_dir, "forecast_bank"))


def family_forecast(spark: SparkSession, base_dir: str, family: str = "alpha") -> DataFrame:
    """Every (series_id, date_id) of the bank with f = that family's median (null if absent).

    One aggregate per key over the cleaned bank (already clustered by series),
    so keys without the family keep their row without a join.
    """
    bank = forecasts(spark, base_dir)
    return bank.groupBy("series_id", "date_id").agg(
        F.max(F.when(F.col("family") == family, F.col("median"))).alias("f")
    )


# ---------------------------------------------------------------- signals


def latest_signals(raw: DataFrame) -> DataFrame:
    """Per (run_id, date_id) the latest submission; ties go to the largest signal_id."""
    w = Window.partitionBy("run_id", "date_id").orderBy(
        F.col("submitted_at").desc(), F.col("signal_id").desc()
    )
    return (
        raw.repartition("run_id")
        .withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def signals(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_signals(read_table(spark, base_dir, "signal_runs"))


# ---------------------------------------------------------------- calendar


def calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """date_id -> trade_date. One row per trading day of the fixed calendar."""
    return read_table(spark, base_dir, "trade_calendar").select("date_id", "trade_date")
