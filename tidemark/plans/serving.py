"""Jobs over the serving feed: typed ingest, text audit, label backfill, ordering.

The feed arrives as text from a CSV-like source. Parsing trims white space,
accepts decimal and scientific numbers, and turns every other token (NA, nan,
-, #N/A, null, n/a, comma decimals, two dots, empty text) into null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.functions.numeric import (
    clip,
    is_bad_flag,
    is_bad_integral,
    is_bad_number,
    trimmed,
)
from tidemark.functions.sizing import rsi_damping, volatility_target
from tidemark.operators.windows import rolling_std, rsi
from tidemark.session import output_dir
from tidemark.sources.tables import (
    family_forecast,
    history,
    read_table,
    serving,
    type_serving_columns,
)

TEXT_COLUMNS = schema.D_COLUMNS + schema.FEATURE_COLUMNS + ("is_scored",) + schema.LAGGED_LABELS


def _is_bad(c: str):
    if c in schema.D_COLUMNS:
        return is_bad_integral(c)
    if c == "is_scored":
        return is_bad_flag(c)
    return is_bad_number(c)


def ingest_serving_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed serving rows, one per (series_id, date_id), first arrival kept.

    Writes the typed table, a quarantine of the dropped repeated arrivals with
    their arrival_id, and the count of unparsable cells per column; every write
    overwrites. Returns the typed table as written.
    """
    out = out_dir or output_dir(spark, "ingest_serving_feed", base_dir)
    raw = read_table(spark, base_dir, "serving_feed")
    ranked = raw.withColumn(
        "_arrival",
        F.row_number().over(Window.partitionBy("series_id", "date_id").orderBy("arrival_id")),
    )
    type_serving_columns(ranked.where(F.col("_arrival") == 1)).write.mode("overwrite").parquet(f"{out}/serving")
    ranked.where(F.col("_arrival") > 1).select(
        "series_id", "date_id", "arrival_id", "arrived_at"
    ).write.mode("overwrite").parquet(f"{out}/quarantine")
    bad_cells(raw).write.mode("overwrite").parquet(f"{out}/unparsable_cells")
    return spark.read.parquet(f"{out}/serving")


def bad_cells(raw: DataFrame) -> DataFrame:
    """Unparsable non-empty cells per text column."""
    agg = raw.agg(*[F.count_if(_is_bad(c)).alias(c) for c in TEXT_COLUMNS])
    return agg.unpivot([], list(TEXT_COLUMNS), "column_name", "n_bad")


def serving_text_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per text column: rows, empty cells, padded cells and unparsable cells.

    One pass: a single global aggregate with four counters per column (partial
    per task, merged once), then unpivoted to one row per column.
    """
    raw = read_table(spark, base_dir, "serving_feed")
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in TEXT_COLUMNS:
        t = trimmed(c)
        empty = F.col(c).isNull() | (F.length(t) == 0)
        aggs += [
            F.count_if(empty).alias(f"{c}__e"),
            F.count_if(~empty & (t != F.col(c))).alias(f"{c}__p"),
            F.count_if(~empty & _is_bad(c)).alias(f"{c}__b"),
        ]
    agg = raw.agg(*aggs)
    stacked = agg.select(
        F.col("_rows"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__e").alias("n_empty"),
                        F.col(f"{c}__p").alias("n_padded"),
                        F.col(f"{c}__b").alias("n_bad"),
                    )
                    for c in TEXT_COLUMNS
                ]
            )
        ).alias("s"),
    )
    return stacked.select(
        "s.column_name", F.col("_rows").alias("n_rows"), "s.n_empty", "s.n_padded", "s.n_bad"
    )


def backfill_labels(s: DataFrame, next_day_only: bool = True) -> DataFrame:
    """A served day's own labels, read from the next day's lagged labels.

    The next row of the series in date order is the only candidate for day d+1,
    so a lead over the series window replaces a self-join. Without
    ``next_day_only`` the next row counts whatever its day.
    """
    w = Window.partitionBy("series_id").orderBy("date_id")
    is_next = (F.lead("date_id").over(w) == F.col("date_id") + 1) if next_day_only else F.lit(True)
    return s.select(
        "series_id",
        "date_id",
        F.when(is_next, F.lead("lagged_forward_returns").over(w)).alias("forward_returns"),
        F.when(is_next, F.lead("lagged_risk_free_rate").over(w)).alias("risk_free_rate"),
    )


def backfill_serving_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """A served day's own labels, read from the next served day's lagged labels (first arrival per day)."""
    return backfill_labels(serving(spark, base_dir))


def check_arrival_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series and date: first arrival, its arrival rank, whether it came in date order."""
    raw = read_table(spark, base_dir, "serving_feed").select("series_id", "date_id", "arrived_at")
    per_day = raw.groupBy("series_id", "date_id").agg(
        F.min("arrived_at").alias("first_arrival"), F.count(F.lit(1)).alias("copies")
    )
    by_arrival = Window.partitionBy("series_id").orderBy("first_arrival", "date_id")
    earlier = Window.partitionBy("series_id").orderBy("date_id").rowsBetween(Window.unboundedPreceding, -1)
    latest_before = F.max("first_arrival").over(earlier)
    return per_day.select(
        "series_id",
        "date_id",
        "first_arrival",
        F.row_number().over(by_arrival).alias("arrival_rank"),
        (latest_before.isNull() | (latest_before <= F.col("first_arrival"))).alias("in_order"),
        "copies",
    )


SHARED = ("series_id", "date_id") + schema.D_COLUMNS + schema.FEATURE_COLUMNS


def union_history_serving(spark: SparkSession, base_dir: str) -> DataFrame:
    """History and typed serving rows stacked on their shared columns, with their source."""
    h = history(spark, base_dir).select(*SHARED).withColumn("source", F.lit("history"))
    s = serving(spark, base_dir).select(*SHARED).withColumn("source", F.lit("serving"))
    cols = ["series_id", "date_id", "source", *SHARED[2:]]
    return h.unionByName(s).select(*cols)


def restrict_to_serving_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows of the trading days that occur in the serving feed, for whichever series.

    The calendar bounds the number of different days, so they are broadcast.
    """
    h = history(spark, base_dir).select("series_id", "date_id", *schema.LABELS)
    days = read_table(spark, base_dir, "serving_feed").select("date_id").distinct()
    return h.join(F.broadcast(days), "date_id", "left_semi").select("series_id", "date_id", *schema.LABELS)


def extend_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The labelled history with the served days whose returns have become known.

    A served day's labels arrive with the next served day of its series, as
    lagged ones. Days that the history has stay as they are, so the job can run
    again on its own output. Writes the extended history, and the served days
    that still wait for their labels to a table of their own.
    """
    out = out_dir or output_dir(spark, "extend_history", base_dir)
    known = history(spark, base_dir).select(*schema.HISTORY_COLUMNS)
    markets = known.groupBy("series_id").agg(F.max_by("market", "date_id").alias("market"))
    by_day = Window.partitionBy("series_id").orderBy("date_id")
    brought = F.lead(F.struct("date_id", "arrived_at", *schema.LAGGED_LABELS)).over(by_day)
    served = serving(spark, base_dir).withColumn("next", brought)
    is_next = F.col("next.date_id") == F.col("date_id") + 1
    labels = {name: F.when(is_next, F.col(f"next.{lagged}")) for name, lagged in zip(schema.LABELS, schema.LAGGED_LABELS, strict=True)}
    served = served.withColumns(labels | {"loaded_at": F.when(is_next, F.col("next.arrived_at"))})
    new = served.join(known.select("series_id", "date_id"), ["series_id", "date_id"], "left_anti").join(markets, "series_id", "left")
    has_labels = F.col(schema.RETURN).isNotNull() & F.col(schema.RATE).isNotNull()
    waiting = [name for name in schema.SERVING_COLUMNS if name in new.columns]
    known.unionByName(new.where(has_labels).select(*schema.HISTORY_COLUMNS)).write.mode("overwrite").parquet(f"{out}/market_history.parquet")
    new.where(~has_labels).select(*waiting).write.mode("overwrite").parquet(f"{out}/pending.parquet")
    return spark.read.parquet(f"{out}/market_history.parquet")


def volatility_target_positions(spark: SparkSession, base_dir: str, gain: float = 50.0,
                                target: float = 0.005) -> DataFrame:
    """Volatility-targeted, RSI-damped, bounded positions for serving rows.

    Volatility and RSI come from the lagged returns the serving rows carry,
    over windows of serving rows; the forecast is the alpha family's median.
    """
    s = serving(spark, base_dir).select("series_id", "date_id", F.col("lagged_forward_returns").alias("x"))
    s = s.withColumns({"vol_5": rolling_std("x", 5), "rsi": rsi("x", 14)})
    f = family_forecast(spark, base_dir, "alpha").select("series_id", "date_id", "f")
    j = s.join(f, ["series_id", "date_id"], "left")
    raw = F.when(F.col("f").isNotNull(), volatility_target("f", "vol_5", target, gain))
    damped = rsi_damping(raw, "rsi")
    return j.select("series_id", "date_id", raw.alias("raw"), clip(damped).alias("position"))

