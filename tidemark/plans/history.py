"""Jobs over the clean history: ingest, views, row selection and simple features.

Each public function takes the Spark session and the folder that holds the
panel's tables, and returns a DataFrame. Jobs that must leave tables behind
write them under the session's output folder and return what they wrote.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.functions.numeric import div
from tidemark.session import output_dir
from tidemark.sources.tables import (
    calendar,
    clean_history,
    history,
    read_table,
    series_window,
    with_row_index,
    with_series_length,
)

H_OUT = [c for c in schema.HISTORY_COLUMNS if c != "loaded_at"]


# ---------------------------------------------------------------- ingest


def load_statistics(raw: DataFrame) -> DataFrame:
    """Per market: rows loaded, distinct loaded versions, current rows, superseded versions, copies."""
    per_key = raw.groupBy("market", "series_id", "date_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("loaded_at").alias("versions"),
    )
    return per_key.groupBy("market").agg(
        F.sum("rows").alias("rows_loaded"),
        F.count(F.lit(1)).alias("current_rows"),
        F.sum(F.col("versions") - 1).alias("superseded_versions"),
        F.sum(F.col("rows") - F.col("versions")).alias("dropped_copies"),
    )


def ingest_market_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw history log into the clean history table.

    Writes the table partitioned by market and a per-market count of superseded
    versions and dropped copies. Both writes overwrite, so a rerun after a stop
    replaces a partial result instead of appending to it. Returns the table as
    written, which also cuts the lineage of the cleaning plan.
    """
    out = out_dir or output_dir(spark, "ingest_market_history", base_dir)
    raw = read_table(spark, base_dir, "market_history")
    # The writer sorts each task's rows by market anyway; sorting by series and
    # day within it gives every file tight min/max statistics on those keys, so
    # later filters on a series or a day skip row groups.
    clean_history(raw).sortWithinPartitions("market", "series_id", "date_id").write.mode(
        "overwrite"
    ).partitionBy("market").parquet(f"{out}/history")
    load_statistics(raw).write.mode("overwrite").parquet(f"{out}/load_statistics")
    return spark.read.parquet(f"{out}/history").select(*schema.HISTORY_COLUMNS)


# ---------------------------------------------------------------- views


def serving_view(h: DataFrame, last: int = 180) -> DataFrame:
    """Serving-style rows: labels hidden, yesterday's labels shown as ``lagged_*``.

    Lags are taken over the whole series before the last ``last`` rows are kept,
    so the first kept row still sees its predecessor's labels.
    """
    w = series_window()
    lagged = h.withColumns(
        {f"lagged_{c}": F.lag(c).over(w) for c in schema.LABELS}
    ).withColumn("_from_end", F.row_number().over(series_window(F.col("date_id").desc())))
    keep = [c for c in H_OUT if c not in schema.LABELS] + list(schema.LAGGED_LABELS)
    return lagged.where(F.col("_from_end") <= last).select(*keep)


def serving_view_from_history(spark: SparkSession, base_dir: str, last: int = 180) -> DataFrame:
    """Each series' last ``last`` history rows as serving rows: labels hidden, the previous row's labels shown as ``lagged_*``."""
    return serving_view(history(spark, base_dir), last)


def with_calendar(h: DataFrame, cal: DataFrame, how: str = "left") -> DataFrame:
    """Attach trade_date, weekday (Monday = 0) and the approximate year.

    The calendar is a fixed table of one row per trading day (about 9,000 rows
    for 35 years) that does not grow with the panel, so it is broadcast.
    """
    return h.join(F.broadcast(cal), "date_id", how).withColumns(
        {
            "weekday": F.weekday("trade_date"),
            "approx_year": F.lit(1990.0) + F.col("date_id") / F.lit(252.0),
        }
    )


def attach_trade_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every history row with its trading date, weekday (Monday = 0) and approximate year."""
    h = history(spark, base_dir).select("series_id", "date_id")
    return with_calendar(h, calendar(spark, base_dir)).select(
        "series_id", "date_id", "trade_date", "weekday", "approx_year"
    )


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recent clean row of every series, as one grouped max_by."""
    h = history(spark, base_dir)
    rest = [c for c in H_OUT if c != "series_id"]
    latest = h.groupBy("series_id").agg(F.max_by(F.struct(*rest), "date_id").alias("r"))
    return latest.select("series_id", *[F.col(f"r.{c}").alias(c) for c in rest])


def rows_at_date(spark: SparkSession, base_dir: str, date_id: int = 8000) -> DataFrame:
    """All clean rows of one trading day; the date filter reaches the Parquet scan."""
    h = history(spark, base_dir)
    return h.where(F.col("date_id") == date_id).select(
        "series_id", "market", schema.RETURN, schema.RATE
    )


def warmup_slice(spark: SparkSession, base_dir: str, start: int = 75, drop_last: int = 10) -> DataFrame:
    """Drop each series' first ``start`` rows and its last ``drop_last`` rows."""
    h = with_series_length(with_row_index(history(spark, base_dir).select("series_id", "date_id")))
    kept = h.where((F.col("row_index") >= start) & (F.col("row_index") < F.col("n_rows") - drop_last))
    return kept.select("series_id", "date_id", (F.col("row_index") - start).alias("row_index"))


def complete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with no missing value anywhere, renumbered within their series."""
    cols = schema.D_COLUMNS + schema.FEATURE_COLUMNS + schema.LABELS
    h = history(spark, base_dir)
    full = h.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    return with_row_index(full.select("series_id", "date_id")).select("series_id", "date_id", "row_index")


def zero_fill_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature with missing values set to 0."""
    h = history(spark, base_dir)
    return h.select("series_id", "date_id", *schema.FEATURE_COLUMNS).na.fill(0.0, list(schema.FEATURE_COLUMNS))


# ---------------------------------------------------------------- row-wise features


def derived_columns() -> dict:
    """The five derived ratio and sum features and the E1 x M1 product."""
    c = F.col
    return {
        "U1": c("I2") - c("I1"),
        "U2": div(c("M11"), (c("I2") + c("I9") + c("I7")) / F.lit(3.0)),
        "U3": div(c("S2"), c("S1") + F.lit(1e-6)),
        "U4": c("E2") * c("E3"),
        "U5": c("P9") + c("P10") + c("P12"),
        "EM": c("E1") * c("M1"),
    }


def derived_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Derived features U1 to U5 (differences, ratios, a product and a sum of raw features) and E1 x M1."""
    h = history(spark, base_dir)
    cols = derived_columns()
    return h.select("series_id", "date_id", *[v.alias(k) for k, v in cols.items()])


def time_encoding_columns(t: str = "date_id", periods=(5, 21, 63, 252)) -> dict:
    """log(1 + t) and sine / cosine of 2 pi t / P for each period P."""
    out = {"log_t": F.log1p(F.col(t).cast("double"))}
    for p in periods:
        angle = F.lit(2.0 * math.pi) * F.col(t) / F.lit(float(p))
        out[f"sin_{p}"] = F.sin(angle)
        out[f"cos_{p}"] = F.cos(angle)
    return out


def time_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """log(1 + day) and sine and cosine of the day over periods of 5, 21, 63 and 252 trading days."""
    h = history(spark, base_dir).select("series_id", "date_id")
    return h.select("series_id", "date_id", *[v.alias(k) for k, v in time_encoding_columns().items()])


def missing_flag_columns(cols=("E7", "S3"), sentinel: float = -1.0) -> list:
    out = []
    for c in cols:
        out += [
            F.col(c),
            F.col(c).isNull().cast("int").alias(f"{c}_isna"),
            F.coalesce(F.col(c), F.lit(sentinel)).alias(f"{c}_filled"),
        ]
    return out


def missing_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """E7 and S3, each with a missing-value flag and a copy whose gaps are filled with -1."""
    h = history(spark, base_dir)
    return h.select("series_id", "date_id", *missing_flag_columns())


def encode_categoricals(spark: SparkSession, base_dir: str, cols=schema.D_COLUMNS) -> DataFrame:
    """Index integer categories by their text order; null gets the next index.

    Uses Spark ML's StringIndexer, which gathers only the distinct category
    values (two per flag here) to order them.
    """
    h = history(spark, base_dir).select("series_id", "date_id", *[F.col(c).cast("string").alias(c) for c in cols])
    indexer = StringIndexer(
        inputCols=list(cols),
        outputCols=[f"{c}_idx" for c in cols],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    return indexer.fit(h).transform(h).select("series_id", "date_id", *[f"{c}_idx" for c in cols])


# ---------------------------------------------------------------- per-market reports


def d_column_agreement(spark: SparkSession, base_dir: str, a: str = "D1", b: str = "D2") -> DataFrame:
    """Share of rows per market where two categorical columns agree (null disagrees)."""
    h = history(spark, base_dir)
    agg = h.groupBy("market").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(a) == F.col(b)).alias("_agree"),
    )
    return agg.select("market", "n_rows", (F.col("_agree") / F.col("n_rows")).alias("agree_share"))


def coverage_feature_selection(spark: SparkSession, base_dir: str, last: int = 800,
                               max_null: float = 0.5, prefixes: str = "MEIPVS") -> DataFrame:
    """Features whose null share over a market's last ``last`` dates is below ``max_null``.

    Null counts are first aggregated per (market, date_id) -- at most one row
    per market and calendar day -- so ranking dates and summing the recent ones
    never touches row-level data, however large one market is.
    """
    feats = [c for c in schema.FEATURE_COLUMNS if c[0] in prefixes]
    h = history(spark, base_dir)
    per_day = h.groupBy("market", "date_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in feats],
    )
    recent = per_day.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("market").orderBy(F.col("date_id").desc()))
    ).where(F.col("_rank") <= last)
    sums = recent.groupBy("market").agg(F.sum("_rows").alias("_rows"), *[F.sum(c).alias(c) for c in feats])
    long = sums.unpivot(["market", "_rows"], feats, "feature", "_nulls")
    share = F.col("_nulls") / F.col("_rows")
    return long.select("market", "feature", share.alias("null_share"), (share < max_null).alias("keep"))


def weekday_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean return and lagged return by weekday and market, with the standard error."""
    h = history(spark, base_dir).select("series_id", "market", "date_id", schema.RETURN)
    h = h.withColumn("_x", F.lag(schema.RETURN).over(series_window()))
    dated = with_calendar(h, calendar(spark, base_dir), how="inner")
    agg = dated.groupBy("market", "weekday").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(schema.RETURN).alias("mean_return"),
        F.avg("_x").alias("mean_lagged"),
        F.stddev_samp(schema.RETURN).alias("_sd"),
        F.count(schema.RETURN).alias("_n"),
    )
    se = F.when(F.col("_n") >= 2, F.col("_sd") / F.sqrt(F.col("_n")))
    return agg.select("market", "weekday", "n_rows", "mean_return", "mean_lagged", se.alias("se_return"))


def resolve_feature_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolve hand-edited feature lists to canonical history columns, in order, without repeats.

    Names are trimmed and matched case-insensitively against the known feature
    columns through a literal lookup map. A column named twice keeps its first
    position; names that match nothing are reported once with no rank.
    """
    lookup = F.create_map(*[F.lit(x) for c in schema.NAMEABLE_COLUMNS for x in (c.upper(), c)])
    raw = read_table(spark, base_dir, "feature_sets")
    text = F.btrim(F.col("column_name"), F.lit(" \t\n\r\f\x0b"))
    named = raw.select("set_name", "position", text.alias("_text"), lookup[F.upper(text)].alias("_canon"))
    per_name = named.groupBy(
        "set_name", F.coalesce("_canon", "_text").alias("canonical"), F.col("_canon").isNotNull().alias("matched")
    ).agg(F.min("position").alias("_first"))
    order = Window.partitionBy("set_name", "matched").orderBy("_first", "canonical")
    return per_name.select(
        "set_name", "canonical",
        F.when(F.col("matched"), F.row_number().over(order)).cast("int").alias("rank"),
        "matched",
    )


def prepare_model_inputs(spark: SparkSession, base_dir: str, train_share: float = 0.99) -> DataFrame:
    """Training rows of every named feature set: its listed columns in order, the target, and a time split.

    Only history rows without a null count. The first ``train_share`` of each
    series' rows is for training. The feature lists are a small hand-edited
    table, so they are read as parameters; a list that names no column gives no rows.
    """
    lists: dict[str, list[str]] = {}
    for row in resolve_feature_sets(spark, base_dir).where("matched").orderBy("set_name", "rank").collect():
        lists.setdefault(row["set_name"], []).append(row["canonical"])
    rows = history(spark, base_dir).na.drop("any")
    size = F.count(F.lit(1)).over(Window.partitionBy("series_id"))
    place = F.row_number().over(series_window())
    inputs = F.array(*[
        F.struct(F.lit(name).alias("set_name"), F.array(*[F.col(c).cast("double") for c in columns]).alias("features"))
        for name, columns in lists.items()
    ]).cast("array<struct<set_name:string,features:array<double>>>")
    return rows.select(
        "series_id", "date_id", F.col(schema.RETURN).alias("target"),
        (place <= F.floor(size * train_share)).alias("is_train"), F.explode(inputs).alias("i"),
    ).select("i.set_name", "series_id", "date_id", "i.features", "target", "is_train")


def audit_excess_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each series' supplied excess return lies from its return minus the risk-free rate."""
    implied = F.col(schema.RETURN) - F.col(schema.EXCESS)
    gap = F.col(schema.RETURN) - F.col(schema.RATE) - F.col(schema.EXCESS)
    known = gap.isNotNull()
    return history(spark, base_dir).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~known).alias("n_missing"),
        F.avg(F.when(known, implied)).alias("mean_implied_rate"),
        F.avg(F.when(known, F.col(schema.RATE))).alias("mean_rate"),
        F.avg(F.abs(gap)).alias("mean_abs_gap"),
        F.max(F.abs(gap)).alias("max_abs_gap"),
    )
