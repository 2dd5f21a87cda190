"""Jobs over submitted position signals: scoring, validation, export and reports.

A run is one strategy over one series' date range. Resubmissions of the same
run and day are resolved first: the latest ``submitted_at`` wins, ties to the
largest ``signal_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.functions.numeric import bound_position
from tidemark.operators.scoring import score_aggregates, score_columns
from tidemark.session import output_dir
from tidemark.sources.tables import history, latest_signals, read_table, signals


def _signal():
    return F.col("signal")


def _usable():
    """A submitted signal that is a number (not null, not NaN)."""
    return F.col("signal").isNotNull() & ~F.isnan(F.col("signal"))


def score_signal_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Penalised Sharpe score of every run against the realised returns of its days.

    A run is valid when every joined signal is a number within [0, 2]; invalid
    runs keep their row counts but get no score. One left join and one grouped
    aggregate: the score parts only count rows that found a history row, while
    the run's strategy and series come from all of its rows.
    """
    sig = signals(spark, base_dir)
    h = history(spark, base_dir).select(
        "series_id", "date_id", schema.RETURN, schema.RATE, F.lit(True).alias("_matched")
    )
    joined = sig.join(h, ["series_id", "date_id"], "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    ok = _usable() & (_signal() >= 0) & (_signal() <= 2)
    agg = joined.groupBy("run_id").agg(
        F.first("strategy").alias("strategy"),
        F.first("series_id").alias("series_id"),
        F.bool_and(F.when(matched, ok)).alias("_valid"),
        *score_aggregates("signal", where=matched),
    )
    valid = F.coalesce(F.col("_valid"), F.lit(True))
    scored = agg.select(
        "run_id", "strategy", "series_id", F.col("_n").cast("long").alias("n_rows"), valid.alias("valid"),
        *score_columns(),
    )
    return scored.select(
        "run_id", "strategy", "series_id", "n_rows", "valid",
        *[F.when(F.col("valid"), F.col(c)).alias(c) for c in ("sharpe", "vol_penalty", "return_penalty", "score")],
    )


def validate_runs(raw: DataFrame) -> DataFrame:
    """Range, null and count checks per run, with a pass flag."""
    per_day = Window.partitionBy("run_id", "date_id")
    kept = latest_signals(raw.withColumn("_subs", F.count(F.lit(1)).over(per_day)))
    number = F.when(_usable(), _signal())
    return kept.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~_usable()).alias("n_null"),
        F.count_if(_usable() & ((_signal() < 0) | (_signal() > 2))).alias("n_out"),
        F.min(number).alias("min_signal"),
        F.max(number).alias("max_signal"),
        F.avg(number).alias("mean_signal"),
        F.count_if(F.col("_subs") > 1).alias("n_resubmitted"),
    ).withColumn("passes", (F.col("n_null") == 0) & (F.col("n_out") == 0))


def validate_signal_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: rows, null or NaN signals, signals outside [0, 2], range and mean of the usable signals,
    resubmitted days, and whether the run passes."""
    return validate_runs(read_table(spark, base_dir, "signal_runs"))


def export_run_signals(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each run's final signals as (date_id, signal), bounded with a neutral fallback.

    One folder per run (``run_id=<id>``); dynamic partition overwrite replaces
    only the folders of the runs being written, so a rerun replaces a run's
    output without touching the others.
    """
    out = out_dir or output_dir(spark, "export_run_signals", base_dir)
    final = signals(spark, base_dir).select(
        "run_id", F.col("date_id").cast("long"), bound_position("signal").alias("signal")
    )
    (
        final.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(f"{out}/signals")
    )
    written = spark.read.parquet(f"{out}/signals").select(F.col("run_id").cast("long"), "date_id", "signal")
    own = read_table(spark, base_dir, "signal_runs").select("run_id").distinct()
    return written.join(own, "run_id", "left_semi")


def position_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up and down days, mean position overall and on up days, active days per run."""
    sig = signals(spark, base_dir).where(_usable())
    h = history(spark, base_dir).select("series_id", "date_id", schema.RETURN)
    j = sig.join(h, ["series_id", "date_id"])
    r = F.col(schema.RETURN)
    return j.groupBy("run_id").agg(
        F.count_if(r > 0).alias("up_days"),
        F.count_if(r < 0).alias("down_days"),
        F.avg(_signal()).alias("mean_position"),
        F.avg(F.when(r > 0, _signal())).alias("mean_up"),
        F.count_if(_signal() > 0.01).alias("n_active"),
    )


def position_histogram(spark: SparkSession, base_dir: str, bins: int = 80,
                       lo: float = 0.0, hi: float = 2.0) -> DataFrame:
    """Density of submitted positions in equal bins over [lo, hi] per strategy; empty bins kept.

    Counts are aggregated per (strategy, bin) first (partial per task, so a
    strategy holding many rows costs one row per bin and task). Each strategy's
    at most ``bins`` counts then fold into one map, and the full bin grid is
    read from it, so the signals are scanned once and nothing is joined.
    """
    width = (hi - lo) / bins
    sig = signals(spark, base_dir).where(_usable() & (_signal() >= lo) & (_signal() <= hi))
    b = F.least(F.floor((_signal() - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = sig.groupBy("strategy", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    per_strategy = counts.groupBy("strategy").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("_by_bin"),
        F.sum("n").alias("_total"),
    )
    full = per_strategy.select(
        "strategy", "_by_bin", "_total", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    ).withColumn("n", F.coalesce(F.element_at("_by_bin", F.col("bin")), F.lit(0)))
    return full.select(
        "strategy", "bin", F.col("n").cast("long").alias("n"),
        (F.col("n") / (F.col("_total") * F.lit(width))).alias("density"),
    )


# Strategies consulted in order when a day's position is looked up.
LOOKUP_ORDER = ("hybrid_final", "stack_rules", "const_unit")


def signal_lookup_fallback(spark: SparkSession, base_dir: str, sources=LOOKUP_ORDER,
                           default: float = 1.0) -> DataFrame:
    """Each history day's position from the first strategy that has one, else the default.

    All sources are resolved in one aggregate per (series_id, date_id): for each
    strategy, the value of its latest usable submission (ties to the largest
    signal_id). The history is then left-joined to that table once.
    """
    raw = read_table(spark, base_dir, "signal_runs").where(
        F.col("strategy").isin(*sources) & _usable()
    )
    order = F.struct("submitted_at", "signal_id")
    picks = raw.groupBy("series_id", "date_id").agg(
        *[F.max_by(_signal(), F.when(F.col("strategy") == s, order)).alias(f"_s{k}") for k, s in enumerate(sources)]
    )
    h = history(spark, base_dir).select("series_id", "date_id")
    j = h.join(picks, ["series_id", "date_id"], "left")
    position = F.coalesce(*[F.col(f"_s{k}") for k in range(len(sources))], F.lit(default))
    source = F.lit("default")
    for k in reversed(range(len(sources))):
        source = F.when(F.col(f"_s{k}").isNotNull(), F.lit(sources[k])).otherwise(source)
    return j.select("series_id", "date_id", position.alias("position"), source.alias("source"))
