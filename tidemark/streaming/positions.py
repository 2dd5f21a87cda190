"""Streaming positions from the model bank and streaming signal validation."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tidemark.functions.sizing import RULE_WEIGHTS, rule_signals, weighted_blend
from tidemark.operators.recurrences import ANCHOR_START, turnover_step
from tidemark.plans.forecasts import family_positions, tail_rows
from tidemark.streaming.runner import job_dirs, latest_by_key, read_batches, run_until_caught_up, table_stream, write_batch


def stream_rule_positions(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """Stateless six-rule blend per arriving alpha forecast, appended as (date_id, signal) per series.

    Repeated (series, day) forecasts are dropped after the first one read, with
    the keys seen kept in the state store. That state is spread by (series, day),
    so positions are gathered by series before they are written: a micro-batch
    then adds one file per series, not one per series and state partition. The
    file sink commits each batch exactly once through its own log.
    """
    checkpoint, out = job_dirs(spark, "stream_rule_positions", base_dir)
    bank = table_stream(spark, base_dir, "forecast_bank", max_files).where(F.col("family") == "alpha")
    first = bank.dropDuplicates(["series_id", "date_id"])
    rules = first.select("series_id", "date_id", *rule_signals(F.col("median")))
    signal = weighted_blend([f"rule{k}" for k in range(1, 7)], RULE_WEIGHTS)
    positions = rules.select("series_id", "date_id", signal.alias("signal"))
    run_until_caught_up(
        positions.repartition("series_id").writeStream.format("parquet")
        .option("path", f"{out}/signals").partitionBy("series_id"),
        checkpoint,
    )
    return spark.read.schema("date_id long, signal double, series_id long").parquet(f"{out}/signals").select(
        "series_id", "date_id", F.col("signal").alias("position")
    )


TURNOVER_STATE = "last_date long, last double, before double"


def _turnover_state(key, pdfs: Iterator[pd.DataFrame], state):
    last_date, last, before = state.get if state.exists else (None, ANCHOR_START, ANCHOR_START)
    frames = [p for p in pdfs if len(p)]
    if not frames:
        return
    rows = pd.concat(frames, ignore_index=True)
    rows = rows.sort_values(["date_id", "median", "var"], kind="stable", na_position="last")
    rows = rows.drop_duplicates("date_id", keep="first")
    out = []
    for r in rows.itertuples(index=False):
        d = int(r.date_id)
        if last_date is not None and d <= last_date:
            continue
        last_date = d
        term = 1.0
        if bool(r.valid):
            term, (last, before) = turnover_step((last, before), r.median, r.var, r.cvar, r.tail_var, r.naive)
        out.append((r.series_id, d, r.family, term))
    state.update((last_date, last, before))
    if out:
        yield pd.DataFrame(out, columns=["series_id", "date_id", "family", "term"])


def stream_tail_risk_positions(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """Tail-risk positions with each family's last two utility outputs carried as state.

    The stateful stage emits one blend term per (series, day, family); days
    earlier than one already processed for that series and family are dropped.
    Families are combined when the terms are read, so a day whose family rows
    arrive in different micro-batches still gets all three.
    """
    checkpoint, out = job_dirs(spark, "stream_tail_risk_positions", base_dir)
    rows = tail_rows(table_stream(spark, base_dir, "forecast_bank", max_files), need_variance=True)
    rows = rows.withColumn("valid", F.coalesce("valid", F.lit(False)))
    terms = rows.groupBy("series_id", "family").applyInPandasWithState(
        _turnover_state, "series_id long, date_id long, family string, term double",
        TURNOVER_STATE, "append", GroupStateTimeout.NoTimeout,
    )
    run_until_caught_up(terms.writeStream.format("parquet").option("path", f"{out}/terms"), checkpoint)
    written = spark.read.schema("series_id long, date_id long, family string, term double").parquet(f"{out}/terms")
    return family_positions(written).select("series_id", "date_id", "position")


def stream_signal_validation(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """Running per-run tallies of submitted signals, with invalid rows quarantined.

    Tallies are a streaming aggregation emitted in update mode; each batch of
    updated tallies is upserted (latest batch per run wins). Invalid rows -- null,
    NaN or outside [0, 2] -- go to a quarantine through a second, stateless query.
    """
    checkpoint, out = job_dirs(spark, "stream_signal_validation", base_dir)
    raw = table_stream(spark, base_dir, "signal_runs", max_files)
    sig = F.col("signal")
    missing = sig.isNull() | F.isnan(sig)
    outside = ~missing & ((sig < 0) | (sig > 2))
    run_until_caught_up(
        raw.where(missing | outside).writeStream.format("parquet").option("path", f"{out}/quarantine"),
        f"{checkpoint}/quarantine",
    )
    tallies = raw.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(missing).alias("n_null"),
        F.count_if(outside).alias("n_out"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/tallies", batch_id)

    run_until_caught_up(tallies.writeStream.outputMode("update").foreachBatch(sink), f"{checkpoint}/tallies")
    schema = spark.createDataFrame([], "run_id long, n_rows long, n_null long, n_out long").schema
    latest = latest_by_key(read_batches(spark, f"{out}/tallies", schema), ["run_id"])
    return latest.withColumn("passes", (F.col("n_null") == 0) & (F.col("n_out") == 0))
