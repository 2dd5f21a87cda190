"""Streaming ingest of the serving feed and streaming label backfill.

Rows of a series are accepted in arrival order only when their day is later
than every day already accepted for that series; repeats and late deliveries go
to a quarantine with their reason. The acceptance state (last accepted day and
the accepted days) is kept per series in the state store.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.functions.numeric import parse_number
from tidemark.sources.tables import type_serving_columns
from tidemark.streaming.runner import job_dirs, latest_by_key, read_batches, run_until_caught_up, table_stream, write_batch

STATE_SCHEMA = "last_date long, accepted array<long>"


def _accept_in_order(key, pdfs: Iterator[pd.DataFrame], state):
    last, accepted = (state.get[0], set(state.get[1] or [])) if state.exists else (None, set())
    frames = [p for p in pdfs if len(p)]
    if not frames:
        return
    rows = pd.concat(frames, ignore_index=True).sort_values("arrival_id", kind="stable")
    status = []
    for d in rows["date_id"].to_numpy():
        d = int(d)
        if last is None or d > last:
            status.append("accepted")
            last = d
            accepted.add(d)
        elif d in accepted:
            status.append("repeat")
        else:
            status.append("late")
    state.update((last, sorted(accepted)))
    rows = rows.assign(status=status)
    yield rows


def accepted_in_order(stream: DataFrame) -> DataFrame:
    """Tag each delivered row 'accepted', 'repeat' or 'late' by per-series arrival order."""
    out_schema = StructType(list(stream.schema.fields) + [StructField("status", StringType())])
    return stream.groupBy("series_id").applyInPandasWithState(
        _accept_in_order, out_schema, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def stream_serving_ingest(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """Ingest the serving feed as a stream into typed rows, quarantining repeats and late rows.

    Accepted rows are appended to the typed table and dropped rows, with their
    reason, to the quarantine, one idempotent folder per micro-batch. Returns
    the typed table as it stands.
    """
    checkpoint, out = job_dirs(spark, "stream_serving_ingest", base_dir)
    tagged = accepted_in_order(table_stream(spark, base_dir, "serving_feed", max_files))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(type_serving_columns(batch.where(F.col("status") == "accepted")), f"{out}/serving", batch_id)
        write_batch(batch.where(F.col("status") != "accepted").select(
            "series_id", "date_id", "arrival_id", "arrived_at", F.col("status").alias("reason")
        ), f"{out}/quarantine", batch_id)
        batch.unpersist()

    run_until_caught_up(tagged.writeStream.foreachBatch(sink), checkpoint)
    typed_schema = type_serving_columns(spark.read.parquet(f"{base_dir}/serving_feed.parquet").limit(0)).schema
    return read_batches(spark, f"{out}/serving", typed_schema).drop("batch_id")


def stream_label_backfill(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """As serving rows stream in, recover the previous day's return and rate per series.

    Each accepted row at day d yields (d - 1, lagged return, lagged rate). The
    labels table is upserted by (series_id, date_id): every micro-batch lands in
    its own folder and readers take the latest batch per key.
    """
    checkpoint, out = job_dirs(spark, "stream_label_backfill", base_dir)
    tagged = accepted_in_order(table_stream(spark, base_dir, "serving_feed", max_files))
    labels = tagged.where(F.col("status") == "accepted").select(
        "series_id",
        (F.col("date_id") - 1).alias("date_id"),
        parse_number("lagged_forward_returns").alias("forward_returns"),
        parse_number("lagged_risk_free_rate").alias("risk_free_rate"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/labels", batch_id)

    run_until_caught_up(labels.writeStream.foreachBatch(sink), checkpoint)
    schema = "series_id long, date_id long, forward_returns double, risk_free_rate double"
    log = read_batches(spark, f"{out}/labels", spark.createDataFrame([], schema).schema)
    return latest_by_key(log, ["series_id", "date_id"])
