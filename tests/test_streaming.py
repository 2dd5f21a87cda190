"""Streaming jobs equal their batch twins for any split into arrival files, across restarts."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.plans.forecasts import tail_risk_positions
from tidemark.plans.indicators import hybrid_features
from tidemark.plans.models import timeline
from tidemark.plans.strategies import online_hybrid_strategy
from tidemark.streaming.hybrid import FEATURES, stream_feature_state, stream_online_hybrid
from tidemark.streaming.ingest import stream_serving_ingest
from tidemark.streaming.positions import stream_rule_positions, stream_tail_risk_positions
from tidemark.streaming.runner import job_dirs
from tidemark.testing import same_rows


def split_table(spark, src_dir, dst_dir, name, order, parts):
    """Rewrite one table as ``parts`` files in ``order``, one file per future micro-batch."""
    df = spark.read.parquet(f"{src_dir}/{name}.parquet").orderBy(*order)
    rows = df.collect()
    step = -(-len(rows) // parts)
    folder = f"{dst_dir}/{name}.parquet"
    os.makedirs(folder)
    written = []
    for k in range(parts):
        chunk = rows[k * step:(k + 1) * step]
        if not chunk:
            continue
        path = f"{folder}/part-{k:03d}.parquet"
        spark.createDataFrame(chunk, df.schema).toPandas().to_parquet(
            path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True
        )
        written.append(path)
        arrived(path, k)
    return written


def arrived(path, k):
    """Stamp a file with its arrival order; a file stream reads files by modification time."""
    stamp = 1_700_000_000 + 60 * k
    os.utime(path, (stamp, stamp))


@pytest.fixture()
def data(data_root):
    return f"{data_root}/sf0.01"


def test_feature_state_equals_batch_over_split_feed(spark, data):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(f"{data}/market_history.parquet", f"{work}/market_history.parquet")
    split_table(spark, data, work, "serving_feed", ["arrival_id"], 3)
    streamed = stream_feature_state(spark, work, max_files=1).toPandas()
    batch_tl = timeline(spark, data)
    batch = hybrid_features(batch_tl).where(F.col("source") == "serving")
    expected = batch.select("series_id", "date_id", *FEATURES).toPandas()
    problem = same_rows(streamed, expected, rel=1e-9, abs_=1e-12)
    assert problem is None, problem


def test_hybrid_stream_equals_batch_with_history_and_feed_in_files(spark, data):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{data}/market_history.parquet").repartition(2, "date_id").write.parquet(f"{work}/market_history.parquet")
    split_table(spark, data, work, "serving_feed", ["arrival_id"], 2)
    streamed = stream_online_hybrid(spark, work, max_files=1).toPandas()
    problem = same_rows(streamed, online_hybrid_strategy(spark, data).toPandas(), rel=1e-5, abs_=1e-8)
    assert problem is None, problem


def test_tail_risk_stream_equals_batch_across_restart(spark, data, scratch_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = split_table(spark, data, src, "forecast_bank", ["date_id", "series_id", "family"], 3)
    os.makedirs(f"{work}/forecast_bank.parquet")
    for k, path in enumerate(files):
        target = f"{work}/forecast_bank.parquet/{os.path.basename(path)}"
        shutil.copy(path, target)
        arrived(target, k)
        if k == 1:
            stream_tail_risk_positions(spark, work, max_files=1).count()
    streamed = stream_tail_risk_positions(spark, work, max_files=1).toPandas()
    batch = tail_risk_positions(spark, data, out_dir=f"{scratch_dir}/tail_batch").select(
        "series_id", "date_id", "position"
    ).toPandas()
    problem = same_rows(streamed, batch, rel=1e-9, abs_=1e-12)
    assert problem is None, problem


def test_rule_positions_write_one_file_per_series_and_batch(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{work}/forecast_bank.parquet")
    schema = "series_id long, date_id long, family string, median double"

    def arrive(k, rows):
        path = f"{work}/forecast_bank.parquet/part-{k}.parquet"
        spark.createDataFrame(rows, schema).toPandas().astype({"series_id": "Int64", "date_id": "Int64"}).to_parquet(path, index=False)
        arrived(path, k)

    def files():
        return glob.glob(f"{job_dirs(spark, 'stream_rule_positions', work)[1].removeprefix('file:')}/signals/series_id=*/*.parquet")

    series = [1, 2, None]
    first = [(s, d, "alpha", 0.01) for s in series for d in [*range(40), None]]
    arrive(0, [*first, *first, (1, 99, "beta", 0.01), (3, 0, "alpha", None)])
    stream_rule_positions(spark, work)
    assert len(files()) == 4
    # Days already read come again with another forecast, beside new days.
    arrive(1, [(s, d, "alpha", -0.01) for s in series for d in [*range(20, 60), None]])
    result = stream_rule_positions(spark, work).toPandas()
    assert len(files()) == 4 + 3

    up = 0.16 * (2 + 2 + 0.80007 + 0.60013 + 0.09) + 0.2 * 0.01
    expected = [(s, d, up) for s, d, _, _ in first] + [(s, d, 0.0) for s in series for d in range(40, 60)] + [(3, 0, 1.0)]
    problem = same_rows(result, pd.DataFrame(expected, columns=["series_id", "date_id", "position"]))
    assert problem is None, problem


def test_serving_ingest_keeps_dates_increasing(spark, data):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    split_table(spark, data, work, "serving_feed", ["arrival_id"], 4)
    rows = stream_serving_ingest(spark, work, max_files=1)
    pdf = rows.toPandas().sort_values(["series_id", "arrival_id"])
    for _, g in pdf.groupby("series_id"):
        assert g["date_id"].is_monotonic_increasing
    assert len(pdf) == len(pdf.drop_duplicates(["series_id", "date_id"]))
    again = stream_serving_ingest(spark, work, max_files=1).count()
    assert again == len(pdf)
