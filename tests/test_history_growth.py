"""History that grows with the served days, and the days that both tables share."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.plans import serving

# Made-up rows. History: series 1 has days 1-3. Feed: day 3 again, 4, 5, 7; series 2 is new; day 5 comes twice.
HISTORY = [(1, 1, 0.1), (1, 2, 0.2), (1, 3, 0.3)]
FEED = [
    (10, 1, 3, "9", "0.22"), (11, 1, 4, "1.5", " 0.33 "), (12, 1, 5, "NA", "4e-2"), (13, 1, 7, "1", "0.07"),
    (14, 1, 5, "8", "0.9"), (15, 2, 8, "2", "0.1"), (16, 2, 9, "3", "0.5"),
]


@pytest.fixture
def folder(spark, data_root, tmp_path):
    def write(name: str, rows) -> None:
        columns = [
            (F.col(field.name) if field.name in rows.columns else F.lit(None)).cast(field.dataType).alias(field.name)
            for field in spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").schema
        ]
        rows.select(columns).write.parquet(f"{tmp_path}/{name}.parquet")

    made = spark.createDataFrame(HISTORY, "series_id long, date_id long, forward_returns double")
    write("market_history", made.withColumns({"market": F.concat(F.lit("MK0"), "date_id"), "loaded_at": F.timestamp_seconds("date_id"), "risk_free_rate": F.lit(0.0)}))
    fed = spark.createDataFrame(FEED, "arrival_id long, series_id long, date_id long, E1 string, lagged_forward_returns string")
    write("serving_feed", fed.withColumns({"arrived_at": F.timestamp_seconds("arrival_id"), "lagged_risk_free_rate": F.lit("0.001")}))
    return str(tmp_path)


def test_known_days_are_added_and_a_second_run_changes_nothing(spark, folder, tmp_path):
    got = serving.extend_history(spark, folder, f"{tmp_path}/first")
    assert tuple(got.columns) == tuple(schema.HISTORY_COLUMNS)
    rows = {(row["series_id"], row["date_id"]): row for row in got.collect()}
    assert sorted(rows) == [(1, 1), (1, 2), (1, 3), (1, 4), (2, 8)]
    added, new = rows[1, 4], rows[2, 8]
    assert (added["forward_returns"], added["risk_free_rate"], added["E1"], added["market"]) == (0.04, 0.001, 1.5, "MK03")
    assert added["loaded_at"] == datetime.datetime.fromtimestamp(12)
    assert (new["forward_returns"], new["market"]) == (0.5, None)
    assert rows[1, 3]["forward_returns"] == 0.3
    pending = spark.read.parquet(f"{tmp_path}/first/pending.parquet")
    assert sorted(map(tuple, pending.select("series_id", "date_id").collect())) == [(1, 5), (1, 7), (2, 9)]

    spark.read.parquet(f"{folder}/serving_feed.parquet").write.parquet(f"{tmp_path}/first/serving_feed.parquet")
    again = serving.extend_history(spark, f"{tmp_path}/first", f"{tmp_path}/second")
    assert sorted(map(str, again.collect())) == sorted(map(str, got.collect()))


def test_history_of_served_days_counts_for_every_series(spark, folder):
    days = spark.createDataFrame([(20, 9, 2), (21, 9, 2)], "arrival_id long, series_id long, date_id long")
    assert serving.restrict_to_serving_dates(spark, folder).count() == 1  # day 3
    feed = spark.read.parquet(f"{folder}/serving_feed.parquet")
    feed.unionByName(days, allowMissingColumns=True).write.parquet(f"{folder}/more/serving_feed.parquet")
    spark.read.parquet(f"{folder}/market_history.parquet").write.parquet(f"{folder}/more/market_history.parquet")
    kept = serving.restrict_to_serving_dates(spark, f"{folder}/more")
    assert sorted(map(tuple, kept.select("series_id", "date_id").collect())) == [(1, 2), (1, 3)]
