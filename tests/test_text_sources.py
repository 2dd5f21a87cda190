"""CSV deliveries of the panel tables read back into the Parquet shape."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table
from tidemark.sources.text import read_calendar_csv, read_market_csv, read_typed_columns


def _rows(df):
    """Sorted rows, with NaN replaced by a marker so that NaN cells compare equal."""
    def cell(v):
        return "NaN" if isinstance(v, float) and v != v else v
    return sorted((tuple(cell(v) for v in r) for r in df.collect()), key=repr)


def test_history_csv_round_trip(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    cols = ["series_id", "date_id", "market", "D1", "E1", "forward_returns"]
    src = read_table(spark, data, "market_history").select(*cols)
    path = os.path.join(scratch_dir, "history_csv")
    src.write.mode("overwrite").option("header", True).csv(path)
    back = read_market_csv(spark, path, "series_id long, date_id long, market string, D1 int, E1 double, "
                                        "forward_returns double")
    assert back.columns == cols
    assert _rows(back) == _rows(src)


def test_text_columns_cast_strictly(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    src = read_table(spark, data, "market_history").select("series_id", "date_id", "E1")
    path = os.path.join(scratch_dir, "history_text")
    src.write.mode("overwrite").option("header", True).csv(path)
    text = read_market_csv(spark, path)
    assert {f.dataType.typeName() for f in text.schema.fields} == {"string"}
    typed = read_typed_columns(text, {"date_id": "long", "E1": "double"})
    assert typed.columns == ["date_id", "E1"]
    assert _rows(typed) == _rows(src.select("date_id", "E1"))


def test_bad_text_is_an_error_and_blank_is_missing(spark):
    # Made-up delivery for the test: one blank cell and one unreadable number.
    ok = spark.createDataFrame([("1", " 0.5 "), ("2", ""), ("3", None)], "date_id string, E1 string")
    got = read_typed_columns(ok, {"date_id": "long", "E1": "double"}).orderBy("date_id").collect()
    assert [tuple(r) for r in got] == [(1, 0.5), (2, None), (3, None)]
    bad = spark.createDataFrame([("4", "1.2.3")], "date_id string, E1 string")
    with pytest.raises(Exception, match="cannot read '1.2.3' as double"):
        read_typed_columns(bad, {"date_id": "long", "E1": "double"}).collect()


def test_calendar_csv_parses_dates(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    cal = read_table(spark, data, "trade_calendar").select("date_id", "trade_date")
    path = os.path.join(scratch_dir, "calendar_csv")
    cal.select("date_id", F.date_format("trade_date", "yyyy-MM-dd").alias("Date")).write.mode("overwrite") \
        .option("header", True).csv(path)
    back = read_calendar_csv(spark, path)
    back = back.select(F.col("date_id").cast("long").alias("date_id"), F.col("Date").alias("trade_date"))
    assert dict(back.dtypes)["trade_date"] == "date"
    assert _rows(back) == _rows(cal)


def test_calendar_csv_rejects_bad_dates(spark, scratch_dir):
    # Made-up calendar for the test, with one date in the wrong format.
    path = os.path.join(scratch_dir, "bad_calendar_csv")
    spark.createDataFrame([(0, "1990-01-02"), (1, "03/01/1990")], "date_id long, Date string") \
        .write.mode("overwrite").option("header", True).csv(path)
    with pytest.raises(Exception, match="cannot read '03/01/1990' as a date"):
        read_calendar_csv(spark, path).collect()
