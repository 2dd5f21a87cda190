"""Readers for panel tables delivered as delimited text with a header row.

The jobs read Parquet; these readers bring a CSV delivery of the same tables
into the same shape, so it can be written out as Parquet once (or passed to
the cleaning views directly). All of them are plain Spark scans: files are
split across tasks and nothing is read on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_market_csv(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """A history or serving table from CSV files with a header row.

    With ``schema`` (a DDL string or StructType) the columns are read typed and
    a malformed record fails the read; without it every column stays text, to
    be typed by :func:`read_typed_columns` or the serving feed's parsers.
    Empty fields are missing values.
    """
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_typed_columns(text: DataFrame, types: dict[str, str]) -> DataFrame:
    """Keep the named columns and cast each strictly: text that does not parse is an error.

    ``types`` maps column -> Spark SQL type, in output order. Empty or blank
    text is a missing value; anything else that does not cast stops the job
    with the column and the offending text.
    """
    cols = []
    for name, kind in types.items():
        raw = F.col(name).cast("string")
        typed = F.trim(raw).try_cast(kind)
        bad = raw.isNotNull() & (F.trim(raw) != "") & typed.isNull()
        message = F.concat(F.lit(f"column {name}: cannot read '"), raw, F.lit(f"' as {kind}"))
        cols.append(F.when(bad, F.raise_error(message)).otherwise(typed).alias(name))
    return text.select(*cols)


def read_calendar_csv(spark: SparkSession, path: str, date_col: str = "Date",
                      date_format: str = "yyyy-MM-dd") -> DataFrame:
    """A calendar or price table from CSV with a header; ``date_col`` parsed as a date.

    Other columns stay text for :func:`read_typed_columns` (no schema
    inference, which would cost a second pass over the files). A date that
    does not match ``date_format`` is an error, not a null.
    """
    df = read_market_csv(spark, path)
    raw = F.col(date_col).cast("string")
    parsed = F.try_to_date(raw, date_format)
    bad = raw.isNotNull() & parsed.isNull()
    message = F.concat(F.lit(f"column {date_col}: cannot read '"), raw, F.lit(f"' as a date ({date_format})"))
    return df.withColumn(date_col, F.when(bad, F.raise_error(message)).otherwise(parsed))
