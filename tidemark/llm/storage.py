"""Reading input tables and keeping intermediate results in shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir, table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, by any path Spark can read."""
    return spark.read.parquet(table_path(folder, name))


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a scratch folder."""
    unset = not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None)
    if unset and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return checkpoint_dir(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write a result once to shared storage and read it back.

    The lineage ends at the written files, so a lost executor costs no
    recomputation of the steps before, and later readers share one result.
    """
    path = f"{shared_dir(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def from_files(df: DataFrame) -> DataFrame:
    """The table itself if it is read straight from files, otherwise a written copy of it."""
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        return materialize(df)
    return df


def row_key() -> Column:
    """A key that tells apart all rows of a table read :func:`from_files`, the same on every read."""
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
