"""Shared plumbing of the streaming jobs: sources, checkpoints and idempotent batch sinks.

Every job reads a table folder as a file stream, keeps its state in the
session's shared checkpoint folder, and runs with ``availableNow`` so a call
processes everything that has arrived and stops. A restart resumes from the
checkpoint: files already processed are not read again and the state is
restored. Batch sinks write each micro-batch into its own ``batch_id=<n>``
folder with overwrite, so a batch replayed after a failure replaces its own
output instead of duplicating it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.session import checkpoint_dir, output_dir, source_tag


def job_dirs(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """(checkpoint folder, output folder) of one job over one source folder."""
    return f"{checkpoint_dir(spark)}/streams/{job}-{source_tag(source)}", output_dir(spark, job, source)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any store that Spark reads is a folder."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(target).isDirectory()


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one table of a data folder (``<name>.parquet`` files or a folder of them)."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start a query that processes everything available, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Replace the output of one micro-batch (idempotent under replay)."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Everything written by :func:`write_batch`, with its batch number."""
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    try:
        return spark.read.schema(full).parquet(folder)
    except AnalysisException:
        # Nothing has arrived yet, so no batch folder exists.
        return spark.createDataFrame([], full)


def latest_by_key(df: DataFrame, keys) -> DataFrame:
    """Merge-on-read upsert: per key, the row of the latest batch."""
    last = df.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in df.columns if c not in keys]), "batch_id").alias("r"))
    return last.select(*keys, "r.*").drop("batch_id")
