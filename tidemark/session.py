"""Session-level settings the jobs rely on.

Jobs that write tables or keep streaming state put them under the shared
checkpoint folder the cluster names in ``spark.checkpoint.dir``. The folder is
read from the session, never invented here, so every executor sees the same
storage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

OUTPUT_CONF = "tidemark.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is set."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    return path.rstrip("/")


def source_tag(source: str) -> str:
    """Short name of an input folder, the same for the same path or URI."""
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]


def output_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder where a job writes the tables that it makes from one input folder.

    ``tidemark.output.dir`` wins when set; otherwise the job writes beside the
    checkpoints, in the shared checkpoint folder.
    """
    root = spark.conf.get(OUTPUT_CONF, None) or f"{checkpoint_dir(spark)}/tables"
    return f"{root.rstrip('/')}/{job}-{source_tag(source)}"


def table_path(base_dir: str, name: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
