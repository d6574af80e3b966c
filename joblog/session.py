"""Session helpers: shared work folders and sensible defaults."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this folder must be shared storage visible to every executor,
    so the setting is read from the session.  Only a local-mode session without
    the setting gets a folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that write intermediate tables"
        )
    root = tempfile.mkdtemp(prefix="joblog-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/joblog/{name}/{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(sf_dir: str, name: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def spread(df):
    """Repartition a DataFrame that has fewer partitions than the cluster has cores.

    A small input read as one file split would otherwise keep every
    downstream map-side step in one task.  Inputs already split at least as
    finely as the default parallelism are returned unchanged, so a large
    scan never pays for an extra shuffle.  For plain scans only: to count the
    partitions of a plan with a shuffle, Spark would run that shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
