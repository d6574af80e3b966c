"""Scans and sinks of the job, log, export and run-log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from joblog.sources.schemas import JOB_ENVELOPE, LOG_ENVELOPE, TEXT_LINES


def _read(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported format {fmt!r}")


def read_jobs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan job export envelopes (``_id``, ``_index``, ``_source``).

    ``fmt`` is ``parquet`` for a columnar copy or ``json`` for newline-delimited
    exports; either way the declared schema is used, so nothing is inferred.
    """
    return _read(spark, path, JOB_ENVELOPE, fmt)


def read_logs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan log export envelopes; a glob reads every daily file as one table."""
    return _read(spark, path, LOG_ENVELOPE, fmt)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a table of text lines ``(file_name, line_no, line)``."""
    return spark.read.schema(TEXT_LINES).parquet(path)
