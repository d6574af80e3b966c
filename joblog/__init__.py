"""Spark-native analysis of compute-cluster scheduler records and node logs.

The package recovers log records from broken JSON exports, expands compressed
host lists, attributes each log line to the jobs running on its host at that
instant, builds an encoded feature table, trains a job-state classifier and
summarises benchmark run times.  Everything is written with Spark DataFrames,
Spark SQL functions, MLlib and Structured Streaming.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
