"""Keyed merge of job records into a current-job table.

The table keeps, per ``jobid``, the record with the greatest start (null
lowest), ties to the greatest ``_id``, plus the set of ``_id`` values seen.
Merging is an aggregate over the union of the table and the new records, so
it is order-independent and idempotent: merging the same records again
leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblog.functions.times import micros

TABLE_COLUMNS = [
    "jobid",
    "job_doc_id",
    "nodes",
    "state",
    "exit_code",
    "partition",
    "qos",
    "start_time",
    "end_time",
    "elapsed",
    "time_limit",
    "total_nodes",
    "total_cpus",
    "cpu_hours",
]


def as_table_rows(jobs: DataFrame) -> DataFrame:
    """Job rows in the table's layout, each with its own ``_id`` as the id set."""
    return jobs.filter(F.col("jobid").isNotNull()).select(
        "jobid",
        "job_doc_id",
        "nodes",
        "state",
        "exit_code",
        "partition",
        "qos",
        F.col("job_start").alias("start_time"),
        F.col("job_end").alias("end_time"),
        "elapsed",
        "time_limit",
        "total_nodes",
        "total_cpus",
        "cpu_hours",
        F.array("job_doc_id").alias("doc_ids"),
    )


def merge_latest(current: DataFrame | None, jobs: DataFrame) -> DataFrame:
    """Merge job rows (see ``job_rows``) into a current table, or start one."""
    incoming = as_table_rows(jobs)
    both = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    rank = F.struct(
        F.coalesce(micros("start_time"), F.lit(-(2**62))).alias("s"), F.col("job_doc_id").alias("d")
    )
    record = F.struct(*[c for c in TABLE_COLUMNS if c != "jobid"])
    merged = both.groupBy("jobid").agg(
        F.max_by(record, rank).alias("r"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("doc_ids")))).alias("doc_ids"),
    )
    return merged.select("jobid", "r.*", "doc_ids")


def job_table_view(table: DataFrame) -> DataFrame:
    """The table with ``n_records`` in place of the id set."""
    return table.select(
        "jobid",
        "job_doc_id",
        F.size("doc_ids").cast("long").alias("n_records"),
        *[c for c in TABLE_COLUMNS if c not in ("jobid", "job_doc_id")],
    )
