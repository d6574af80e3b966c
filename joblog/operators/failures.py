"""What failed jobs left in the logs: their last lines, and the messages that announce failure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joblog.functions.labels import is_failed
from joblog.functions.times import seconds_between
from joblog.operators.attribution import PAIRS_SQL, attribute, last_lines, log_side
from joblog.operators.jobs import JOB_ROWS_SQL, allocations, distinct_jobs, job_rows
from joblog.operators.logs import LOG_ROWS_SQL, distinct_logs

# A run of letters and digits that holds a digit.  It can only begin where a run
# begins and never steps back, so long messages take linear time.
NUMBERED_WORD = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"
# A line and the equal lines that follow it.
REPEATED_LINE = r"(?md)^(.*+)(?:\n\1$)++"


def _distinct_allocations(jobs: DataFrame, columns: list[str]) -> DataFrame:
    """One row per job record and host, however often the host is listed."""
    kept = ["job_doc_id", *columns, "job_start", "job_end"]
    return allocations(distinct_jobs(jobs).select(*kept, "nodes"), columns=kept).drop("position").distinct()


def failed_job_last_lines(logs_env: DataFrame, jobs_env: DataFrame, k: int = 10) -> DataFrame:
    """The last ``k`` log lines on the hosts of each failed job record, latest first.

    Only the last ``k`` lines of each host come into question.  They are ranked
    by time, and those that stay are given their texts.
    """
    failed = job_rows(jobs_env).filter(is_failed("state"))
    lines = distinct_logs(log_side(logs_env, ["log_id"]))
    last = last_lines(lines, _distinct_allocations(failed, ["jobid", "state"]), k)
    latest = Window.partitionBy("job_doc_id").orderBy(F.desc("log_time"), "log_id")
    last = last.withColumn("rank", F.row_number().over(latest)).filter(F.col("rank") <= k)
    texts = distinct_logs(log_side(logs_env, ["log_id", "severity", "program", "message"])).drop("host", "log_time")
    return last.join(texts, "log_id").select(
        "job_doc_id",
        "rank",
        "jobid",
        "state",
        "log_id",
        "log_time",
        seconds_between("log_time", "job_end").alias("seconds_before_end"),
        "host",
        "severity",
        "program",
        "message",
    )


def message_pattern(message) -> Column:
    """A message with its numbers and names as ``#`` and repeated lines told once."""
    return F.regexp_replace(F.regexp_replace(message, NUMBERED_WORD, "#"), REPEATED_LINE, "$1")


def failure_message_patterns(logs_env: DataFrame, jobs_env: DataFrame, **join) -> DataFrame:
    """Per message pattern, the jobs that show it and how much oftener they fail than others.

    Lines of frequent patterns are spread by line and job before they are
    counted, so no pattern meets in one task.
    """
    jobs = _distinct_allocations(job_rows(jobs_env).withColumn("failed", is_failed("state")), ["failed"])
    lines = log_side(logs_env, ["log_id", "message"]).filter(F.col("message").isNotNull())
    shown = attribute(lines.drop("message"), jobs, **join).groupBy("job_doc_id").agg(F.first("failed").alias("failed"))
    overall = shown.agg((F.count_if("failed") / F.count("*")).alias("overall"))
    lines = lines.select("log_id", "host", "log_time", message_pattern("message").alias("pattern"))
    counts = attribute(lines, jobs, **join).groupBy("pattern").agg(
        F.count_distinct("log_id").alias("n_lines"),
        F.count_distinct("job_doc_id").alias("n_jobs"),
        F.count_distinct(F.when(F.col("failed"), F.col("job_doc_id"))).alias("n_failed"),
    )
    share = F.col("n_failed") / F.col("n_jobs")
    return counts.crossJoin(F.broadcast(overall)).select(
        "pattern",
        "n_lines",
        "n_jobs",
        "n_failed",
        share.alias("failed_share"),
        F.try_divide(share, F.col("overall")).alias("lift"),
    )


# Reference SQL (DuckDB).
_FAILED_SQL = "coalesce(upper(trim(state)) IN ('FAILED', 'NODE_FAIL', 'OUT_OF_MEMORY', 'TIMEOUT'), false)"

FAILED_JOB_LAST_LINES_SQL = f"""WITH {JOB_ROWS_SQL}, {LOG_ROWS_SQL}, {PAIRS_SQL},
lines AS (SELECT DISTINCT ON (log_id) log_id, host, severity, program, message FROM log_rows),
once AS (SELECT DISTINCT job_doc_id, jobid, state, log_id, log_time, job_end FROM pairs WHERE {_FAILED_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY job_doc_id ORDER BY log_time DESC, log_id) AS rank FROM once)
SELECT job_doc_id, CAST(rank AS INTEGER) AS rank, jobid, state, log_id, log_time,
       epoch_us(job_end) / 1e6 - epoch_us(log_time) / 1e6 AS seconds_before_end, host, severity, program, message
FROM ranked JOIN lines USING (log_id) WHERE rank <= 10"""

FAILURE_MESSAGE_PATTERNS_SQL = f"""WITH {JOB_ROWS_SQL}, {LOG_ROWS_SQL}, {PAIRS_SQL},
shown AS (
  SELECT job_doc_id, log_id, {_FAILED_SQL} AS failed,
         string_split(regexp_replace(message, '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g'), chr(10)) AS parts
  FROM pairs WHERE message IS NOT NULL
),
named AS (
  SELECT job_doc_id, log_id, failed,
         array_to_string([parts[i] FOR i IN range(1, len(parts) + 1) IF i = 1 OR parts[i] <> parts[i - 1]], chr(10)) AS pattern
  FROM shown
),
counts AS (
  SELECT pattern, count(DISTINCT log_id) AS n_lines, count(DISTINCT job_doc_id) AS n_jobs,
         count(DISTINCT CASE WHEN failed THEN job_doc_id END) AS n_failed
  FROM named GROUP BY pattern
)
SELECT *, n_failed / n_jobs AS failed_share, n_failed / n_jobs / nullif(
  (SELECT count(DISTINCT CASE WHEN failed THEN job_doc_id END) / count(DISTINCT job_doc_id) FROM shown), 0) AS lift
FROM counts"""
