"""Analytics over attributed (log line, job) pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joblog.functions.hosts import expand_hosts
from joblog.functions.labels import (
    host_spelling_key,
    is_critical,
    is_error,
    is_failed,
    mentioned_jobid,
    normalise_severity,
)
from joblog.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND, bucket_of, micros, seconds_between, utc_date
from joblog.operators.attribution import (
    PAIRS_SQL,
    attribute,
    count_pairs,
    first_lines,
    job_side,
    log_side,
    matched_pairs,
)
from joblog.operators.jobs import JOB_ROWS_SQL, allocations, distinct_jobs, has_interval, job_rows
from joblog.operators.logs import LOG_ROWS_SQL, distinct_logs, log_rows


def severity_by_job_state(logs_env: DataFrame, jobs_env: DataFrame, **join) -> DataFrame:
    """Matched lines per (job state, log severity), as stored."""
    pairs = matched_pairs(logs_env, jobs_env, ["severity"], ["state"], **join)
    return pairs.groupBy("state", "severity").agg(F.count("*").alias("n_lines"))


def job_log_summary(logs_env: DataFrame, jobs_env: DataFrame, **join) -> DataFrame:
    """Per job record: matched lines, error lines, hosts and first/last line time."""
    pairs = matched_pairs(logs_env, jobs_env, ["severity"], ["job_doc_id", "jobid"], **join)
    return pairs.groupBy("job_doc_id").agg(
        F.first("jobid").alias("jobid"),
        F.count("*").alias("n_lines"),
        F.count_if(is_error("severity")).alias("n_error_lines"),
        F.count_distinct("host").alias("n_hosts"),
        F.min("log_time").alias("first_log_time"),
        F.max("log_time").alias("last_log_time"),
    )


def _eligible_jobs(jobs_env: DataFrame) -> DataFrame:
    """Distinct job records with a valid interval and at least one host entry."""
    jobs = has_interval(distinct_jobs(job_rows(jobs_env)))
    return jobs.withColumn("n_hosts", F.size(expand_hosts(F.col("nodes")))).filter(
        F.col("n_hosts") > 0
    )


def jobs_without_logs(logs_env: DataFrame, jobs_env: DataFrame) -> DataFrame:
    """Distinct job records that ran on at least one host and match no log line."""
    jobs = _eligible_jobs(jobs_env)
    counted = count_pairs(log_side(logs_env, []), job_side(jobs_env, ["job_doc_id"])).filter("not is_line")
    matched = counted.groupBy("job_doc_id").agg(F.sum("n_pairs").alias("n")).filter("n > 0").select("job_doc_id")
    return jobs.join(matched, "job_doc_id", "left_anti").select(
        "job_doc_id",
        "jobid",
        "state",
        F.col("n_hosts").cast("int").alias("n_hosts"),
        "job_start",
        "job_end",
    )


def unattributed_logs_by_host_day(logs_env: DataFrame, jobs_env: DataFrame, **join) -> DataFrame:
    """Log rows inside no job, per host and UTC day; every row counts.

    An anti join against the bucketed allocations keeps each unmatched row,
    copies included, without materialising the matched pairs.
    """
    logs = log_side(logs_env, [])
    lonely = attribute(logs, job_side(jobs_env, []), how="left_anti", **join)
    return lonely.groupBy("host", utc_date("log_time").alias("day")).agg(
        F.count("*").alias("n_lines")
    )


def severity_mix_by_partition(logs_env: DataFrame, jobs_env: DataFrame, **join) -> DataFrame:
    """Share of each normalised severity among matched lines, per partition."""
    pairs = matched_pairs(logs_env, jobs_env, ["severity"], ["partition"], **join)
    counts = pairs.groupBy("partition", normalise_severity("severity").alias("severity")).agg(
        F.count("*").alias("n_lines")
    )
    total = F.sum("n_lines").over(Window.partitionBy("partition"))
    return counts.withColumn("share", F.col("n_lines") / total)


def first_error_offset(logs_env: DataFrame, jobs_env: DataFrame) -> DataFrame:
    """Per job record, the first matched error line and its delay after the start."""
    logs = log_side(logs_env, ["severity"]).filter(is_error("severity"))
    firsts = first_lines(logs, job_side(jobs_env, ["job_doc_id", "jobid", "state"]))
    first = firsts.groupBy("job_doc_id").agg(
        F.first("jobid").alias("jobid"),
        F.first("state").alias("state"),
        F.first("job_start").alias("job_start"),
        F.min_by(F.struct("log_time", "host"), F.struct("log_time", "host")).alias("f"),
    )
    return first.select(
        "job_doc_id",
        "jobid",
        "state",
        F.col("f.log_time").alias("first_error_time"),
        seconds_between(F.col("job_start"), F.col("f.log_time")).alias("offset_seconds"),
        F.col("f.host").alias("error_host"),
    )


def mentioned_job_consistency(logs_env: DataFrame, jobs_env: DataFrame) -> DataFrame:
    """Whether a line naming a job id was attributed to a job with that id.

    Overlapping records of one job id on a host are taken as one, so that the jobs
    of a line can be counted without listing them.
    """
    logs = (
        log_rows(logs_env)
        .select("log_id", "host", "log_time", mentioned_jobid("message").alias("mentioned_jobid"))
        .filter(F.col("mentioned_jobid").isNotNull())
    )
    logs = distinct_logs(logs)
    jobs = has_interval(job_side(jobs_env, ["jobid"]).filter("jobid is not null"))
    earlier = Window.partitionBy("host", "jobid").orderBy("job_start", "job_end")
    ended = F.max("job_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    jobs = jobs.withColumn("_apart", (F.coalesce(F.col("job_start") > ended, F.lit(True))).cast("int"))
    jobs = jobs.withColumn("_run", F.sum("_apart").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    jobs = jobs.groupBy("host", "jobid", "_run").agg(F.min("job_start").alias("job_start"), F.max("job_end").alias("job_end"))
    per_line = count_pairs(logs, jobs).filter("is_line").select("log_id", F.col("n_pairs").alias("n_attributed_jobs"))
    holds = (
        (F.col("host") == F.col("_host"))
        & (F.col("mentioned_jobid") == F.col("jobid"))
        & F.col("log_time").between(F.col("job_start"), F.col("job_end"))
    )
    named = logs.join(jobs.withColumnRenamed("host", "_host"), holds, "left_semi")
    per_line = per_line.join(named.select("log_id", F.lit(True).alias("attributed")), "log_id", "left")
    known = job_rows(jobs_env).select(F.col("jobid").alias("mentioned_jobid")).filter(
        F.col("mentioned_jobid").isNotNull()
    ).distinct().withColumn("known", F.lit(True))
    out = logs.select("log_id", "mentioned_jobid").join(per_line, "log_id", "left").join(
        known, "mentioned_jobid", "left"
    )
    return out.select(
        "log_id",
        "mentioned_jobid",
        F.coalesce("known", F.lit(False)).alias("known"),
        F.coalesce("attributed", F.lit(False)).alias("attributed"),
        F.coalesce("n_attributed_jobs", F.lit(0)).cast("long").alias("n_attributed_jobs"),
    )


def unmatched_job_hosts(logs_env: DataFrame, jobs_env: DataFrame) -> DataFrame:
    """Expanded job hosts no log line was written by, and whether a respelling was."""
    hosts = allocations(job_rows(jobs_env).select("job_doc_id", "nodes"), columns=["job_doc_id"])
    per_host = hosts.groupBy("host").agg(F.count_distinct("job_doc_id").alias("n_jobs"))
    log_hosts = log_rows(logs_env).select("host").filter(F.col("host").isNotNull()).distinct()
    missing = per_host.join(log_hosts, "host", "left_anti")
    keys = log_hosts.select(host_spelling_key("host").alias("_k")).distinct().withColumn(
        "alt_spelling", F.lit(True)
    )
    return missing.join(keys, host_spelling_key("host") == F.col("_k"), "left").select(
        "host", "n_jobs", F.coalesce("alt_spelling", F.lit(False)).alias("alt_spelling")
    )


def pre_end_error_lines(
    logs_env: DataFrame, jobs_env: DataFrame, window_minutes: int = 30, **join
) -> DataFrame:
    """Per job record: matched lines, lines in its final window and errors among them."""
    pairs = matched_pairs(logs_env, jobs_env, ["severity"], ["job_doc_id"], **join)
    final = micros("log_time") >= micros("job_end") - F.lit(window_minutes * 60 * MICROS_PER_SECOND)
    per_job = pairs.groupBy("job_doc_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if(final).alias("n_final_lines"),
        F.count_if(final & is_error("severity")).alias("n_final_errors"),
    )
    jobs = _eligible_jobs(jobs_env).select("job_doc_id", "jobid", "state")
    out = jobs.join(per_job, "job_doc_id", "left")
    return out.select(
        "job_doc_id",
        "jobid",
        "state",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["n_lines", "n_final_lines", "n_final_errors"]],
    )


def node_fail_precursors(logs_env: DataFrame, jobs_env: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Critical and error lines on each host of a NODE_FAIL job in its final hour."""
    jobs = distinct_jobs(job_rows(jobs_env)).filter(
        (F.col("state") == "NODE_FAIL") & F.col("job_end").isNotNull()
    )
    hosts = allocations(jobs.select("job_doc_id", "jobid", "job_end", "nodes"), columns=["job_doc_id", "jobid", "job_end"])
    hosts = hosts.dropDuplicates(["job_doc_id", "host"]).drop("position")
    windows = hosts.withColumn(
        "job_start", F.timestamp_micros(micros("job_end") - F.lit(window_minutes * 60 * MICROS_PER_SECOND))
    )
    errors = log_rows(logs_env).filter(is_error("severity"))
    logs = distinct_logs(errors.select("log_id", "host", "log_time", "severity"))
    pairs = attribute(logs, windows)
    counts = pairs.groupBy("job_doc_id", "host").agg(
        F.count_if(is_critical("severity")).alias("n_crit"),
        F.count_if(~is_critical("severity")).alias("n_err"),
    )
    out = hosts.join(counts, ["job_doc_id", "host"], "left")
    return out.select(
        "job_doc_id",
        "host",
        "jobid",
        F.coalesce("n_crit", F.lit(0)).cast("long").alias("n_crit"),
        F.coalesce("n_err", F.lit(0)).cast("long").alias("n_err"),
    )


def oom_evidence_by_state(logs_env: DataFrame, jobs_env: DataFrame, **join) -> DataFrame:
    """Share of jobs per final state with an out-of-memory kill in their logs."""
    msg = F.col("message")
    logs = log_side(logs_env, ["message"]).filter(
        msg.contains("Out of memory") | msg.contains("oom_kill")
    )
    oom_jobs = (
        attribute(logs, job_side(jobs_env, ["job_doc_id"]), **join)
        .select("job_doc_id")
        .distinct()
        .withColumn("oom", F.lit(True))
    )
    jobs = _eligible_jobs(jobs_env).select("job_doc_id", "state").join(oom_jobs, "job_doc_id", "left")
    return jobs.groupBy("state").agg(
        F.count("*").alias("n_jobs"),
        F.count_if(F.col("oom").isNotNull()).alias("n_with_oom"),
    ).withColumn("share", F.col("n_with_oom") / F.col("n_jobs"))


def hot_host_share(logs_env: DataFrame, jobs_env: DataFrame, **join) -> DataFrame:
    """Log rows and attributed rows carried by the busiest host.

    Per-host counts of log rows and of pairs are joined on host and reduced
    in one aggregate, so the result is one row without a cross join.
    """
    per_host = log_rows(logs_env).groupBy("host").agg(F.count("*").alias("n"))
    pairs = matched_pairs(logs_env, jobs_env, [], [], **join).groupBy("host").agg(F.count("*").alias("p"))
    both = per_host.join(pairs, "host", "left")
    named = F.col("host").isNotNull()
    out = both.agg(
        F.sum("n").alias("all_rows"),
        F.sum("p").alias("all_pairs"),
        F.min_by(
            F.when(named, F.struct("host", "n", "p")),
            F.when(named, F.struct((-F.col("n")).alias("k"), F.col("host"))),
        ).alias("hot"),
    )
    return out.select(
        F.col("hot.host").alias("hot_host"),
        F.col("hot.n").alias("log_rows"),
        (F.col("hot.n") / F.col("all_rows")).alias("log_share"),
        F.coalesce("hot.p", F.lit(0)).cast("long").alias("pair_rows"),
        F.when(F.col("all_pairs") > 0, F.coalesce("hot.p", F.lit(0)) / F.col("all_pairs")).alias("pair_share"),
    )



def job_failure_signals(logs_env: DataFrame, jobs_env: DataFrame, **join) -> DataFrame:
    """One row per job record that ran: its log evidence and whether it failed.

    A job-level table (one vote per job, not per log line) of the signals a
    failure predictor starts from: matched lines, warnings, errors, critical
    lines and out-of-memory lines on the job's hosts during its run.  Jobs
    without a matched line get zeros.
    """
    pairs = matched_pairs(logs_env, jobs_env, ["severity", "message"], ["job_doc_id"], **join)
    sev = normalise_severity("severity")
    msg = F.col("message")
    per_job = pairs.groupBy("job_doc_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if(sev == "warning").alias("n_warning"),
        F.count_if(sev == "err").alias("n_err"),
        F.count_if(is_critical("severity")).alias("n_crit"),
        F.count_if(msg.contains("Out of memory") | msg.contains("oom_kill")).alias("n_oom"),
    )
    jobs = _eligible_jobs(jobs_env).select("job_doc_id", "jobid", "state")
    counts = ["n_lines", "n_warning", "n_err", "n_crit", "n_oom"]
    return jobs.join(per_job, "job_doc_id", "left").select(
        "job_doc_id",
        "jobid",
        "state",
        is_failed("state").alias("failed"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
    )


def host_error_rates_in_and_out_of_jobs(logs_env: DataFrame, jobs_env: DataFrame, **join) -> DataFrame:
    """Per host, error rates of its lines written during jobs and outside them.

    A host whose errors come mostly while idle is noisy on its own; one whose
    errors cluster inside jobs points at workloads.  Lines are distinct
    documents with a host and time; a line is inside when it falls in at
    least one job on its host (a semi join); the others are outside.
    """
    lines = log_rows(logs_env).filter(F.col("host").isNotNull() & F.col("log_time").isNotNull())
    lines = distinct_logs(lines.select("log_id", "host", "log_time", "severity"))
    tally = lambda rows, suffix: rows.groupBy("host").agg(
        F.count("*").alias(f"n_{suffix}"), F.count_if(is_error("severity")).alias(f"n_errors_{suffix}")
    )
    inside = tally(attribute(lines, job_side(jobs_env, []), how="left_semi", **join), "in_jobs")
    per_host = tally(lines, "all").join(inside, "host", "left").fillna(0, ["n_in_jobs", "n_errors_in_jobs"]).select(
        "host",
        "n_in_jobs",
        "n_errors_in_jobs",
        (F.col("n_all") - F.col("n_in_jobs")).alias("n_outside_jobs"),
        (F.col("n_errors_all") - F.col("n_errors_in_jobs")).alias("n_errors_outside_jobs"),
    )
    return per_host.select(
        "*",
        F.when(F.col("n_in_jobs") > 0, F.col("n_errors_in_jobs") / F.col("n_in_jobs")).alias("error_rate_in_jobs"),
        F.when(F.col("n_outside_jobs") > 0, F.col("n_errors_outside_jobs") / F.col("n_outside_jobs")).alias(
            "error_rate_outside_jobs"
        ),
    )


def severity_shift_before_end(logs_env: DataFrame, jobs_env: DataFrame) -> DataFrame:
    """Per job record, the error share of its lines in the last tenth of its run against the rest.

    A rise towards the end hints at a failure that the logs announce.  A line
    counts once per job record however often it was exported.  In a job of no
    length every line is late.
    """
    columns = ["job_doc_id", "jobid", "state", "job_start", "job_end"]
    jobs = allocations(has_interval(distinct_jobs(job_rows(jobs_env))).select(*columns, "nodes"), columns=columns)
    jobs = jobs.dropDuplicates(["job_doc_id", "host"]).drop("position")
    length = micros("job_end") - micros("job_start")
    turn = micros("job_end") - ((length - length % 10) / 10).cast("long")
    part = lambda late, start, end: F.struct(F.lit(late).alias("late"), start.alias("job_start"), end.alias("job_end"))
    parts = F.array(
        part(False, F.col("job_start"), F.timestamp_micros(turn - 1)), part(True, F.timestamp_micros(turn), F.col("job_end"))
    )
    jobs = jobs.select("job_doc_id", "jobid", "state", "host", F.inline(parts))
    lines = distinct_logs(log_side(logs_env, ["log_id", "severity"]))
    counted = count_pairs(lines, jobs, n_errors=is_error("severity")).filter("not is_line")
    total = lambda late, column: F.sum(F.when(F.col("late") == late, F.col(column)).otherwise(0))
    per_job = counted.groupBy("job_doc_id").agg(
        F.first("jobid").alias("jobid"),
        F.first("state").alias("state"),
        total(False, "n_pairs").alias("n_early"),
        total(False, "n_errors").alias("n_early_errors"),
        total(True, "n_pairs").alias("n_late"),
        total(True, "n_errors").alias("n_late_errors"),
    ).filter("n_early + n_late > 0")
    share = lambda part: F.when(F.col(f"n_{part}") > 0, F.col(f"n_{part}_errors") / F.col(f"n_{part}"))
    return per_job.select("*", share("early").alias("early_share"), share("late").alias("late_share")).withColumn(
        "shift", F.col("late_share") - F.col("early_share")
    )


def node_fail_lead_time(logs_env: DataFrame, jobs_env: DataFrame, **join) -> DataFrame:
    """For each NODE_FAIL job, how long before its end the first critical line appeared.

    Critical lines (crit, alert, emerg) on the job's hosts during its run are
    matched as in the attribution; the earliest one, ties to the smaller host,
    gives ``first_crit_time`` and ``lead_seconds`` (end minus that time), the
    warning a node-health monitor would have had.  Jobs without a critical
    line are left out.
    """
    logs = log_side(logs_env, ["severity"]).filter(is_critical("severity"))
    jobs = job_side(jobs_env, ["job_doc_id", "jobid", "state"]).filter(F.col("state") == "NODE_FAIL")
    pairs = attribute(logs, jobs, **join)
    first = pairs.groupBy("job_doc_id").agg(
        F.first("jobid").alias("jobid"),
        F.first("job_end").alias("job_end"),
        F.min_by(F.struct("log_time", "host"), F.struct("log_time", "host")).alias("f"),
    )
    return first.select(
        "job_doc_id",
        "jobid",
        F.col("f.log_time").alias("first_crit_time"),
        F.col("f.host").alias("first_crit_host"),
        seconds_between(F.col("f.log_time"), F.col("job_end")).alias("lead_seconds"),
    )


def error_rate_before_failure_by_program(
    logs_env: DataFrame, jobs_env: DataFrame, window_minutes: int = 60
) -> DataFrame:
    """Per writing program, error lines in the last hour of NODE_FAIL jobs against COMPLETED ones.

    Each distinct job record ending in NODE_FAIL or COMPLETED contributes the
    window [end minus ``window_minutes``, end] on each of its hosts; distinct
    error lines in those windows are counted per program and outcome, and
    divided by the number of jobs of that outcome, so the two rates compare
    like with like.  ``ratio`` is the NODE_FAIL rate over the COMPLETED rate.
    """
    jobs = distinct_jobs(job_rows(jobs_env)).filter(
        F.col("state").isin("NODE_FAIL", "COMPLETED") & F.col("job_end").isNotNull()
    )
    totals = jobs.agg(
        F.count_if(F.col("state") == "NODE_FAIL").alias("nf"), F.count_if(F.col("state") == "COMPLETED").alias("ok")
    ).first()
    hosts = allocations(
        jobs.select("job_doc_id", "state", "job_end", "nodes"), columns=["job_doc_id", "state", "job_end"]
    ).drop("position").dropDuplicates(["job_doc_id", "host"])
    windows = hosts.withColumn(
        "job_start", F.timestamp_micros(micros("job_end") - F.lit(window_minutes * 60 * MICROS_PER_SECOND))
    )
    errors = log_rows(logs_env).filter(is_error("severity"))
    errors = distinct_logs(errors.select("log_id", "host", "log_time", "program", "severity"))
    out = attribute(errors, windows).groupBy("program").agg(
        F.count_if(F.col("state") == "NODE_FAIL").alias("nf"), F.count_if(F.col("state") == "COMPLETED").alias("ok")
    )
    nf, ok = F.col("nf"), F.col("ok")
    rate_nf = nf / F.lit(totals["nf"]) if totals["nf"] else F.lit(None).cast("double")
    rate_ok = ok / F.lit(totals["ok"]) if totals["ok"] else F.lit(None).cast("double")
    return out.select(
        "program",
        nf.alias("errors_before_node_fail"),
        ok.alias("errors_before_completed"),
        rate_nf.alias("per_job_node_fail"),
        rate_ok.alias("per_job_completed"),
        F.when(rate_ok > 0, rate_nf / rate_ok).alias("ratio"),
    )


def job_log_coverage(logs_env: DataFrame, jobs_env: DataFrame, **join) -> DataFrame:
    """Per job record that ran, the share of its host-hours with at least one log line.

    A job's host-hours are the UTC hours its interval touches on each of its
    distinct hosts; an hour is covered when one of the job's matched lines
    on that host falls in it.  Low coverage flags hosts whose logging stopped
    while they ran a job.
    """
    pairs = matched_pairs(logs_env, jobs_env, [], ["job_doc_id"], **join)
    hour = bucket_of("log_time", MICROS_PER_HOUR)
    covered = pairs.select("job_doc_id", "host", hour.alias("h")).distinct().groupBy("job_doc_id").agg(
        F.count("*").alias("covered_host_hours")
    )
    jobs = _eligible_jobs(jobs_env)
    hosts = allocations(
        jobs.select("job_doc_id", "jobid", "state", "job_start", "job_end", "nodes"),
        columns=["job_doc_id", "jobid", "state", "job_start", "job_end"],
    ).dropDuplicates(["job_doc_id", "host"])
    spans = hosts.groupBy("job_doc_id", "jobid", "state").agg(
        F.sum(bucket_of("job_end", MICROS_PER_HOUR) - bucket_of("job_start", MICROS_PER_HOUR) + 1).alias(
            "host_hours"
        )
    )
    out = spans.join(covered, "job_doc_id", "left").withColumn(
        "covered_host_hours", F.coalesce("covered_host_hours", F.lit(0)).cast("long")
    )
    return out.select(
        "job_doc_id",
        "jobid",
        "state",
        F.col("host_hours").cast("long").alias("host_hours"),
        "covered_host_hours",
        (F.col("covered_host_hours") / F.col("host_hours")).alias("coverage"),
    )

# Reference SQL (DuckDB) of the queries above, as bodies following the job,
# log and pair common table expressions.
ERROR_SQL = "lower(trim(severity)) IN ('err', 'error', 'crit', 'alert', 'emerg')"
ELIGIBLE_JOBS_SQL = r"""
eligible AS (
  SELECT DISTINCT ON (job_doc_id) job_doc_id, jobid, state, len(hosts) AS n_hosts, job_start, job_end
  FROM job_hosts
  WHERE job_start IS NOT NULL AND job_end IS NOT NULL AND job_start <= job_end AND len(hosts) > 0
)"""

SEVERITY_BY_JOB_STATE_SQL = "SELECT state, severity, count(*) AS n_lines FROM pairs GROUP BY ALL"

JOB_LOG_SUMMARY_SQL = f"""SELECT job_doc_id, any_value(jobid) AS jobid, count(*) AS n_lines,
       count(*) FILTER (WHERE {ERROR_SQL}) AS n_error_lines, count(DISTINCT host) AS n_hosts,
       min(log_time) AS first_log_time, max(log_time) AS last_log_time
FROM pairs GROUP BY job_doc_id"""

JOBS_WITHOUT_LOGS_SQL = """SELECT job_doc_id, jobid, state, CAST(n_hosts AS INTEGER) AS n_hosts, job_start, job_end
FROM eligible WHERE job_doc_id NOT IN (SELECT job_doc_id FROM pairs)"""

UNATTRIBUTED_LOGS_BY_HOST_DAY_SQL = """SELECT host, CAST(log_time AS DATE) AS day, count(*) AS n_lines
FROM log_rows WHERE host IS NOT NULL AND log_time IS NOT NULL AND log_id NOT IN (SELECT log_id FROM pairs)
GROUP BY ALL"""

SEVERITY_MIX_BY_PARTITION_SQL = """SELECT "partition", severity, n_lines, n_lines / sum(n_lines) OVER (PARTITION BY "partition") AS share
FROM (SELECT "partition", CASE lower(trim(severity)) WHEN 'error' THEN 'err' WHEN 'warn' THEN 'warning'
                                 ELSE lower(trim(severity)) END AS severity, count(*) AS n_lines
      FROM pairs GROUP BY ALL)"""

FIRST_ERROR_OFFSET_SQL = f"""SELECT job_doc_id, any_value(jobid) AS jobid, any_value(state) AS state,
       min(log_time) AS first_error_time,
       (epoch_us(min(log_time)) - epoch_us(any_value(job_start))) / 1e6 AS offset_seconds,
       arg_min(host, (epoch_us(log_time), host)) AS error_host
FROM pairs WHERE {ERROR_SQL} GROUP BY job_doc_id"""

MENTIONED_JOB_CONSISTENCY_SQL = r"""
SELECT m.log_id, m.mentioned_jobid,
       m.mentioned_jobid IN (SELECT jobid FROM job_rows WHERE jobid IS NOT NULL) AS known,
       coalesce(bool_or(p.jobid = m.mentioned_jobid), false) AS attributed,
       count(DISTINCT p.jobid) AS n_attributed_jobs
FROM (SELECT log_id, TRY_CAST(nullif(regexp_extract(message, '(?:StepId=|[Jj]ob |JOB )(\d+)', 1), '') AS BIGINT) AS mentioned_jobid
      FROM log_distinct) m
LEFT JOIN pairs p ON p.log_id = m.log_id
WHERE m.mentioned_jobid IS NOT NULL
GROUP BY m.log_id, m.mentioned_jobid"""

UNMATCHED_JOB_HOSTS_SQL = r"""
SELECT a.host, count(DISTINCT a.job_doc_id) AS n_jobs,
       regexp_replace(split_part(lower(trim(a.host)), '.', 1), '(^|[^0-9])0+([0-9]+)$', '\1\2') IN (
         SELECT regexp_replace(split_part(lower(trim(host)), '.', 1), '(^|[^0-9])0+([0-9]+)$', '\1\2')
         FROM log_rows WHERE host IS NOT NULL) AS alt_spelling
FROM job_allocs a
WHERE a.host NOT IN (SELECT host FROM log_rows WHERE host IS NOT NULL)
GROUP BY a.host"""

PRE_END_ERROR_LINES_SQL = f"""SELECT e.job_doc_id, e.jobid, e.state, count(p.log_id) AS n_lines,
       count(p.log_id) FILTER (WHERE p.log_time >= p.job_end - INTERVAL 30 MINUTE) AS n_final_lines,
       count(p.log_id) FILTER (WHERE p.log_time >= p.job_end - INTERVAL 30 MINUTE AND {ERROR_SQL.replace('severity', 'p.severity')}) AS n_final_errors
FROM eligible e LEFT JOIN pairs p ON p.job_doc_id = e.job_doc_id
GROUP BY e.job_doc_id, e.jobid, e.state"""

NODE_FAIL_PRECURSORS_SQL = r"""
SELECT h.job_doc_id, h.host, h.jobid,
       count(l.log_id) FILTER (WHERE lower(trim(l.severity)) IN ('crit', 'alert', 'emerg')) AS n_crit,
       count(l.log_id) FILTER (WHERE lower(trim(l.severity)) IN ('err', 'error')) AS n_err
FROM (SELECT DISTINCT job_doc_id, jobid, host, job_end FROM job_allocs WHERE state = 'NODE_FAIL' AND job_end IS NOT NULL) h
LEFT JOIN log_distinct l
  ON l.host = h.host AND l.log_time >= h.job_end - INTERVAL 1 HOUR AND l.log_time <= h.job_end
GROUP BY h.job_doc_id, h.host, h.jobid"""

OOM_EVIDENCE_BY_STATE_SQL = """SELECT state, count(*) AS n_jobs, count(*) FILTER (WHERE oom) AS n_with_oom,
       count(*) FILTER (WHERE oom) / count(*) AS share
FROM (SELECT e.*, e.job_doc_id IN (SELECT job_doc_id FROM pairs
                                   WHERE message LIKE '%Out of memory%' OR message LIKE '%oom_kill%') AS oom
      FROM eligible e)
GROUP BY state"""

HOT_HOST_SHARE_SQL = """SELECT h.host AS hot_host, h.n AS log_rows, h.n / (SELECT count(*) FROM log_rows) AS log_share,
       (SELECT count(*) FROM pairs WHERE host = h.host) AS pair_rows,
       CASE WHEN (SELECT count(*) FROM pairs) > 0
            THEN (SELECT count(*) FROM pairs WHERE host = h.host) / (SELECT count(*) FROM pairs) END AS pair_share
FROM (SELECT host, count(*) AS n FROM log_rows WHERE host IS NOT NULL GROUP BY host
      ORDER BY n DESC, host LIMIT 1) h"""

JOB_HOLDOUT_SPLIT_SQL = """SELECT jobid, count(*) AS n_rows,
       coalesce(substr(md5(CAST(jobid AS VARCHAR)), 1, 8) < '33333333', false) AS is_test
FROM pairs GROUP BY jobid"""


JOB_FAILURE_SIGNALS_SQL = """SELECT e.job_doc_id, e.jobid, e.state,
       coalesce(upper(trim(e.state)) IN ('FAILED', 'NODE_FAIL', 'OUT_OF_MEMORY', 'TIMEOUT'), false) AS failed,
       count(p.log_id) AS n_lines,
       count(p.log_id) FILTER (WHERE lower(trim(p.severity)) IN ('warning', 'warn')) AS n_warning,
       count(p.log_id) FILTER (WHERE lower(trim(p.severity)) IN ('err', 'error')) AS n_err,
       count(p.log_id) FILTER (WHERE lower(trim(p.severity)) IN ('crit', 'alert', 'emerg')) AS n_crit,
       count(p.log_id) FILTER (WHERE p.message LIKE '%Out of memory%' OR p.message LIKE '%oom_kill%') AS n_oom
FROM eligible e LEFT JOIN pairs p ON p.job_doc_id = e.job_doc_id
GROUP BY e.job_doc_id, e.jobid, e.state"""

HOST_ERROR_RATES_IN_AND_OUT_OF_JOBS_SQL = f"""SELECT host,
       count(*) FILTER (WHERE inside) AS n_in_jobs,
       count(*) FILTER (WHERE inside AND {ERROR_SQL}) AS n_errors_in_jobs,
       count(*) FILTER (WHERE NOT inside) AS n_outside_jobs,
       count(*) FILTER (WHERE NOT inside AND {ERROR_SQL}) AS n_errors_outside_jobs,
       CASE WHEN count(*) FILTER (WHERE inside) > 0
            THEN count(*) FILTER (WHERE inside AND {ERROR_SQL}) / count(*) FILTER (WHERE inside) END AS error_rate_in_jobs,
       CASE WHEN count(*) FILTER (WHERE NOT inside) > 0
            THEN count(*) FILTER (WHERE NOT inside AND {ERROR_SQL}) / count(*) FILTER (WHERE NOT inside) END
            AS error_rate_outside_jobs
FROM (SELECT *, log_id IN (SELECT log_id FROM pairs) AS inside FROM log_distinct
      WHERE host IS NOT NULL AND log_time IS NOT NULL)
GROUP BY host"""

NODE_FAIL_LEAD_TIME_SQL = """SELECT job_doc_id, any_value(jobid) AS jobid, min(log_time) AS first_crit_time,
       arg_min(host, (epoch_us(log_time), host)) AS first_crit_host,
       (epoch_us(any_value(job_end)) - epoch_us(min(log_time))) / 1e6 AS lead_seconds
FROM pairs WHERE state = 'NODE_FAIL' AND lower(trim(severity)) IN ('crit', 'alert', 'emerg')
GROUP BY job_doc_id"""

ERROR_RATE_BEFORE_FAILURE_BY_PROGRAM_SQL = f"""WITH {JOB_ROWS_SQL}, {LOG_ROWS_SQL},
jobs AS (SELECT DISTINCT ON (job_doc_id) * FROM job_rows
         WHERE state IN ('NODE_FAIL', 'COMPLETED') AND job_end IS NOT NULL),
totals AS (SELECT count(*) FILTER (WHERE state = 'NODE_FAIL') AS jnf, count(*) FILTER (WHERE state = 'COMPLETED') AS jok FROM jobs),
win AS (SELECT DISTINCT a.job_doc_id, a.host, a.state, a.job_end FROM job_allocs a
        WHERE a.job_doc_id IN (SELECT job_doc_id FROM jobs)),
hits AS (
  SELECT l."program", w.state FROM log_distinct l JOIN win w
    ON l.host = w.host AND l.log_time >= w.job_end - INTERVAL 1 HOUR AND l.log_time <= w.job_end
  WHERE {ERROR_SQL.replace('severity', 'l.severity')}
),
per AS (SELECT "program", count(*) FILTER (WHERE state = 'NODE_FAIL') AS nf,
               count(*) FILTER (WHERE state = 'COMPLETED') AS ok FROM hits GROUP BY "program")
SELECT "program", nf AS errors_before_node_fail, ok AS errors_before_completed,
       CASE WHEN jnf > 0 THEN nf / jnf END AS per_job_node_fail,
       CASE WHEN jok > 0 THEN ok / jok END AS per_job_completed,
       CASE WHEN jok > 0 AND ok > 0 AND jnf > 0 THEN (nf / jnf) / (ok / jok) END AS ratio
FROM per, totals"""

JOB_LOG_COVERAGE_SQL = """
SELECT e.job_doc_id, e.jobid, e.state, s.host_hours, coalesce(c.n, 0) AS covered_host_hours,
       coalesce(c.n, 0) / s.host_hours AS coverage
FROM eligible e
JOIN (SELECT job_doc_id, sum(epoch_us(date_trunc('hour', job_end)) // 3600000000
                             - epoch_us(date_trunc('hour', job_start)) // 3600000000 + 1) AS host_hours
      FROM (SELECT DISTINCT job_doc_id, host, job_start, job_end FROM job_allocs) GROUP BY job_doc_id) s
  USING (job_doc_id)
LEFT JOIN (SELECT job_doc_id, count(*) AS n
           FROM (SELECT DISTINCT job_doc_id, host, date_trunc('hour', log_time) FROM pairs) GROUP BY job_doc_id) c
  USING (job_doc_id)"""

def _with_pairs(body: str) -> str:
    """A full statement: job rows, log rows, pairs and eligible jobs, then ``body``."""
    return f"WITH {JOB_ROWS_SQL}, {LOG_ROWS_SQL}, {PAIRS_SQL}, {ELIGIBLE_JOBS_SQL}\n{body}"


SEVERITY_BY_JOB_STATE_SQL = _with_pairs(SEVERITY_BY_JOB_STATE_SQL)
JOB_LOG_SUMMARY_SQL = _with_pairs(JOB_LOG_SUMMARY_SQL)
JOBS_WITHOUT_LOGS_SQL = _with_pairs(JOBS_WITHOUT_LOGS_SQL)
UNATTRIBUTED_LOGS_BY_HOST_DAY_SQL = _with_pairs(UNATTRIBUTED_LOGS_BY_HOST_DAY_SQL)
SEVERITY_MIX_BY_PARTITION_SQL = _with_pairs(SEVERITY_MIX_BY_PARTITION_SQL)
FIRST_ERROR_OFFSET_SQL = _with_pairs(FIRST_ERROR_OFFSET_SQL)
MENTIONED_JOB_CONSISTENCY_SQL = _with_pairs(MENTIONED_JOB_CONSISTENCY_SQL)
UNMATCHED_JOB_HOSTS_SQL = _with_pairs(UNMATCHED_JOB_HOSTS_SQL)
PRE_END_ERROR_LINES_SQL = _with_pairs(PRE_END_ERROR_LINES_SQL)
NODE_FAIL_PRECURSORS_SQL = _with_pairs(NODE_FAIL_PRECURSORS_SQL)
OOM_EVIDENCE_BY_STATE_SQL = _with_pairs(OOM_EVIDENCE_BY_STATE_SQL)
HOT_HOST_SHARE_SQL = _with_pairs(HOT_HOST_SHARE_SQL)
JOB_HOLDOUT_SPLIT_SQL = _with_pairs(JOB_HOLDOUT_SPLIT_SQL)
JOB_FAILURE_SIGNALS_SQL = _with_pairs(JOB_FAILURE_SIGNALS_SQL)
HOST_ERROR_RATES_IN_AND_OUT_OF_JOBS_SQL = _with_pairs(HOST_ERROR_RATES_IN_AND_OUT_OF_JOBS_SQL)
NODE_FAIL_LEAD_TIME_SQL = _with_pairs(NODE_FAIL_LEAD_TIME_SQL)
JOB_LOG_COVERAGE_SQL = _with_pairs(JOB_LOG_COVERAGE_SQL)
