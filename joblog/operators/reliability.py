"""How hosts and jobs fail over time: outages, survival curves and each host's record.

Job times have whole seconds, so log times are cut to seconds before they are
compared with them, which changes no result and lets lines be counted early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joblog.functions.labels import FAILED_STATES, is_error, is_failed
from joblog.operators.jobs import JOB_ROWS_SQL, allocations, distinct_jobs, has_interval, job_rows
from joblog.operators.logs import LOG_ROWS_SQL, distinct_logs, log_rows
from joblog.operators.scan import running_totals
from joblog.session import staged


def time_to_failure_curve(jobs_env: DataFrame) -> DataFrame:
    """Per partition, the share of jobs expected to run for longer than each time to failure.

    A Kaplan-Meier curve: jobs that ended well are at risk up to their run time and
    then leave without counting as survivors or failures.  Windows run over
    distinct run times, whose number the longest run limits, not over jobs.
    """
    jobs = has_interval(distinct_jobs(job_rows(jobs_env))).select(
        "partition",
        (F.unix_seconds("job_end") - F.unix_seconds("job_start")).alias("run_seconds"),
        is_failed("state").alias("failed"),
    )
    counts = jobs.groupBy("partition", "run_seconds").agg(F.count("*").alias("n"), F.count_if("failed").alias("n_failed"))
    at_least = Window.partitionBy("partition").orderBy(F.desc("run_seconds"))
    until = Window.partitionBy("partition").orderBy("run_seconds")
    at_risk = counts.withColumn("n_at_risk", F.sum("n").over(at_least)).filter("n_failed > 0")
    survival = F.product(1 - F.col("n_failed") / F.col("n_at_risk")).over(until)
    return at_risk.select("partition", "run_seconds", "n_at_risk", "n_failed", survival.alias("survival"))


def _runs_of_ends(ends: DataFrame, gap_seconds: int) -> DataFrame:
    """Number the runs of ends on each ``host`` in which none is more than the gap after the last.

    Returns ``host``, ``end`` (seconds) and ``run``.  Hosts are worked through day by day.
    """
    points = ends.select("host", "end").distinct().withColumn("day", F.floor(F.col("end") / 86_400))
    days = points.groupBy("host", "day").agg(F.max("end").alias("last"))
    earlier = days.select("host", "day", F.lag("last").over(Window.partitionBy("host").orderBy("day")).alias("earlier"))
    before = F.coalesce(F.lag("end").over(Window.partitionBy("host", "day").orderBy("end")), F.col("earlier"))
    begins = F.when(F.col("end") - before <= gap_seconds, 0).otherwise(1)
    marked = staged(points.join(earlier, ["host", "day"]).select("host", "day", "end", begins.alias("run")), "runs_of_ends")
    return running_totals(marked, ["host"], "day", ["end"], ["run"], inclusive=True).select(
        "host", "end", F.col("before_run").alias("run")
    )


def _smallest_reachable(members: DataFrame, keys: list[str]) -> DataFrame:
    """The smallest ``job_doc_id`` that each one reaches through shared groups, as ``incident_id``.

    ``members`` pairs records with groups named by ``keys``.  In each turn a record takes
    the smallest label in its groups, then the label of that label, so long chains
    shrink quickly.  Labels are written to the shared folder after each turn.
    """
    labels = members.select("job_doc_id", F.col("job_doc_id").alias("incident_id")).distinct()
    while True:
        of_group = members.join(labels, "job_doc_id").groupBy(*keys).agg(F.min("incident_id").alias("label"))
        near = members.join(of_group, keys).groupBy("job_doc_id").agg(F.min("label").alias("label"))
        near = staged(near.join(labels, "job_doc_id"), "incident_labels")
        beyond = near.select(F.col("job_doc_id").alias("label"), F.col("label").alias("beyond"))
        after = staged(near.join(beyond, "label").select("job_doc_id", "incident_id", "beyond"), "incident_labels")
        labels = after.select("job_doc_id", F.col("beyond").alias("incident_id"))
        if after.filter("beyond <> incident_id").isEmpty():
            return labels


def incident_members(jobs_env: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """The incident of each failed job record: ``job_doc_id`` and ``incident_id``.

    Records belong together if they ended within the gap on a shared host, directly
    or through others.  An incident has the smallest id of its records.
    """
    ends = _failed_ends(jobs_env)
    members = ends.join(_runs_of_ends(ends, gap_minutes * 60), ["host", "end"]).select("job_doc_id", "host", "run")
    return _smallest_reachable(staged(members, "incident_hosts"), ["host", "run"])


def _failed_ends(jobs_env: DataFrame) -> DataFrame:
    """Failed job records with an end, once per host."""
    jobs = distinct_jobs(job_rows(jobs_env)).filter(is_failed("state") & F.col("job_end").isNotNull())
    kept = ["job_doc_id", "state", "job_end"]
    hosts = allocations(jobs.select(*kept, "nodes"), columns=kept).drop("position").distinct()
    return hosts.withColumn("end", F.unix_seconds("job_end"))


def failure_incidents(jobs_env: DataFrame, members: DataFrame) -> DataFrame:
    """Jobs, node failures, hosts and times of each incident in ``members``."""
    ends = _failed_ends(jobs_env).join(members, "job_doc_id")
    node_fail = F.upper(F.trim("state")) == "NODE_FAIL"
    return ends.groupBy("incident_id").agg(
        F.count_distinct("job_doc_id").alias("n_jobs"),
        F.count_distinct(F.when(node_fail, F.col("job_doc_id"))).alias("n_node_fail"),
        F.count_distinct("host").alias("n_hosts"),
        F.min("job_end").alias("first_end"),
        F.max("job_end").alias("last_end"),
    )


def failure_history_at_start(logs_env: DataFrame, jobs_env: DataFrame, window_days: int = 7) -> DataFrame:
    """Per job record, what its hosts had gone through when it started.

    Ends, failures and error lines on a host are summed up along time; what a job
    looks back on is the sum at its start less the sum where its window begins.
    So no job meets every event of its window, and a busy host is worked through hour
    by hour.  The latest failure is the one whose number equals the sum at the start,
    or the one before if the job itself is it (a record may end before it starts).
    """
    window = window_days * 86_400
    jobs = distinct_jobs(job_rows(jobs_env)).select(
        "job_doc_id",
        "jobid",
        F.unix_seconds("job_start").alias("start"),
        F.unix_seconds("job_end").alias("end"),
        is_failed("state").alias("failed"),
        "nodes",
    )
    hosts = allocations(jobs).drop("position").distinct()
    own = F.coalesce((F.col("end") < F.col("start")) & (F.col("end") >= F.col("start") - window), F.lit(False)).cast("long")
    job = F.struct("jobid", "start", "failed", own.alias("ended"), (own * F.col("failed").cast("long")).alias("own_failed"))
    none = F.lit(0).cast("long")
    looks = hosts.filter("start is not null").withColumn("sign", F.explode(F.array(F.lit(1), F.lit(-1)))).select(
        "host",
        F.when(F.col("sign") > 0, F.col("start")).otherwise(F.col("start") - window).alias("t"),
        "sign",
        "job_doc_id",
        job.alias("job"),
        *[none.alias(c) for c in ("ended", "failed", "errors")],
    )
    ends = hosts.filter("end is not null").select(
        "host", F.col("end").alias("t"), "job_doc_id", F.lit(1).cast("long").alias("ended"), F.col("failed").cast("long"), none.alias("errors")
    )
    lines = log_rows(logs_env).filter(is_error("severity") & F.col("log_time").isNotNull() & F.col("host").isNotNull())
    lines = distinct_logs(lines.select("log_id", "host", "log_time")).groupBy("host", F.unix_seconds("log_time").alias("t"))
    errors = lines.agg(F.count("*").alias("errors")).withColumns({"ended": none, "failed": none})
    events = looks.unionByName(ends, allowMissingColumns=True).unionByName(errors, allowMissingColumns=True)
    # A look comes before all events of its own second.
    events = staged(events.withColumns({"hour": F.floor(F.col("t") / 3600), "kind": F.col("sign").isNull()}), "host_events")
    sums = running_totals(events, ["host"], "hour", ["t", "kind", "job_doc_id"], ["ended", "failed", "errors"], inclusive=True)

    seen = lambda name: F.sum(F.col("sign") * F.col(f"before_{name}"))
    looked = sums.filter("not kind").groupBy("host", "job_doc_id").agg(
        F.any_value("job").alias("job"),
        seen("ended").alias("n_ended"),
        seen("failed").alias("n_failed"),
        seen("errors").alias("n_errors"),
        F.max("before_failed").alias("last"),
    )
    looked = looked.withColumns({"n_ended": F.expr("n_ended - job.ended"), "n_failed": F.expr("n_failed - job.own_failed")})
    numbers = F.when(F.col("n_failed") > 0, F.array(F.col("last"), F.col("last") - 1))
    failures = sums.filter("kind and failed = 1").select(
        "host", F.col("before_failed").alias("number"), F.col("t").alias("failed_at"), F.col("job_doc_id").alias("failed_job")
    )
    found = looked.withColumn("number", F.explode_outer(numbers)).join(failures, ["host", "number"], "left")
    per_host = found.groupBy("job_doc_id", "host").agg(
        *[F.any_value(c).alias(c) for c in ("job", "n_ended", "n_failed", "n_errors")],
        F.max(F.when(F.col("failed_job") != F.col("job_doc_id"), F.col("failed_at"))).alias("failed_at"),
    )
    return per_host.groupBy("job_doc_id").agg(
        F.any_value("job.jobid").alias("jobid"),
        F.sum("n_ended").alias("n_ended"),
        F.sum("n_failed").alias("n_failed"),
        F.max(F.try_divide("n_failed", "n_ended")).alias("worst_share"),
        (F.any_value("job.start") - F.max("failed_at")).alias("seconds_since_failure"),
        F.sum("n_errors").alias("n_errors"),
        F.any_value("job.failed").alias("failed"),
    )


# Reference SQL (DuckDB).
_FAILED_SQL = f"coalesce(upper(trim(state)) IN {tuple(FAILED_STATES)}, false)"

TIME_TO_FAILURE_CURVE_SQL = f"""WITH {JOB_ROWS_SQL},
runs AS (
  SELECT "partition", (epoch_us(job_end) - epoch_us(job_start)) // 1000000 AS run_seconds, {_FAILED_SQL} AS failed
  FROM (SELECT DISTINCT ON (job_doc_id) * FROM job_rows) WHERE job_start <= job_end
),
steps AS (
  SELECT f."partition", f.run_seconds, f.n_failed,
         (SELECT count(*) FROM runs r WHERE r."partition" IS NOT DISTINCT FROM f."partition" AND r.run_seconds >= f.run_seconds) AS n_at_risk
  FROM (SELECT "partition", run_seconds, count(*) AS n_failed FROM runs WHERE failed GROUP BY ALL) f
)
SELECT "partition", run_seconds, n_at_risk, n_failed,
       product(1 - n_failed / n_at_risk) OVER (PARTITION BY "partition" ORDER BY run_seconds) AS survival
FROM steps"""

FAILURE_INCIDENTS_SQL = f"""WITH RECURSIVE {JOB_ROWS_SQL},
ends AS (SELECT DISTINCT job_doc_id, state, job_end, host FROM job_allocs WHERE job_end IS NOT NULL AND {_FAILED_SQL}),
links AS (
  SELECT DISTINCT a.job_doc_id AS a, b.job_doc_id AS b
  FROM ends a JOIN ends b ON a.host = b.host AND abs(epoch_us(a.job_end) - epoch_us(b.job_end)) <= 1800000000
),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
members AS (SELECT a AS job_doc_id, min(b) AS incident_id FROM reached GROUP BY a)
SELECT incident_id, count(DISTINCT job_doc_id) AS n_jobs,
       count(DISTINCT CASE WHEN upper(trim(state)) = 'NODE_FAIL' THEN job_doc_id END) AS n_node_fail,
       count(DISTINCT host) AS n_hosts, min(job_end) AS first_end, max(job_end) AS last_end
FROM members JOIN ends USING (job_doc_id) GROUP BY incident_id"""

FAILURE_HISTORY_AT_START_SQL = f"""WITH {JOB_ROWS_SQL}, {LOG_ROWS_SQL},
hosts AS (SELECT DISTINCT job_doc_id, jobid, host, job_start, job_end, {_FAILED_SQL} AS failed FROM job_allocs),
ended AS (
  SELECT a.job_doc_id, a.host, count(*) AS n_ended, count(*) FILTER (WHERE b.failed) AS n_failed,
         max(b.job_end) FILTER (WHERE b.failed) AS failed_at
  FROM hosts a JOIN hosts b ON a.host = b.host AND a.job_doc_id <> b.job_doc_id
   AND b.job_end >= a.job_start - INTERVAL 7 DAY AND b.job_end < a.job_start
  GROUP BY ALL
),
errors AS (
  SELECT a.job_doc_id, a.host, count(*) AS n_errors
  FROM hosts a JOIN log_distinct l ON l.host = a.host AND l.log_time >= a.job_start - INTERVAL 7 DAY AND l.log_time < a.job_start
  WHERE lower(trim(severity)) IN ('err', 'error', 'crit', 'alert', 'emerg')
  GROUP BY ALL
)
SELECT job_doc_id, any_value(jobid) AS jobid, CAST(coalesce(sum(n_ended), 0) AS BIGINT) AS n_ended,
       CAST(coalesce(sum(n_failed), 0) AS BIGINT) AS n_failed, max(n_failed / n_ended) AS worst_share,
       (epoch_us(any_value(job_start)) - epoch_us(max(failed_at))) // 1000000 AS seconds_since_failure,
       CAST(coalesce(sum(n_errors), 0) AS BIGINT) AS n_errors, any_value(failed) AS failed
FROM hosts LEFT JOIN ended USING (job_doc_id, host) LEFT JOIN errors USING (job_doc_id, host)
WHERE job_start IS NOT NULL GROUP BY job_doc_id"""
