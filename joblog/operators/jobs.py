"""Job records: flattening, host allocation, current-record selection and job statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joblog.functions.hosts import expand_hosts, host_list_problem
from joblog.functions.labels import is_failed, normalise_state
from joblog.functions.times import (
    MICROS_PER_DAY,
    bucket_of,
    micros,
    parse_job_time,
)

JOB_MEASURES = [
    "cpu_hours",
    "elapsed",
    "queue_wait",
    "ntasks",
    "time_limit",
    "total_cpus",
    "total_nodes",
]


def job_rows(jobs_env: DataFrame) -> DataFrame:
    """Lift ``_source`` fields of job envelopes to the top and parse the interval.

    Keeps every row, duplicates included.  ``job_doc_id`` is the export
    ``_id``; ``job_start``/``job_end`` are UTC timestamps or null.
    """
    s = "_source"
    return jobs_env.select(
        F.col("_id").alias("job_doc_id"),
        F.col("_index"),
        F.col(f"{s}.jobid").alias("jobid"),
        F.col(f"{s}.nodes").alias("nodes"),
        F.col(f"{s}.`@start`").alias("start_raw"),
        F.col(f"{s}.`@end`").alias("end_raw"),
        parse_job_time(F.col(f"{s}.`@start`")).alias("job_start"),
        parse_job_time(F.col(f"{s}.`@end`")).alias("job_end"),
        F.col(f"{s}.state").alias("state"),
        F.col(f"{s}.exit_code").alias("exit_code"),
        F.col(f"{s}.qos").alias("qos"),
        F.col(f"{s}.partition").alias("partition"),
        F.col(f"{s}.cpu_hours").alias("cpu_hours"),
        F.col(f"{s}.elapsed").alias("elapsed"),
        F.col(f"{s}.`@queue_wait`").alias("queue_wait"),
        F.col(f"{s}.time_limit").alias("time_limit"),
        F.col(f"{s}.ntasks").alias("ntasks"),
        F.col(f"{s}.total_cpus").alias("total_cpus"),
        F.col(f"{s}.total_nodes").alias("total_nodes"),
    )


def distinct_jobs(jobs: DataFrame) -> DataFrame:
    """One row per export ``_id``; rows sharing an ``_id`` are copies."""
    return jobs.dropDuplicates(["job_doc_id"])


def has_interval(jobs: DataFrame) -> DataFrame:
    """Jobs with a non-null start and end, start not after end."""
    return jobs.filter(
        F.col("job_start").isNotNull()
        & F.col("job_end").isNotNull()
        & (F.col("job_start") <= F.col("job_end"))
    )


def allocations(jobs: DataFrame, expand=expand_hosts, columns: list[str] | None = None) -> DataFrame:
    """One row per (job row, host entry) with its 0-based ``position``.

    ``expand`` turns the ``nodes`` column into an array of host names; a null
    array (null or malformed list) drops the job.  ``columns`` picks the job
    columns carried along (all by default).
    """
    keep = columns if columns is not None else [c for c in jobs.columns if c != "nodes"]
    return jobs.select(*keep, F.posexplode(expand(F.col("nodes"))).alias("position", "host")).withColumn(
        "position", F.col("position").cast("int")
    )


def latest_job_records(jobs: DataFrame) -> DataFrame:
    """Reduce job records to one current record per ``jobid``.

    The kept record has the greatest start (null start lowest), ties broken by
    the greatest ``_id``; ``n_records`` counts distinct ``_id`` values.  The
    selection is an aggregate (``max_by`` over a sortable key), so each jobid
    is reduced map-side before the shuffle.
    """
    keyed = jobs.filter(F.col("jobid").isNotNull()).withColumn(
        "_rank",
        F.struct(
            F.coalesce(micros("job_start"), F.lit(-(2**62))).alias("s"),
            F.col("job_doc_id").alias("d"),
        ),
    )
    record_cols = [c for c in jobs.columns if c != "jobid"]
    agg = keyed.groupBy("jobid").agg(
        F.max_by(F.struct(*record_cols), F.col("_rank")).alias("r"),
        F.count_distinct("job_doc_id").alias("n_records"),
    )
    return agg.select("jobid", "n_records", "r.*")


def latest_job_table(jobs: DataFrame) -> DataFrame:
    """The columns of a current-job table, one row per jobid."""
    latest = latest_job_records(jobs)
    return latest.select(
        "jobid",
        "job_doc_id",
        "n_records",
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
    )


def with_normalised_state(jobs: DataFrame) -> DataFrame:
    return jobs.withColumn("state", normalise_state("state"))


def job_state_counts(jobs: DataFrame) -> DataFrame:
    """Jobs per partition and normalised final state, one vote per jobid."""
    latest = with_normalised_state(latest_job_records(jobs))
    return latest.groupBy("partition", "state").agg(F.count("*").alias("n_jobs"))


def job_runtime_stats(jobs: DataFrame) -> DataFrame:
    """Run-time mean, sample deviation, extremes and count per partition and state."""
    latest = with_normalised_state(latest_job_records(jobs)).filter(F.col("elapsed").isNotNull())
    return (
        latest.groupBy("partition", "state")
        .agg(
            F.avg("elapsed").alias("mean_elapsed"),
            F.stddev_samp("elapsed").alias("std_elapsed"),
            F.min("elapsed").alias("min_elapsed"),
            F.max("elapsed").alias("max_elapsed"),
            F.count("*").alias("n_jobs"),
        )
        .orderBy(F.col("partition").asc_nulls_first(), F.col("state").asc_nulls_first())
    )


def exit_code_breakdown(jobs: DataFrame) -> DataFrame:
    """Jobs per partition, normalised state and exit code, with status and signal split out."""
    latest = with_normalised_state(latest_job_records(jobs))
    parts = F.regexp_extract("exit_code", r"^(\d+):(\d+)$", 0) != ""
    return latest.groupBy("partition", "state", "exit_code").agg(
        F.first(F.when(parts, F.split("exit_code", ":")[0].try_cast("int"))).alias("exit_status"),
        F.first(F.when(parts, F.split("exit_code", ":")[1].try_cast("int"))).alias("signal"),
        F.count("*").alias("n_jobs"),
    )


def queue_wait_quantiles(jobs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of queue wait per partition and qos.

    ``percentile_approx`` keeps a bounded sketch per group, so the error is
    at most 1/``accuracy`` of the group size whatever the data volume.
    """
    latest = latest_job_records(jobs).filter(F.col("queue_wait").isNotNull())
    q = F.percentile_approx("queue_wait", [0.5, 0.9, 0.99], accuracy)
    return (
        latest.groupBy("partition", "qos")
        .agg(F.count("*").alias("n_jobs"), q.alias("q"))
        .select(
            "partition",
            "qos",
            "n_jobs",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def split_by_day(jobs: DataFrame) -> DataFrame:
    """One row per (job, UTC day it touches) with the seconds it covers that day."""
    day_lo = bucket_of("job_start", MICROS_PER_DAY)
    day_hi = bucket_of("job_end", MICROS_PER_DAY)
    days = jobs.withColumn("_d", F.explode(F.sequence(day_lo, day_hi)))
    lo = F.greatest(micros("job_start"), F.col("_d") * F.lit(MICROS_PER_DAY))
    hi = F.least(micros("job_end"), (F.col("_d") + 1) * F.lit(MICROS_PER_DAY))
    return days.withColumn("day", F.date_from_unix_date(F.col("_d").cast("int"))).withColumn(
        "day_seconds", (hi - lo).cast("double") / F.lit(1e6)
    ).drop("_d")


def core_hours_by_partition_day(jobs: DataFrame) -> DataFrame:
    """Core-hours per partition and UTC day, splitting jobs at midnight."""
    latest = has_interval(latest_job_records(jobs)).filter(F.col("total_cpus").isNotNull())
    per_day = split_by_day(latest).withColumn(
        "core_hours", F.col("total_cpus") * F.col("day_seconds") / F.lit(3600.0)
    )
    return (
        per_day.filter(F.col("core_hours") > 0)
        .groupBy("partition", "day")
        .agg(F.sum("core_hours").alias("core_hours"), F.count("*").alias("n_jobs"))
    )


def time_limit_usage(jobs: DataFrame) -> DataFrame:
    """How close jobs run to their time limit, per partition and normalised state."""
    latest = with_normalised_state(latest_job_records(jobs)).filter(
        F.col("elapsed").isNotNull() & (F.col("time_limit") > 0)
    )
    usage = F.col("elapsed") / F.col("time_limit")
    return latest.groupBy("partition", "state").agg(
        F.count("*").alias("n_jobs"),
        F.avg(usage).alias("mean_usage"),
        F.count_if(usage >= 0.9).alias("n_over_90"),
        F.count_if(F.col("elapsed") > F.col("time_limit")).alias("n_over_limit"),
    )


def host_job_outcomes(jobs: DataFrame) -> DataFrame:
    """Per host: jobs, failed jobs and NODE_FAIL jobs over current records."""
    latest = latest_job_records(jobs)
    per_host = (
        allocations(latest, columns=["jobid", "state"])
        .select("jobid", "host", "state")
        .dropDuplicates(["jobid", "host"])
    )
    state = F.upper(F.trim("state"))
    return per_host.groupBy("host").agg(
        F.count("*").alias("n_jobs"),
        F.count_if(is_failed("state")).alias("n_failed"),
        F.count_if(state == "NODE_FAIL").alias("n_node_fail"),
    )


def failure_rate_by_host(jobs: DataFrame) -> DataFrame:
    """Share of each host's jobs that ended in failure."""
    out = host_job_outcomes(jobs)
    return out.withColumn("failure_rate", F.col("n_failed") / F.col("n_jobs"))


def top_node_fail_hosts(jobs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` hosts with most NODE_FAIL jobs (a top-k report)."""
    out = host_job_outcomes(jobs).filter(F.col("n_node_fail") > 0)
    order = [F.col("n_node_fail").desc(), F.col("n_jobs").desc(), F.col("host").asc()]
    top = out.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "host",
        "n_node_fail",
        "n_jobs",
    )


def requeued_jobs(jobs: DataFrame) -> DataFrame:
    """Job ids exported under several ``_id`` values, attempts in start order."""
    distinct = distinct_jobs(jobs).filter(F.col("jobid").isNotNull())
    key = F.struct(
        F.coalesce(micros("job_start"), F.lit(-(2**62))).alias("s"),
        F.col("job_doc_id").alias("d"),
        F.col("state").alias("state"),
    )
    grouped = distinct.groupBy("jobid").agg(
        F.count("*").alias("n_attempts"), F.sort_array(F.collect_list(key)).alias("a")
    )
    return grouped.filter(F.col("n_attempts") >= 2).select(
        "jobid",
        "n_attempts",
        F.col("a.state").alias("states"),
        F.element_at(F.col("a.state"), -1).alias("final_state"),
    )


def invalid_host_lists(jobs: DataFrame) -> DataFrame:
    """Job rows whose host list expands to no host, with the reason."""
    return jobs.select(
        "job_doc_id", "jobid", "nodes", host_list_problem("nodes").alias("reason")
    ).filter(F.col("reason").isNotNull())


def job_record_checks(jobs: DataFrame) -> DataFrame:
    """One row per (job row, broken consistency rule)."""
    hosts = expand_hosts(F.col("nodes"))

    def bad_time(raw, ts):
        return raw.isNull() | (ts.isNull() & (raw != "Unknown"))

    n_distinct = F.size(F.array_distinct(hosts))
    rules = F.array(
        F.when(bad_time(F.col("start_raw"), F.col("job_start")), F.lit("bad_start")),
        F.when(bad_time(F.col("end_raw"), F.col("job_end")), F.lit("bad_end")),
        F.when(F.col("job_end") < F.col("job_start"), F.lit("inverted")),
        F.when(
            F.abs(F.col("cpu_hours") - F.col("total_cpus") * F.col("elapsed") / F.lit(3600.0)) > 0.01,
            F.lit("cpu_hours"),
        ),
        F.when(
            F.col("total_nodes").isNotNull()
            & (F.size(hosts) > 0)
            & (F.col("total_nodes") != n_distinct),
            F.lit("nodes_count"),
        ),
    )
    return jobs.select(
        "job_doc_id", "jobid", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule")
    )




def job_attempt_chains(jobs: DataFrame) -> DataFrame:
    """Per job id with several attempts: the gaps between them and reuse of failed hosts.

    Attempts are distinct export records of one job id in start order (null
    start first, ties by ``_id``).  ``total_gap_seconds`` sums, over
    consecutive attempts with known times, the time from one attempt's end
    to the next one's start.  ``reused_failed_hosts`` tells whether the last
    attempt was given a host on which an earlier attempt ended in NODE_FAIL,
    the pattern of a faulty node taking a job down twice.  Attempts of one job
    are few, so each job id's attempts are gathered into one array.
    """
    distinct = distinct_jobs(jobs).filter(F.col("jobid").isNotNull())
    attempt = F.struct(
        F.coalesce(micros("job_start"), F.lit(-(2**62))).alias("s"),
        F.col("job_doc_id").alias("d"),
        F.col("job_start").alias("start"),
        F.col("job_end").alias("end"),
        F.col("state").alias("state"),
        F.coalesce(expand_hosts(F.col("nodes")), F.array().cast("array<string>")).alias("hosts"),
    )
    chains = distinct.groupBy("jobid").agg(F.sort_array(F.collect_list(attempt)).alias("a"))
    chains = chains.filter(F.size("a") >= 2)
    n = F.size("a")
    gaps = F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda i: (micros(F.col("a")[i]["start"]) - micros(F.col("a")[i - 1]["end"])).cast("double") / F.lit(1e6),
    )
    earlier = F.slice("a", 1, n - 1)
    failed_hosts = F.flatten(
        F.transform(
            F.filter(earlier, lambda x: x["state"] == "NODE_FAIL"),
            lambda x: x["hosts"],
        )
    )
    last = F.element_at("a", -1)
    return chains.select(
        "jobid",
        n.cast("long").alias("n_attempts"),
        F.aggregate(F.filter(gaps, lambda g: g.isNotNull()), F.lit(0.0), lambda acc, g: acc + g).alias(
            "total_gap_seconds"
        ),
        last["state"].alias("final_state"),
        (F.size(F.array_intersect(last["hosts"], failed_hosts)) > 0).alias("reused_failed_hosts"),
    )

# Reference SQL (DuckDB) of the flattened job rows and their host entries,
# used as common table expressions by the queries' reference SQL.
JOB_ROWS_SQL = r"""
job_rows AS (
  SELECT _id AS job_doc_id, _index, _source.jobid AS jobid, _source.nodes AS nodes,
         _source."@start" AS start_raw, _source."@end" AS end_raw,
         CASE WHEN regexp_full_match(_source."@start", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              THEN try_strptime(_source."@start", '%Y-%m-%dT%H:%M:%S') END AS job_start,
         CASE WHEN regexp_full_match(_source."@end", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              THEN try_strptime(_source."@end", '%Y-%m-%dT%H:%M:%S') END AS job_end,
         _source.state AS state, _source.exit_code AS exit_code, _source.qos AS qos,
         _source."partition" AS "partition", _source.cpu_hours AS cpu_hours, _source.elapsed AS elapsed,
         _source."@queue_wait" AS queue_wait, _source.time_limit AS time_limit, _source.ntasks AS ntasks,
         _source.total_cpus AS total_cpus, _source.total_nodes AS total_nodes
  FROM slurm_jobs
),
job_hosts AS (
  SELECT *,
    CASE
      WHEN nodes IS NULL THEN NULL
      WHEN regexp_matches(nodes, '^[A-Za-z]+\[[0-9,\-]+\]') THEN
        CASE WHEN list_bool_and(list_transform(
                 string_split(regexp_extract(nodes, '^[A-Za-z]+\[([0-9,\-]+)\]', 1), ','),
                 lambda x: regexp_full_match(x, '[0-9]{1,18}(-[0-9]{1,18})?')))
        THEN flatten(list_transform(
                 string_split(regexp_extract(nodes, '^[A-Za-z]+\[([0-9,\-]+)\]', 1), ','),
                 lambda x: CASE
                   WHEN CAST(split_part(x, '-', 1) AS BIGINT) <= CAST(split_part(x || '-' || x, '-', 2) AS BIGINT)
                   THEN list_transform(
                          range(CAST(split_part(x, '-', 1) AS BIGINT), CAST(split_part(x || '-' || x, '-', 2) AS BIGINT) + 1),
                          lambda n: regexp_extract(nodes, '^([A-Za-z]+)\[', 1) || printf('%04d', n))
                   ELSE [] END))
        END
      ELSE [nodes]
    END AS hosts
  FROM job_rows
),
job_allocs AS (
  SELECT * EXCLUDE (hosts, h, p), h AS host, CAST(p AS INTEGER) AS position
  FROM (SELECT *, unnest(hosts) AS h, generate_subscripts(hosts, 1) - 1 AS p FROM job_hosts WHERE len(hosts) > 0)
)"""

EXPAND_JOB_HOSTS_SQL = f"""WITH {JOB_ROWS_SQL}
SELECT job_doc_id, jobid, position, host FROM job_allocs"""

# One current record per jobid: greatest start (null lowest), then greatest _id.
LATEST_JOBS_SQL = r"""
latest AS (
  SELECT * FROM (
    SELECT *, count(DISTINCT job_doc_id) OVER (PARTITION BY jobid) AS n_records,
           row_number() OVER (PARTITION BY jobid ORDER BY job_start DESC NULLS LAST, job_doc_id DESC) AS rk
    FROM job_rows WHERE jobid IS NOT NULL) WHERE rk = 1
),
latest_norm AS (
  SELECT * REPLACE (CASE WHEN upper(trim(state)) LIKE 'CANCELLED%' THEN 'CANCELLED' ELSE upper(trim(state)) END AS state)
  FROM latest
)"""

LATEST_JOB_RECORDS_SQL = f"""WITH {JOB_ROWS_SQL}, {LATEST_JOBS_SQL}
SELECT jobid, job_doc_id, n_records, nodes, state, exit_code, "partition", qos, job_start AS start_time,
       job_end AS end_time, elapsed, time_limit, total_nodes, total_cpus, cpu_hours FROM latest"""

JOB_STATE_COUNTS_SQL = f"""WITH {JOB_ROWS_SQL}, {LATEST_JOBS_SQL}
SELECT "partition", state, count(*) AS n_jobs FROM latest_norm GROUP BY ALL"""

JOB_RUNTIME_STATS_SQL = f"""WITH {JOB_ROWS_SQL}, {LATEST_JOBS_SQL}
SELECT "partition", state, avg(elapsed) AS mean_elapsed, stddev_samp(elapsed) AS std_elapsed,
       min(elapsed) AS min_elapsed, max(elapsed) AS max_elapsed, count(*) AS n_jobs
FROM latest_norm WHERE elapsed IS NOT NULL GROUP BY ALL ORDER BY "partition" NULLS FIRST, state NULLS FIRST"""

EXIT_CODE_BREAKDOWN_SQL = f"""WITH {JOB_ROWS_SQL}, {LATEST_JOBS_SQL}
SELECT "partition", state, exit_code,
       CASE WHEN regexp_full_match(exit_code, '\\d+:\\d+') THEN TRY_CAST(split_part(exit_code, ':', 1) AS INTEGER) END AS exit_status,
       CASE WHEN regexp_full_match(exit_code, '\\d+:\\d+') THEN TRY_CAST(split_part(exit_code, ':', 2) AS INTEGER) END AS signal,
       count(*) AS n_jobs
FROM latest_norm GROUP BY ALL"""

TIME_LIMIT_USAGE_SQL = f"""WITH {JOB_ROWS_SQL}, {LATEST_JOBS_SQL}
SELECT "partition", state, count(*) AS n_jobs, avg(elapsed / time_limit) AS mean_usage,
       count(*) FILTER (WHERE elapsed / time_limit >= 0.9) AS n_over_90,
       count(*) FILTER (WHERE elapsed > time_limit) AS n_over_limit
FROM latest_norm WHERE elapsed IS NOT NULL AND time_limit > 0 GROUP BY ALL"""

HOST_OUTCOMES_SQL = r"""
host_outcomes AS (
  SELECT host, count(*) AS n_jobs,
         count(*) FILTER (WHERE upper(trim(state)) IN ('FAILED', 'NODE_FAIL', 'OUT_OF_MEMORY', 'TIMEOUT')) AS n_failed,
         count(*) FILTER (WHERE upper(trim(state)) = 'NODE_FAIL') AS n_node_fail
  FROM (SELECT DISTINCT l.jobid, a.host, l.state FROM latest l JOIN job_allocs a ON a.job_doc_id = l.job_doc_id)
  GROUP BY host
)"""

FAILURE_RATE_BY_HOST_SQL = f"""WITH {JOB_ROWS_SQL}, {LATEST_JOBS_SQL}, {HOST_OUTCOMES_SQL}
SELECT host, n_jobs, n_failed, n_node_fail, n_failed / n_jobs AS failure_rate FROM host_outcomes"""

TOP_NODE_FAIL_HOSTS_SQL = f"""WITH {JOB_ROWS_SQL}, {LATEST_JOBS_SQL}, {HOST_OUTCOMES_SQL}
SELECT CAST(row_number() OVER (ORDER BY n_node_fail DESC, n_jobs DESC, host) AS INTEGER) AS rank, host, n_node_fail, n_jobs
FROM host_outcomes WHERE n_node_fail > 0 ORDER BY rank LIMIT 20"""

REQUEUED_JOBS_SQL = f"""WITH {JOB_ROWS_SQL}, d AS (SELECT DISTINCT ON (job_doc_id) * FROM job_rows WHERE jobid IS NOT NULL)
SELECT jobid, count(*) AS n_attempts,
       list(state ORDER BY job_start ASC NULLS FIRST, job_doc_id) AS states,
       last(state ORDER BY job_start ASC NULLS FIRST, job_doc_id) AS final_state
FROM d GROUP BY jobid HAVING count(*) >= 2"""

INVALID_HOST_LISTS_SQL = f"""WITH {JOB_ROWS_SQL}
SELECT job_doc_id, jobid, nodes,
       CASE WHEN nodes IS NULL THEN 'null' WHEN hosts IS NULL THEN 'malformed' ELSE 'empty' END AS reason
FROM job_hosts WHERE hosts IS NULL OR len(hosts) = 0"""

CORE_HOURS_BY_PARTITION_DAY_SQL = f"""WITH {JOB_ROWS_SQL}, {LATEST_JOBS_SQL},
days AS (
  SELECT "partition", total_cpus, d,
         epoch_us(least(job_end, d + INTERVAL 1 DAY)) - epoch_us(greatest(job_start, d)) AS us
  FROM (SELECT *, unnest(generate_series(date_trunc('day', job_start), date_trunc('day', job_end), INTERVAL 1 DAY)) AS d
        FROM latest WHERE job_start IS NOT NULL AND job_end IS NOT NULL AND job_start <= job_end AND total_cpus IS NOT NULL)
)
SELECT "partition", CAST(d AS DATE) AS day, sum(total_cpus * us / 3.6e9) AS core_hours, count(*) AS n_jobs
FROM days WHERE total_cpus * us > 0 GROUP BY ALL"""

JOB_RECORD_CHECKS_SQL = f"""WITH {JOB_ROWS_SQL}
SELECT job_doc_id, jobid, rule FROM (
  SELECT job_doc_id, jobid, unnest(list_filter([
    CASE WHEN start_raw IS NULL OR (job_start IS NULL AND start_raw <> 'Unknown') THEN 'bad_start' END,
    CASE WHEN end_raw IS NULL OR (job_end IS NULL AND end_raw <> 'Unknown') THEN 'bad_end' END,
    CASE WHEN job_end < job_start THEN 'inverted' END,
    CASE WHEN abs(cpu_hours - total_cpus * elapsed / 3600.0) > 0.01 THEN 'cpu_hours' END,
    CASE WHEN total_nodes IS NOT NULL AND len(hosts) > 0 AND total_nodes <> len(list_distinct(hosts))
         THEN 'nodes_count' END
  ], lambda x: x IS NOT NULL)) AS rule
  FROM job_hosts
)"""

JOB_ATTEMPT_CHAINS_SQL = f"""WITH {JOB_ROWS_SQL},
attempts AS (
  SELECT *, row_number() OVER (PARTITION BY jobid ORDER BY job_start ASC NULLS FIRST, job_doc_id) AS k,
         count(*) OVER (PARTITION BY jobid) AS n
  FROM (SELECT DISTINCT ON (job_doc_id) * FROM job_hosts WHERE jobid IS NOT NULL)
),
gaps AS (
  SELECT a.jobid, sum((epoch_us(b.job_start) - epoch_us(a.job_end)) / 1e6) AS g
  FROM attempts a JOIN attempts b ON a.jobid = b.jobid AND b.k = a.k + 1
  GROUP BY a.jobid
),
reuse AS (
  SELECT l.jobid, bool_or(len(list_intersect(coalesce(l.hosts, []), coalesce(e.hosts, []))) > 0) AS r
  FROM attempts l JOIN attempts e ON l.jobid = e.jobid AND l.k = l.n AND e.k < l.n AND e.state = 'NODE_FAIL'
  GROUP BY l.jobid
)
SELECT a.jobid, a.n AS n_attempts, coalesce(g.g, 0.0) AS total_gap_seconds, a.state AS final_state,
       coalesce(r.r, false) AS reused_failed_hosts
FROM attempts a LEFT JOIN gaps g USING (jobid) LEFT JOIN reuse r USING (jobid)
WHERE a.k = a.n AND a.n >= 2"""
