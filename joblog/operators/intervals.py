"""Interval analytics over job-host allocations: concurrency, busy time and overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joblog.functions.times import MICROS_PER_DAY, bucket_of, micros, seconds_between
from joblog.operators.jobs import JOB_ROWS_SQL, allocations, distinct_jobs, has_interval, job_rows
from joblog.operators.scan import running_totals


def host_intervals(jobs_env: DataFrame, expand=None) -> DataFrame:
    """Distinct (job record, host) intervals with a valid start and end."""
    jobs = has_interval(distinct_jobs(job_rows(jobs_env))).select(
        "job_doc_id", "jobid", "job_start", "job_end", "nodes"
    )
    kwargs = {"expand": expand} if expand is not None else {}
    allocs = allocations(jobs, columns=["job_doc_id", "jobid", "job_start", "job_end"], **kwargs)
    return allocs.drop("position").dropDuplicates(["job_doc_id", "host"])


def host_concurrency(jobs_env: DataFrame, block_seconds: int = 86_400) -> DataFrame:
    """Per host: distinct jobs, the most jobs running at one instant and when first reached.

    A sweep over start (+1) and end (-1) events; starts sort before ends at
    the same instant because intervals are closed.  The running count is a
    blocked running sum (see :mod:`joblog.operators.scan`), so one busy host
    is spread over one task per day.
    """
    iv = host_intervals(jobs_env)
    events = iv.select(
        "host", F.col("job_start").alias("t"), F.lit(0).alias("kind"), F.lit(1).alias("delta")
    ).unionByName(
        iv.select("host", F.col("job_end").alias("t"), F.lit(1).alias("kind"), F.lit(-1).alias("delta"))
    )
    events = events.withColumn("block", bucket_of("t", block_seconds * 1_000_000))
    running = running_totals(
        events, ["host"], "block", ["t", "kind"], ["delta"], inclusive=True, prefix="open_"
    )
    peaks = running.groupBy("host").agg(
        F.max_by(F.struct("open_delta", "t"), F.struct(F.col("open_delta"), -micros("t"))).alias("peak")
    )
    counts = iv.groupBy("host").agg(F.count("*").alias("n_jobs"))
    return counts.join(peaks, "host").select(
        "host",
        "n_jobs",
        F.col("peak.open_delta").cast("int").alias("max_concurrent"),
        F.col("peak.t").alias("first_peak"),
    )


def host_busy_seconds_daily(jobs_env: DataFrame) -> DataFrame:
    """Per host and UTC day, the length of the union of its job intervals.

    Each interval is cut at midnights; inside a (host, day) group the union
    is measured with the islands method: a new island starts where an
    interval begins after every earlier one has ended.
    """
    iv = host_intervals(jobs_env)
    days = iv.withColumn(
        "_d",
        F.explode(F.sequence(bucket_of("job_start", MICROS_PER_DAY), bucket_of("job_end", MICROS_PER_DAY))),
    )
    lo = F.greatest(micros("job_start"), F.col("_d") * F.lit(MICROS_PER_DAY))
    hi = F.least(micros("job_end"), (F.col("_d") + 1) * F.lit(MICROS_PER_DAY))
    pieces = days.select("host", "_d", "job_doc_id", lo.alias("lo"), hi.alias("hi"))
    w = Window.partitionBy("host", "_d").orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    marked = pieces.withColumn("reach", F.max("hi").over(w)).withColumn(
        "island", F.sum(F.when(F.col("reach").isNull() | (F.col("lo") > F.col("reach")), 1).otherwise(0)).over(
            Window.partitionBy("host", "_d").orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, 0)
        )
    )
    islands = marked.groupBy("host", "_d", "island").agg(
        (F.max("hi") - F.min("lo")).alias("len"), F.count("*").alias("pieces")
    )
    per_day = islands.groupBy("host", "_d").agg(
        (F.sum("len").cast("double") / F.lit(1e6)).alias("busy_seconds"),
        F.sum("pieces").cast("long").alias("n_jobs"),
    )
    return per_day.filter(F.col("busy_seconds") > 0).select(
        "host", F.date_from_unix_date(F.col("_d").cast("int")).alias("day"), "busy_seconds", "n_jobs"
    )


def overlapping_job_pairs(jobs_env: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Pairs of distinct job records on one host whose closed intervals share an instant.

    Both sides are exploded over day buckets and joined on (host, bucket), so
    only jobs active on the same host and day are compared.  A pair that
    overlaps over several days is kept only in the bucket holding the start
    of its overlap.
    """
    unit = bucket_seconds * 1_000_000
    iv = host_intervals(jobs_env).withColumn(
        "bucket", F.explode(F.sequence(bucket_of("job_start", unit), bucket_of("job_end", unit)))
    )
    a = iv.select(*[F.col(c).alias(f"{c}_a") for c in iv.columns])
    b = iv.select(*[F.col(c).alias(f"{c}_b") for c in iv.columns])
    cond = (
        (F.col("host_a") == F.col("host_b"))
        & (F.col("bucket_a") == F.col("bucket_b"))
        & (F.col("job_doc_id_a") < F.col("job_doc_id_b"))
        & (F.col("job_start_a") <= F.col("job_end_b"))
        & (F.col("job_start_b") <= F.col("job_end_a"))
    )
    pairs = a.join(b, cond, "inner")
    start = F.greatest("job_start_a", "job_start_b")
    pairs = pairs.filter(bucket_of(start, unit) == F.col("bucket_a"))
    return pairs.select(
        F.col("host_a").alias("host"),
        F.col("job_doc_id_a").alias("job_a"),
        F.col("job_doc_id_b").alias("job_b"),
        F.col("jobid_a"),
        F.col("jobid_b"),
        start.alias("overlap_start"),
        F.least("job_end_a", "job_end_b").alias("overlap_end"),
    )



def host_recovery_time(jobs_env: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Per NODE_FAIL job and host, the time until that host next ends a COMPLETED job.

    An as-of join without a per-host window: completions are cut into (host,
    day) buckets.  A failure first looks in its own bucket (a join bounded
    by one host-day's jobs); failing that, it takes the earliest completion
    of the nearest later bucket, found with a backward ``min`` over the small
    table of per-bucket earliest completions.
    """
    unit = bucket_seconds * 1_000_000
    jobs = distinct_jobs(job_rows(jobs_env)).filter(F.col("job_end").isNotNull())
    ends = allocations(
        jobs.select("job_doc_id", "jobid", "state", "job_end", "nodes"),
        columns=["job_doc_id", "jobid", "state", "job_end"],
    ).drop("position")
    fails = (
        ends.filter(F.col("state") == "NODE_FAIL")
        .dropDuplicates(["job_doc_id", "host"])
        .select("job_doc_id", "jobid", "host", F.col("job_end").alias("fail_end"))
        .withColumn("bucket", bucket_of("fail_end", unit))
    )
    done = (
        ends.filter(F.col("state") == "COMPLETED")
        .select("host", F.col("job_end").alias("done_end"))
        .withColumn("bucket", bucket_of("done_end", unit))
    )
    same = (
        fails.join(done, ["host", "bucket"])
        .filter(F.col("done_end") > F.col("fail_end"))
        .groupBy("job_doc_id", "host")
        .agg(F.min("done_end").alias("same_bucket"))
    )
    firsts = done.groupBy("host", "bucket").agg(F.min("done_end").alias("first_done"))
    later = Window.partitionBy("host").orderBy("bucket").rowsBetween(1, Window.unboundedFollowing)
    keys = fails.select("host", "bucket").distinct().join(firsts, ["host", "bucket"], "full")
    after = keys.withColumn("next_bucket", F.min("first_done").over(later)).select("host", "bucket", "next_bucket")
    out = fails.join(same, ["job_doc_id", "host"], "left").join(after, ["host", "bucket"], "left")
    nxt = F.coalesce("same_bucket", "next_bucket")
    return out.select(
        "job_doc_id",
        "jobid",
        "host",
        "fail_end",
        nxt.alias("next_completed_end"),
        seconds_between(F.col("fail_end"), nxt).alias("recovery_seconds"),
    )

# Reference SQL (DuckDB), as bodies following the job rows common table expressions.
HOST_INTERVALS_SQL = """
iv AS (
  SELECT DISTINCT job_doc_id, jobid, host, job_start, job_end FROM job_allocs
  WHERE job_start IS NOT NULL AND job_end IS NOT NULL AND job_start <= job_end
)"""

HOST_CONCURRENCY_SQL = """,
ev AS (
  SELECT host, job_start AS t, 0 AS kind, 1 AS delta FROM iv
  UNION ALL SELECT host, job_end AS t, 1 AS kind, -1 AS delta FROM iv
),
run AS (
  SELECT host, t, sum(delta) OVER (PARTITION BY host ORDER BY t, kind ROWS UNBOUNDED PRECEDING) AS open
  FROM ev
)
SELECT c.host, c.n_jobs, CAST(p.m AS INTEGER) AS max_concurrent, p.t AS first_peak
FROM (SELECT host, count(*) AS n_jobs FROM iv GROUP BY host) c
JOIN (SELECT host, max(open) AS m, arg_min(t, (-open, t)) AS t FROM run GROUP BY host) p USING (host)"""

OVERLAPPING_JOB_PAIRS_SQL = """
SELECT a.host, a.job_doc_id AS job_a, b.job_doc_id AS job_b, a.jobid AS jobid_a, b.jobid AS jobid_b,
       greatest(a.job_start, b.job_start) AS overlap_start, least(a.job_end, b.job_end) AS overlap_end
FROM iv a JOIN iv b ON a.host = b.host AND a.job_doc_id < b.job_doc_id
  AND a.job_start <= b.job_end AND b.job_start <= a.job_end"""

HOST_BUSY_SECONDS_DAILY_SQL = """,
marked AS (
  SELECT *, CASE WHEN job_start > max(job_end) OVER (PARTITION BY host ORDER BY job_start, job_end
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 OR row_number() OVER (PARTITION BY host ORDER BY job_start, job_end) = 1 THEN 1 ELSE 0 END AS new_island
  FROM iv
),
islands AS (
  SELECT host, min(job_start) AS s, max(job_end) AS e
  FROM (SELECT *, sum(new_island) OVER (PARTITION BY host ORDER BY job_start, job_end ROWS UNBOUNDED PRECEDING) AS isl
        FROM marked)
  GROUP BY host, isl
),
busy AS (
  SELECT host, CAST(d AS DATE) AS day,
         sum(epoch_us(least(e, d + INTERVAL 1 DAY)) - epoch_us(greatest(s, d))) / 1e6 AS busy_seconds
  FROM (SELECT *, unnest(generate_series(date_trunc('day', s), date_trunc('day', e), INTERVAL 1 DAY)) AS d FROM islands)
  GROUP BY ALL
),
touch AS (
  SELECT host, CAST(d AS DATE) AS day, count(DISTINCT job_doc_id) AS n_jobs
  FROM (SELECT *, unnest(generate_series(date_trunc('day', job_start), date_trunc('day', job_end), INTERVAL 1 DAY)) AS d FROM iv)
  GROUP BY ALL
)
SELECT b.host, b.day, b.busy_seconds, t.n_jobs FROM busy b JOIN touch t USING (host, day) WHERE b.busy_seconds > 0"""

HOST_CONCURRENCY_SQL = f"WITH {JOB_ROWS_SQL}, {HOST_INTERVALS_SQL}{HOST_CONCURRENCY_SQL}"
OVERLAPPING_JOB_PAIRS_SQL = f"WITH {JOB_ROWS_SQL}, {HOST_INTERVALS_SQL}{OVERLAPPING_JOB_PAIRS_SQL}"
HOST_BUSY_SECONDS_DAILY_SQL = f"WITH {JOB_ROWS_SQL}, {HOST_INTERVALS_SQL}{HOST_BUSY_SECONDS_DAILY_SQL}"

HOST_RECOVERY_TIME_SQL = f"""WITH {JOB_ROWS_SQL},
ends AS (
  SELECT DISTINCT job_doc_id, jobid, state, job_end, host
  FROM job_allocs WHERE job_end IS NOT NULL
),
fails AS (SELECT DISTINCT job_doc_id, jobid, host, job_end AS fail_end FROM ends WHERE state = 'NODE_FAIL')
SELECT f.job_doc_id, f.jobid, f.host, f.fail_end, min(d.job_end) AS next_completed_end,
       (epoch_us(min(d.job_end)) - epoch_us(f.fail_end)) / 1e6 AS recovery_seconds
FROM fails f LEFT JOIN ends d ON d.host = f.host AND d.state = 'COMPLETED' AND d.job_end > f.fail_end
GROUP BY f.job_doc_id, f.jobid, f.host, f.fail_end"""
