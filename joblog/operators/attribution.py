"""Interval join of log lines to the jobs running on their host.

A log line matches a job when the line's host is one of the job's host
entries and the line's time lies in the job's closed interval.  Spark has no
range join, so allocations are exploded over fixed time buckets and joined on
``(host, bucket)`` with the exact ``between`` test kept as the join
condition.  A line lies in exactly one bucket, so no pair is produced twice,
and the buckets split a host's lines over many join keys.  A host that writes
much may also run many jobs at once, so its pairs outgrow its lines; it gets far
narrower buckets, which spread its pairs over all tasks.

Where only numbers of pairs are asked for, :func:`count_pairs` gives them without
forming the pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joblog.functions.times import MICROS_PER_SECOND, bucket_of
from joblog.session import spread
from joblog.operators.jobs import JOB_ROWS_SQL, allocations, has_interval, job_rows
from joblog.operators.logs import LOG_ROWS_SQL, log_rows

# Width of the time buckets of the join key.  A day keeps the allocation side
# small (a week-long job adds eight rows per host) while splitting a host's
# lines over one key per day.
DEFAULT_BUCKET_SECONDS = 86_400
# The same for hosts that write a hundredth of all lines or more; there are at
# most a hundred of them.
BUSY_BUCKET_SECONDS, BUSY_HOSTS = 600, 100
# Least number of tasks of a join without broadcast.  The pairs may be many times
# the input, so the size of the input tells too little about the tasks needed.
LEAST_PARTITIONS = 128
# Tasks for each core in which host lists are expanded.
TASKS_PER_CORE = 4

# Largest allocation side, in rows, that is ever broadcast (about 100 bytes a
# row after projection, so some 100 MB per executor at the limit).
MAX_BROADCAST_ROWS = 1_000_000


def attribute(
    logs: DataFrame,
    allocs: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    strategy: str = "auto",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    how: str = "inner",
    partitions: int | None = None,
) -> DataFrame:
    """Pair log rows with the job-host allocations whose interval holds them.

    ``logs`` needs ``host`` and ``log_time``; ``allocs`` needs ``host``,
    ``job_start`` and ``job_end``.  Other columns of both sides are carried
    through; the result has the log side's ``host``.  Rows with a null host,
    time or bound never match.

    ``strategy``: ``auto`` counts the allocation rows (a pass over the small
    job table) and broadcasts them when there are at most
    ``max_broadcast_rows``, otherwise joins with a sort-merge join on
    ``(host, bucket)``; ``broadcast`` always broadcasts; ``shuffle`` always
    sort-merges, in ``partitions`` tasks, and gives the pairs job by job.
    The planner's own size estimate is never trusted for the broadcast, since it does not see
    how many rows the host and bucket explosions add.

    ``how`` may be ``inner`` (the pairs), ``left_semi`` (log rows inside at
    least one job) or ``left_anti`` (log rows inside none).
    """
    logs = logs.filter(F.col("host").isNotNull() & F.col("log_time").isNotNull())
    allocs = has_interval(allocs.filter(F.col("host").isNotNull())).withColumnRenamed("host", "_alloc_host")
    bucket = lambda host, time: bucket_of(time, bucket_seconds * MICROS_PER_SECOND)
    right = _bucketed(allocs, bucket)
    if strategy == "auto":
        strategy = "broadcast" if right.count() <= max_broadcast_rows else "shuffle"
    if strategy not in ("broadcast", "shuffle"):
        raise ValueError(f"unknown strategy {strategy!r}")
    if strategy == "broadcast":
        right = F.broadcast(right)
    elif not logs.isStreaming:
        busy, first, last = _busy_hosts(logs)
        bucket = lambda host, time: F.when(
            F.col(host).isin(busy), bucket_of(time, BUSY_BUCKET_SECONDS * MICROS_PER_SECOND)
        ).otherwise(bucket_of(time, bucket_seconds * MICROS_PER_SECOND))
        right = _bucketed(allocs, bucket, first, last)
    left = logs.withColumn("_bucket", bucket("host", "log_time"))
    if strategy == "shuffle":
        tasks = partitions or max(LEAST_PARTITIONS, int(logs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        left = left.repartition(tasks, "host", "_bucket")
        right = right.repartition(tasks, "_alloc_host", "_bucket").hint("merge")
    cond = (
        (left["host"] == right["_alloc_host"])
        & (left["_bucket"] == right["_bucket"])
        & (left["log_time"] >= right["job_start"])
        & (left["log_time"] <= right["job_end"])
    )
    joined = right.join(left, cond) if how == "inner" and strategy == "shuffle" else left.join(right, cond, how)
    return joined.drop("_alloc_host", "_bucket")


def _bucketed(allocs: DataFrame, bucket, first=None, last=None) -> DataFrame:
    """Allocations, one row per time bucket they span between the first and last log time."""
    start, end = F.col("job_start"), F.col("job_end")
    if first is not None:
        allocs = allocs.filter((end >= F.lit(first)) & (start <= F.lit(last)))
        start, end = F.greatest(start, F.lit(first)), F.least(end, F.lit(last))
    return allocs.withColumn("_bucket", F.explode(F.sequence(bucket("_alloc_host", start), bucket("_alloc_host", end))))


def _busy_hosts(logs: DataFrame) -> tuple[list[str], object, object]:
    """Hosts that write a hundredth of all lines or more, and the first and last log time."""
    sizes = logs.rollup("host").agg(F.count("*").alias("n"), F.min("log_time").alias("first"), F.max("log_time").alias("last"))
    rows = sizes.orderBy(F.desc("n"), F.col("host").asc_nulls_first()).limit(BUSY_HOSTS + 1).collect()
    total = next((r for r in rows if r["host"] is None), None)
    if total is None:
        return [], None, None
    return [r["host"] for r in rows if r["host"] is not None and r["n"] * BUSY_HOSTS >= total["n"]], total["first"], total["last"]


def count_pairs(logs: DataFrame, allocs: DataFrame, **measures: Column) -> DataFrame:
    """How many pairs :func:`attribute` gives for each log row and allocation, without forming them.

    The result holds log rows (``is_line``) and allocations, the latter twice;
    columns of the other side are null.  ``n_pairs`` adds up to the number of pairs
    over all rows of a log line, of an allocation, or of any group of either.
    Each of ``measures``, a number for each log row, adds up over allocations likewise.

    An allocation has all lines up to its end less those before its start, and a
    line has all jobs that have started less those that have ended.  Both are running
    sums over a host's events: within a day, on top of the sums of earlier days.
    """
    allocs = has_interval(allocs.filter(F.col("host").isNotNull()))
    lines = logs.filter(F.col("host").isNotNull() & F.col("log_time").isNotNull())
    measures = {"n_pairs": F.lit(1)} | measures
    sums = [f"_{m}" for m in measures]
    none = [F.lit(0).cast("long").alias(c) for c in sums]

    bound = lambda time, turn, sign: F.struct(
        F.col(time).alias("_time"), F.lit(turn).alias("_turn"), F.lit(sign).cast("long").alias("_open")
    )
    # Both bounds come from one pass, as the host lists behind the allocations are costly to expand.
    bounds = allocs.select("*", F.inline(F.array(bound("job_start", 0, 1), bound("job_end", 2, -1)))).select("*", *none)

    # At one instant jobs start first and end last, as both bounds belong to a job.
    lines = lines.select(
        "*", F.col("log_time").alias("_time"), F.lit(1).alias("_turn"), F.lit(0).cast("long").alias("_open"),
        *(F.coalesce(of.cast("long"), F.lit(0)).alias(c) for c, of in zip(sums, measures.values())),
    )
    events = lines.unionByName(bounds, allowMissingColumns=True)
    events = events.withColumn("_day", bucket_of("_time", DEFAULT_BUCKET_SECONDS * MICROS_PER_SECOND))
    running = ["_open", *sums]
    before = Window.partitionBy("_host").orderBy("_before").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(F.col("host").alias("_host"), F.col("_day").alias("_before")).agg(*(F.sum(c).alias(c) for c in running))
    days = days.select("_host", "_before", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in running))
    so_far = Window.partitionBy("host", "_day").orderBy("_time", "_turn").rowsBetween(Window.unboundedPreceding, 0)
    events = events.select("*", *(F.sum(c).over(so_far).alias(f"{c}_now") for c in running))
    events = events.join(days, (F.col("host") == F.col("_host")) & (F.col("_day") == F.col("_before")))
    held = {c: F.col(f"{c}_now") + F.col(f"{c}_before") for c in running}
    is_line = F.col("_turn") == 1
    counts = [(held[c] * (F.col("_turn") - 1)).alias(m) for m, c in zip(measures, sums)]
    counts[0] = F.when(is_line, held["_open"]).otherwise(held["_n_pairs"] * (F.col("_turn") - 1)).alias("n_pairs")
    kept = dict.fromkeys([*logs.columns, *allocs.columns])
    return events.select(*kept, is_line.alias("is_line"), *counts)


def first_lines(logs: DataFrame, allocs: DataFrame) -> DataFrame:
    """Each allocation that holds a log line, with the ``log_time`` of its first one.

    The first line from the start on stands on the same day, or else opens the next
    day that has one.
    """
    lines = logs.filter(F.col("host").isNotNull() & F.col("log_time").isNotNull()).select("host", "log_time")
    allocs = has_interval(allocs.filter(F.col("host").isNotNull()))
    day = bucket_of("_time", DEFAULT_BUCKET_SECONDS * MICROS_PER_SECOND)
    events = lines.withColumn("_time", F.col("log_time")).unionByName(
        allocs.withColumn("_time", F.col("job_start")), allowMissingColumns=True
    ).withColumn("_day", day)
    days = events.groupBy(F.col("host").alias("_host"), F.col("_day").alias("_before")).agg(F.min("log_time").alias("_first"))
    later = Window.partitionBy("_host").orderBy(F.desc("_before")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_host", "_before", F.min("_first").over(later).alias("_later"))
    rest = Window.partitionBy("host", "_day").orderBy(F.desc("_time"), F.col("job_start").isNotNull())
    events = events.withColumn("_next", F.min("log_time").over(rest.rowsBetween(Window.unboundedPreceding, 0)))
    found = events.filter("job_start is not null").join(days, (F.col("host") == F.col("_host")) & (F.col("_day") == F.col("_before")))
    found = found.select(*allocs.columns, F.coalesce("_next", "_later").alias("log_time"))
    return found.filter(F.col("log_time") <= F.col("job_end"))


def last_lines(lines: DataFrame, allocs: DataFrame, k: int) -> DataFrame:
    """Each allocation with the ``log_id`` and ``log_time`` of its last ``k`` lines, or all if it has fewer.

    ``lines`` are distinct by ``log_id``, ``allocs`` by ``job_doc_id`` and host.  The lines of a
    host are numbered, and an allocation asks for the last numbers it holds.
    """
    day = bucket_of("log_time", DEFAULT_BUCKET_SECONDS * MICROS_PER_SECOND)
    lines = lines.filter("host is not null and log_time is not null").select("host", "log_time", "log_id", day.alias("_day"))
    earlier = Window.partitionBy("_host").orderBy("_before").rowsBetween(Window.unboundedPreceding, -1)
    days = lines.groupBy(F.col("host").alias("_host"), F.col("_day").alias("_before")).agg(F.count("*").alias("n"))
    days = days.select("_host", "_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_offset"))
    order = Window.partitionBy("host", "_day").orderBy("log_time", F.desc("log_id"))
    numbered = lines.withColumn("_number", F.row_number().over(order)).join(
        days, (F.col("host") == F.col("_host")) & (F.col("_day") == F.col("_before"))
    ).select("host", "log_time", "log_id", (F.col("_number") + F.col("_offset")).alias("_number"))
    bounds = count_pairs(lines.select("host", "log_time"), allocs).filter("not is_line").groupBy("host", "job_doc_id")
    kept = [c for c in allocs.columns if c not in ("host", "job_doc_id")]
    bounds = bounds.agg(*(F.first(c).alias(c) for c in kept), F.max("n_pairs").alias("_to"), (-F.min("n_pairs")).alias("_from"))
    numbers = F.sequence(F.greatest(F.col("_from") + 1, F.col("_to") - (k - 1)), F.col("_to"))
    asked = bounds.filter("_to > _from").select("host", "job_doc_id", *kept, F.explode(numbers).alias("_number"))
    return asked.join(numbered, ["host", "_number"]).drop("_number")


def log_side(logs_env: DataFrame, columns: list[str]) -> DataFrame:
    """Flattened log rows restricted to the columns a job needs."""
    need = list(dict.fromkeys(["host", "log_time", *columns]))
    return spread(log_rows(logs_env).select(*need))


def job_side(jobs_env: DataFrame, columns: list[str], expand=None) -> DataFrame:
    """Job-host allocations restricted to the columns a job needs."""
    jobs = job_rows(jobs_env)
    need = list(dict.fromkeys(["job_start", "job_end", *columns]))
    kwargs = {"expand": expand} if expand is not None else {}
    # A host list takes far longer to expand than to read, so lists are dealt evenly, however the table is split.
    tasks = TASKS_PER_CORE * jobs_env.sparkSession.sparkContext.defaultParallelism
    return allocations(jobs.select(*need, "nodes").repartition(tasks), columns=need, **kwargs)


def matched_pairs(
    logs_env: DataFrame,
    jobs_env: DataFrame,
    log_columns: list[str],
    job_columns: list[str],
    **join_options,
) -> DataFrame:
    """Attribute raw log envelopes to raw job envelopes, keeping the named columns."""
    return attribute(
        log_side(logs_env, log_columns), job_side(jobs_env, job_columns), **join_options
    )


def attribute_logs(logs_env: DataFrame, jobs_env: DataFrame, **join_options) -> DataFrame:
    """Every (log row, job row, host entry) match, duplicates kept."""
    pairs = matched_pairs(logs_env, jobs_env, ["log_id"], ["job_doc_id", "jobid"], **join_options)
    return pairs.select(
        "log_id", "job_doc_id", "jobid", "host", "log_time", "job_start", "job_end"
    )


# Reference SQL (DuckDB) of the matching pairs, after the job and log rows
# common table expressions.
PAIRS_SQL = r"""
pairs AS (
  SELECT l.log_id, l.host, l.log_time, l.severity, l.message, l._index AS log_index, l.index_day,
         a.job_doc_id, a.jobid, a.state, a.exit_code, a.qos, a."partition", a.job_start, a.job_end,
         a.cpu_hours, a.elapsed, a.queue_wait, a.ntasks, a.time_limit, a.total_cpus, a.total_nodes
  FROM log_rows l JOIN job_allocs a
    ON l.host = a.host AND l.log_time >= a.job_start AND l.log_time <= a.job_end
)"""

ATTRIBUTE_LOGS_SQL = f"""WITH {JOB_ROWS_SQL}, {LOG_ROWS_SQL}, {PAIRS_SQL}
SELECT log_id, job_doc_id, jobid, host, log_time, job_start, job_end FROM pairs"""
