import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from joblog.operators.attribution import attribute, attribute_logs, count_pairs, job_side
from joblog.operators.jobs import allocations, job_rows
from joblog.operators.logs import log_rows
from joblog.plans.features import build_features
from joblog.sources.schemas import JOB_ENVELOPE, LOG_ENVELOPE
from joblog.sources.tables import read_jobs, read_logs


def _job(i, nodes, start, end, state="COMPLETED"):
    return (f"j{i}", "slurm-2025.03", {"jobid": i, "nodes": nodes, "@start": start, "@end": end, "state": state})


def _log(i, host, ts, severity="info"):
    return (f"l{i}", "logstash-2025.03.09", {"@timestamp": ts, "host": host, "severity": severity})


@pytest.fixture
def interval_case(spark):
    # Made-up jobs on a Sunday: A on two hosts, B overlapping A on one, C with
    # a null end, D crossing midnight.
    jobs = [
        _job(1, "cna[0001-0002]", "2025-03-09T10:00:00", "2025-03-09T11:00:00"),
        _job(2, "cna0002", "2025-03-09T10:30:00", "2025-03-09T12:00:00"),
        _job(3, "cna0003", "2025-03-09T10:00:00", None),
        _job(4, "cna0004", "2025-03-09T23:00:00", "2025-03-10T01:00:00"),
    ]
    logs = [
        _log(1, "cna0001", "2025-03-09T10:00:00Z"),
        _log(2, "cna0001", "2025-03-09T11:00:00Z"),
        _log(3, "cna0001", "2025-03-09T11:00:00.001Z"),
        _log(4, "cna0002", "2025-03-09T10:45:00Z"),
        _log(5, "cna0003", "2025-03-09T10:15:00Z"),
        _log(6, "cna0009", "2025-03-09T10:15:00Z"),
        _log(7, "CNA0001", "2025-03-09T10:15:00Z"),
        _log(8, "cna0001", "Unknown"),
        _log(9, "cna0004", "2025-03-10T00:30:00+01:00"),
        _log(10, "cna0004", "2025-03-10T00:30:00Z"),
        _log(10, "cna0004", "2025-03-10T00:30:00Z"),
    ]
    return spark.createDataFrame(logs, LOG_ENVELOPE), spark.createDataFrame(jobs, JOB_ENVELOPE)


EXPECTED = sorted(
    [("l1", "j1"), ("l2", "j1"), ("l4", "j1"), ("l4", "j2"), ("l9", "j4"), ("l10", "j4"), ("l10", "j4")]
)


@pytest.mark.parametrize("strategy", ["auto", "broadcast", "shuffle"])
@pytest.mark.parametrize("bucket_seconds", [3600, 86400, 7 * 86400])
def test_interval_rules_and_strategies_agree(interval_case, strategy, bucket_seconds):
    logs, jobs = interval_case
    got = attribute_logs(logs, jobs, strategy=strategy, bucket_seconds=bucket_seconds)
    assert sorted((r.log_id, r.job_doc_id) for r in got.collect()) == EXPECTED


def test_semi_and_anti(interval_case):
    logs, jobs = interval_case
    left = log_rows(logs).select("log_id", "host", "log_time")
    allocs = allocations(job_rows(jobs), columns=["job_doc_id", "job_start", "job_end"])
    semi = {r.log_id for r in attribute(left, allocs, how="left_semi").collect()}
    anti = {r.log_id for r in attribute(left, allocs, how="left_anti").collect()}
    assert semi == {"l1", "l2", "l4", "l9", "l10"}
    assert anti == {"l3", "l5", "l6", "l7"}


def test_plan_has_no_python_or_cartesian(spark, sf001):
    pairs = attribute_logs(
        read_logs(spark, f"{sf001}/log_events.parquet"), read_jobs(spark, f"{sf001}/slurm_jobs.parquet")
    )
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_nested_fields_are_pruned(spark, sf001):
    pairs = attribute_logs(
        read_logs(spark, f"{sf001}/log_events.parquet"), read_jobs(spark, f"{sf001}/slurm_jobs.parquet")
    )
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "message" not in plan and "job_name" not in plan


def test_skewed_host_is_split_over_buckets(spark):
    # A made-up hot host writing a line every minute for ten days, in one job.
    jobs = spark.createDataFrame([_job(1, "hot0001", "2025-03-01T00:00:00", "2025-03-11T00:00:00")], JOB_ENVELOPE)
    start = dt.datetime(2025, 3, 1)
    logs = spark.createDataFrame(
        [_log(i, "hot0001", (start + dt.timedelta(minutes=i)).isoformat() + "Z") for i in range(14400)],
        LOG_ENVELOPE,
    )
    pairs = attribute_logs(logs, jobs, strategy="shuffle")
    assert pairs.count() == 14400
    keys = pairs.select(F.floor(F.unix_seconds("log_time") / 86400).alias("b")).distinct().count()
    assert keys == 10


def test_shuffle_path_is_a_sort_merge_join_on_host_and_bucket(spark, sf001):
    pairs = attribute_logs(
        read_logs(spark, f"{sf001}/log_events.parquet"),
        read_jobs(spark, f"{sf001}/slurm_jobs.parquet"),
        strategy="shuffle",
    )
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert "_bucket" in plan and "PushedFilters: [IsNotNull(_source.host)]" in plan


def test_host_recovery_time_across_days(spark):
    from joblog.operators.intervals import host_recovery_time

    # Made-up jobs: arc0001 fails and completes the same day, arc0002
    # completes three days later (with a completion before the failure to
    # ignore), arc0003 never completes again.
    jobs = spark.createDataFrame(
        [
            _job(1, "arc[1-3]", "2025-03-01T00:00:00", "2025-03-01T10:00:00", "NODE_FAIL"),
            _job(2, "arc0001", "2025-03-01T10:30:00", "2025-03-01T12:00:00"),
            _job(3, "arc0002", "2025-02-28T00:00:00", "2025-03-01T09:00:00"),
            _job(4, "arc0002", "2025-03-04T01:00:00", "2025-03-04T06:00:00"),
            _job(5, "arc0002", "2025-03-05T01:00:00", "2025-03-05T06:00:00"),
        ],
        JOB_ENVELOPE,
    )
    rows = {r.host: r for r in host_recovery_time(jobs).collect()}
    assert rows["arc0001"].recovery_seconds == 2 * 3600
    assert rows["arc0002"].recovery_seconds == (3 * 24 - 4) * 3600
    assert rows["arc0003"].next_completed_end is None and rows["arc0003"].recovery_seconds is None


def test_pairs_are_counted_without_forming_them(spark):
    at = lambda text: dt.datetime.fromisoformat(text)
    lines = [("a", at(f"2025-02-0{d} {h:02}:00:00"), s) for d in (1, 2, 3) for h, s in ((0, "err"), (12, "info"), (12, None), (23, "err"))]
    logs = spark.createDataFrame(lines + [("b", at("2025-02-01 05:00:00"), "err"), (None, at("2025-02-01 05:00:00"), "err"), ("a", None, "err")], "host string, log_time timestamp, severity string")
    spans = [("2025-02-01 00:00:00", "2025-02-03 23:00:00"), ("2025-02-01 12:00:00", "2025-02-01 12:00:00"), ("2025-02-02 12:00:01", "2025-02-03 00:00:00"), ("2025-02-03 00:00:00", "2025-02-01 00:00:00")]
    allocs = spark.createDataFrame([(h, k, at(s), at(e)) for h in ("a", "b", "c") for k, (s, e) in enumerate(spans)], "host string, job int, job_start timestamp, job_end timestamp")
    pairs = attribute(logs, allocs)
    counted = count_pairs(logs, allocs, n_errors=F.col("severity") == "err")
    of_jobs = counted.filter("not is_line").groupBy("host", "job").agg(F.sum("n_pairs").alias("n"), F.sum("n_errors").alias("e"))
    expected = pairs.groupBy("host", "job").agg(F.count("*").alias("n"), F.count_if(F.col("severity") == "err").alias("e"))
    assert sorted(of_jobs.filter("n > 0").collect()) == sorted(expected.collect())
    by_severity = lambda rows, n: {r["severity"]: r["n"] for r in rows.groupBy("severity").agg(n.alias("n")).collect()}
    assert by_severity(counted.filter("is_line"), F.sum("n_pairs")) == by_severity(pairs, F.count("*"))
    shuffled = attribute(logs, allocs, strategy="shuffle")
    assert sorted(map(str, shuffled.select(pairs.columns).collect())) == sorted(map(str, pairs.collect()))


def test_feature_pairs_are_written_once(spark, sf001, scratch):
    logs_env, jobs_env = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("log_events", "slurm_jobs"))
    table, _ = build_features(logs_env, jobs_env, output=scratch)
    assert sorted(os.listdir(scratch)) == ["_dictionaries", "features"]
    assert len(table.inputFiles()) == 128


def test_host_lists_are_expanded_by_all_tasks(spark, data_root):
    jobs = read_jobs(spark, f"{data_root}/sf0.001/slurm_jobs.parquet").coalesce(1)
    assert job_side(jobs, []).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
