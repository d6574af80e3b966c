"""Reports on attributed lines, on small rows made up for the tests."""

import pytest

from joblog.operators import attribution, failures, job_logs
from joblog.operators.job_logs import severity_shift_before_end
from joblog.plans import features, runs
from joblog.sources.schemas import JOB_ENVELOPE, LOG_ENVELOPE


def test_severity_shift_counts_each_line_once(spark):
    job = {"jobid": 1, "nodes": "cna0001", "@start": "2025-03-09T10:00:00", "@end": "2025-03-09T11:40:00", "state": "FAILED"}
    short = {**job, "jobid": 2, "nodes": "cna0002", "@end": "2025-03-09T10:00:00"}
    jobs = spark.createDataFrame([("j1", "slurm-2025.03", job), ("j2", "slurm-2025.03", short)], JOB_ENVELOPE)
    lines = [
        ("a", "cna0001", "10:10:00", "info"),
        ("b", "cna0001", "11:29:59.999999", "err"),
        ("b", "cna0001", "11:29:59.999999", "err"),
        ("c", "cna0001", "11:30:00", "crit"),
        ("d", "cna0002", "10:00:00", None),
    ]
    logs = spark.createDataFrame(
        [(i, "logstash-2025.03.09", {"@timestamp": f"2025-03-09T{t}Z", "host": h, "severity": s}) for i, h, t, s in lines],
        LOG_ENVELOPE,
    )
    got = sorted(tuple(r) for r in severity_shift_before_end(logs, jobs).collect())
    assert got == [
        ("j1", 1, "FAILED", 2, 1, 1, 1, 0.5, 1.0, 0.5),
        ("j2", 2, "FAILED", 0, 0, 1, 0, None, 0.0, None),
    ]


@pytest.mark.parametrize(
    "query",
    [
        "severity_shift_before_end",
        "failed_job_last_lines",
        "label_drift_by_week",
        "first_error_offset",
        "jobs_without_logs",
        "state_class_count",
        "mentioned_job_consistency",
        "state_classes",
    ],
)
def test_no_pairs_are_formed(spark, sf001, monkeypatch, query):
    def fail(*args, **options):
        raise AssertionError("a busy host has far more pairs than log lines")

    for module in (attribution, failures, features, job_logs):
        monkeypatch.setattr(module, "attribute", fail)
    assert getattr(runs, query)(spark, sf001).count() > 0


def test_state_classes_need_no_counts(spark, monkeypatch):
    # Made-up jobs: one of them, with a state of its own, holds no log line.
    job = lambda i, node, state: (f"j{i}", "slurm-2025.03", {"jobid": i, "nodes": node, "@start": "2025-03-09T10:00:00", "@end": "2025-03-09T11:00:00", "state": state})
    jobs = spark.createDataFrame([job(1, "n1", "FAILED"), job(2, "n1", None), job(3, "n2", "TIMEOUT")], JOB_ENVELOPE)
    line = {"@timestamp": "2025-03-09T10:30:00Z", "host": "n1"}
    logs = spark.createDataFrame([("a", "logstash-2025.03.09", line)], LOG_ENVELOPE)
    counted = features.state_class_distribution(logs, jobs).select("state_index").collect()
    monkeypatch.delattr(features, "count_pairs")
    got = features.state_classes(logs, jobs).collect()
    assert sorted(got) == sorted(counted) == [(0.0,), (1.0,)]


def test_dictionaries_of_a_sample_form_no_pairs(spark, sf001, monkeypatch):
    monkeypatch.delattr(features, "attribute")
    fitted = features.pair_dictionaries(runs._logs_env(spark, sf001), runs._jobs_env(spark, sf001), fraction=0.01)
    assert {r.column_name for r in fitted.collect()} == {"severity", "state", "exit_code", "qos"}
