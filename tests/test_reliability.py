"""Outages, survival curves and host histories on small made-up job records."""

import pytest

from joblog.operators import reliability
from joblog.sources.schemas import JOB_ENVELOPE, LOG_ENVELOPE


@pytest.fixture(scope="module")
def make_jobs(spark):
    """Job records from (id, hosts, start, end, state), the times as minutes of one day or None."""
    clock = lambda m: None if m is None else f"2025-03-09T{m // 60:02d}:{m % 60:02d}:00"

    def make(*rows, partition="p"):
        jobs = [
            (i, "slurm-2025.03", {"jobid": 1, "nodes": nodes, "@start": clock(a), "@end": clock(b), "state": state, "partition": partition})
            for i, nodes, a, b, state in rows
        ]
        return spark.createDataFrame(jobs, JOB_ENVELOPE)

    return make


def test_survival_counts_jobs_that_end_well_as_at_risk_until_then(make_jobs):
    rows = [("a", "n1", 0, 1, "FAILED"), ("b", "n1", 0, 2, "COMPLETED"), ("c", None, 0, 3, " node_fail"), ("d", "n1", 0, 4, None)]
    curve = reliability.time_to_failure_curve(make_jobs(*rows, rows[0], ("e", "n1", 5, 4, "FAILED"), partition=None)).collect()
    assert [(r.partition, r.run_seconds, r.n_at_risk, r.n_failed) for r in curve] == [(None, 60, 4, 1), (None, 180, 2, 1)]
    assert [r.survival for r in curve] == pytest.approx([0.75, 0.375])


def test_chain_of_hosts_and_times_is_one_incident(make_jobs):
    chain = [(f"j{i:02d}", f"n[{i}-{i + 1}]", 0, 20 * i, "NODE_FAIL" if i % 2 else "FAILED") for i in range(30)]
    apart = [("x", "n5", 0, 700, "TIMEOUT"), ("y", "n5", 0, 731, "TIMEOUT"), ("z", "n5", 0, 101, "COMPLETED"), ("w", None, 0, 100, "FAILED")]
    jobs = make_jobs(*chain, *apart, chain[3])
    members = {r.job_doc_id: r.incident_id for r in reliability.incident_members(jobs).collect()}
    assert members == {**{c[0]: "j00" for c in chain}, "x": "x", "y": "y"}
    found = {r.incident_id: r for r in reliability.failure_incidents(jobs, reliability.incident_members(jobs)).collect()}
    assert (found["j00"].n_jobs, found["j00"].n_node_fail, found["j00"].n_hosts) == (30, 15, 31)
    assert len(set(r.incident_id for r in reliability.incident_members(jobs, gap_minutes=31).collect())) == 2


def test_history_holds_nothing_from_the_start_on_and_not_the_job_itself(spark, make_jobs):
    jobs = make_jobs(
        ("old", "n0001", 0, 10, "FAILED"),
        ("good", "n[1,1]", 0, 20, "COMPLETED"),
        ("odd", "n0001", 60, 30, "FAILED"),  # ends before it starts
        ("new", "n[1-2]", 60, None, "NODE_FAIL"),
        ("late", "n0001", 0, 60, "FAILED"),
    )
    log = lambda i, time, severity="err": (i, "logstash-2025.03.09", {"@timestamp": f"2025-03-09T{time}Z", "host": "n0001", "severity": severity})
    logs = [log("a", "00:59:59.999"), log("a", "00:59:59.999"), log("b", "01:00:00"), log("c", "00:30:00", "info")]
    found = reliability.failure_history_at_start(spark.createDataFrame(logs, LOG_ENVELOPE), jobs)
    got = {r.job_doc_id: tuple(r)[2:] for r in found.collect()}
    assert got["new"] == (3, 2, pytest.approx(2 / 3), 1800, 1, True)
    assert got["odd"] == (2, 1, 0.5, 3000, 1, True)
    assert got["old"] == (0, 0, None, None, 0, True) and got["good"][-1] is False


def test_empty_tables(spark, make_jobs):
    none = make_jobs(("a", "n1", 0, 1, "FAILED")).limit(0)
    logs = spark.createDataFrame([], LOG_ENVELOPE)
    assert reliability.time_to_failure_curve(none).isEmpty()
    assert reliability.incident_members(none).isEmpty()
    assert reliability.failure_history_at_start(logs, none).isEmpty()
