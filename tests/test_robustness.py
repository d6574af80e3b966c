"""Inputs that once broke jobs or lost rows; all of them are made up."""

from pyspark.sql import functions as F

from joblog.functions.times import parse_log_time
from joblog.plans import features
from joblog.sources.schemas import JOB_ENVELOPE, LOG_ENVELOPE


def test_instants_keep_microseconds_of_longer_fractions(spark):
    rows = spark.createDataFrame([("2025-03-01T10:00:44.123456789Z",), ("2025-03-01T10:00:44.5+01:00",)], "t string")
    micros = [r[0] for r in rows.select(F.unix_micros(parse_log_time("t"))).collect()]
    assert micros == [1740823244123456, 1740819644500000]


def test_a_day_run_again_without_pairs_is_emptied(spark, scratch):
    line = {"@timestamp": "2025-03-09T10:00:00Z", "host": "arc0001", "severity": "err"}
    logs = spark.createDataFrame([("e1", "logstash-2025.03.09", line), ("e2", "logstash-2025.03.10", line)], LOG_ENVELOPE)
    job = {"jobid": 7, "nodes": "arc0001", "@start": "2025-03-09T09:00:00", "@end": "2025-03-09T11:00:00", "state": "FAILED"}
    jobs = spark.createDataFrame([("j1", "slurm-2025.03", job)], JOB_ENVELOPE)
    features.incremental_feature_days(logs, jobs, scratch)
    assert features.read_feature_days(spark, scratch).count() == 2
    features.incremental_feature_days(logs, jobs.limit(0), scratch, days=["2025-03-09"])
    assert [r.log_id for r in features.read_feature_days(spark, scratch).collect()] == ["e2"]
