import random
from functools import reduce

import pytest

from joblog.operators.attribution import ATTRIBUTE_LOGS_SQL, attribute_logs
from joblog.plans import runs
from joblog.sources.schemas import JOB_ENVELOPE, LOG_ENVELOPE
from oracle import assert_same

# Made-up pieces: two job months and three log days on one host.
JOBS = {
    "slurm-2025.02": [("a", "n1", "2025-02-28T20:00:00", "2025-03-01T02:00:00")],
    "slurm-2025.03": [("b", "n1", "2025-03-01T01:00:00", "2025-03-01T03:00:00"), ("b", "n1", "2025-03-01T01:00:00", "2025-03-01T03:00:00")],
}
LOGS = {
    "logstash-2025.02.28": [("1", "2025-02-28T21:00:00Z"), ("2", "Unknown")],
    "logstash-2025.03.01": [("3", "2025-03-01T01:30:00Z"), ("4", "2025-03-01T09:00:00Z")],
    "logstash-2025.03.02": [("5", "2025-03-01T00:30:00Z")],
}


def piece(spark, name, rows):
    if name in JOBS:
        return spark.createDataFrame([(i, name, {"jobid": 1, "nodes": n, "@start": s, "@end": e}) for i, n, s, e in rows], JOB_ENVELOPE)
    return spark.createDataFrame([(i, name, {"@timestamp": t, "host": "n1"}) for i, t in rows], LOG_ENVELOPE)


def deliver(spark, table, name, rows):
    (table.add_jobs if name in JOBS else table.add_logs)(piece(spark, name, rows), [name])


def rows_of(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(runs.attribute_growing_exports(spark, data_dir), ATTRIBUTE_LOGS_SQL, data_dir)
