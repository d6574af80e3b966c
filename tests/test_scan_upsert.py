import random

from joblog.operators.jobs import job_rows
from joblog.operators.upsert import job_table_view, merge_latest
from joblog.sources.schemas import JOB_ENVELOPE


def _job(doc, jobid, start, state):
    return (doc, "slurm-2025.03", {"jobid": jobid, "nodes": "arc0001", "@start": start, "@end": None, "state": state})


def test_merge_is_idempotent_and_order_free(spark):
    # Made-up records: job 1 requeued (a later attempt wins), job 2 with a
    # null start, a re-export of the same document, and a null job id.
    batches = [
        [_job("a", 1, "2025-03-01T00:00:00", "REQUEUED"), _job("n", None, None, "PENDING")],
        [_job("b", 1, "2025-03-02T00:00:00", "COMPLETED"), _job("c", 2, None, "PENDING")],
        [_job("d", 2, "Unknown", "FAILED"), _job("a", 1, "2025-03-01T00:00:00", "REQUEUED")],
    ]

    def run(order):
        table = None
        for i in order:
            table = merge_latest(table, job_rows(spark.createDataFrame(batches[i], JOB_ENVELOPE)))
            table = spark.createDataFrame(table.collect(), table.schema)
        return sorted(tuple(r) for r in job_table_view(table).select("jobid", "job_doc_id", "n_records", "state").collect())

    forward = run([0, 1, 2])
    assert forward == [(1, "b", 2, "COMPLETED"), (2, "d", 2, "FAILED")]
    assert run([2, 1, 0]) == forward
    assert run([0, 1, 2, 2, 1]) == forward
