import collections
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from export_parser import scan_export
from joblog.operators.failures import failed_job_last_lines, message_pattern
from joblog.plans import profile, runs
from joblog.plans.features import BUILD_FEATURES_SQL
from joblog.sources.schemas import JOB_ENVELOPE, LOG_ENVELOPE
from oracle import assert_same, normalise


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_features_straight_from_broken_exports(spark, data_root, scratch, folder):
    """The exports' complete records, read character by character, take the log table's place."""
    files = collections.defaultdict(list)
    for row in pq.read_table(f"{data_root}/{folder}/export_lines.parquet").to_pylist():
        files[row["file_name"]].append((row["line_no"], row["line"]))
    records = [r for lines in files.values() for r in scan_export("\n".join(line for _, line in sorted(lines)))["records"]]
    fields = ["@timestamp", "host", "severity", "facility", "program", "message"]
    source = pa.struct([(f, pa.string()) for f in fields] + [("tags", pa.list_(pa.string()))])
    rows = [
        {"_id": r["_id"], "_index": r.get("_index"), "_source": {k: r["_source"].get(k) for k in ("@timestamp", "host", "severity")}}
        for r in records
    ]
    table = pa.Table.from_pylist(rows, pa.schema([("_id", pa.string()), ("_index", pa.string()), ("_source", source)]))
    pq.write_table(table, f"{scratch}/log_events.parquet")
    shutil.copy(f"{data_root}/{folder}/slurm_jobs.parquet", scratch)
    assert assert_same(runs.features_from_raw_exports(spark, f"{data_root}/{folder}"), BUILD_FEATURES_SQL, scratch) > 0


def test_cut_off_tails_change_no_feature(spark, scratch):
    # A made-up export with one whole record; the second file is the same with a cut record after it.
    whole = '[\n{"_id": "1", "_source": {"@timestamp": "2025-03-09T10:30:00Z", "host": "n1", "severity": "err"}}'
    jobs = [("j", "slurm-2025.03", {"jobid": 1, "nodes": "n1", "@start": "2025-03-09T10:00:00", "@end": "2025-03-09T11:00:00", "state": "FAILED"})]
    results = []
    for name, text in (("whole", whole + "\n]"), ("cut", whole + ',\n{"_id": "2", "_source": {"@timestamp": "2025-03-09T10:31:00Z", "host": "n1"')):
        folder = f"{scratch}/{name}"
        spark.createDataFrame(jobs, JOB_ENVELOPE).write.parquet(f"{folder}/slurm_jobs.parquet")
        lines = [("a/logstash-2025.03.09.json", i + 1, line) for i, line in enumerate(text.split("\n"))]
        spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{folder}/export_lines.parquet")
        results.append(normalise(runs.features_from_raw_exports(spark, folder).collect()))
    assert results[0] == results[1] and len(results[0]) == 1


def test_message_patterns(spark):
    trace = "".join(f"  at frame{i} in run\n" for i in range(30_000))
    cases = {
        "Job 12 on arc0011": "Job # on #",
        "é7x naïve 0x1F, v2_b": "é# naïve #, #_b",
        "a1\nb2\n\n\nc\nc": "#\n\nc",
        "same\r\nsame\r\nlast": "same\r\nlast",
        f"oops\n{trace}end": "oops\n  at # in run\nend",
        "x" * 300_000: "x" * 300_000,
        "": "",
        None: None,
    }
    df = spark.createDataFrame([(m, p) for m, p in cases.items()], "message string, expected string")
    for row in df.select("expected", message_pattern("message").alias("got")).collect():
        assert row.got == row.expected


def test_last_lines_of_a_failed_job(spark):
    # Made-up: one failed job that lists its host twice, one that completed.
    job = lambda i, state: (i, "slurm-2025.03", {"jobid": 1, "nodes": "n[1,1]", "@start": "2025-03-09T10:00:00", "@end": "2025-03-09T11:00:00", "state": state})
    log = lambda i, minute: (i, "logstash-2025.03.09", {"@timestamp": f"2025-03-09T10:{minute}:00.500Z", "host": "n0001", "message": f"m{i}\n"})
    jobs = spark.createDataFrame([job("f", " failed"), job("f", " failed"), job("c", "COMPLETED")], JOB_ENVELOPE)
    logs = [log("b", "30"), log("a", "30"), log("z", "59"), log("z", "59"), log("y", "10")]
    got = failed_job_last_lines(spark.createDataFrame(logs, LOG_ENVELOPE), jobs, k=3).orderBy("rank").collect()
    assert [(r.rank, r.log_id, r.seconds_before_end, r.message) for r in got] == [(1, "z", 59.5, "mz\n"), (2, "a", 1799.5, "ma\n"), (3, "b", 1799.5, "mb\n")]


def test_label_drift_of_hand_written_weeks(spark):
    # Made-up: half the base lines are errors; the first week has only errors, the second a new label.
    job = ("j", "slurm-2025.02", {"jobid": 1, "nodes": "n1", "@start": "2025-02-01T00:00:00", "@end": "2025-03-31T00:00:00"})
    log = lambda day, severity: ("l", "logstash", {"@timestamp": f"{day}T12:00:00Z", "host": "n1", "severity": severity})
    logs = [log("2025-02-10", "err"), log("2025-02-28", None), log("2025-03-01", "err"), log("2025-03-02", "err"), log("2025-03-03", "ERR"), log("2025-03-09", None)]
    env = spark.createDataFrame(logs, LOG_ENVELOPE), spark.createDataFrame([job], JOB_ENVELOPE)
    weeks = lambda cutoff: {str(r.week_start): (r.n_rows, r.distance, r.unseen_share) for r in profile.label_drift_by_week(*env, cutoff).collect() if r.column_name == "severity"}
    assert weeks("2025-03-01") == {"2025-02-24": (2, 0.5, 0.0), "2025-03-03": (2, 0.5, 0.5)}
    assert set(weeks("2025-01-01").values()) == {(1, None, 1.0), (3, None, 1.0), (2, None, 1.0)}


def test_profile_and_preview_of_written_tables(spark, data_root, scratch, capsys):
    features = runs.build_features(spark, f"{data_root}/sf0.001")
    features.limit(0).write.parquet(f"{scratch}/empty")
    empty = runs.feature_table_profile(spark, None, path=f"{scratch}/empty").collect()
    assert len(empty) == 20 and all((r.n_rows, r.n_nulls, r.n_distinct, r.mean_value) == (0, 0, 0, None) for r in empty)
    features.limit(7).write.parquet(f"{scratch}/seven")
    some = runs.preview_feature_table(spark, None, n=5, path=f"{scratch}/seven")
    assert "state_index: double" in capsys.readouterr().out
    assert some.count() == 5 and some.exceptAll(features).count() == 0
    assert runs.preview_feature_table(spark, None, path=f"{scratch}/seven").count() == 7


def test_feature_rows_are_looked_at_without_being_written(spark, data_root, monkeypatch):
    data_dir = f"{data_root}/odd"
    table = runs.build_features(spark, data_dir)
    wanted = {r.column_name: r for r in profile.feature_table_profile(table).collect()}
    rows, dicts = runs._training_rows(spark, data_dir, ["log_id", "job_doc_id"])
    inputs = runs.mdl.assemble_model_inputs(rows).select("log_id", "job_doc_id", "jobid", "is_test", "label", "features")

    def written(*args, **kwargs):
        raise AssertionError("the feature table was written")

    monkeypatch.setattr(runs.feat, "build_features", written)
    got = {r.column_name: r for r in runs.feature_table_profile(spark, data_dir).collect()}
    assert got.keys() == wanted.keys()
    for name, row in got.items():
        assert row[:-1] == wanted[name][:-1] and row.mean_value == pytest.approx(wanted[name].mean_value)
    some = runs.preview_feature_table(spark, data_dir, n=30)
    assert some.columns == table.columns and some.exceptAll(table).count() == 0 and some.count() == 30
    assembled = runs.assemble_model_inputs(spark, data_dir)
    assert assembled.select("row_id").distinct().count() == rows.count()
    count = lambda df: collections.Counter(map(str, df.collect()))
    assert count(assembled.drop("row_id")) == count(inputs)


def test_run_logs_from_a_folder(spark, scratch):
    # Made-up driver logs: one that ended, one that failed, one without text.
    texts = {
        "speed_up_analizes_8_3.log": "WARN x\nTime to process all files: 12.5 seconds\n  \n",
        "speed_up_analizes_16_1.log": "b\na\nkilled \n\n",
        "slurm-1.out": "\n",
    }
    os.makedirs(f"{scratch}/logs")
    for name, text in texts.items():
        with open(f"{scratch}/logs/{name}", "w") as file:
            file.write(text)
    got = sorted(tuple(r) for r in runs.benchmark_run_outcomes(spark, None, folder=f"{scratch}/logs").collect())
    assert got == [
        ("slurm-1.out", None, None, 1, 0, None),
        ("speed_up_analizes_16_1.log", 16, 1, 4, 0, "killed "),
        ("speed_up_analizes_8_3.log", 8, 3, 3, 1, "Time to process all files: 12.5 seconds"),
    ]


def test_run_outcomes_agree_with_the_timing_report(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    outcomes = runs.benchmark_run_outcomes(spark, data_dir).filter("nodes_number is not null")
    assert outcomes.agg({"n_timing_lines": "sum"}).first()[0] == runs.timing_report(spark, data_dir).agg({"count": "sum"}).first()[0]
