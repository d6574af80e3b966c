"""The export queries against a reader that goes through each file character by character."""

import collections
import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from export_parser import scan_export
from joblog.functions.hosts import expand_hosts, expand_hosts_exact, host_list_problem
from joblog.plans import runs
from joblog.plans.features import FEATURE_COLUMNS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def exports(request, data_root):
    files = collections.defaultdict(list)
    data_dir = f"{data_root}/{request.param}"
    for row in pq.read_table(f"{data_dir}/export_lines.parquet").to_pylist():
        files[row["file_name"]].append((row["line_no"], row["line"]))
    return data_dir, {name: (len(lines), scan_export("\n".join(line for _, line in sorted(lines)))) for name, lines in files.items()}


def day(text):
    found = re.search(r"(\d{4})\.(\d{2})\.(\d{2})", text or "")
    return dt.date(*map(int, found.groups())) if found else None


def test_file_summary(spark, exports):
    data_dir, files = exports
    got = {tuple(r) for r in runs.export_file_summary(spark, data_dir).collect()}
    assert got == {
        (name, day(name), n, len(f["records"]), f["pages"], f["empty_pages"], f["truncated"]) for name, (n, f) in files.items()
    }


def test_records_by_day_and_day_mismatch(spark, exports):
    data_dir, files = exports
    records = [(name, r) for name, (_, f) in files.items() for r in f["records"]]
    counts = collections.Counter((day(name), r["_source"].get("host"), r["_source"].get("severity")) for name, r in records)
    assert {tuple(r)[:3]: r.n_records for r in runs.export_records_by_day(spark, data_dir).collect()} == counts
    wrong = runs.export_day_mismatch(spark, data_dir).collect()
    assert all(r.file_day not in (None,) and {r.index_day, r.event_day} != {r.file_day} for r in wrong)
    other_index = {(name, r["_id"]) for name, r in records if day(name) and day(r.get("_index")) != day(name)}
    assert other_index <= {(r.file_name, r.record_id) for r in wrong}


def test_lists_of_absurdly_many_hosts_are_malformed(spark):
    lists = ["arc[0-9999999999]", "arc[1-600000,1-600000]", "arc[999999999999999999]", "arc[7-5,0001]"]
    df = spark.createDataFrame([(x,) for x in lists], "nodes string")
    got = df.select(expand_hosts("nodes").alias("a"), expand_hosts_exact("nodes").alias("b"), host_list_problem("nodes").alias("p")).collect()
    assert [r.p for r in got] == ["malformed", "malformed", None, None]
    assert [r.a for r in got] == [None, None, ["arc999999999999999999"], ["arc0001"]] == [r.b for r in got]


def test_dictionaries_fitted_on_a_sample_keep_all_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    sampled, full = runs.build_features_sampled_dictionary(spark, data_dir), runs.build_features(spark, data_dir)
    labels = [c for c in FEATURE_COLUMNS if c.endswith("_index")]
    assert sampled.columns == FEATURE_COLUMNS
    assert sampled.drop(*labels).exceptAll(full.drop(*labels)).count() == 0 and sampled.count() == full.count()
