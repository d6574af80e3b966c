import datetime as dt

import pytest
from pyspark.sql import functions as F

from joblog.functions.hosts import expand_hosts, expand_hosts_exact, host_list_problem
from joblog.functions.labels import host_spelling_key, mentioned_jobid, normalise_severity, normalise_state
from joblog.functions.times import calendar_parts, parse_job_time, parse_log_time, utc_date

HOST_CASES = [
    ("cna[0003-0005,0010]", ["cna0003", "cna0004", "cna0005", "cna0010"], "cna0003 cna0004 cna0005 cna0010"),
    ("gnx502", ["gnx502"], "gnx502"),
    ("cna[5]", ["cna0005"], "cna5"),
    ("cna[9999-10000]", ["cna9999", "cna10000"], "cna9999 cna10000"),
    ("cna[0001,0001]", ["cna0001", "cna0001"], "cna0001 cna0001"),
    ("cna[0005-0003]", [], ""),
    ("", [""], None),
    ("r1n[01-02]", ["r1n[01-02]"], None),
    ("gnx[501-502]", ["gnx0501", "gnx0502"], "gnx501 gnx502"),
    ("cna[0001-0002],cnx[0007]", ["cna0001", "cna0002"], "cna0001 cna0002 cnx0007"),
    ("cna0001,cna0002", ["cna0001,cna0002"], "cna0001 cna0002"),
    (None, None, None),
    ("cna[1,,2]", None, None),
    ("cna[1-]", None, None),
    ("cna[1-2-3]", None, None),
    ("arc[0029-0030]x", ["arc0029", "arc0030"], "arc0029 arc0030"),
    (" arc[0026-0027]", [" arc[0026-0027]"], "arc0026 arc0027"),
    ("ARC[0024-0025]", ["ARC0024", "ARC0025"], "ARC0024 ARC0025"),
    ("None assigned", ["None assigned"], None),
]


def test_expand_hosts_cases(spark):
    df = spark.createDataFrame([(n,) for n, _, _ in HOST_CASES], "nodes string")
    got = df.select("nodes", expand_hosts(F.col("nodes")).alias("h")).collect()
    for row, (_, want, _) in zip(got, HOST_CASES):
        assert row["h"] == want, row["nodes"]


def test_expand_hosts_exact_cases(spark):
    df = spark.createDataFrame([(n,) for n, _, _ in HOST_CASES], "nodes string")
    got = df.select("nodes", expand_hosts_exact(F.col("nodes")).alias("h")).collect()
    for row, (nodes, _, want) in zip(got, HOST_CASES):
        if nodes == "" or nodes == "r1n[01-02]":
            continue
        expected = None if want is None else (want.split(" ") if want else [])
        assert row["h"] == expected, nodes


def test_host_list_problem(spark):
    rows = [("cna[1,,2]",), ("cna[0005-0003]",), (None,), ("arc0001",), ("cna[1-2]",)]
    got = spark.createDataFrame(rows, "nodes string").select(host_list_problem("nodes")).collect()
    assert [r[0] for r in got] == ["malformed", "empty", "null", None, None]


def test_log_time_parsing_is_zone_independent(spark):
    values = [
        "2025-02-06T18:58:44.729Z",
        "2025-02-06T18:58:44+01:00",
        "2025-02-06T18:58:44Z",
        "2025-02-06T18:58:44",
        "Unknown",
        "",
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(F.unix_micros(parse_log_time("s")).alias("us")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.us for r in got] == [1738868324729000, 1738864724000000, 1738868324000000, None, None, None, None]


def test_job_time_parsing(spark):
    values = ["2025-03-09T10:00:00", "09/03/2025 10:00:00", "Unknown", None, "2025-03-09T10:00:00Z"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(F.unix_micros(parse_job_time("s")).alias("us")).collect()
    assert [r.us for r in got] == [1741514400000000, None, None, None, None]


def test_calendar_parts_in_utc(spark):
    df = spark.createDataFrame([("2025-03-09T23:30:05.900+00:00",)], "s string").select(
        parse_log_time("s").alias("t")
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(*calendar_parts("t"), utc_date("t").alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.year, row.month, row.day, row.day_of_week, row.hour, row.minute, row.second) == (
        2025, 3, 9, 1, 23, 30, 5,
    )
    assert row.d == dt.date(2025, 3, 9)


@pytest.mark.parametrize(
    "raw,want",
    [("ERROR", "err"), (" warn ", "warning"), ("Info", "info"), (None, None), ("crit", "crit")],
)
def test_normalise_severity(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "s string").select(normalise_severity("s")).first()[0]
    assert got == want


def test_normalise_state_and_mentions(spark):
    rows = [("CANCELLED by 123", "launch task StepId=10002129.39 from job 5"), (" completed ", "JOB 77 ON x"), (None, "nothing")]
    df = spark.createDataFrame(rows, "state string, message string")
    got = df.select(normalise_state("state"), mentioned_jobid("message")).collect()
    assert [tuple(r) for r in got] == [("CANCELLED", 10002129), ("COMPLETED", 77), (None, None)]


def test_host_spelling_key(spark):
    rows = [("gfx0516",), ("GFX516.hpc.internal ",), ("arc1000",), ("arc0000",)]
    got = spark.createDataFrame(rows, "h string").select(host_spelling_key("h")).collect()
    assert [r[0] for r in got] == ["gfx516", "gfx516", "arc1000", "arc0"]


def test_all_groups_with_padding(spark):
    df = spark.createDataFrame([("gfx[501-502],arc7",)], "nodes string")
    got = df.select(expand_hosts("nodes", pad=4, all_groups=True), expand_hosts("nodes", pad=None, all_groups=True)).first()
    assert got[0] == ["gfx0501", "gfx0502", "arc7"] and got[1] == ["gfx501", "gfx502", "arc7"]


def test_oversized_numbers_give_null_not_errors(spark):
    # Made-up messages and names with numbers too large for their types.
    rows = [("job 123456789012345678901234 failed", "speed_up_analizes_99999999999_1.log", "99999999999:0")]
    df = spark.createDataFrame(rows, "message string, file_name string, exit_code string")
    from joblog.operators.jobs import exit_code_breakdown
    from joblog.operators.timings import run_timings

    assert df.select(mentioned_jobid("message")).first()[0] is None
    lines = df.select("file_name", F.lit(1).alias("line_no"), F.lit("Time to process all files: 5 seconds").alias("line"))
    assert run_timings(lines).first().nodes_number is None
    jobs = df.select(
        F.lit(1).cast("long").alias("jobid"), F.lit("j").alias("job_doc_id"), F.lit(None).cast("timestamp").alias("job_start"),
        F.lit("COMPLETED").alias("state"), F.lit("p").alias("partition"), "exit_code",
    )
    assert exit_code_breakdown(jobs).first().exit_status is None
