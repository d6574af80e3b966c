import glob
import math

from joblog.operators.timings import (
    read_timings,
    run_timings,
    speedup_by_nodes,
    timing_stats,
    unrecognised_run_logs,
    write_timings,
)

# Invented run times, not measurements.
RUNS = [(2, 0, "100.0"), (2, 1, "110"), (2, 2, "120.0"), (4, 0, "50.0"), (4, 1, "60.0"), (8, 0, "44.0")]


def _lines(spark):
    rows = []
    for n, r, t in RUNS:
        name = f"speed_up_analizes_{n}_{r}.log"
        rows += [(name, 1, "WARN something"), (name, 2, f"Time to process all files: {t} seconds")]
    rows += [("speed_up_analizes_16_0.log", 1, "failed run")]
    rows += [("slurm-40012.out", 1, "Time to process all files: 5.5 seconds")]
    rows += [("speed-up-analizes_8_3.log", 1, "Time to process all files: 7 seconds")]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_statistics_and_round_trip(spark, scratch):
    runs = run_timings(_lines(spark))
    write_timings(runs, f"{scratch}/t")
    text = open(glob.glob(f"{scratch}/t/*.csv")[0]).read().splitlines()
    assert text[0] == "nodes_number;run_number;time;"
    assert all(line.endswith(";") for line in text)
    stats = {r.nodes_number: r for r in timing_stats(read_timings(spark, f"{scratch}/t")).collect()}
    assert (stats[2].mean, stats[2].std, stats[2].min, stats[2].max, stats[2]["count"]) == (110.0, 10.0, 100.0, 120.0, 3)
    assert math.isclose(stats[4].std, 7.0710678, rel_tol=1e-6) and stats[8].std is None
    assert sorted(stats) == [2, 4, 8]


def test_unrecognised_and_speedup(spark):
    lines = _lines(spark)
    bad = {r.file_name: r.n_timing_lines for r in unrecognised_run_logs(lines).collect()}
    assert bad == {"slurm-40012.out": 1, "speed-up-analizes_8_3.log": 1}
    rows = speedup_by_nodes(run_timings(lines)).collect()
    assert [r.nodes_number for r in rows] == [2, 4, 8]
    assert (rows[0].speedup, rows[0].efficiency) == (1.0, 1.0)
    assert math.isclose(rows[1].speedup, 2.0) and math.isclose(rows[1].efficiency, 1.0)
