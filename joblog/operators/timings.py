"""Benchmark driver logs: timing lines, run tables and run-time statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

# The line the feature job prints when it finishes.
TIMING_LINE = r"Time to process all files: ([0-9]+(?:\.[0-9]+)?) seconds"
# Benchmark log names: speed_up_analizes_<nodes>_<run>.log
RUN_LOG_NAME = r"speed_up_analizes_(\d+)_(\d+)\.log"

TIMINGS_SCHEMA = StructType(
    [
        StructField("nodes_number", IntegerType()),
        StructField("run_number", IntegerType()),
        StructField("time", DoubleType()),
        StructField("_c3", StringType()),
    ]
)


def timing_lines(lines: DataFrame) -> DataFrame:
    """Lines holding a timing, with the seconds parsed as a double."""
    found = lines.filter(F.col("line").rlike(TIMING_LINE))
    return found.withColumn("time", F.regexp_extract("line", TIMING_LINE, 1).cast("double"))


def run_timings(lines: DataFrame) -> DataFrame:
    """One row per timing line of a benchmark log: node count, run number, seconds."""
    timed = timing_lines(lines).filter(F.col("file_name").rlike(RUN_LOG_NAME))
    return timed.select(
        F.regexp_extract("file_name", RUN_LOG_NAME, 1).try_cast("int").alias("nodes_number"),
        F.regexp_extract("file_name", RUN_LOG_NAME, 2).try_cast("int").alias("run_number"),
        "time",
    )


def unrecognised_run_logs(lines: DataFrame) -> DataFrame:
    """Timed logs whose file name does not fit the benchmark pattern."""
    timed = timing_lines(lines).filter(~F.col("file_name").rlike(RUN_LOG_NAME))
    return timed.groupBy("file_name").agg(F.count("*").alias("n_timing_lines"))


def run_outcomes(lines: DataFrame) -> DataFrame:
    """One row per driver log, timed or not: its cluster size, timing lines and last words."""
    nodes, run = (
        F.when(F.col("file_name").rlike(RUN_LOG_NAME), F.regexp_extract("file_name", RUN_LOG_NAME, k)).try_cast("int")
        for k in (1, 2)
    )
    return lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("line").rlike(TIMING_LINE)).alias("n_timing_lines"),
        F.max_by("line", F.when(F.col("line").rlike(r"\S"), F.col("line_no"))).alias("last_line"),
    ).select("file_name", nodes.alias("nodes_number"), run.alias("run_number"), "n_lines", "n_timing_lines", "last_line")


def timing_stats(runs: DataFrame) -> DataFrame:
    """Mean, sample deviation, min, max and count of time per node count, ordered."""
    return (
        runs.filter(F.col("nodes_number").isNotNull())
        .groupBy("nodes_number")
        .agg(
            F.avg("time").alias("mean"),
            F.stddev_samp("time").alias("std"),
            F.min("time").alias("min"),
            F.max("time").alias("max"),
            F.count("time").alias("count"),
        )
        .orderBy("nodes_number")
    )


def timing_mean(runs: DataFrame) -> DataFrame:
    return (
        runs.filter(F.col("nodes_number").isNotNull())
        .groupBy("nodes_number")
        .agg(F.avg("time").alias("mean_time"))
        .orderBy("nodes_number")
    )


def speedup_by_nodes(runs: DataFrame) -> DataFrame:
    """Speed-up and parallel efficiency against the smallest measured cluster.

    The per-size table has one row per cluster size, so the baseline is taken
    with a window over that small table.
    """
    per = runs.groupBy("nodes_number").agg(F.avg("time").alias("mean_time"), F.count("*").alias("runs"))
    base = F.first(F.struct("nodes_number", "mean_time")).over(
        Window.orderBy("nodes_number").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    out = per.withColumn("_b", base)
    speedup = F.col("_b.mean_time") / F.col("mean_time")
    return out.select(
        "nodes_number",
        "mean_time",
        speedup.alias("speedup"),
        (speedup * F.col("_b.nodes_number") / F.col("nodes_number")).alias("efficiency"),
        "runs",
    ).orderBy("nodes_number")


def timing_outliers(runs: DataFrame, k: float = 2.0) -> DataFrame:
    """Runs more than ``k`` sample deviations from their cluster size's mean."""
    stats = runs.groupBy("nodes_number").agg(
        F.avg("time").alias("mean"), F.stddev_samp("time").alias("std")
    )
    joined = runs.join(stats, "nodes_number").filter(
        F.col("std").isNotNull() & (F.col("std") > 0) & (F.abs(F.col("time") - F.col("mean")) > k * F.col("std"))
    )
    return joined.select(
        "nodes_number", "run_number", "time", ((F.col("time") - F.col("mean")) / F.col("std")).alias("z")
    )


def write_timings(runs: DataFrame, path: str) -> None:
    """Write ``nodes_number;run_number;time;`` text with a header and an empty last field."""
    out = runs.select("nodes_number", "run_number", "time", F.lit(None).cast("string").alias(""))
    out.coalesce(1).write.mode("overwrite").csv(path, sep=";", header=True, emptyValue="", nullValue="")


def read_timings(spark: SparkSession, path: str) -> DataFrame:
    """Scan a timing table written by :func:`write_timings`; the empty last field is dropped."""
    df = spark.read.csv(path, sep=";", header=True, schema=TIMINGS_SCHEMA, enforceSchema=True)
    return df.drop("_c3")


# Reference SQL (DuckDB) of the timing queries.
RUNS_SQL = r"""
runs AS (
  SELECT TRY_CAST(regexp_extract(file_name, 'speed_up_analizes_(\d+)_(\d+)\.log', 1) AS INTEGER) AS nodes_number,
         TRY_CAST(regexp_extract(file_name, 'speed_up_analizes_(\d+)_(\d+)\.log', 2) AS INTEGER) AS run_number,
         CAST(regexp_extract(line, 'Time to process all files: ([0-9]+(\.[0-9]+)?) seconds', 1) AS DOUBLE) AS time
  FROM run_logs
  WHERE regexp_matches(line, 'Time to process all files: [0-9]+(\.[0-9]+)? seconds')
    AND regexp_matches(file_name, 'speed_up_analizes_\d+_\d+\.log')
)"""

RUN_TIMINGS_TABLE_SQL = f"WITH {RUNS_SQL}\nSELECT nodes_number, run_number, time FROM runs"

TIMING_REPORT_SQL = f"""WITH {RUNS_SQL}
SELECT nodes_number, avg(time) AS mean, stddev_samp(time) AS std, min(time) AS min, max(time) AS max,
       count(time) AS count
FROM runs GROUP BY nodes_number ORDER BY nodes_number"""

TIMING_MEAN_BY_NODES_SQL = f"""WITH {RUNS_SQL}
SELECT nodes_number, avg(time) AS mean_time FROM runs GROUP BY nodes_number ORDER BY nodes_number"""

SPEEDUP_BY_NODES_SQL = f"""WITH {RUNS_SQL},
per AS (SELECT nodes_number, avg(time) AS mean_time, count(*) AS runs FROM runs GROUP BY nodes_number),
base AS (SELECT nodes_number AS b, mean_time AS tb FROM per ORDER BY nodes_number LIMIT 1)
SELECT nodes_number, mean_time, tb / mean_time AS speedup, tb / mean_time * b / nodes_number AS efficiency, runs
FROM per, base ORDER BY nodes_number"""

TIMING_OUTLIER_RUNS_SQL = f"""WITH {RUNS_SQL},
s AS (SELECT nodes_number, avg(time) AS m, stddev_samp(time) AS sd FROM runs GROUP BY nodes_number)
SELECT r.nodes_number, r.run_number, r.time, (r.time - s.m) / s.sd AS z
FROM runs r JOIN s USING (nodes_number) WHERE s.sd > 0 AND abs(r.time - s.m) > 2 * s.sd"""

UNRECOGNISED_RUN_LOGS_SQL = r"""SELECT file_name, count(*) AS n_timing_lines FROM run_logs
WHERE regexp_matches(line, 'Time to process all files: [0-9]+(\.[0-9]+)? seconds')
  AND NOT regexp_matches(file_name, 'speed_up_analizes_\d+_\d+\.log')
GROUP BY file_name"""

BENCHMARK_RUN_OUTCOMES_SQL = r"""SELECT file_name,
  TRY_CAST(regexp_extract(file_name, 'speed_up_analizes_(\d+)_(\d+)\.log', 1) AS INTEGER) AS nodes_number,
  TRY_CAST(regexp_extract(file_name, 'speed_up_analizes_(\d+)_(\d+)\.log', 2) AS INTEGER) AS run_number,
  count(*) AS n_lines,
  count(*) FILTER (regexp_matches(line, 'Time to process all files: [0-9]+(\.[0-9]+)? seconds')) AS n_timing_lines,
  arg_max(line, line_no) FILTER (regexp_matches(line, '\S')) AS last_line
FROM run_logs GROUP BY file_name"""
