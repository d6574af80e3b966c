"""The feature job: attribute log lines to jobs and write the encoded feature table.

Stages:

1. scan log and job exports with declared schemas and lift ``_source``;
2. expand host lists;
3. fit the four label dictionaries on how often each label occurs among the
   pairs of log lines and jobs (all of them, or a sample) and save them;
4. encode the labels of log lines and of jobs;
5. join log lines to the job intervals that hold them and write 20 columns as
   128 files.

A busy host that runs many jobs at once has far more pairs than log lines.  So
the pairs are never shuffled or staged: each task of the join writes its own file.
They come job by job, which Parquet stores in little room.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joblog.functions.times import calendar_parts, index_day
from joblog.operators.attribution import attribute, count_pairs, first_lines, job_side, log_side
from joblog.operators.encoding import (
    encode,
    fit_dictionaries,
    label_counts,
    load_dictionaries,
    rank_labels,
    sampled_counts,
    save_dictionaries,
)
from joblog.session import work_dir

# The feature table's columns, in order.
FEATURE_COLUMNS = [
    "host",
    "year",
    "month",
    "day",
    "day_of_week",
    "hour",
    "minute",
    "second",
    "cpu_hours",
    "elapsed",
    "queue_wait",
    "ntasks",
    "partition",
    "time_limit",
    "total_cpus",
    "total_nodes",
    "severity_index",
    "state_index",
    "exit_code_index",
    "qos_index",
]
# Those that come from the log line; all others come from the job.
LINE_FEATURES = ["host", "year", "month", "day", "day_of_week", "hour", "minute", "second", "severity_index"]
JOB_FEATURES = [
    "cpu_hours",
    "elapsed",
    "queue_wait",
    "ntasks",
    "partition",
    "time_limit",
    "total_cpus",
    "total_nodes",
    "state",
    "exit_code",
    "qos",
]
# Number of files the feature table is written as.
FEATURE_FILES = 128


def attributed_rows(
    logs_env: DataFrame,
    jobs_env: DataFrame,
    log_extra: list[str] = (),
    job_extra: list[str] = (),
    **join,
) -> DataFrame:
    """Unencoded feature rows: one per (log row, job row, host entry) match."""
    logs = log_side(logs_env, ["severity", *log_extra])
    jobs = job_side(jobs_env, [*JOB_FEATURES, *job_extra])
    pairs = attribute(logs, jobs, **join)
    return pairs.select(
        "host",
        *calendar_parts("log_time"),
        *[c for c in JOB_FEATURES if c not in ("state", "exit_code", "qos")],
        "severity",
        "state",
        "exit_code",
        "qos",
        *log_extra,
        *job_extra,
    )


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table and read it back, cutting the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def build_features(
    logs_env: DataFrame,
    jobs_env: DataFrame,
    output: str | None = None,
    fit_fraction: float | None = None,
    seed: int = 42,
    dictionaries: DataFrame | None = None,
    keep: list[str] = (),
    files: int = FEATURE_FILES,
) -> tuple[DataFrame, DataFrame]:
    """Build and write the encoded feature table; return it and its dictionaries.

    ``fit_fraction`` fits each dictionary on a random sample of that
    fraction of the rows instead of every row.  Given ``dictionaries``, nothing is
    fitted.  ``keep`` names extra columns (``log_id``, ``job_doc_id``,
    ``jobid``, ...) carried after the 20 feature columns; ``row_id`` adds a
    unique row number, fixed when the rows are written.
    """
    spark = logs_env.sparkSession
    base = output or work_dir(spark, "features")
    if dictionaries is None:
        dictionaries = fitted_dictionaries(logs_env, jobs_env, base, fit_fraction, seed)
    table = f"{base}/features"
    # Jobs on one host repeat its lines, which this codec stores in the least room.
    feature_rows(logs_env, jobs_env, dictionaries, keep, files).write.mode("overwrite").option(
        "compression", "zstd"
    ).parquet(table)
    return spark.read.parquet(table), dictionaries


def feature_rows(
    logs_env: DataFrame, jobs_env: DataFrame, dictionaries: DataFrame, keep: list[str] = (), files: int = FEATURE_FILES
) -> DataFrame:
    """The rows of the feature table, not written: for uses that read them once.

    A ``row_id`` in ``keep`` is unique, but may change if the rows are worked out again.
    """
    logs, jobs = _encoded_sides(logs_env, jobs_env, dictionaries, keep)
    # Spark joins in no fewer tasks than it is set to; each file takes the same number of them.
    tasks = files * -(-int(logs_env.sparkSession.conf.get("spark.sql.shuffle.partitions")) // files)
    rows = attribute(logs, jobs, strategy="shuffle", partitions=tasks).coalesce(files)
    if "row_id" in keep:
        rows = rows.withColumn("row_id", F.monotonically_increasing_id())
    return rows.select(*FEATURE_COLUMNS, *keep)


def feature_counts(logs_env: DataFrame, jobs_env: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """The values of the feature table with how many of its rows have them, without forming these rows.

    Log lines (``is_line``) hold the columns in ``LINE_FEATURES`` and jobs all others.
    ``n_pairs`` adds up to the rows of the table over any group of either.
    """
    counts = count_pairs(*_encoded_sides(logs_env, jobs_env, dictionaries))
    return counts.select(*FEATURE_COLUMNS, "is_line", "n_pairs")


def _encoded_sides(
    logs_env: DataFrame, jobs_env: DataFrame, dictionaries: DataFrame, keep: list[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Log lines and job allocations with their columns of the feature table and of ``keep``."""
    log_extra = [c for c in keep if c in ("log_id", "timestamp_raw", "facility", "program", "message")]
    job_extra = [c for c in keep if c not in log_extra and c != "row_id"]
    logs = log_side(logs_env, ["severity", *log_extra]).select("*", *calendar_parts("log_time"))
    jobs = job_side(jobs_env, [*JOB_FEATURES, *job_extra])
    return encode(logs, dictionaries, ["severity"]), encode(jobs, dictionaries, ["state", "exit_code", "qos"])


def fitted_dictionaries(
    logs_env: DataFrame, jobs_env: DataFrame, folder: str | None = None, fraction: float | None = None, seed: int = 42
) -> DataFrame:
    """The dictionaries of :func:`pair_dictionaries`, saved below ``folder`` and read back."""
    path = f"{folder or work_dir(logs_env.sparkSession, 'features')}/_dictionaries"
    save_dictionaries(pair_dictionaries(logs_env, jobs_env, fraction, seed), path)
    return load_dictionaries(logs_env.sparkSession, path)


def pair_dictionaries(
    logs_env: DataFrame, jobs_env: DataFrame, fraction: float | None = None, seed: int = 42
) -> DataFrame:
    """The label dictionaries over all pairs of log lines and jobs, or over a random ``fraction`` of them."""
    pairs = count_pairs(log_side(logs_env, ["severity"]), job_side(jobs_env, ["state", "exit_code", "qos"]))
    counts = label_counts(pairs, weight="n_pairs")
    return rank_labels(counts if fraction is None else sampled_counts(counts, fraction, seed))


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def feature_table_shape(features: DataFrame) -> DataFrame:
    """Row and column count of a feature table."""
    return features.agg(F.count("*").alias("n_rows")).select(
        "n_rows", F.lit(len(features.columns)).cast("int").alias("n_columns")
    )


def state_class_distribution(logs_env: DataFrame, jobs_env: DataFrame) -> DataFrame:
    """Feature rows per encoded job-state class.

    The classes follow from the rows of each state, so nothing is encoded or
    written: states are ranked as in their dictionary, null after all others.
    """
    jobs = count_pairs(log_side(logs_env, []), job_side(jobs_env, ["state"])).filter("not is_line")
    states = jobs.groupBy("state").agg(F.sum("n_pairs").alias("n_rows")).filter("n_rows > 0")
    rank = Window.orderBy(F.col("state").isNull(), F.desc("n_rows"), "state")
    return states.select((F.row_number().over(rank) - 1).cast("double").alias("state_index"), "n_rows")


def state_classes(logs_env: DataFrame, jobs_env: DataFrame) -> DataFrame:
    """The distinct encoded job-state classes of the feature table.

    Classes are numbered without gaps, null last, so they follow from the states of
    the jobs that hold any log line.
    """
    states = first_lines(log_side(logs_env, []), job_side(jobs_env, ["state"])).select("state").distinct()
    rank = Window.orderBy(F.col("state").isNull(), "state")
    return states.select((F.row_number().over(rank) - 1).cast("double").alias("state_index"))


def encode_with_saved_dictionaries(
    logs_env: DataFrame,
    jobs_env: DataFrame,
    cutoff: str = "2025-03-01",
    folder: str | None = None,
) -> DataFrame:
    """Fit dictionaries on pairs before ``cutoff``, save them, and encode later pairs.

    The encoding step loads the saved dictionaries from their folder, as a
    later daily run would, instead of refitting.
    """
    spark = logs_env.sparkSession
    base = folder or work_dir(spark, "dictionaries")
    logs = log_side(logs_env, ["log_id", "severity"])
    jobs = job_side(jobs_env, ["jobid", "state", "exit_code", "qos"])
    before = F.col("log_time") < F.to_timestamp(F.lit(cutoff + "T00:00:00Z"))
    save_dictionaries(fit_dictionaries(count_pairs(logs.filter(before), jobs), weight="n_pairs"), f"{base}/dictionaries")
    saved = load_dictionaries(spark, f"{base}/dictionaries")
    later = encode(logs.filter(~before), saved, ["severity"])
    return attribute(later, encode(jobs, saved, ["state", "exit_code", "qos"])).select(
        "log_id", "jobid", "severity_index", "state_index", "exit_code_index", "qos_index"
    )


def incremental_feature_days(
    logs_env: DataFrame, jobs_env: DataFrame, output: str, days: list[str] | None = None, **join
) -> None:
    """Attribute the log rows of the given ``_index`` days (all valid days by default).

    Each run adds its rows below ``rows`` and the days it covers below ``days``.
    :func:`read_feature_days` takes each day from its latest run, so a day run
    twice is replaced, also by nothing, and separate daily runs add up to the
    full build.  The scan reads the index names of the given days only.
    """
    spark = logs_env.sparkSession
    run = time.time_ns()
    days = index_days(logs_env) if days is None else days
    rows = attribute(
        log_side(logs_env.filter(F.col("_index").isin(["logstash-" + d.replace("-", ".") for d in days])), ["log_id", "severity", "_index"]),
        job_side(jobs_env, ["jobid", "state"]),
        **join,
    )
    out = rows.select(
        index_day("_index").alias("index_day"), "log_id", "jobid", "host", "severity", "log_time", "state"
    )
    out.hint("rebalance", "index_day").withColumn("run", F.lit(run)).write.mode("append").partitionBy(
        "run", "index_day"
    ).parquet(f"{output}/rows")
    covered = spark.createDataFrame([(d, run) for d in days], "index_day string, run long")
    covered.coalesce(1).write.mode("append").parquet(f"{output}/days")


def read_feature_days(spark: SparkSession, output: str) -> DataFrame:
    """The rows of each day's latest run."""
    schema = "log_id string, jobid long, host string, severity string, log_time timestamp, state string, run long, index_day date"
    latest = spark.read.parquet(f"{output}/days").groupBy(F.col("index_day").cast("date").alias("index_day"))
    rows = spark.read.schema(schema).parquet(f"{output}/rows")
    return rows.join(F.broadcast(latest.agg(F.max("run").alias("run"))), ["index_day", "run"]).drop("run")


def index_days(logs_env: DataFrame) -> list[str]:
    """The distinct valid ``_index`` days, one short row per day."""
    days = logs_env.select(index_day("_index").alias("d")).filter(F.col("d").isNotNull()).distinct()
    return sorted(str(r["d"]) for r in days.collect())


def label_dictionary_table(logs_env: DataFrame, jobs_env: DataFrame, folder: str | None = None) -> DataFrame:
    """Fit the dictionaries over all attributed rows, save them and return them."""
    spark = logs_env.sparkSession
    base = folder or work_dir(spark, "dictionaries")
    save_dictionaries(pair_dictionaries(logs_env, jobs_env), f"{base}/dictionaries")
    return load_dictionaries(spark, f"{base}/dictionaries")


# Reference SQL (DuckDB) of the feature table and its dictionaries, after the
# job rows, log rows and pairs common table expressions.
def _label_dictionary_sql(source: str) -> str:
    """Dictionaries fitted over the rows of ``source``."""
    return f"""
dict AS (
  SELECT column_name, label,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY label_count DESC, label) - 1 AS DOUBLE) AS label_index,
         label_count
  FROM (SELECT column_name, label, count(*) AS label_count FROM (
          SELECT 'severity' AS column_name, severity AS label FROM {source}
          UNION ALL SELECT 'state', state FROM {source}
          UNION ALL SELECT 'exit_code', exit_code FROM {source}
          UNION ALL SELECT 'qos', qos FROM {source})
        WHERE label IS NOT NULL GROUP BY ALL)
),
dict_size AS (
  SELECT c AS column_name, (SELECT count(*) FROM dict d WHERE d.column_name = c) AS n
  FROM (VALUES ('severity'), ('state'), ('exit_code'), ('qos')) t(c)
)"""


def _encode_sql(column: str) -> str:
    return (
        f"coalesce((SELECT label_index FROM dict d WHERE d.column_name = '{column}' AND d.label = r.{column}), "
        f"(SELECT CAST(n AS DOUBLE) FROM dict_size s WHERE s.column_name = '{column}')) AS {column}_index"
    )


def _with_pairs(body: str) -> str:
    from joblog.operators.attribution import PAIRS_SQL
    from joblog.operators.jobs import JOB_ROWS_SQL
    from joblog.operators.logs import LOG_ROWS_SQL

    return f"WITH {JOB_ROWS_SQL}, {LOG_ROWS_SQL}, {PAIRS_SQL}, {body}"


FEATURES_SQL_BODY = f"""{_label_dictionary_sql("pairs")},
features AS (
  SELECT r.host, CAST(year(r.log_time) AS INTEGER) AS year, CAST(month(r.log_time) AS INTEGER) AS month,
         CAST(day(r.log_time) AS INTEGER) AS day, CAST(dayofweek(r.log_time) + 1 AS INTEGER) AS day_of_week,
         CAST(hour(r.log_time) AS INTEGER) AS hour, CAST(minute(r.log_time) AS INTEGER) AS minute,
         CAST(second(r.log_time) AS INTEGER) AS second, r.cpu_hours, r.elapsed, r.queue_wait, r.ntasks,
         r."partition", r.time_limit, r.total_cpus, r.total_nodes,
         {_encode_sql("severity")}, {_encode_sql("state")}, {_encode_sql("exit_code")}, {_encode_sql("qos")},
         r.jobid, r.state IS NULL AS null_state
  FROM pairs r
)"""

BUILD_FEATURES_SQL = _with_pairs(
    FEATURES_SQL_BODY
    + "\nSELECT * EXCLUDE (jobid, null_state) FROM features"
)
LABEL_DICTIONARIES_SQL = _with_pairs(
    _label_dictionary_sql("pairs") + "\nSELECT column_name, label, label_index, label_count FROM dict"
)
STATE_CLASSES_SQL = _with_pairs(FEATURES_SQL_BODY + "\nSELECT DISTINCT state_index FROM features")
STATE_CLASS_COUNT_SQL = _with_pairs(
    FEATURES_SQL_BODY + "\nSELECT count(DISTINCT state_index) AS n_classes FROM features"
)
STATE_CLASS_DISTRIBUTION_SQL = _with_pairs(
    FEATURES_SQL_BODY + "\nSELECT state_index, count(*) AS n_rows FROM features GROUP BY state_index"
)
FEATURE_TABLE_SHAPE_SQL = _with_pairs(
    FEATURES_SQL_BODY + "\nSELECT count(*) AS n_rows, CAST(20 AS INTEGER) AS n_columns FROM features"
)
ENCODE_WITH_SAVED_DICTIONARIES_SQL = _with_pairs(
    "early AS (SELECT * FROM pairs WHERE log_time < TIMESTAMP '2025-03-01 00:00:00'),"
    + _label_dictionary_sql("early")
    + f"""
SELECT r.log_id, r.jobid, {_encode_sql("severity")}, {_encode_sql("state")}, {_encode_sql("exit_code")},
       {_encode_sql("qos")}
FROM pairs r WHERE r.log_time >= TIMESTAMP '2025-03-01 00:00:00'"""
)
INCREMENTAL_FEATURE_DAYS_SQL = _with_pairs(
    "x AS (SELECT 1)\nSELECT index_day, log_id, jobid, host, severity, log_time, state FROM pairs WHERE index_day IS NOT NULL"
)
MAJORITY_CLASS_BASELINE_SQL = _with_pairs(
    FEATURES_SQL_BODY
    + """,
rows AS (
  SELECT state_index, coalesce(substr(md5(CAST(jobid AS VARCHAR)), 1, 8) < '33333333', false) AS is_test
  FROM features WHERE NOT null_state
),
maj AS (
  SELECT state_index, count(*) AS n FROM rows WHERE NOT is_test GROUP BY state_index
  ORDER BY n DESC, state_index LIMIT 1
)
SELECT maj.state_index AS majority_index,
       maj.n / (SELECT count(*) FROM rows WHERE NOT is_test) AS train_share,
       (SELECT avg(CASE WHEN state_index = maj.state_index THEN 1.0 ELSE 0.0 END) FROM rows WHERE is_test) AS test_share,
       (SELECT count(*) FROM rows WHERE is_test) AS n_test
FROM maj"""
)
