"""A look at the feature table and its labels before training: profile, preview and drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from joblog.functions.times import utc_date, utc_day_start
from joblog.operators.attribution import count_pairs, job_side, log_side
from joblog.operators.jobs import has_interval
from joblog.plans.features import FEATURE_COLUMNS, FEATURES_SQL_BODY, LINE_FEATURES, _with_pairs

# The labels whose drift is measured: of the log line, then of the job.
LOG_LABELS, JOB_LABELS = ["host", "severity"], ["partition", "state", "exit_code", "qos"]


def feature_table_profile(features: DataFrame, counted: bool = False) -> DataFrame:
    """Type, nulls, distinct values and range of every column: one row for each.

    Each column is read by itself and its rows are counted per value, which all
    tasks do for themselves; the exact figures follow from those counts.
    ``features`` is a feature table or, if ``counted``, what ``feature_counts`` gives
    in its place.
    """
    columns = [f for f in features.schema if not counted or f.name in FEATURE_COLUMNS]
    fields = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(columns)]
    n_rows = F.sum("n_pairs") if counted else F.count("*")

    def per_value(position: int, name: str, kind: str) -> DataFrame:
        # 0.0 and -0.0 are one value.
        value = F.col(name) + F.lit(0.0) if kind == "double" else F.col(name)
        rows = features.filter(F.col("is_line") == F.lit(name in LINE_FEATURES)) if counted else features
        return rows.groupBy(value.alias("value")).agg(n_rows.alias("n")).filter("n > 0").select(
            F.lit(position).alias("position"),
            F.col("value").cast("string").alias("value"),
            (F.lit(None) if kind == "string" else F.col("value")).cast("double").alias("number"),
            "n",
        )

    values = reduce(DataFrame.union, (per_value(*field) for field in fields))
    known = F.col("value").isNotNull()
    figures = values.groupBy("position").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("n_nulls"),
        F.count_if(known).alias("n_distinct"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        (F.sum(F.col("number") * F.col("n")) / F.sum(F.when(F.col("number").isNotNull(), F.col("n")))).alias("mean_value"),
    )
    columns = features.sparkSession.createDataFrame(fields, "position int, column_name string, data_type string")
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_nulls", "n_distinct")]
    return columns.join(figures, "position", "left").select(
        "position", "column_name", "data_type", *zero, "min_value", "max_value", "mean_value"
    )


def preview(table: DataFrame, n: int = 40) -> DataFrame:
    """Print a table's schema and return any ``n`` of its rows."""
    table.printSchema()
    return table.limit(n)


def label_drift_by_week(logs_env: DataFrame, jobs_env: DataFrame, cutoff: str = "2025-03-01") -> DataFrame:
    """How far each week's labels have moved from those before ``cutoff``.

    ``distance`` is half the summed difference of label shares: what a week has
    in excess, plus what it lacks of the base.  Null is a label like any other.
    Jobs are cut at midnight, so that their lines can be counted day by day.
    """
    jobs = has_interval(job_side(jobs_env, JOB_LABELS))
    jobs = jobs.withColumn("day", F.explode(F.sequence(utc_date("job_start"), utc_date("job_end"))))
    midnight, next_midnight = utc_day_start("day"), utc_day_start(F.date_add("day", 1))
    jobs = jobs.withColumns({
        "job_start": F.greatest("job_start", midnight),
        "job_end": F.least("job_end", F.timestamp_micros(F.unix_micros(next_midnight) - 1)),
    })
    pairs = count_pairs(log_side(logs_env, ["severity"]), jobs)
    day = F.coalesce("day", utc_date("log_time"))
    week = F.when(day >= F.lit(cutoff).cast("date"), F.trunc(day, "week"))
    labels = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast(StringType()).alias("label")) for c in LOG_LABELS + JOB_LABELS]
    counts = pairs.select("is_line", "n_pairs", week.alias("week_start"), F.inline(F.array(*labels)))
    counts = counts.filter(F.col("column_name").isin(LOG_LABELS) == F.col("is_line")).groupBy("column_name", "week_start", "label")
    counts = counts.agg(F.sum("n_pairs").alias("n")).filter("n > 0")
    totals = counts.groupBy(F.col("column_name").alias("_column"), F.col("week_start").alias("_week")).agg(F.sum("n").alias("n_rows"))
    shares = counts.join(totals, (F.col("column_name") == F.col("_column")) & F.col("week_start").eqNullSafe(F.col("_week")))
    shares = shares.withColumn("share", F.col("n") / F.col("n_rows"))
    base = shares.filter("week_start is null").select(
        F.col("column_name").alias("_base"), F.col("label").alias("_label"), F.col("share").alias("base_share")
    )
    weeks = shares.filter("week_start is not null").join(
        base, (F.col("column_name") == F.col("_base")) & F.col("label").eqNullSafe(F.col("_label")), "left"
    )
    held = F.coalesce("base_share", F.lit(0.0))
    out = weeks.groupBy("column_name", "week_start", "n_rows").agg(
        ((F.sum(F.abs(F.col("share") - held)) + 1 - F.sum(held)) / 2).alias("distance"),
        F.sum(F.when(F.col("base_share").isNull(), F.col("share")).otherwise(0.0)).alias("unseen_share"),
    )
    has_base = base.select(F.col("_base")).distinct()
    return out.join(has_base, F.col("column_name") == F.col("_base"), "left").select(
        "column_name", "week_start", "n_rows", F.when(F.col("_base").isNotNull(), F.col("distance")).alias("distance"), "unseen_share"
    )


# Reference SQL (DuckDB).
# The feature table's columns and their types.
_COLUMNS_SQL = {
    "host": "string", "year": "int", "month": "int", "day": "int", "day_of_week": "int", "hour": "int", "minute": "int",
    "second": "int", "cpu_hours": "double", "elapsed": "bigint", "queue_wait": "bigint", "ntasks": "bigint",
    "partition": "string", "time_limit": "bigint", "total_cpus": "bigint", "total_nodes": "bigint",
    "severity_index": "double", "state_index": "double", "exit_code_index": "double", "qos_index": "double",
}
FEATURE_TABLE_PROFILE_SQL = _with_pairs(
    FEATURES_SQL_BODY
    + " "
    + " UNION ALL ".join(
        f"""SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{kind}' AS data_type, count(*) AS n_rows,
  count(*) - count("{c}") AS n_nulls, count(DISTINCT "{c}") AS n_distinct, """
        + (
            "CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value"
            if kind == "string"
            else f'CAST(min("{c}") AS DOUBLE) AS min_value, CAST(max("{c}") AS DOUBLE) AS max_value, avg("{c}") AS mean_value'
        )
        + " FROM features"
        for i, (c, kind) in enumerate(_COLUMNS_SQL.items())
    )
)

LABEL_DRIFT_BY_WEEK_SQL = _with_pairs(
    "labels AS ("
    + " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, coalesce('=' || "{c}", 'null') AS label,
  CASE WHEN log_time >= TIMESTAMP '2025-03-01' THEN CAST(date_trunc('week', log_time) AS DATE) END AS week_start FROM pairs"""
        for c in LOG_LABELS + JOB_LABELS
    )
    + """),
base AS (SELECT column_name, label, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS b FROM labels WHERE week_start IS NULL GROUP BY column_name, label),
weeks AS (SELECT column_name, week_start, count(*) AS n_rows FROM labels WHERE week_start IS NOT NULL GROUP BY ALL),
every AS (SELECT w.*, l.label FROM weeks w JOIN (SELECT DISTINCT column_name, label FROM labels) l USING (column_name)),
now AS (SELECT column_name, week_start, label, count(*) AS n FROM labels WHERE week_start IS NOT NULL GROUP BY ALL)
SELECT column_name, week_start, any_value(n_rows) AS n_rows,
       CASE WHEN count(b) > 0 THEN sum(abs(coalesce(n, 0) / n_rows - coalesce(b, 0))) / 2 END AS distance,
       sum(CASE WHEN b IS NULL THEN coalesce(n, 0) / n_rows ELSE 0 END) AS unseen_share
FROM every LEFT JOIN now USING (column_name, week_start, label) LEFT JOIN base USING (column_name, label)
GROUP BY column_name, week_start"""
)
