"""Each midnight, the risk that a running job will fail, from what is known by then.

A job is described at a midnight by what it asked for, how long it has run, the
log lines written on its hosts so far, and how jobs that ended on those hosts in
the week before fared.  Nothing timed at or after the midnight goes in, and
neither do fields that a job record gets when the job ends.  The model learns
from the midnights of jobs that ended before a cutoff.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joblog.functions.hosts import expand_hosts
from joblog.functions.labels import is_error, is_failed
from joblog.functions.times import micros, seconds_between, utc_date, utc_day_start
from joblog.operators.attribution import attribute, log_side
from joblog.operators.encoding import encode, fit_dictionaries
from joblog.operators.jobs import JOB_ROWS_SQL, allocations, distinct_jobs, has_interval, job_rows
from joblog.operators.logs import LOG_ROWS_SQL
from joblog.plans.features import stage
from joblog.plans.model import StateClassifier, input_stages
from joblog.plans.training import record_run
from joblog.session import work_dir

# What a job record holds from its start on.
ASKED = ["time_limit", "queue_wait", "ntasks", "total_cpus", "total_nodes"]
LABELS = ["partition", "qos"]
INPUTS = [
    *ASKED,
    *[f"{c}_index" for c in LABELS],
    "age",
    "share_of_limit",
    "n_lines",
    "n_errors",
    "errors_last_day",
    "ended_on_hosts",
    "failed_on_hosts",
]
EVALUATION = "cutoff string, n_rows long, n_failed long, area_under_roc double, model_path string, run_name string"


def running_jobs(jobs_env: DataFrame) -> DataFrame:
    """One row per job record and UTC midnight strictly between its start and end."""
    jobs = has_interval(distinct_jobs(job_rows(jobs_env)).filter(F.col("state").isNotNull()))
    first = F.date_add(utc_date("job_start"), 1)
    last = utc_date(F.timestamp_micros(micros("job_end") - 1))
    jobs = jobs.filter((F.size(expand_hosts(F.col("nodes"))) > 0) & (first <= last))
    return jobs.select(
        "job_doc_id",
        "jobid",
        "nodes",
        "job_start",
        "job_end",
        is_failed("state").alias("failed"),
        *ASKED,
        *LABELS,
        F.explode(F.sequence(first, last)).alias("day"),
    )


def midnight_features(logs_env: DataFrame, jobs_env: DataFrame, days_back: int = 7, **join) -> DataFrame:
    """The running jobs of every midnight with all that was known of them by then."""
    running = running_jobs(jobs_env)
    # Lines and errors of each day, added up over the days before the midnight.
    hosts = allocations(running.drop("day").distinct(), columns=["job_doc_id", "job_start", "job_end"]).drop("position").distinct()
    lines = log_side(logs_env, ["log_id", "severity"]).dropDuplicates(["log_id"])
    per_day = attribute(lines, hosts, **join).groupBy("job_doc_id", F.date_add(utc_date("log_time"), 1).alias("day")).agg(
        F.count("*").alias("n_lines"), F.count_if(is_error("severity")).alias("errors_last_day")
    )
    so_far = Window.partitionBy("job_doc_id").orderBy("day")
    known = running.join(per_day, ["job_doc_id", "day"], "left").select(
        *running.columns,
        F.sum(F.coalesce("n_lines", F.lit(0))).over(so_far).alias("n_lines"),
        F.sum(F.coalesce("errors_last_day", F.lit(0))).over(so_far).alias("n_errors"),
        F.coalesce("errors_last_day", F.lit(0)).alias("errors_last_day"),
    )
    # How jobs that ended on each host fared, entered under each midnight that still recalls them.
    every = has_interval(distinct_jobs(job_rows(jobs_env))).withColumn("failed", is_failed("state"))
    ended = allocations(every.select("job_doc_id", "failed", "job_end", "nodes"), columns=["job_doc_id", "failed", "job_end"])
    ended = ended.drop("position").distinct().select(
        "host", "failed", F.explode(F.sequence(F.date_add(utc_date("job_end"), 1), F.date_add(utc_date("job_end"), days_back))).alias("day")
    )
    fared = ended.groupBy("host", "day").agg(F.count("*").alias("ended"), F.count_if("failed").alias("failed"))
    on_hosts = allocations(running.select("job_doc_id", "day", "nodes"), columns=["job_doc_id", "day"]).drop("position").distinct()
    on_hosts = on_hosts.join(fared, ["host", "day"]).groupBy("job_doc_id", "day").agg(
        F.sum("ended").alias("ended_on_hosts"), F.sum("failed").alias("failed_on_hosts")
    )
    midnight = utc_day_start("day")
    age = seconds_between("job_start", midnight)
    return known.join(on_hosts, ["job_doc_id", "day"], "left").select(
        midnight.alias("snapshot"),
        "job_doc_id",
        "jobid",
        "failed",
        "job_end",
        *ASKED,
        *LABELS,
        age.alias("age"),
        F.try_divide(age, F.col("time_limit")).alias("share_of_limit"),
        "n_lines",
        "n_errors",
        "errors_last_day",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("ended_on_hosts", "failed_on_hosts")],
    )


class FailureForecast(StateClassifier):
    """A fitted forest with its input preparation and the dictionaries of its labels."""

    def risks(self, rows: DataFrame) -> DataFrame:
        """Add ``risk``, between 0 and 1, to the rows of :func:`midnight_features`."""
        scored = self.pipeline.transform(encode(rows, self.dictionaries, LABELS, drop_inputs=False))
        return scored.select(*rows.columns, vector_to_array("probability")[1].alias("risk"))


def fit_forecast(rows: DataFrame, trees: int = 50) -> FailureForecast:
    """Learn from midnights of jobs whose outcome is known."""
    dictionaries = fit_dictionaries(rows, LABELS)
    label = F.col("failed").cast("double").alias("label", metadata={"ml_attr": {"type": "nominal", "name": "label", "num_vals": 2}})
    data = encode(rows, dictionaries, LABELS, drop_inputs=False).select(*INPUTS, label)
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=5, minInstancesPerNode=10, seed=42)
    return FailureForecast(Pipeline(stages=[*input_stages(INPUTS, []), forest]).fit(data), dictionaries)


def forecast_running_job_failures(
    logs_env: DataFrame,
    jobs_env: DataFrame,
    cutoff: str = "2025-03-01",
    model_path: str | None = None,
    run_name: str = "failure-forecast",
    evaluations: str | None = None,
    **join,
) -> DataFrame:
    """Risks of all jobs running at the midnights from ``cutoff`` to the last log line.

    The model is saved to ``model_path`` and loaded from there to score.  How
    well risks told failures apart is recorded under the run's name.
    """
    spark = logs_env.sparkSession
    work = work_dir(spark, "forecast")
    model_path = model_path or f"{work}/model"
    rows = stage(midnight_features(logs_env, jobs_env, **join), f"{work}/midnights")
    start = F.to_timestamp(F.lit(f"{cutoff}T00:00:00Z"))
    past = rows.filter(F.col("job_end") < start)
    if past.isEmpty():
        raise ValueError(f"no job that ended before {cutoff} ran at a midnight")
    fit_forecast(past).save(model_path)

    latest = log_side(logs_env, []).agg(F.max("log_time")).first()[0]
    later = rows.filter((F.col("snapshot") >= start) & (F.col("snapshot") <= F.lit(latest)))
    scored = stage(
        FailureForecast.load(spark, model_path).risks(later).select("snapshot", "job_doc_id", "jobid", "failed", "risk"),
        f"{work}/risks",
    )
    counts = scored.agg(F.count("*"), F.count_if("failed")).first()
    area = None
    if 0 < counts[1] < counts[0]:
        told = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label", numBins=0)
        area = told.evaluate(scored.select("risk", F.col("failed").cast("double").alias("label")))
    record_run(spark, (cutoff, *counts, area, model_path, run_name), EVALUATION, evaluations or f"{work}/evaluations")
    return scored


# Reference SQL (DuckDB) of the rows that get a risk, with their outcome.
RUNNING_JOBS_SQL = f"""WITH {JOB_ROWS_SQL}, {LOG_ROWS_SQL},
once AS (
  SELECT DISTINCT ON (r.job_doc_id) r.job_doc_id, r.jobid, r.state, r.job_start, r.job_end
  FROM job_rows r JOIN job_allocs a USING (job_doc_id)
  WHERE r.state IS NOT NULL AND r.job_start <= r.job_end
),
midnights AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-03-01', (SELECT max(log_time) FROM log_rows), INTERVAL 1 DAY)) AS snapshot
)
SELECT snapshot, job_doc_id, jobid,
       upper(trim(state)) IN ('FAILED', 'NODE_FAIL', 'OUT_OF_MEMORY', 'TIMEOUT') AS failed
FROM once JOIN midnights ON snapshot > job_start AND snapshot < job_end"""
