import pytest
from pyspark.sql import functions as F

from joblog.plans import runs
from joblog.plans.forecast import FailureForecast, RUNNING_JOBS_SQL, midnight_features
from oracle import assert_same, normalise


def test_risks_tell_failures_apart_and_cover_every_running_job(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    risks = runs.forecast_running_job_failures(spark, data_dir, model_path=f"{scratch}/model", evaluations=f"{scratch}/runs")
    assert assert_same(risks.drop("risk"), RUNNING_JOBS_SQL, data_dir) > 300
    assert risks.filter("risk between 0 and 1").count() == risks.count()
    run = spark.read.parquet(f"{scratch}/runs").first()
    assert run.run_name == "failure-forecast" and run.n_rows == risks.count() and run.area_under_roc >= 0.6
    pairs = [(r.failed, r.risk) for r in risks.collect()]
    higher = [(a > b) + (a == b) / 2 for f, a in pairs if f for g, b in pairs if not g]
    assert run.area_under_roc == pytest.approx(sum(higher) / len(higher), abs=1e-6)
    assert FailureForecast.load(spark, f"{scratch}/model").dictionaries.count() > 2


def test_nothing_after_a_midnight_changes_what_is_known(spark, data_root):
    """Rewrite everything timed after a moment; the midnights up to it stay as they were."""
    data_dir, moment = f"{data_root}/sf0.01", "2025-03-10T00:00:00"
    logs, jobs = runs._logs_env(spark, data_dir), runs._jobs_env(spark, data_dir)
    source, end = F.col("_source"), F.col("_source.`@end`")
    later = end.rlike("^2025") & (end > moment)
    started = F.col("_source.`@start`") < moment
    changed = source.withField("`@end`", F.lit("2025-03-10T00:00:01")).withField("state", F.lit("FAILED")).withField("cpu_hours", F.lit(1.0)).withField("exit_code", F.lit("9:9"))
    other_jobs = jobs.filter(~later | started).withColumn("_source", F.when(later, changed).otherwise(source))
    other_logs = logs.filter(F.col("_source.`@timestamp`") < "2025-03-10")

    def known(*env):
        rows = midnight_features(*env).filter(F.col("snapshot") <= F.to_timestamp(F.lit(f"{moment}Z")))
        return normalise(rows.drop("failed", "job_end").collect())

    before = known(logs, jobs)
    assert len(before) > 300 and before == known(other_logs, other_jobs)
