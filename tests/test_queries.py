"""Each query against its DuckDB reference SQL, on the small and the dirty tables."""

import pytest

from joblog.operators import attribution, failures, intervals, job_logs, jobs, logs, reliability, timings
from joblog.plans import features, profile, runs
from oracle import assert_same

CASES = {
    "attribute_logs": attribution.ATTRIBUTE_LOGS_SQL,
    "expand_job_hosts": jobs.EXPAND_JOB_HOSTS_SQL,
    "latest_job_records": jobs.LATEST_JOB_RECORDS_SQL,
    "job_state_counts": jobs.JOB_STATE_COUNTS_SQL,
    "exit_code_breakdown": jobs.EXIT_CODE_BREAKDOWN_SQL,
    "time_limit_usage": jobs.TIME_LIMIT_USAGE_SQL,
    "failure_rate_by_host": jobs.FAILURE_RATE_BY_HOST_SQL,
    "top_node_fail_hosts": jobs.TOP_NODE_FAIL_HOSTS_SQL,
    "requeued_jobs": jobs.REQUEUED_JOBS_SQL,
    "job_attempt_chains": jobs.JOB_ATTEMPT_CHAINS_SQL,
    "invalid_host_lists": jobs.INVALID_HOST_LISTS_SQL,
    "core_hours_by_partition_day": jobs.CORE_HOURS_BY_PARTITION_DAY_SQL,
    "job_record_checks": jobs.JOB_RECORD_CHECKS_SQL,
    "severity_by_job_state": job_logs.SEVERITY_BY_JOB_STATE_SQL,
    "job_log_summary": job_logs.JOB_LOG_SUMMARY_SQL,
    "jobs_without_logs": job_logs.JOBS_WITHOUT_LOGS_SQL,
    "unattributed_logs_by_host_day": job_logs.UNATTRIBUTED_LOGS_BY_HOST_DAY_SQL,
    "severity_mix_by_partition": job_logs.SEVERITY_MIX_BY_PARTITION_SQL,
    "first_error_offset": job_logs.FIRST_ERROR_OFFSET_SQL,
    "mentioned_job_consistency": job_logs.MENTIONED_JOB_CONSISTENCY_SQL,
    "unmatched_job_hosts": job_logs.UNMATCHED_JOB_HOSTS_SQL,
    "pre_end_error_lines": job_logs.PRE_END_ERROR_LINES_SQL,
    "node_fail_precursors": job_logs.NODE_FAIL_PRECURSORS_SQL,
    "oom_evidence_by_state": job_logs.OOM_EVIDENCE_BY_STATE_SQL,
    "hot_host_share": job_logs.HOT_HOST_SHARE_SQL,
    "job_failure_signals": job_logs.JOB_FAILURE_SIGNALS_SQL,
    "node_fail_lead_time": job_logs.NODE_FAIL_LEAD_TIME_SQL,
    "job_log_coverage": job_logs.JOB_LOG_COVERAGE_SQL,
    "error_rate_before_failure_by_program": job_logs.ERROR_RATE_BEFORE_FAILURE_BY_PROGRAM_SQL,
    "host_error_rates_in_and_out_of_jobs": job_logs.HOST_ERROR_RATES_IN_AND_OUT_OF_JOBS_SQL,
    "job_holdout_split": job_logs.JOB_HOLDOUT_SPLIT_SQL,
    "host_concurrency": intervals.HOST_CONCURRENCY_SQL,
    "overlapping_job_pairs": intervals.OVERLAPPING_JOB_PAIRS_SQL,
    "host_recovery_time": intervals.HOST_RECOVERY_TIME_SQL,
    "host_busy_seconds_daily": intervals.HOST_BUSY_SECONDS_DAILY_SQL,
    "dedupe_log_events": logs.DEDUPE_LOG_EVENTS_SQL,
    "duplicate_log_report": logs.DUPLICATE_LOG_REPORT_SQL,
    "hourly_severity_counts": logs.HOURLY_SEVERITY_COUNTS_SQL,
    "late_log_arrivals": logs.LATE_LOG_ARRIVALS_SQL,
    "invalid_log_timestamps": logs.INVALID_LOG_TIMESTAMPS_SQL,
    "log_volume_by_host_day": logs.LOG_VOLUME_BY_HOST_DAY_SQL,
    "top_error_hosts": logs.TOP_ERROR_HOSTS_SQL,
    "host_silence_gaps": logs.HOST_SILENCE_GAPS_SQL,
    "program_severity_matrix": logs.PROGRAM_SEVERITY_MATRIX_SQL,
    "failed_job_last_lines": failures.FAILED_JOB_LAST_LINES_SQL,
    "failure_message_patterns": failures.FAILURE_MESSAGE_PATTERNS_SQL,
    "failure_history_at_start": reliability.FAILURE_HISTORY_AT_START_SQL,
    "failure_incidents": reliability.FAILURE_INCIDENTS_SQL,
    "time_to_failure_curve": reliability.TIME_TO_FAILURE_CURVE_SQL,
    "feature_table_profile": profile.FEATURE_TABLE_PROFILE_SQL,
    "label_drift_by_week": profile.LABEL_DRIFT_BY_WEEK_SQL,
    "benchmark_run_outcomes": timings.BENCHMARK_RUN_OUTCOMES_SQL,
    "state_classes": features.STATE_CLASSES_SQL,
    "timing_mean_by_nodes": timings.TIMING_MEAN_BY_NODES_SQL,
    "job_runtime_stats": jobs.JOB_RUNTIME_STATS_SQL,
    "build_features": features.BUILD_FEATURES_SQL,
    "label_dictionaries": features.LABEL_DICTIONARIES_SQL,
    "state_class_distribution": features.STATE_CLASS_DISTRIBUTION_SQL,
    "state_class_count": features.STATE_CLASS_COUNT_SQL,
    "feature_table_shape": features.FEATURE_TABLE_SHAPE_SQL,
    "encode_with_saved_dictionaries": features.ENCODE_WITH_SAVED_DICTIONARIES_SQL,
    "incremental_feature_days": features.INCREMENTAL_FEATURE_DAYS_SQL,
    "majority_class_baseline": features.MAJORITY_CLASS_BASELINE_SQL,
    "run_timings_table": timings.RUN_TIMINGS_TABLE_SQL,
    "timing_report": timings.TIMING_REPORT_SQL,
    "speedup_by_nodes": timings.SPEEDUP_BY_NODES_SQL,
    "timing_outlier_runs": timings.TIMING_OUTLIER_RUNS_SQL,
    "unrecognised_run_logs": timings.UNRECOGNISED_RUN_LOGS_SQL,
}
ORDERED = {"timing_report", "timing_mean_by_nodes", "speedup_by_nodes", "top_node_fail_hosts", "top_error_hosts"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(runs, name)(spark, data_dir), CASES[name], data_dir, ordered=name in ORDERED)


def test_minimum_slice_counts(spark, data_root):
    pairs = runs.severity_by_job_state(spark, f"{data_root}/sf0.001")
    total = pairs.agg({"n_lines": "sum"}).first()[0]
    assert total == runs.attribute_logs(spark, f"{data_root}/sf0.001").count()


def test_approximate_distinct_within_bound(spark, data_root):
    from pyspark.sql import functions as F

    from joblog.functions.labels import mentioned_jobids, normalise_host
    from joblog.functions.times import utc_date

    data_dir = f"{data_root}/sf0.01"
    approx = {r.day: r for r in runs.approx_distinct_hosts_daily(spark, data_dir).collect()}
    rows = logs.log_rows(runs._logs_env(spark, data_dir)).filter(F.col("log_time").isNotNull())
    exact = rows.groupBy(utc_date("log_time").alias("day")).agg(
        F.count("*").alias("n"),
        F.count_distinct(normalise_host("host")).alias("h"),
        F.size(F.array_distinct(F.flatten(F.collect_list(mentioned_jobids("message"))))).alias("j"),
    )
    for r in exact.collect():
        a = approx[r.day]
        assert a.n_lines == r.n
        assert abs(a.approx_hosts - r.h) <= 0.05 * r.h
        assert abs(a.approx_jobs - r.j) <= 0.05 * max(r.j, 1)


def test_queue_wait_quantiles_within_rank_error(spark, data_root):
    from pyspark.sql import functions as F

    data_dir = f"{data_root}/sf0.01"
    got = runs.queue_wait_quantiles(spark, data_dir).collect()
    latest = jobs.latest_job_records(runs._job_rows(spark, data_dir)).filter(F.col("queue_wait").isNotNull())
    groups = {}
    for r in latest.select("partition", "qos", "queue_wait").collect():
        groups.setdefault((r.partition, r.qos), []).append(r.queue_wait)
    assert {(r.partition, r.qos) for r in got} == set(groups)
    for r in got:
        values = sorted(groups[(r.partition, r.qos)])
        n = len(values)
        assert r.n_jobs == n
        for k, q in ((50, r.p50), (90, r.p90), (99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(rank - k / 100 * n) for rank in ranks) <= 0.01 * n + 1


def test_sample_is_a_bernoulli_draw(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    sample = runs.sample_log_events(spark, data_dir)
    n = runs._logs_env(spark, data_dir).count()
    k = sample.count()
    assert abs(k - 0.01 * n) <= 5 * (0.0099 * n) ** 0.5
    env = runs._logs_env(spark, data_dir)
    everything = env.select(
        "_id",
        "_index",
        env["_source.`@timestamp`"].alias("timestamp"),
        env["_source.host"].alias("host"),
        env["_source.severity"].alias("severity"),
        env["_source.program"].alias("program"),
        env["_source.message"].alias("message"),
    )
    assert sample.exceptAll(everything).count() == 0


def test_laws_of_shares_splits_and_class_counts(spark, data_root):
    from pyspark.sql import functions as F

    data_dir = f"{data_root}/sf0.01"
    mix = runs.severity_mix_by_partition(spark, data_dir).groupBy("partition").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in mix.collect())
    split = runs.job_holdout_split(spark, data_dir)
    ids = split.filter(F.col("jobid").isNotNull())
    share = ids.filter("is_test").count() / ids.count()
    assert 0.12 < share < 0.28
    assert split.agg(F.sum("n_rows")).first()[0] == runs.attribute_logs(spark, data_dir).count()
    dist = sorted((r.state_index, r.n_rows) for r in runs.state_class_distribution(spark, data_dir).collect())
    null_index = dist[-1][0]
    counts = [n for idx, n in dist if idx != null_index]
    assert counts == sorted(counts, reverse=True)
    states = runs.job_state_counts(spark, data_dir).agg(F.sum("n_jobs")).first()[0]
    distinct_ids = runs._job_rows(spark, data_dir).filter(F.col("jobid").isNotNull()).select("jobid").distinct().count()
    assert states == distinct_ids
