"""Runnable jobs: each function takes a session and a data folder and returns a DataFrame.

The data folder holds the exports as Parquet tables named ``slurm_jobs``,
``log_events``, ``export_lines`` and ``run_logs``.  Jobs that write results
(feature tables, repaired records, models, quarantines) write them below the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblog.functions.hosts import expand_hosts_exact
from joblog.functions.times import parse_log_time
from joblog.operators import failures, intervals, job_logs, jobs, logs, reliability, repair, timings, upsert
from joblog.operators.attribution import attribute_logs as _attribute_logs
from joblog.operators.attribution import count_pairs, first_lines, job_side, log_side
from joblog.plans import features as feat
from joblog.plans import model as mdl
from joblog.plans import forecast, profile
from joblog.operators.encoding import decode, encode, fit_dictionaries
from joblog.plans.growing import GrowingAttribution, pieces
from joblog.plans.training import TrainingRuns
from joblog.session import staged, table_path, work_dir
from joblog.sources.tables import read_jobs, read_lines, read_logs


def _jobs_env(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_jobs(spark, table_path(data_dir, "slurm_jobs"))


def _logs_env(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_logs(spark, table_path(data_dir, "log_events"))


def _job_rows(spark, data_dir):
    return jobs.job_rows(_jobs_env(spark, data_dir))


def _log_rows(spark, data_dir):
    return logs.log_rows(_logs_env(spark, data_dir))


def _export_lines(spark, data_dir):
    return read_lines(spark, table_path(data_dir, "export_lines"))


def _run_lines(spark, data_dir):
    return read_lines(spark, table_path(data_dir, "run_logs"))


# ---------------------------------------------------------------- attribution


def attribute_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (log row, job row, host entry) whose interval holds the line."""
    return _attribute_logs(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def attribute_growing_exports(spark, data_dir, path=None):
    """The same pairs from exports that arrive by turns, kept in a lasting table.

    Half of the log days come first, then the job months, then the other days;
    the first day comes twice.  ``path`` names the table; by default it is a new one.
    """
    logs_env, jobs_env = _logs_env(spark, data_dir), _jobs_env(spark, data_dir)
    table = GrowingAttribution(spark, path or work_dir(spark, "attribute_growing_exports"))
    of = lambda env, names: env.filter(F.col("_index").isin(names))
    days, months = pieces(logs_env), pieces(jobs_env)
    table.add_logs(of(logs_env, days[::2]), days[::2])
    for month in months:
        table.add_jobs(of(jobs_env, [month]), [month])
    table.add_logs(of(logs_env, days[1::2]), days[1::2])
    table.add_logs(of(logs_env, days[:1]), days[:1])
    return table.pairs()


def severity_by_job_state(spark, data_dir):
    """Matched log lines per job state and log severity."""
    return job_logs.severity_by_job_state(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def job_log_summary(spark, data_dir):
    """Per job record: matched lines, error lines, hosts and first and last line times."""
    return job_logs.job_log_summary(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def jobs_without_logs(spark, data_dir):
    """Job records that ran on at least one host but match no log line."""
    return job_logs.jobs_without_logs(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def unattributed_logs_by_host_day(spark, data_dir):
    """Log lines inside no job, per host and UTC day."""
    return job_logs.unattributed_logs_by_host_day(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def severity_mix_by_partition(spark, data_dir):
    """Share of each normalised severity among matched lines, per partition."""
    return job_logs.severity_mix_by_partition(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def first_error_offset(spark, data_dir):
    """Per job record, its first matched error line and the delay after its start."""
    return job_logs.first_error_offset(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def mentioned_job_consistency(spark, data_dir):
    """For lines naming a job id, whether attribution paired them with that job."""
    return job_logs.mentioned_job_consistency(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def unmatched_job_hosts(spark, data_dir):
    """Expanded job hosts that wrote no log line, and whether a respelling did."""
    return job_logs.unmatched_job_hosts(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def pre_end_error_lines(spark, data_dir):
    """Per job record, matched lines and errors in its last 30 minutes."""
    return job_logs.pre_end_error_lines(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def node_fail_precursors(spark, data_dir):
    """Critical and error lines on each host of a NODE_FAIL job in its last hour."""
    return job_logs.node_fail_precursors(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def oom_evidence_by_state(spark, data_dir):
    """Share of jobs per final state with out-of-memory kills in their logs."""
    return job_logs.oom_evidence_by_state(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def failed_job_last_lines(spark, data_dir, k=10):
    """The last log lines on the hosts of each failed job before it ended."""
    return failures.failed_job_last_lines(_logs_env(spark, data_dir), _jobs_env(spark, data_dir), k)


def failure_history_at_start(spark, data_dir):
    """Per job record, ends, failures and error lines on its hosts in the week before it started."""
    return reliability.failure_history_at_start(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def failure_incidents(spark, data_dir, members_path=None):
    """Outages: failed jobs that ended close together on shared hosts.

    The incident of each job record is written to ``members_path``, by default a new folder.
    """
    jobs_env = _jobs_env(spark, data_dir)
    path = members_path or work_dir(spark, "incident_members")
    reliability.incident_members(jobs_env).write.parquet(path)
    return reliability.failure_incidents(jobs_env, spark.read.parquet(path))


def time_to_failure_curve(spark, data_dir):
    """Share of jobs expected to outlive each run time, per partition."""
    return reliability.time_to_failure_curve(_jobs_env(spark, data_dir))


def failure_message_patterns(spark, data_dir):
    """Message patterns and how much oftener jobs that show them fail."""
    return failures.failure_message_patterns(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def job_failure_signals(spark, data_dir):
    """Per job record that ran, its log evidence and whether it failed."""
    return job_logs.job_failure_signals(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def host_error_rates_in_and_out_of_jobs(spark, data_dir):
    """Per host, error rates of lines written during jobs and outside them."""
    return job_logs.host_error_rates_in_and_out_of_jobs(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def severity_shift_before_end(spark, data_dir):
    """Per job record, error shares in the last tenth of its run and before."""
    return job_logs.severity_shift_before_end(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def node_fail_lead_time(spark, data_dir):
    """Per NODE_FAIL job, its first critical line and how long before the end it came."""
    return job_logs.node_fail_lead_time(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def error_rate_before_failure_by_program(spark, data_dir):
    """Per program, error lines in the last hour of NODE_FAIL jobs against COMPLETED ones."""
    return job_logs.error_rate_before_failure_by_program(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def job_log_coverage(spark, data_dir):
    """Per job record that ran, the share of its host-hours with at least one log line."""
    return job_logs.job_log_coverage(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def hot_host_share(spark, data_dir):
    """Share of log rows and attributed rows carried by the busiest host."""
    return job_logs.hot_host_share(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


# ---------------------------------------------------------------- host lists


def expand_job_hosts(spark, data_dir):
    """One row per job row and host entry, with the four-digit padding rule."""
    rows = _job_rows(spark, data_dir).select("job_doc_id", "jobid", "nodes")
    return jobs.allocations(rows, columns=["job_doc_id", "jobid"]).select(
        "job_doc_id", "jobid", "position", "host"
    )


def expand_job_hosts_exact(spark, data_dir):
    """One row per job row and host entry, every group expanded at its own width."""
    rows = _job_rows(spark, data_dir).select("job_doc_id", "jobid", "nodes")
    return jobs.allocations(rows, expand=expand_hosts_exact, columns=["job_doc_id", "jobid"]).select(
        "job_doc_id", "jobid", "position", "host"
    )


def job_attempt_chains(spark, data_dir):
    """Per requeued job id, the gaps between attempts and reuse of hosts that failed."""
    return jobs.job_attempt_chains(_job_rows(spark, data_dir))


def invalid_host_lists(spark, data_dir):
    """Job rows whose host list gives no host; the whole records go to a quarantine folder."""
    env = _jobs_env(spark, data_dir)
    bad = jobs.invalid_host_lists(jobs.job_rows(env))
    out = work_dir(spark, "invalid_host_lists")
    quarantine = env.join(bad.select(F.col("job_doc_id").alias("_id"), "reason").distinct(), "_id", "left_semi")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return bad


# ---------------------------------------------------------------- intervals


def host_concurrency(spark, data_dir):
    """Per host, the most jobs allocated at one instant and when first reached."""
    return intervals.host_concurrency(_jobs_env(spark, data_dir))


def host_busy_seconds_daily(spark, data_dir):
    """Per host and UTC day, the seconds covered by at least one job."""
    return intervals.host_busy_seconds_daily(_jobs_env(spark, data_dir))


def host_recovery_time(spark, data_dir):
    """Per NODE_FAIL job and host, the time until the host next completes a job."""
    return intervals.host_recovery_time(_jobs_env(spark, data_dir))


def overlapping_job_pairs(spark, data_dir):
    """Pairs of distinct jobs on one host whose intervals overlap."""
    return intervals.overlapping_job_pairs(_jobs_env(spark, data_dir))


# ---------------------------------------------------------------- job records


def latest_job_records(spark, data_dir):
    """Current record per job id, merged into a keyed job table."""
    table = work_dir(spark, "latest_job_records")
    rows = _job_rows(spark, data_dir)
    upsert.merge_latest(None, rows).write.mode("overwrite").parquet(f"{table}/version=0")
    # Merging the same records again leaves the table as it was.
    current = spark.read.parquet(f"{table}/version=0")
    upsert.merge_latest(current, rows).write.mode("overwrite").parquet(f"{table}/version=1")
    return upsert.job_table_view(spark.read.parquet(f"{table}/version=1"))


def job_state_counts(spark, data_dir):
    """Current jobs per partition and normalised final state."""
    return jobs.job_state_counts(_job_rows(spark, data_dir))


def failure_rate_by_host(spark, data_dir):
    """Per host, the share of its current jobs that failed."""
    return jobs.failure_rate_by_host(_job_rows(spark, data_dir))


def top_node_fail_hosts(spark, data_dir):
    """The 20 hosts with most NODE_FAIL jobs."""
    return jobs.top_node_fail_hosts(_job_rows(spark, data_dir))


def exit_code_breakdown(spark, data_dir):
    """Current jobs per partition, state and exit code, status and signal split out."""
    return jobs.exit_code_breakdown(_job_rows(spark, data_dir))


def queue_wait_quantiles(spark, data_dir):
    """Approximate queue-wait percentiles per partition and service class."""
    return jobs.queue_wait_quantiles(_job_rows(spark, data_dir))


def core_hours_by_partition_day(spark, data_dir):
    """Core-hours per partition and UTC day, jobs split at midnight."""
    return jobs.core_hours_by_partition_day(_job_rows(spark, data_dir))


def time_limit_usage(spark, data_dir):
    """How close current jobs run to their time limit, per partition and state."""
    return jobs.time_limit_usage(_job_rows(spark, data_dir))


def job_runtime_stats(spark, data_dir):
    """Run-time statistics per partition and normalised state."""
    return jobs.job_runtime_stats(_job_rows(spark, data_dir))


def job_record_checks(spark, data_dir):
    """Broken consistency rules per job row; failing records go whole to a quarantine folder."""
    env = _jobs_env(spark, data_dir)
    checks = jobs.job_record_checks(jobs.job_rows(env))
    out = work_dir(spark, "job_record_checks")
    failing = env.join(checks.select(F.col("job_doc_id").alias("_id")).distinct(), "_id", "left_semi")
    failing.write.mode("overwrite").parquet(f"{out}/quarantine")
    return checks


def requeued_jobs(spark, data_dir):
    """Job ids exported under several document ids, attempts in start order."""
    return jobs.requeued_jobs(_job_rows(spark, data_dir))


# ---------------------------------------------------------------- log lines


def dedupe_log_events(spark, data_dir):
    """Distinct log lines, written as Parquet partitioned by index day and read back."""
    out = work_dir(spark, "dedupe_log_events")
    lines = logs.dedupe_log_events(_log_rows(spark, data_dir))
    lines.hint("rebalance", "index_day").write.mode("overwrite").partitionBy("index_day").parquet(out)
    back = spark.read.parquet(out)
    return back.select(*lines.columns)


def duplicate_log_report(spark, data_dir):
    """Per daily index, rows, distinct documents and re-exported copies."""
    return logs.duplicate_log_report(_log_rows(spark, data_dir))


def hourly_severity_counts(spark, data_dir):
    """Distinct lines per UTC hour and normalised severity."""
    return logs.hourly_severity_counts(_log_rows(spark, data_dir))


def late_log_arrivals(spark, data_dir):
    """Lines per index day and lag in days between event and indexing."""
    return logs.late_log_arrivals(_log_rows(spark, data_dir))


def invalid_log_timestamps(spark, data_dir):
    """Counts of unparseable event times; the rows go whole to a quarantine folder."""
    env = _logs_env(spark, data_dir)
    rows = logs.log_rows(env)
    out = work_dir(spark, "invalid_log_timestamps")
    bad_env = env.filter(parse_log_time(F.col("_source.`@timestamp`")).isNull())
    bad_env.write.mode("overwrite").parquet(f"{out}/quarantine")
    return logs.invalid_timestamp_counts(logs.invalid_log_timestamps(rows))


def log_volume_by_host_day(spark, data_dir):
    """Lines and error lines per normalised host and UTC day."""
    return logs.log_volume_by_host_day(_log_rows(spark, data_dir))


def top_error_hosts(spark, data_dir):
    """The ten hosts writing most error lines."""
    return logs.top_error_hosts(_log_rows(spark, data_dir))


def host_silence_gaps(spark, data_dir):
    """Each host's longest gap between consecutive log lines."""
    return logs.host_silence_gaps(_log_rows(spark, data_dir))


def approx_distinct_hosts_daily(spark, data_dir):
    """Per UTC day, lines and estimated distinct hosts and mentioned jobs."""
    return logs.approx_distinct_hosts_daily(_log_rows(spark, data_dir))


def program_severity_matrix(spark, data_dir):
    """Lines per writing program and severity level, one wide row per program."""
    return logs.program_severity_matrix(_log_rows(spark, data_dir))


def sample_log_events(spark, data_dir):
    """A 1% Bernoulli sample of the log rows."""
    return logs.sample_log_events(_logs_env(spark, data_dir))


# ---------------------------------------------------------------- feature table


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded 20-column feature table, written as 128 Parquet files and read back."""
    table, _ = feat.build_features(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))
    return table


def build_features_sampled_dictionary(spark, data_dir):
    """The feature table with dictionaries fitted on a 1% sample of the rows."""
    table, _ = feat.build_features(
        _logs_env(spark, data_dir), _jobs_env(spark, data_dir), fit_fraction=0.01, seed=42
    )
    return table


def label_dictionaries(spark, data_dir):
    """The four label dictionaries fitted over all attributed rows, saved and listed."""
    return feat.label_dictionary_table(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def state_class_distribution(spark, data_dir):
    """Feature rows per encoded job-state class."""
    return feat.state_class_distribution(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def state_classes(spark, data_dir):
    """The distinct encoded job-state classes of the feature table."""
    return feat.state_classes(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def state_class_count(spark, data_dir):
    """The number of encoded job-state classes in the feature table."""
    return state_classes(spark, data_dir).agg(F.count("*").alias("n_classes"))


def feature_table_shape(spark, data_dir):
    """Shape of the feature table, read back from its Parquet folder."""
    out = work_dir(spark, "feature_table_shape")
    feat.build_features(_logs_env(spark, data_dir), _jobs_env(spark, data_dir), output=out)
    return feat.feature_table_shape(feat.read_features(spark, f"{out}/features"))


def feature_table_profile(spark, data_dir, path=None):
    """Type, nulls, distinct values and range of every column of the feature table.

    Without the ``path`` of a written table, the rows with each value are counted without being formed.
    """
    if path:
        return profile.feature_table_profile(feat.read_features(spark, path))
    env = _logs_env(spark, data_dir), _jobs_env(spark, data_dir)
    counts = feat.feature_counts(*env, feat.fitted_dictionaries(*env))
    return profile.feature_table_profile(staged(counts, "feature_counts"), counted=True)


def preview_feature_table(spark, data_dir, n=40, path=None):
    """The feature table's schema, printed, and a few of its rows.

    Without the ``path`` of a written table, only these rows are formed.
    """
    if path:
        return profile.preview(feat.read_features(spark, path), n)
    env = _logs_env(spark, data_dir), _jobs_env(spark, data_dir)
    return profile.preview(feat.feature_rows(*env, feat.fitted_dictionaries(*env)), n)


def label_drift_by_week(spark, data_dir, cutoff="2025-03-01"):
    """Weekly distance of the labels in attributed rows from those before ``cutoff``."""
    return profile.label_drift_by_week(_logs_env(spark, data_dir), _jobs_env(spark, data_dir), cutoff)


def features_from_raw_exports(spark, data_dir, output=None):
    """The feature table straight from broken export files.

    Repaired records are written as newline-delimited JSON by day, fragments
    beside them, and the written files are read back as the log lines.
    """
    out = output or work_dir(spark, "features_from_raw_exports")
    records, rejects, _ = repair.repair(_export_lines(spark, data_dir))
    repair.write_records(records, f"{out}/records")
    repair.write_rejects(rejects, f"{out}/rejects")
    log_lines = read_logs(spark, f"{out}/records", fmt="json")
    return feat.build_features(log_lines, _jobs_env(spark, data_dir), output=out)[0]


def encode_with_saved_dictionaries(spark, data_dir):
    """Pairs from the cutoff on, encoded with dictionaries saved from earlier pairs."""
    return feat.encode_with_saved_dictionaries(_logs_env(spark, data_dir), _jobs_env(spark, data_dir))


def incremental_feature_days(spark, data_dir):
    """Attributed rows built one index day at a time into a day-partitioned table."""
    env = _logs_env(spark, data_dir)
    jobs_env = _jobs_env(spark, data_dir)
    out = work_dir(spark, "incremental_feature_days")
    days = feat.index_days(env)
    # A run over every day, then a rerun of the first day, which replaces it.
    feat.incremental_feature_days(env, jobs_env, out)
    feat.incremental_feature_days(env, jobs_env, out, days=days[:1])
    return feat.read_feature_days(spark, out).select(
        "index_day", "log_id", "jobid", "host", "severity", "log_time", "state"
    )


# ---------------------------------------------------------------- classifier


def _training_rows(spark, data_dir, keep=()):
    """The feature table with job ids and the columns of ``keep``, flagged train or test, and its dictionaries."""
    table, dicts = feat.build_features(_logs_env(spark, data_dir), _jobs_env(spark, data_dir), keep=["jobid", *keep])
    return mdl.training_rows(table, dicts), dicts


def job_holdout_split(spark, data_dir):
    """Matched pairs per job id and whether the job is held out for testing."""
    pairs = count_pairs(log_side(_logs_env(spark, data_dir), []), job_side(_jobs_env(spark, data_dir), ["jobid"]))
    per_job = pairs.filter("not is_line").groupBy("jobid").agg(F.sum("n_pairs").alias("n_rows"))
    return per_job.filter("n_rows > 0").withColumn(
        "is_test", mdl.is_test("jobid")
    )


def majority_class_baseline(spark, data_dir):
    """The largest training class and its share of training and test rows.

    The feature rows of each job and state are counted without being formed.
    """
    pairs = count_pairs(log_side(_logs_env(spark, data_dir), []), job_side(_jobs_env(spark, data_dir), ["jobid", "state"]))
    per_job = pairs.filter("not is_line").groupBy("jobid", "state").agg(F.sum("n_pairs").alias("n_rows"))
    per_job = staged(per_job.filter("n_rows > 0"), "rows_per_job")
    dicts = fit_dictionaries(per_job, ["state"], weight="n_rows")
    return mdl.majority_baseline(mdl.training_rows(encode(per_job, dicts, ["state"]), dicts), weight="n_rows")


def _scores(spark, runs, run_name):
    run = runs.table().filter(F.col("run_name") == run_name)
    return run.select("n_train", "n_test", "n_classes", "majority_share", "accuracy")


def train_state_classifier(spark, data_dir, model_path=None, run_name="Default-run", runs_path=None):
    """Train the job-state classifier and report held-out accuracy.

    The model is saved to ``model_path`` if one is given, and the run is
    recorded under its name in the table of runs at ``runs_path``.
    """
    runs = TrainingRuns(spark, runs_path)
    runs.train(run_name, *_training_rows(spark, data_dir), model_path=model_path)
    return _scores(spark, runs, run_name)


def train_without_leaky_features(spark, data_dir):
    """Train only on inputs known before a job ends and report accuracy."""
    runs, known = TrainingRuns(spark), [c for c in mdl.CONTINUOUS if c not in mdl.LEAKY]
    runs.train("known-before-the-end", *_training_rows(spark, data_dir), continuous=known)
    return _scores(spark, runs, "known-before-the-end")


def train_job_state_on_partition_only(spark, data_dir):
    """Train with partition as the only categorical input and report accuracy."""
    runs = TrainingRuns(spark)
    runs.train("partition-only", *_training_rows(spark, data_dir), categorical=["partition"])
    return _scores(spark, runs, "partition-only")


def training_history(spark, data_dir, run_name="Default-run", budget=mdl.BUDGET, runs_path=None):
    """The classifier's training loss per iteration, as the table of runs holds it."""
    runs = TrainingRuns(spark, runs_path)
    runs.train(run_name, *_training_rows(spark, data_dir), budget=budget)
    return runs.history().filter(F.col("run_name") == run_name)


def compare_training_runs(spark, data_dir, runs_path=None):
    """Two settings of the classifier side by side, in a table of runs that lasts."""
    runs = TrainingRuns(spark, runs_path or work_dir(spark, "compare_training_runs"))
    rows, dicts = _training_rows(spark, data_dir)
    runs.train("pipeline_model", rows, dicts, budget=5)
    runs.train("Default-run", rows, dicts, categorical=["partition"], budget=10)
    return runs.table().drop("n_classes")


def forecast_running_job_failures(spark, data_dir, cutoff="2025-03-01", model_path=None, evaluations=None):
    """Each midnight from ``cutoff`` on, the risk that a running job will fail."""
    return forecast.forecast_running_job_failures(
        _logs_env(spark, data_dir), _jobs_env(spark, data_dir), cutoff, model_path, evaluations=evaluations
    )


def assemble_model_inputs(spark, data_dir):
    """Each feature row's assembled input vector and label.

    Hosts and partitions are numbered from the jobs that hold a log line, and every
    feature row is formed once, on its way to the result.
    """
    env = _logs_env(spark, data_dir), _jobs_env(spark, data_dir)
    dicts = feat.fitted_dictionaries(*env)
    rows = mdl.training_rows(feat.feature_rows(*env, dicts, keep=["jobid", "log_id", "job_doc_id", "row_id"]), dicts)
    held = first_lines(log_side(env[0], []), job_side(env[1], ["jobid", "partition", "state"]))
    out = mdl.assemble_model_inputs(rows, known=mdl.training_rows(encode(held, dicts, ["state"]), dicts))
    return out.select("row_id", "log_id", "job_doc_id", "jobid", "is_test", "label", "features")


def _test_predictions(spark, data_dir, model_path=None, keep=()):
    """Held-out rows scored by a saved model, or by one trained now."""
    rows, dicts = _training_rows(spark, data_dir, keep)
    model = mdl.StateClassifier.load(spark, model_path) if model_path else mdl.train(rows, dicts)
    return model.predict(rows.filter("is_test")), dicts


def predict_job_state(spark, data_dir):
    """Predicted and actual state labels of the held-out rows."""
    preds, dicts = _test_predictions(spark, data_dir, keep=["log_id", "job_doc_id"])
    preds = decode(preds, dicts, "state", mdl.TARGET, "actual_state")
    return decode(preds, dicts, "state", "prediction", "predicted_state").select(
        "log_id", "job_doc_id", "jobid", "actual_state", "predicted_state"
    )


def class_accuracy(spark, data_dir):
    """Held-out rows, correct predictions and recall per state class."""
    preds, _ = _test_predictions(spark, data_dir)
    return mdl.class_accuracy(preds)


def confusion_matrix(spark, data_dir):
    """Held-out rows per actual and predicted state class."""
    preds, _ = _test_predictions(spark, data_dir)
    return mdl.confusion_matrix(preds)


def save_and_reload_model(spark, data_dir, model_path=None):
    """Save the classifier, load it back and compare predictions."""
    rows, dicts = _training_rows(spark, data_dir)
    model = mdl.train(rows, dicts)
    path = model_path or work_dir(spark, "state_model")
    model.save(path)
    return mdl.compare_reloaded(model, path, rows)


# ---------------------------------------------------------------- run timings


def run_timings_table(spark, data_dir):
    """Runs extracted from the driver logs, also written as semicolon-separated text."""
    runs = timings.run_timings(_run_lines(spark, data_dir))
    timings.write_timings(runs, work_dir(spark, "run_timings"))
    return runs


def timing_report(spark, data_dir):
    """Statistics per cluster size; runs and unrecognised logs are written beside them."""
    lines = _run_lines(spark, data_dir)
    out = work_dir(spark, "timing_report")
    runs = timings.run_timings(lines)
    timings.write_timings(runs, f"{out}/runs")
    timings.unrecognised_run_logs(lines).write.mode("overwrite").json(f"{out}/unrecognised")
    return timings.timing_stats(timings.read_timings(spark, f"{out}/runs"))


def timing_mean_by_nodes(spark, data_dir):
    """Mean benchmark run time per cluster size."""
    return timings.timing_mean(timings.run_timings(_run_lines(spark, data_dir)))


def benchmark_run_outcomes(spark, data_dir, folder=None):
    """Every driver log with its timing lines and last words; ``folder`` may hold the logs as text files."""
    lines = repair.read_export_files(spark, f"{folder}/*", folder) if folder else _run_lines(spark, data_dir)
    return timings.run_outcomes(lines)


def unrecognised_run_logs(spark, data_dir):
    """Timed driver logs whose names do not fit the benchmark pattern."""
    return timings.unrecognised_run_logs(_run_lines(spark, data_dir))


def speedup_by_nodes(spark, data_dir):
    """Speed-up and parallel efficiency against the smallest cluster measured."""
    return timings.speedup_by_nodes(timings.run_timings(_run_lines(spark, data_dir)))


def timing_outlier_runs(spark, data_dir):
    """Runs more than two deviations from their cluster size's mean."""
    return timings.timing_outliers(timings.run_timings(_run_lines(spark, data_dir)))


# ---------------------------------------------------------------- export repair


def repair_exports(spark, data_dir):
    """Complete records of the export files, written as NDJSON by day; rejects beside them."""
    records, rejects, _ = repair.repair(_export_lines(spark, data_dir))
    out = work_dir(spark, "repair_exports")
    kept = feat.stage(records, f"{out}/_records")
    repair.write_records(kept, f"{out}/records")
    repair.write_rejects(rejects, f"{out}/rejects")
    return kept.select("file_name", "day", "record_id", "record")


def repair_exports_arrays(spark, data_dir):
    """Each day's records as one or more valid JSON array files."""
    records, _, _ = repair.repair(_export_lines(spark, data_dir))
    out = work_dir(spark, "repair_exports_arrays")
    arrays = feat.stage(repair.chunk_arrays(records), f"{out}/_arrays")
    repair.write_arrays(arrays, f"{out}/arrays")
    return arrays


def export_file_summary(spark, data_dir):
    """Per export file: day, lines, records, pages, empty pages and whether cut off."""
    lines = _export_lines(spark, data_dir)
    records, _, structure = repair.repair(lines)
    return repair.file_summary(lines, structure, records)


def export_rejects(spark, data_dir):
    """Partial fragments, written beside the repaired records, keyed by file."""
    records, rejects, _ = repair.repair(_export_lines(spark, data_dir))
    out = work_dir(spark, "export_rejects")
    repair.write_records(records, f"{out}/records")
    partial = repair.export_rejects(rejects)
    repair.write_rejects(partial, f"{out}/rejects")
    return spark.read.schema(
        "file_name string, day date, first_line long, fragment string"
    ).json(f"{out}/rejects")


def export_records_by_day(spark, data_dir):
    """Recovered records per file day, log host and severity."""
    records, _, _ = repair.repair(_export_lines(spark, data_dir))
    return repair.records_by_day(records)


def export_day_mismatch(spark, data_dir):
    """Recovered records whose index or event day differs from their file's day."""
    records, _, _ = repair.repair(_export_lines(spark, data_dir))
    return repair.day_mismatch(records)
