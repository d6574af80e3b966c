"""Log lines: flattening, de-duplication and log-volume analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joblog.functions.labels import (
    SEVERITY_LEVELS,
    is_error,
    mentioned_jobids,
    normalise_host,
    normalise_severity,
)
from joblog.functions.times import (
    MICROS_PER_HOUR,
    bucket_of,
    index_day,
    parse_log_time,
    seconds_between,
    truncate_to,
    utc_date,
)


def log_rows(logs_env: DataFrame) -> DataFrame:
    """Lift ``_source`` fields of log envelopes to the top and parse the event time.

    Keeps every row, duplicates included.  ``timestamp_raw`` is the text of
    ``@timestamp``; ``log_time`` is the parsed instant or null.
    """
    s = "_source"
    return logs_env.select(
        F.col("_id").alias("log_id"),
        F.col("_index"),
        F.col(f"{s}.`@timestamp`").alias("timestamp_raw"),
        parse_log_time(F.col(f"{s}.`@timestamp`")).alias("log_time"),
        F.col(f"{s}.host").alias("host"),
        F.col(f"{s}.severity").alias("severity"),
        F.col(f"{s}.facility").alias("facility"),
        F.col(f"{s}.program").alias("program"),
        F.col(f"{s}.message").alias("message"),
        F.col(f"{s}.tags").alias("tags"),
    )


def distinct_logs(logs: DataFrame) -> DataFrame:
    """One row per export ``_id``; rows sharing an ``_id`` are copies."""
    return logs.dropDuplicates(["log_id"])


def dedupe_log_events(logs: DataFrame) -> DataFrame:
    """Distinct log lines with their index day and parsed time, payload unchanged."""
    return distinct_logs(logs).select(
        "log_id",
        index_day("_index").alias("index_day"),
        "log_time",
        "host",
        "severity",
        "facility",
        "program",
        "message",
        "tags",
    )


def duplicate_log_report(logs: DataFrame) -> DataFrame:
    """Rows, distinct ids, duplicate rows and the largest copy count per daily index."""
    per_id = logs.groupBy("_index", "log_id").agg(F.count("*").alias("copies"))
    return per_id.groupBy("_index").agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_distinct"),
        (F.sum("copies") - F.count("*")).alias("n_duplicate_rows"),
        F.max("copies").alias("max_copies"),
    )


def hourly_severity_counts(logs: DataFrame) -> DataFrame:
    """Distinct lines per UTC hour and normalised severity."""
    lines = distinct_logs(logs).filter(F.col("log_time").isNotNull())
    return lines.groupBy(
        truncate_to("log_time", MICROS_PER_HOUR).alias("hour_start"),
        normalise_severity("severity", null_as="unknown").alias("severity"),
    ).agg(F.count("*").alias("n_lines"))


def late_log_arrivals(logs: DataFrame) -> DataFrame:
    """Lines per index day and lag in days between event and indexing."""
    lines = (
        distinct_logs(logs)
        .filter(F.col("log_time").isNotNull())
        .withColumn("index_day", index_day("_index"))
        .filter(F.col("index_day").isNotNull())
    )
    lag = F.datediff("index_day", utc_date("log_time")).cast("int")
    return lines.groupBy("index_day", lag.alias("lag_days")).agg(F.count("*").alias("n_lines"))


def invalid_log_timestamps(logs: DataFrame) -> DataFrame:
    """Rows whose event time is missing or unparseable, kept whole."""
    return logs.filter(F.col("log_time").isNull())


def invalid_timestamp_counts(invalid: DataFrame) -> DataFrame:
    return invalid.groupBy("_index", F.col("timestamp_raw").alias("raw_value")).agg(
        F.count("*").alias("n_rows")
    )


def _normalised_lines(logs: DataFrame) -> DataFrame:
    return (
        distinct_logs(logs)
        .withColumn("host", normalise_host("host"))
        .filter(F.col("host").isNotNull() & F.col("log_time").isNotNull())
    )


def log_volume_by_host_day(logs: DataFrame) -> DataFrame:
    """Lines and error lines per normalised host and UTC day, with the day's share."""
    lines = _normalised_lines(logs)
    per = lines.groupBy("host", utc_date("log_time").alias("day")).agg(
        F.count("*").alias("n_lines"), F.count_if(is_error("severity")).alias("n_error_lines")
    )
    day_total = F.sum("n_lines").over(Window.partitionBy("day"))
    return per.withColumn("share_of_day", F.col("n_lines") / day_total)


def top_error_hosts(logs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hosts writing most error lines (a top-k report)."""
    lines = distinct_logs(logs).withColumn("host", normalise_host("host")).filter(
        F.col("host").isNotNull()
    )
    per = lines.groupBy("host").agg(
        F.count_if(is_error("severity")).alias("n_error_lines"), F.count("*").alias("n_lines")
    )
    order = [F.col("n_error_lines").desc(), F.col("host").asc()]
    top = per.filter(F.col("n_error_lines") > 0).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "host",
        "n_error_lines",
        "n_lines",
    )


def host_silence_gaps(logs: DataFrame, bucket_seconds: int = 3_600) -> DataFrame:
    """Each host's longest gap between consecutive log lines.

    A per-host window would sort all of a busy host's lines in one task, so
    the lines are cut into (host, time bucket) groups: gaps inside a bucket
    come from ``lag`` over that bucket alone, and gaps across buckets from the
    last and first times of consecutive non-empty buckets, a table of one row
    per bucket.  Ties keep the earliest gap.
    """
    unit = bucket_seconds * 1_000_000
    lines = _normalised_lines(logs).select(
        "host", "log_time", bucket_of("log_time", unit).alias("bucket")
    )
    inner = lines.withColumn(
        "prev", F.lag("log_time").over(Window.partitionBy("host", "bucket").orderBy("log_time"))
    ).filter(F.col("prev").isNotNull())
    edges = lines.groupBy("host", "bucket").agg(
        F.min("log_time").alias("first"), F.max("log_time").alias("last"), F.count("*").alias("n")
    )
    across = edges.withColumn(
        "prev", F.lag("last").over(Window.partitionBy("host").orderBy("bucket"))
    ).filter(F.col("prev").isNotNull())
    gaps = inner.select("host", "prev", F.col("log_time").alias("next")).unionByName(
        across.select("host", "prev", F.col("first").alias("next"))
    )
    gap = seconds_between("prev", "next")
    best = gaps.groupBy("host").agg(
        F.max_by(F.struct(gap.alias("g"), F.col("prev").alias("p")), F.struct(gap, -F.unix_micros("prev"))).alias("best")
    )
    counts = edges.groupBy("host").agg(F.sum("n").alias("n_lines"))
    return counts.filter(F.col("n_lines") >= 2).join(best, "host").select(
        "host",
        "n_lines",
        F.col("best.g").alias("max_gap_seconds"),
        F.col("best.p").alias("gap_start"),
    )


def approx_distinct_hosts_daily(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines, and HyperLogLog estimates of distinct hosts and mentioned jobs, per UTC day."""
    lines = logs.filter(F.col("log_time").isNotNull()).select(
        utc_date("log_time").alias("day"),
        normalise_host("host").alias("host"),
        F.posexplode_outer(mentioned_jobids("message")).alias("pos", "job"),
    )
    return lines.groupBy("day").agg(
        F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).alias("n_lines"),
        F.approx_count_distinct("host", rsd).alias("approx_hosts"),
        F.approx_count_distinct(F.col("job").try_cast("long"), rsd).alias("approx_jobs"),
    )


def program_severity_matrix(logs: DataFrame) -> DataFrame:
    """Lines per program and severity level, one wide row per program."""
    sev = normalise_severity("severity", null_as="unknown")
    level = F.when(sev.isin(SEVERITY_LEVELS), sev).otherwise(F.lit("other"))
    lines = distinct_logs(logs).select("program", level.alias("level"))
    counts = [F.count_if(F.col("level") == lv).alias(lv) for lv in SEVERITY_LEVELS + ["other"]]
    return lines.groupBy("program").agg(*counts, F.count("*").alias("total"))


def sample_log_events(logs_env: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of log rows without replacement."""
    sampled = logs_env.sample(withReplacement=False, fraction=fraction, seed=seed)
    s = "_source"
    return sampled.select(
        "_id",
        "_index",
        F.col(f"{s}.`@timestamp`").alias("timestamp"),
        F.col(f"{s}.host").alias("host"),
        F.col(f"{s}.severity").alias("severity"),
        F.col(f"{s}.program").alias("program"),
        F.col(f"{s}.message").alias("message"),
    )


# Reference SQL (DuckDB) of the flattened log rows, used as a common table
# expression by the queries' reference SQL.
LOG_ROWS_SQL = r"""
log_rows AS (
  SELECT _id AS log_id, _index, _source."@timestamp" AS timestamp_raw,
         CASE WHEN regexp_full_match(_source."@timestamp",
                   '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
              THEN make_timestamp(epoch_us(try_cast(_source."@timestamp" AS TIMESTAMPTZ))) END AS log_time,
         _source.host AS host, _source.severity AS severity, _source.facility AS facility,
         _source."program" AS "program", _source.message AS message, _source.tags AS tags,
         CASE WHEN regexp_full_match(_index, 'logstash-\d{4}\.\d{2}\.\d{2}')
              THEN CAST(try_strptime(substr(_index, 10), '%Y.%m.%d') AS DATE) END AS index_day
  FROM log_events
),
log_distinct AS (SELECT DISTINCT ON (log_id) * FROM log_rows),
log_norm AS (
  SELECT * REPLACE (split_part(lower(trim(host)), '.', 1) AS host),
         lower(trim(severity)) IN ('err', 'error', 'crit', 'alert', 'emerg') AS is_error,
         coalesce(CASE lower(trim(severity)) WHEN 'error' THEN 'err' WHEN 'warn' THEN 'warning'
                  ELSE lower(trim(severity)) END, 'unknown') AS sev
  FROM log_distinct
)"""

DEDUPE_LOG_EVENTS_SQL = f"""WITH {LOG_ROWS_SQL}
SELECT log_id, index_day, log_time, host, severity, facility, "program", message, tags FROM log_distinct"""

DUPLICATE_LOG_REPORT_SQL = """SELECT _index, sum(c) AS n_rows, count(*) AS n_distinct, sum(c) - count(*) AS n_duplicate_rows,
       max(c) AS max_copies
FROM (SELECT _index, _id, count(*) AS c FROM log_events GROUP BY ALL) GROUP BY _index"""

HOURLY_SEVERITY_COUNTS_SQL = f"""WITH {LOG_ROWS_SQL}
SELECT date_trunc('hour', log_time) AS hour_start, sev AS severity, count(*) AS n_lines
FROM log_norm WHERE log_time IS NOT NULL GROUP BY ALL"""

LATE_LOG_ARRIVALS_SQL = f"""WITH {LOG_ROWS_SQL}
SELECT index_day, CAST(index_day - CAST(log_time AS DATE) AS INTEGER) AS lag_days, count(*) AS n_lines
FROM log_distinct WHERE log_time IS NOT NULL AND index_day IS NOT NULL GROUP BY ALL"""

INVALID_LOG_TIMESTAMPS_SQL = f"""WITH {LOG_ROWS_SQL}
SELECT _index, timestamp_raw AS raw_value, count(*) AS n_rows FROM log_rows WHERE log_time IS NULL GROUP BY ALL"""

LOG_VOLUME_BY_HOST_DAY_SQL = f"""WITH {LOG_ROWS_SQL},
per AS (
  SELECT host, CAST(log_time AS DATE) AS day, count(*) AS n_lines, count(*) FILTER (WHERE is_error) AS n_error_lines
  FROM log_norm WHERE host IS NOT NULL AND log_time IS NOT NULL GROUP BY ALL
)
SELECT *, n_lines / sum(n_lines) OVER (PARTITION BY day) AS share_of_day FROM per"""

TOP_ERROR_HOSTS_SQL = f"""WITH {LOG_ROWS_SQL},
per AS (SELECT host, count(*) FILTER (WHERE is_error) AS n_error_lines, count(*) AS n_lines
        FROM log_norm WHERE host IS NOT NULL GROUP BY host)
SELECT CAST(row_number() OVER (ORDER BY n_error_lines DESC, host) AS INTEGER) AS rank, host, n_error_lines, n_lines
FROM per WHERE n_error_lines > 0 ORDER BY rank LIMIT 10"""

HOST_SILENCE_GAPS_SQL = f"""WITH {LOG_ROWS_SQL},
g AS (
  SELECT host, log_time, lag(log_time) OVER (PARTITION BY host ORDER BY log_time) AS prev
  FROM log_norm WHERE host IS NOT NULL AND log_time IS NOT NULL
),
ranked AS (
  SELECT host, prev, (epoch_us(log_time) - epoch_us(prev)) / 1e6 AS gap,
         row_number() OVER (PARTITION BY host ORDER BY epoch_us(log_time) - epoch_us(prev) DESC, prev) AS rk
  FROM g WHERE prev IS NOT NULL
)
SELECT r.host, c.n_lines, r.gap AS max_gap_seconds, r.prev AS gap_start
FROM ranked r JOIN (SELECT host, count(*) AS n_lines FROM g GROUP BY host) c USING (host) WHERE rk = 1"""

PROGRAM_SEVERITY_MATRIX_SQL = f"""WITH {LOG_ROWS_SQL}
SELECT "program",
       count(*) FILTER (WHERE sev = 'debug') AS debug, count(*) FILTER (WHERE sev = 'info') AS info,
       count(*) FILTER (WHERE sev = 'notice') AS notice, count(*) FILTER (WHERE sev = 'warning') AS warning,
       count(*) FILTER (WHERE sev = 'err') AS err, count(*) FILTER (WHERE sev = 'crit') AS crit,
       count(*) FILTER (WHERE sev = 'alert') AS alert, count(*) FILTER (WHERE sev = 'emerg') AS emerg,
       count(*) FILTER (WHERE sev NOT IN ('debug', 'info', 'notice', 'warning', 'err', 'crit', 'alert', 'emerg')) AS other,
       count(*) AS total
FROM log_norm GROUP BY "program\""""

# Lines counted by the streaming hourly job: those whose hour starts no
# earlier than a day before their arrival (index) day.
HOURLY_SEVERITY_WITH_LATENESS_SQL = f"""WITH {LOG_ROWS_SQL}
SELECT date_trunc('hour', log_time) AS hour_start, sev AS severity, count(*) AS n_lines
FROM log_norm
WHERE log_time IS NOT NULL AND date_trunc('hour', log_time) >= CAST(index_day AS TIMESTAMP) - INTERVAL 1 DAY
GROUP BY ALL"""

ERROR_BURSTS_SQL = f"""WITH {LOG_ROWS_SQL}
SELECT host, time_bucket(INTERVAL 10 MINUTE, log_time) AS window_start, count(*) AS n_errors,
       min(log_time) AS first_error
FROM log_norm WHERE host IS NOT NULL AND log_time IS NOT NULL AND is_error
GROUP BY ALL HAVING count(*) >= 20"""
