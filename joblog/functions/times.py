"""Time parsing and UTC calendar arithmetic.

Calendar parts are computed from epoch microseconds, so results are UTC
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# ISO-8601 instant with a 'Z' or '+hh:mm' offset and up to six fraction digits.
LOG_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# Scheduler times carry no zone and are UTC.
JOB_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_log_time(c) -> Column:
    """Parse an ISO-8601 instant honouring 'Z' or an offset; other text is null.

    Digits beyond microseconds are cut off.
    """
    text = F.regexp_replace(_col(c), r"(\.\d{6})\d+", "$1")
    return F.try_to_timestamp(text, F.lit(LOG_TIME_PATTERN))


def parse_job_time(c) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` as UTC; other text (``Unknown``, ``dd/MM/yyyy``) is null."""
    text = _col(c)
    return F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"),
        F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(JOB_TIME_PATTERN)),
    )


def micros(ts) -> Column:
    """Microseconds since the epoch."""
    return F.unix_micros(_col(ts))



def bucket_of(ts, unit_micros: int) -> Column:
    """Index of the fixed-width time bucket holding ``ts`` (floor division)."""
    us = micros(ts)
    return ((us - F.pmod(us, F.lit(unit_micros))) / F.lit(unit_micros)).cast("long")


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(bucket_of(ts, MICROS_PER_DAY).cast("int"))


def utc_day_start(day) -> Column:
    """The instant at which a date begins in UTC."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY))


def truncate_to(ts, unit_micros: int) -> Column:
    """Truncate a timestamp to a UTC-aligned unit (hour, ten minutes, ...)."""
    return F.timestamp_micros(bucket_of(ts, unit_micros) * F.lit(unit_micros))


def utc_hour(ts) -> Column:
    return (F.pmod(micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_minute(ts) -> Column:
    return (F.pmod(micros(ts), F.lit(MICROS_PER_HOUR)) / F.lit(60 * MICROS_PER_SECOND)).cast("int")


def utc_second(ts) -> Column:
    """Whole seconds of the minute."""
    return (F.pmod(micros(ts), F.lit(60 * MICROS_PER_SECOND)) / F.lit(MICROS_PER_SECOND)).cast("int")


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds, as a double with microsecond precision."""
    return (micros(end) - micros(start)).cast("double") / F.lit(float(MICROS_PER_SECOND))


def day_in_name(c, prefix: str = "") -> Column:
    """The ``yyyy.MM.dd`` date written in a name (file name or index), or null."""
    text = F.regexp_extract(_col(c), prefix + r"(\d{4}\.\d{2}\.\d{2})", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy.MM.dd")


def index_day(c) -> Column:
    """The day of a daily index named ``logstash-yyyy.MM.dd``, or null."""
    text = F.regexp_extract(_col(c), r"^logstash-(\d{4}\.\d{2}\.\d{2})$", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy.MM.dd")


def calendar_parts(ts) -> list[Column]:
    """Year, month, day, day of week (Sunday 1), hour, minute and second, in UTC."""
    day = utc_date(ts)
    return [
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        F.dayofweek(day).alias("day_of_week"),
        utc_hour(ts).alias("hour"),
        utc_minute(ts).alias("minute"),
        utc_second(ts).alias("second"),
    ]
