"""Normalisation of severities, states, host names and job mentions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Syslog levels in order of increasing urgency, as the cluster writes them.
SEVERITY_LEVELS = ["debug", "info", "notice", "warning", "err", "crit", "alert", "emerg"]
# Severities that mark an error line, before normalisation.
ERROR_SEVERITIES = ["err", "error", "crit", "alert", "emerg"]
CRITICAL_SEVERITIES = ["crit", "alert", "emerg"]
# Final job states that count as a failure.
FAILED_STATES = ["FAILED", "NODE_FAIL", "OUT_OF_MEMORY", "TIMEOUT"]
# Patterns naming a job id inside a log message.
JOB_MENTION = r"(?:StepId=|[Jj]ob |JOB )(\d+)"
JOB_MENTION_LOWER = r"(?:StepId=|[Jj]ob )(\d+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def severity_key(c) -> Column:
    """Trimmed, lower-cased severity."""
    return F.lower(F.trim(_col(c)))


def normalise_severity(c, null_as: str | None = None) -> Column:
    """Lower-case and trim; ``error`` becomes ``err`` and ``warn`` becomes ``warning``."""
    s = severity_key(c)
    out = F.when(s == "error", "err").when(s == "warn", "warning").otherwise(s)
    return F.coalesce(out, F.lit(null_as)) if null_as is not None else out


def is_error(c) -> Column:
    """True for err, error, crit, alert and emerg lines; false for null."""
    return F.coalesce(severity_key(c).isin(ERROR_SEVERITIES), F.lit(False))


def is_critical(c) -> Column:
    return F.coalesce(severity_key(c).isin(CRITICAL_SEVERITIES), F.lit(False))


def normalise_state(c) -> Column:
    """Trim and upper-case; every ``CANCELLED by <uid>`` becomes ``CANCELLED``."""
    s = F.upper(F.trim(_col(c)))
    return F.when(s.startswith("CANCELLED"), F.lit("CANCELLED")).otherwise(s)


def is_failed(c) -> Column:
    return F.coalesce(F.upper(F.trim(_col(c))).isin(FAILED_STATES), F.lit(False))


def normalise_host(c) -> Column:
    """Trim, lower-case and cut at the first dot: ``ARC0012.hpc.internal`` → ``arc0012``."""
    return F.substring_index(F.lower(F.trim(_col(c))), ".", 1)


def host_spelling_key(c) -> Column:
    """A normalised host with leading zeros of its trailing number removed."""
    return F.regexp_replace(normalise_host(c), r"(^|[^0-9])0+([0-9]+)$", "$1$2")


def mentioned_jobid(c, pattern: str = JOB_MENTION) -> Column:
    """The first job id named in a message, or null."""
    text = F.regexp_extract(_col(c), pattern, 1)
    return F.when(text != "", text).try_cast("long")


def mentioned_jobids(c, pattern: str = JOB_MENTION_LOWER) -> Column:
    """Every job id named in a message."""
    return F.regexp_extract_all(_col(c), F.lit(pattern), 1)
