"""Declared schemas of the inputs.

Declaring the schema avoids a full inference pass over the logs and lets the
Parquet and JSON readers prune nested ``_source`` fields to those a job uses.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

JOB_SOURCE = StructType(
    [
        StructField("jobid", LongType()),
        StructField("nodes", StringType()),
        StructField("@start", StringType()),
        StructField("@end", StringType()),
        StructField("state", StringType()),
        StructField("exit_code", StringType()),
        StructField("derived_ec", StringType()),
        StructField("qos", StringType()),
        StructField("partition", StringType()),
        StructField("cpu_hours", DoubleType()),
        StructField("elapsed", LongType()),
        StructField("@queue_wait", LongType()),
        StructField("time_limit", LongType()),
        StructField("ntasks", LongType()),
        StructField("total_cpus", LongType()),
        StructField("total_nodes", LongType()),
        StructField("job_name", StringType()),
        StructField("std_in", StringType()),
        StructField("std_out", StringType()),
    ]
)

LOG_SOURCE = StructType(
    [
        StructField("@timestamp", StringType()),
        StructField("host", StringType()),
        StructField("severity", StringType()),
        StructField("facility", StringType()),
        StructField("program", StringType()),
        StructField("message", StringType()),
        StructField("tags", ArrayType(StringType())),
    ]
)


def envelope(source: StructType) -> StructType:
    """The search-index export envelope around a record."""
    return StructType(
        [
            StructField("_id", StringType()),
            StructField("_index", StringType()),
            StructField("_source", source),
        ]
    )


JOB_ENVELOPE = envelope(JOB_SOURCE)
LOG_ENVELOPE = envelope(LOG_SOURCE)

TEXT_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)
