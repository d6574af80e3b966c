"""Exact de-duplication as a stream with lasting keyed state.

Documents are read as a stream of files and digested.  The state, one entry for each
distinct text, lives in the disk-backed RocksDB store and never expires.  An
entry holds the text's digest (its key), the smallest document id seen, which
both names the group and locates the kept content, and the number of copies.
New files can arrive later: the same checkpoint goes on from where it stopped.
A text whose digest is already known is then compared in full with the
content that the entry points to.

Only DataFrame operations are used; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joblog.llm.staging import Staging, settings

STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    # Each partition's store is closed once its task has committed.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
#: Stands for a missing id, so that such rows are kept only if no other is equal.
NO_ID = (1 << 63) - 1


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _paths(path: str) -> str:
    """A pattern that matches just ``path``, as a file or as a folder."""
    return f"{path[:-1]}[{path[-1]}]"


def _run(stream: DataFrame, sink: str, mode: str, checkpoint: str, path: str | None = None) -> None:
    """Take in all files that are new and stop."""
    writer = stream.writeStream.format(sink).outputMode(mode).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start(path).awaitTermination()


def register(
    spark: SparkSession, path: str, folder: str, id_column: str = "doc_id", text_column: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Take the Parquet files at ``path`` that are new into the state.

    ``folder`` holds the state and the progress; a later call with the same one
    goes on from there.  Returns ``id`` and ``digest`` of each document seen so
    far, and ``digest``, ``keep_id`` and ``group_size`` of each distinct text.
    """
    schema = spark.read.parquet(path).select(id_column, text_column).schema
    docs = spark.readStream.schema(schema).parquet(_paths(path))
    digests = docs.select(_id(id_column), F.sha2(normalised(F.col(text_column)), 256).alias("digest"))
    with settings(spark, STORE):
        _run(digests, "parquet", "append", f"{folder}/progress", f"{folder}/digests")
        seen = spark.readStream.schema(digests.schema).parquet(f"{folder}/digests").groupBy("digest")
        seen = seen.agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        _run(seen, "noop", "update", f"{folder}/state")
    state = spark.read.format("statestore").load(f"{folder}/state")
    state = state.select("key.digest", F.col("value.*")).toDF("digest", "keep_id", "group_size")
    return spark.read.schema(digests.schema).parquet(f"{folder}/digests"), state


def _id(column: str) -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID)).alias("id")


def find_copies(
    spark: SparkSession, path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """For each document at ``path``: which equal one stays, and how many there are.

    Texts are equal when they are identical after turning every run of white
    space into one space; null counts as empty.  Of equal texts, the row with
    the smallest id stays.  Returns the id, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``, a row for every input row.  A row without an id stays
    only if no equal row has one; rows that repeat both id and text share their
    ``kept``.
    """
    staging = Staging(spark, "exact-dedup")
    digests, groups = register(spark, path, staging.root, id_column, text_column)
    joined = staging.table(digests.join(groups, "digest"), "joined")
    # A hit: the digest is known under another id, so the bytes must be equal too.
    copies = joined.filter("group_size > 1").select("id", "digest", "keep_id").distinct()
    body = spark.read.parquet(path).select(_id(id_column), F.col(text_column).alias("text"))
    same = body.join(copies, "id").withColumn("body", normalised(F.col("text"))).drop("text")
    same = same.filter(F.sha2("body", 256) == F.col("digest"))
    kept = same.filter("id = keep_id").select("keep_id", "digest", F.col("body").alias("content"))
    hits = same.filter("id <> keep_id").join(kept, ["keep_id", "digest"])
    differs = hits.filter("body <> content").select("id", "digest").distinct()
    result = joined.join(differs.withColumn("differs", F.lit(True)), ["id", "digest"], "left")
    own = F.col("differs").isNotNull()
    missing = lambda c: F.nullif(c, F.lit(NO_ID))
    return result.select(
        missing(F.col("id")).alias(id_column),
        missing(F.when(own, F.col("id")).otherwise(F.col("keep_id"))).alias("keep_id"),
        F.when(own, 1).otherwise(F.col("group_size")).cast("long").alias("group_size"),
        (own | (F.col("id") == F.col("keep_id"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
