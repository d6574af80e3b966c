"""Prepare a corpus for language-model training, stage by stage.

Each stage takes all documents that the one before kept, is written as Parquet
and read again, so that a lost executor never costs an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblog.llm.bpe import decode, encode
from joblog.llm.decontaminate import find_benchmark_items
from joblog.llm.exact_dedup import find_copies
from joblog.llm.quality import judge_quality
from joblog.llm.similarity_join import near_duplicates
from joblog.llm.staging import Staging
from joblog.session import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is unlike trusted text of their language."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return judge_quality(docs, labels).filter("kept").select(docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """Documents as ``doc_id``, which no two rows share, ``text``, and their other columns in ``row``.

    Rows without an id, or with an id that other rows have too, get a new one
    beyond all others, so that they can be told apart.
    """
    plain = docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))
    shared = docs.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1 or doc_id is null").select("doc_id")
    if shared.isEmpty():
        return plain
    free = (docs.agg(F.max("doc_id")).first()[0] or 0) + 1
    shared = shared.withColumnRenamed("doc_id", "_shared").withColumn("_found", F.lit(True))
    marked = plain.join(shared, F.col("doc_id").eqNullSafe(F.col("_shared")), "left")
    own = F.when(F.col("_found"), F.monotonically_increasing_id() + F.lit(free)).otherwise(F.col("doc_id"))
    # Written, as the new ids would not be the same if they were worked out again.
    return Staging(docs.sparkSession, "numbered").table(marked.select(own.alias("doc_id"), "text", "row"), "docs")


def without(docs: DataFrame, rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The columns of ``docs`` for numbered ``rows`` whose id is not among the dropped ones."""
    left = rows.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti")
    return left.select(*(F.col(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))


def keep_one_of_each_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts keep the document with the smallest id; one of those that share an id or have none."""
    staging = Staging(spark, "pipeline-exact")
    rows = staging.table(numbered(docs), "docs")
    copies = find_copies(spark, staging.path("docs")).filter("not kept").select("doc_id")
    return without(docs, rows, staging.table(copies, "copies"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicates keep the document with the smallest id, as for equal texts."""
    rows = numbered(docs)
    return without(docs, rows, near_duplicates(rows.select("doc_id", "text")).filter("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    items, rows = spark.read.parquet(table_path(data_dir, "benchmark")), numbered(docs)
    return without(docs, rows, find_benchmark_items(rows.select("doc_id", "text"), items))


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them again.

    The tokenizer file lies in the folder that TOKENIZER_DIR names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        tokenizer = file.read()
    original = docs.select("*", F.sha2(F.coalesce("text", F.lit("")), 256).alias("_digest"))
    back = decode(encode(original, tokenizer), tokenizer)
    return back.withColumn("lossless", F.sha2("text", 256) == F.col("_digest")).drop("text", "_digest")


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_of_each_text),
    ("near_dedup", keep_one_of_each_group),
    ("decontaminate", drop_benchmark_leaks),
    ("tokenize", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    staging = Staging(spark, "pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    before = None
    for name, stage in STAGES:
        docs = staging.table(stage(spark, docs, data_dir), name)
        if before:
            staging.drop(before)
        before = name
    return docs
