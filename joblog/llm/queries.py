"""Runnable jobs over a folder of corpus tables, one function for each.

Each takes the session and a folder that holds ``documents.parquet`` (and, for
some, ``pages``, ``benchmark`` or ``labels``) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblog.llm.bpe import decode, encode
from joblog.llm.decontaminate import find_benchmark_items
from joblog.llm.exact_dedup import find_copies
from joblog.llm.hard_negatives import mine_hard_negatives
from joblog.llm.html_text import extract_text
from joblog.llm.passage_dedup import remove_repeated_passages
from joblog.llm.prefix_bpe import decode_ids, encode_texts
from joblog.llm.secret_scan import scan_secrets
from joblog.llm.similarity_join import near_duplicates
from joblog.llm.suffix_dedup import remove_repeated_strings
from joblog.llm.vectors import fixed_point
from joblog.llm.warc import archive_folder, read_pages, write_pages
from joblog.llm.whitening import fit_whitening, identity_error, whiten
from joblog.session import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document once passages of earlier ones are removed."""
    rows = remove_repeated_passages(_read(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def string_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document once strings found elsewhere are removed."""
    rows = remove_repeated_strings(_read(spark, data_dir, "documents"))
    removed = (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed")
    return rows.select("doc_id", "n_bytes", removed, "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a public BPE vocabulary and decode it again.

    The tokenizer file lies in the folder that TOKENIZER_DIR names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        tokenizer = file.read()
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return decode(encode(docs, tokenizer), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of each group of equal documents stays."""
    return find_copies(spark, table_path(data_dir, "documents"))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    pages = extract_text(_read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page and list the records read back from the archives."""
    archives = write_pages(_read(spark, data_dir, "pages"), archive_folder(spark))
    return read_pages(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_benchmark_items(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document, as counts, spans and a digest."""
    listed = lambda which: F.array_join(
        F.transform(which, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ","
    )
    of_kind = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")
    return scan_secrets(_read(spark, data_dir, "documents")).select(
        "doc_id",
        of_kind("assign").alias("n_assign"),
        of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        F.sha2(listed(F.filter("findings", lambda x: x["kind"] != "novel")), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(_read(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 32 strongest components, uncorrelated and of unit variance."""
    vectors = fixed_point(_read(spark, data_dir, "embeddings"), "embedding", 64, 1_000_000).select("vec_id", "x")
    fit = fit_whitening(vectors, "x")
    rows = whiten(vectors, fit, "x")
    error = identity_error(rows, fit)
    shares = F.array(*map(F.lit, (fit.variances / (fit.total or 1.0)).tolist())).cast("array<double>")
    rows = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def multilingual_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a vocabulary for many languages and decode it again.

    The rank file lies in the folder that TOKENIZER_DIR names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return decode_ids(encode_texts(docs, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of another label that score just under the nearest ones of the same label.

    One in a hundred rows is an anchor.  One in seven labels is moved on by one,
    so that near vectors of another label exist.
    """
    rows = fixed_point(_read(spark, data_dir, "embeddings"), "embedding", 256)
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = rows.select(F.col("vec_id").alias("id"), label.cast("long").alias("label"), "x")
    return mine_hard_negatives(rows, F.col("id") % 100 == 0)
