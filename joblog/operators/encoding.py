"""Label dictionaries: fitting, saving, loading and encoding.

A dictionary ranks the distinct non-null labels of a column by row count,
most frequent first, ties by label in code-point order, from index 0.  Null
and unseen labels encode as the dictionary size.  The counts are one
distributed aggregate over all label columns at once, and encoding is a join
with the ranked labels, which never reach the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The string columns the feature table encodes.
LABEL_COLUMNS = ["severity", "state", "exit_code", "qos"]


def label_counts(df: DataFrame, columns: list[str] = LABEL_COLUMNS, weight: str | None = None) -> DataFrame:
    """Rows per (column_name, label) over non-null labels, in one aggregate.

    A row counts as often as its ``weight`` column says, by default once.
    """
    stacked = df.select(
        (F.col(weight) if weight else F.lit(1)).cast("long").alias("n"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("label")) for c in columns])
        ).alias("kv"),
    ).select("n", "kv.*")
    return (
        stacked.filter(F.col("label").isNotNull())
        .groupBy("column_name", "label")
        .agg(F.sum("n").alias("label_count"))
        .filter("label_count > 0")
    )


def rank_labels(counts: DataFrame) -> DataFrame:
    """Add ``label_index``: rank by count descending, then label ascending, from 0."""
    w = Window.partitionBy("column_name").orderBy(F.col("label_count").desc(), F.col("label").asc())
    return counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("double")).select(
        "column_name", "label", "label_index", "label_count"
    )


def sampled_counts(counts: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Label counts as in a random sample of the rows; labels that it misses are left out.

    A sample keeps each row with probability ``fraction``, so of a label's rows it holds a
    binomial number.  That number is drawn for each label, which spares forming the rows.
    """

    @F.arrow_udf("long")
    def kept(n: pa.Array, seeds: pa.Array) -> pa.Array:
        draws = zip(n.to_pylist(), seeds.to_pylist())
        return pa.array([int(np.random.default_rng(s % 2**64).binomial(k, fraction)) for k, s in draws], pa.int64())

    drawn = kept("label_count", F.xxhash64(F.lit(seed), "column_name", "label"))
    return counts.withColumn("label_count", drawn).filter("label_count > 0")


def fit_dictionaries(df: DataFrame, columns: list[str] = LABEL_COLUMNS, weight: str | None = None) -> DataFrame:
    """The dictionaries of ``columns`` as a table (column_name, label, label_index, label_count)."""
    return rank_labels(label_counts(df, columns, weight))


def save_dictionaries(dictionaries: DataFrame, path: str) -> None:
    """Write dictionaries as a small Parquet table, overwriting."""
    dictionaries.coalesce(1).write.mode("overwrite").parquet(path)


def load_dictionaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def encode(
    df: DataFrame, dictionaries: DataFrame, columns: list[str] = LABEL_COLUMNS, drop_inputs: bool = True
) -> DataFrame:
    """Append the ``*_index`` columns and, by default, drop the encoded strings.

    Each column is joined with its dictionary, so a dictionary of any size will
    do: Spark broadcasts a small one and shuffles a large one.
    """
    sizes = {r["column_name"]: r["count"] for r in dictionaries.groupBy("column_name").count().collect()}
    kept = [c for c in df.columns if not (drop_inputs and c in columns)]
    for c in columns:
        one = dictionaries.filter(F.col("column_name") == c).select(
            F.col("label").alias(f"_{c}_label"), F.col("label_index").alias(f"_{c}_index")
        )
        df = df.join(one, F.col(c).cast("string") == F.col(f"_{c}_label"), "left")
    indexes = [F.coalesce(f"_{c}_index", F.lit(float(sizes.get(c, 0)))).alias(f"{c}_index") for c in columns]
    return df.select(*kept, *indexes)


def decode(df: DataFrame, dictionaries: DataFrame, column: str, index: str, into: str) -> DataFrame:
    """Append the label that an index of ``column`` stands for, null for the unknown index."""
    one = dictionaries.filter(F.col("column_name") == column).select(
        F.col("label").alias(into), F.col("label_index").alias(f"_{into}")
    )
    return df.join(one, F.col(index) == F.col(f"_{into}"), "left").drop(f"_{into}")
