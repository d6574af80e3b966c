"""Embedding vectors as whole numbers, so that sums and scores are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries of this size or more, once scaled, have no exact value as a double.
TOO_LARGE = 2.0**52


def fixed_point(rows: DataFrame, column: str, scale: int, shift: int = 0, into: str = "x") -> DataFrame:
    """Add ``floor(scale * entry) + shift`` for each entry of a vector column, as an array of longs.

    Rows whose vector is null, or holds null, non-finite or unusably large
    entries, are left out.
    """
    def whole(entry):
        scaled = entry.cast("double") * F.lit(float(scale))
        return F.when(F.abs(scaled) < F.lit(TOO_LARGE), F.floor(scaled) + F.lit(shift).cast("long"))

    sound = rows.withColumn(into, F.transform(column, whole))
    return sound.filter(F.col(into).isNotNull() & F.forall(into, lambda entry: entry.isNotNull()))


def usual_length(rows: DataFrame, column: str) -> int:
    """The length that most vectors have (ties: the longer one); 0 if there are none."""
    lengths = rows.groupBy(F.size(column).alias("length")).count()
    first = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return first["length"] if first else 0


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """An Arrow column of equally long vectors as a matrix with one row for each."""
    return np.asarray(column.flatten()).reshape(len(column), length)
