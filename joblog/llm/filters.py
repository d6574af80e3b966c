"""A membership filter of fixed size that spares shuffles.

A semi join against a large key table would shuffle every candidate row.  The
filter lets tasks drop most rows that cannot match before any shuffle.  It
has a fixed number of bits however many keys there are: more keys only let
more rows through, which later exact steps settle.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblog.llm.staging import tidy

FILTER_BITS = 1 << 27


def key_filter(keys: DataFrame, key: str | Column, bits: int = FILTER_BITS) -> Broadcast:
    """Broadcast a bitmap of ``bits`` bits (16 MB by default) of 64-bit keys.

    ``bits`` is a power of two of at least 32768.  The bitmap is built from
    blocks of 4 KB on the executors, so the driver never sees the keys.
    """
    slot = (F.col(key) if isinstance(key, str) else key).bitwiseAND(F.lit(bits - 1)) + 1
    blocks = (
        keys.select(slot.alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap"))
    )
    table = np.zeros(bits // 8, np.uint8)
    with tidy(keys.sparkSession):
        for row in blocks.collect():
            at = (row.block - 1) * 4096
            table[at : at + 4096] = np.frombuffer(row.bitmap, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(table)


def passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit keys may be in the filter."""
    slot = keys.view(np.uint64) & np.uint64(len(table) * 8 - 1)
    return (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & np.uint8(1) != 0
