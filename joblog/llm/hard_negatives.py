"""Mine hard negatives: rows of another label that score just under a positive.

Every vector is rotated at random and stored as a few one-bit codes, each for
what the codes before it leave over, with the lengths along the codes (their
alignment) that fit the vector best.  Counting the bits in which two codes
differ estimates an inner product; by the Cauchy-Schwarz inequality the lengths
of the leftovers bound its error.  Only pairs whose interval reaches a score
that is still wanted are scored from the vectors themselves, in whole numbers,
so the result is exact.

Anchors are searched against all rows in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joblog.llm.staging import Staging
from joblog.llm.vectors import matrix, usual_length

#: One-bit codes per vector.
CODES = 4
#: Anchors that are searched at once; they are broadcast with their codes.
ANCHORS = 4096
#: Pairs that a task looks at, and that it scores, at once.
PAIRS, SCORED = 1 << 20, 1 << 15
#: Vectors of this length or more could score beyond 64 bits.
TOO_LONG = 2.0**31
ANY_LOW, ANY_HIGH = -(2**63), 2**63 - 1


def rotation(length: int) -> np.ndarray:
    """The same random rotation on every machine."""
    return np.linalg.qr(np.random.default_rng(length).normal(size=(length, length)))[0]


@dataclass
class Coded:
    """Vectors with their codes, as parallel arrays."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray  # whole numbers
    codes: np.ndarray  # row, code, word of 64 bits
    along: np.ndarray  # row, code: length along it
    near: np.ndarray  # length of what the codes describe
    rest: np.ndarray  # length of what they leave over

    def __len__(self) -> int:
        return len(self.ids)

    def take(self, rows) -> Coded:
        return Coded(**{name: held[rows] for name, held in vars(self).items()})


def encode_vectors(ids: np.ndarray, labels: np.ndarray, x: np.ndarray, turn: np.ndarray) -> Coded:
    """Give each vector its codes."""
    length = x.shape[1]
    turned = x @ turn
    left, signs, bits = turned, [], []
    for _ in range(CODES):
        up = left >= 0
        padded = np.zeros((len(x), -(-length // 64) * 64), bool)
        padded[:, :length] = up
        bits.append(np.packbits(padded, axis=1).view(np.uint64))
        signs.append(np.where(up, 1.0, -1.0) / np.sqrt(max(length, 1)))
        held = np.stack(signs, 2)
        along = np.einsum("rdk,rd->rk", np.linalg.pinv(held.transpose(0, 2, 1)), turned)
        near = np.einsum("rdk,rk->rd", held, along)
        left = turned - near
    norm = lambda v: np.sqrt((v * v).sum(1))
    return Coded(ids, labels, x, np.stack(bits, 1), along, norm(near), norm(left))


def intervals(rows: Coded, anchors: Coded, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner product of each row with each anchor, and its greatest error."""
    estimate = np.zeros((len(rows), len(anchors)))
    for k in range(CODES):
        mixed = np.zeros_like(estimate)
        for j in range(CODES):
            differ = sum(
                np.bitwise_count(rows.codes[:, k, w, None] ^ anchors.codes[:, j, w]) for w in range(rows.codes.shape[2])
            )
            mixed += differ * anchors.along[:, j]
        estimate += rows.along[:, k, None] * (anchors.along.sum(1) - mixed * (2 / length))
    whole = lambda v: np.hypot(v.near, v.rest)
    error = rows.rest[:, None] * whole(anchors) + rows.near[:, None] * anchors.rest
    return estimate, error + 1e-9 * whole(rows)[:, None] * whole(anchors) + 1e-6


class Best:
    """The rows with the highest scores for each of many searches (ties: the smaller id)."""

    def __init__(self, most: int, low: np.ndarray):
        self.most, self.low = most, low.copy()
        self.held = [np.zeros(0, np.int64)] * 3
        self.new: list[list[np.ndarray]] = []
        self.waiting = 0

    def add(self, search: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self.new.append([search, ids, scores])
        self.waiting += len(ids)
        if self.waiting > 2 * self.most * len(self.low) + PAIRS:
            self.settle()

    def settle(self) -> list[np.ndarray]:
        """Forget all but the best, and raise the score that a new row needs."""
        search, ids, scores = (np.concatenate(c) for c in zip(self.held, *self.new))
        order = np.lexsort((ids, -scores, search))
        search, ids, scores = search[order], ids[order], scores[order]
        rank = np.arange(len(search)) - np.searchsorted(search, search)
        last = rank == self.most - 1
        self.low[search[last]] = scores[last]
        self.held, self.new, self.waiting = [c[rank < self.most] for c in (search, ids, scores)], [], 0
        return self.held


def search_rows(parts: Iterator[Coded], anchors: Coded, low: np.ndarray, high: np.ndarray, same: bool, most: int) -> list[np.ndarray]:
    """The best rows for every anchor and range of scores.

    ``low`` and ``high`` have a row for each anchor and a column for each of its
    ranges.  Rows must have the anchor's label, and another id, or (``same``
    false) another label.  Returns numbers of searches (anchor times ranges, plus
    range), ids and scores.
    """
    ranges, length = low.shape[1], anchors.x.shape[1]
    best = Best(most, low.ravel())
    step = max(1, PAIRS // max(1, len(anchors)))
    for part in parts:
        for at in range(0, len(part), step):
            rows = part.take(slice(at, at + step))
            estimate, error = intervals(rows, anchors, length)
            least = best.low.reshape(low.shape).min(1).astype(float)
            alike = rows.labels[:, None] == anchors.labels
            wanted = alike & (rows.ids[:, None] != anchors.ids) if same else ~alike
            wanted &= (estimate + error >= least) & (estimate - error <= high.max(1).astype(float))
            row, anchor = np.nonzero(wanted)
            for cut in range(0, len(row), SCORED):
                r, a = row[cut : cut + SCORED], anchor[cut : cut + SCORED]
                scores = np.einsum("pd,pd->p", rows.x[r], anchors.x[a])
                for k in range(ranges):
                    search = a * ranges + k
                    hit = (scores >= best.low[search]) & (scores <= high[a, k])
                    best.add(search[hit], rows.ids[r[hit]], scores[hit])
    return best.settle()


FIELDS = ["id", "label", "x", "codes", "along", "near", "rest"]
CODED = "id long, label long, x array<long>, codes array<long>, along array<double>, near double, rest double"


def _as_batch(v: Coded) -> pa.RecordBatch:
    many = lambda values: pa.ListArray.from_arrays(
        pa.array(np.arange(len(v) + 1, dtype=np.int32) * (values.size // max(1, len(v)))), pa.array(values.ravel())
    )
    columns = [pa.array(v.ids), pa.array(v.labels), many(v.x), many(v.codes.view(np.int64)), many(v.along)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(v.near), pa.array(v.rest)], FIELDS)


def _from_batch(batch: pa.RecordBatch, length: int) -> Coded:
    ids, labels, x, codes, along, near, rest = batch.columns
    codes = matrix(codes, CODES * -(-length // 64)).view(np.uint64).reshape(len(batch), CODES, -1)
    return Coded(*map(np.asarray, (ids, labels)), matrix(x, length), codes, matrix(along, CODES), *map(np.asarray, (near, rest)))


def _search(index: DataFrame, length: int, anchors: Coded, low: np.ndarray, high: np.ndarray, same: bool, most: int) -> DataFrame:
    """(search, id, score, rank) over the whole index; see :func:`search_rows`."""
    held = index.sparkSession.sparkContext.broadcast((anchors, low, high))

    def run(batches):
        found = search_rows((_from_batch(b, length) for b in batches), *held.value, same, most)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["search", "id", "score"])

    found = index.mapInArrow(run, "search long, id long, score long")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
) -> DataFrame:
    """Hard negatives for each anchor and positive.

    ``rows`` has ``id long``, ``label long`` and ``x array<long>``; rows with a
    null among these take no part, nor do vectors of another length than most, or
    too long to be scored in 64 bits.  An anchor's positives are the rows of its
    label, and another id, with the highest inner product; its negatives for a
    positive are the highest among rows of other labels with a score between the
    two percentages of the positive's.  Ties go to the smaller id.  A repeated
    row counts each time.  Other columns are ignored.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    spark = rows.sparkSession
    staging = Staging(spark, "hard-negatives")
    rows = rows.select("id", "label", "x").dropna()
    length = usual_length(rows, "x")

    def code(batches):
        turn = rotation(length)
        for batch in batches:
            for at in range(0, len(batch), 1024):
                ids, labels, x = batch.slice(at, 1024).columns
                x = matrix(x, length)
                fits = (x.astype(float) ** 2).sum(1) < TOO_LONG**2
                yield _as_batch(encode_vectors(np.asarray(ids)[fits], np.asarray(labels)[fits], x[fits], turn))

    index = staging.table(rows.filter(F.size("x") == length).mapInArrow(code, CODED), "index")
    anchors = index.filter(is_anchor)
    blocks = -(-anchors.count() // ANCHORS)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not blocks or not length:
        return spark.createDataFrame([], schema)
    for block in range(blocks):
        mine = anchors.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        batches = mine.toArrow().combine_chunks().to_batches()
        if not batches:
            continue
        asked = _from_batch(batches[0], length)
        every = np.full((len(asked), 1), ANY_LOW), np.full((len(asked), 1), ANY_HIGH)
        pairs = sorted(_search(index, length, asked, *every, True, positives).collect(), key=lambda p: (p.search, p.rank))
        # Each anchor's positives, side by side; where there are fewer, the range of scores is empty.
        low, high = (np.full((len(asked), positives), v) for v in (ANY_HIGH, ANY_LOW))
        for p in pairs:
            low[p.search, p.rank - 1] = -(-low_percent * p.score // 100)
            high[p.search, p.rank - 1] = high_percent * p.score // 100
        names = spark.createDataFrame(
            [(p.search * positives + p.rank - 1, int(asked.ids[p.search]), p.id, p.score) for p in pairs],
            "search long, anchor_id long, positive_id long, positive_score long",
        )
        hits = _search(index, length, asked, low, high, False, negatives)
        hits = hits.join(F.broadcast(names), "search").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
        staging.table(hits, f"found/block-{block}")
    staging.drop("index")
    return spark.read.schema(schema).parquet(staging.path("found/*"))
