"""Whiten embeddings: uncorrelated components of unit variance.

The centred scatter matrix is summed over all vectors on the cluster.  It has a
row and a column for each dimension, however many vectors there are, and is
taken apart on the driver: a pivoted Cholesky factor first, then one-sided
Jacobi rotations of the factor's columns until they are orthogonal.  Their
squared norms are the eigenvalues of the scatter matrix and the columns
themselves, normalised, its eigenvectors.  Working on the factor keeps small
eigenvalues accurate, and directions without variance drop out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from joblog.llm.vectors import matrix, usual_length

EPS = np.finfo(float).eps


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor F with F F' = scatter, taking the largest remaining variance first.

    It has as many columns as the matrix has rank.
    """
    left = scatter.copy()
    least = len(left) * EPS * max(np.diag(left), default=0.0)
    columns = []
    while len(columns) < len(left):
        pivot = int(np.argmax(np.diag(left)))
        if left[pivot, pivot] <= least:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        left[pivot, :] = left[:, pivot] = 0.0
        columns.append(column)
    return np.array(columns).reshape(-1, len(scatter)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal, longest first.

    Each round takes disjoint pairs, so that all its rotations are done at once.
    """
    columns = np.hstack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    seats = np.arange(columns.shape[1])
    turning = len(seats) > 0
    while turning:
        turning = False
        for _ in range(len(seats) - 1):
            p, q = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            a, b = columns[:, p], columns[:, q]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            oblique = np.abs(ab) > 8 * len(factor) * EPS * np.sqrt(aa * bb)
            if oblique.any():
                turning = True
                slope = (bb - aa) / np.where(oblique, 2 * ab, 1.0)
                tan = np.where(oblique, np.copysign(1.0, slope) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
                cos = 1 / np.hypot(1.0, tan)
                columns[:, p], columns[:, q] = cos * (a - tan * b), cos * (b + tan * a)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
    order = np.argsort(-(columns**2).sum(0), kind="stable")
    return columns[:, order][:, : factor.shape[1]]


@dataclass
class Whitening:
    """How to centre, project and scale vectors of one length."""

    count: int
    sums: list[int]  # of each dimension, over all fitted vectors
    components: np.ndarray  # unit eigenvectors of the covariance, one a column
    variances: np.ndarray  # along each component, falling
    total: float  # variance of all dimensions together

    def centred(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors minus the mean, and count times that as exact whole numbers."""
        exact = self.count * (vectors - self.floors) - self.rests
        return exact / self.count, exact

    def __post_init__(self):
        self.floors = np.array([s // self.count for s in self.sums] if self.count else [], np.int64)
        self.rests = np.array([s % self.count for s in self.sums] if self.count else [], np.int64)


def _scatter(rows: DataFrame, column: str, length: int, centre) -> np.ndarray:
    """The sum of v v' over all rows, v being what ``centre`` makes of a vector.

    Every task adds up a whole matrix; the matrices meet row by row.
    """
    schema = "line int, cells array<double>"
    batch_of = lambda lines, cells: pa.RecordBatch.from_pydict(
        {"line": pa.array(lines, pa.int32()), "cells": pa.array(cells, pa.list_(pa.float64()))}
    )

    def within(batches):
        total = np.zeros((length, length))
        for batch in batches:
            v = centre(matrix(batch.column(0), length))
            total += v.T @ v
        yield batch_of(range(length), list(total))

    def across(batches):
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, cells in zip(batch.column(0).to_pylist(), matrix(batch.column(1), length)):
                lines[line] = lines.get(line, 0) + cells
        yield batch_of(list(lines), list(lines.values()))

    parts = rows.select(column).mapInArrow(within, schema).repartition("line")
    total = np.zeros((length, length))
    for line in parts.mapInArrow(across, schema).collect():
        total[line["line"]] = line["cells"]
    return (total + total.T) / 2


def fit_whitening(rows: DataFrame, column: str, components: int = 32) -> Whitening:
    """Fit on all vectors (arrays of whole numbers) of the usual length.

    There are fewer than ``components`` components if the vectors vary in fewer
    directions, and none for an empty table or equal vectors.
    """
    length = usual_length(rows, column)
    rows = rows.filter(F.size(column) == length)
    sums = rows.select(F.posexplode(column).alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x"), F.count("*").alias("n"))
    found = sorted(sums.collect())
    fit = Whitening(found[0]["n"] if found else 0, [s["x"] for s in found], np.zeros((length, 0)), np.zeros(0), 0.0)
    if not fit.count:
        return fit
    covariance = _scatter(rows, column, length, lambda v: fit.centred(v)[0]) / fit.count
    axes = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (axes**2).sum(0)
    kept = slice(min(components, len(variances)))
    return Whitening(fit.count, fit.sums, (axes / np.sqrt(variances))[:, kept], variances[kept], float(np.trace(covariance)))


def whiten(rows: DataFrame, fit: Whitening, column: str) -> DataFrame:
    """Add ``whitened array<double>`` and ``deviation long`` to rows with a vector column.

    ``deviation`` is the squared distance from the mean times the squared number
    of fitted vectors, exact, and null beyond 64 bits.  Columns of these names
    are replaced.  Vectors of another length than the fitted ones are left out.
    """
    length = len(fit.sums)
    rows = rows.drop("whitened", "deviation").filter(F.size(column) == length)
    schema = StructType(list(rows.schema)).add("whitened", ArrayType(DoubleType())).add("deviation", LongType())
    scaled = fit.components / np.sqrt(fit.variances)

    def run(batches):
        for batch in batches:
            centred, exact = fit.centred(matrix(batch.column(column), length))
            fits = (exact.astype(float) ** 2).sum(1) < 2.0**62
            ends = np.arange(len(batch) + 1, dtype=np.int32) * scaled.shape[1]
            whitened = pa.ListArray.from_arrays(pa.array(ends), pa.array((centred @ scaled).ravel()))
            deviation = pa.array((exact**2).sum(1), mask=~fits)
            yield pa.RecordBatch.from_arrays([*batch.columns, whitened, deviation], schema.fieldNames())

    return rows.mapInArrow(run, schema)


def identity_error(whitened: DataFrame, fit: Whitening) -> float:
    """How far the covariance of whitened vectors is from the identity, at most, over all entries.

    Whitened vectors have a mean of zero, by which they were centred.
    """
    size = len(fit.variances)
    if not size:
        return 0.0
    return float(np.abs(_scatter(whitened, "whitened", size, lambda v: v) / fit.count - np.eye(size)).max())
