import numpy as np
import pytest
from pyspark.sql import functions as F

from joblog.llm import hard_negatives
from joblog.llm.hard_negatives import encode_vectors, intervals, mine_hard_negatives, rotation


def expected(rows):
    """Every pair scored, one anchor after another."""
    found = []
    for anchor, label, x in rows:
        if anchor % 10:
            continue
        score = lambda v: sum(a * b for a, b in zip(x, v))
        best = sorted((-score(v), i) for i, other, v in rows if other == label and i != anchor)[:5]
        for positive, pid in best:
            positive = -positive
            fit = [(-s, i) for s, i in ((score(v), i) for i, other, v in rows if other != label) if 30 * positive <= 100 * s <= 90 * positive]
            found += [(anchor, pid, k + 1, i, positive, -s) for k, (s, i) in enumerate(sorted(fit)[:10])]
    return sorted(found)


def mine(spark, rows):
    table = spark.createDataFrame(rows, "id long, label long, x array<long>").withColumn("search", F.lit("x")).repartition(3)
    return sorted(map(tuple, mine_hard_negatives(table, F.col("id") % 10 == 0).collect()))


@pytest.mark.parametrize("length", [3, 64, 70])
def test_intervals_hold_the_inner_product(length):
    x = np.random.default_rng(1).integers(-300, 300, (200, length))
    x[:3] = 0
    coded = encode_vectors(np.arange(200), np.zeros(200), x, rotation(length))
    estimate, error = intervals(coded, coded, length)
    assert (np.abs(estimate - x @ x.T) <= error).all()
    if length == 64:
        assert error.mean() < 0.4 * (x**2).sum(1).mean()


def test_same_as_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 13)  # several blocks
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 20))
    rows = []
    for i in range(400):
        label = int(rng.integers(4))
        x = np.floor(40 * (centres[label if rng.random() < 0.7 else rng.integers(4)] + rng.normal(size=20)))
        rows.append((i, label, [int(v) for v in x]))
    rows += [(1000 + i, i % 2, rows[7][2]) for i in range(60)]  # a group of equal vectors: ties
    odd = [(None, 1, [1] * 20), (2000, None, [1] * 20), (2010, 1, None), (2020, 1, [1, 2]), (2030, 1, [2**40] * 20)]
    assert mine(spark, rows + odd) == expected(rows)


@pytest.mark.parametrize("rows", [[], [(0, 1, [1, 2])], [(0, 1, [1, 2]), (1, 1, [1, 1])], [(0, 1, []), (1, 2, [])]])
def test_tables_without_negatives(spark, rows):
    assert mine(spark, rows) == []


def test_repeated_rows_count_each_time(spark):
    rows = [(0, 1, [10, 0]), (1, 1, [10, 0]), (1, 1, [10, 0]), (2, 2, [5, 0]), (2, 2, [5, 0])]
    assert mine(spark, rows) == [(0, 1, k, 2, 100, 50) for k in (1, 1, 2, 2)]
