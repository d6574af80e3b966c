import numpy as np
import pytest

from joblog.llm.vectors import fixed_point
from joblog.llm.whitening import fit_whitening, identity_error, orthogonal_columns, pivoted_cholesky, whiten


@pytest.mark.parametrize("size, rank", [(1, 1), (2, 2), (7, 7), (64, 64), (20, 5), (3, 0)])
def test_factor_and_rotation_give_the_eigenvectors(size, rank):
    rng = np.random.default_rng(size)
    held = rng.normal(size=(size, rank)) * 10.0 ** rng.uniform(-1, 1, rank)
    matrix = held @ held.T
    axes = orthogonal_columns(pivoted_cholesky(matrix))
    assert axes.shape == (size, rank)
    assert np.allclose(axes @ axes.T, matrix, rtol=1e-12, atol=1e-12 * abs(matrix).max(initial=0))
    values = (axes**2).sum(0)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9, atol=1e-12 * values.max(initial=0))
    assert np.allclose(axes.T @ axes, np.diag(values), atol=1e-12 * values.max(initial=0))


def rows_of(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(3)


def test_whitened_vectors_against_a_plain_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 6)) @ np.diag([3, 2, 1.5, 1, 0.7, 0.5])
    odd = [None, [1, 2, None, 4, 5, 6], [1, 2, float("nan"), 4, 5, 6], [float("inf")] * 6, [1.0, 2.0], []]
    rows = fixed_point(rows_of(spark, [*vectors, *vectors[:9], *odd]), "embedding", 64, 1_000_000)
    fit = fit_whitening(rows, "x", 4)
    out = whiten(rows, fit, "x")
    got = {r.vec_id: r for r in out.collect()}
    assert sorted(got) == list(range(309))

    x = np.floor(64 * np.vstack([vectors, vectors[:9]])).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for k in range(4):
        expected = centred @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        found = np.array([got[i].whitened[k] for i in range(n)])
        assert min(abs(found - expected).max(), abs(found + expected).max()) < 1e-8
        assert fit.variances[k] / fit.total == pytest.approx(values[-1 - k] / values.sum(), rel=1e-10)
    assert all(got[i].deviation == int(((n * x[i] - sums) ** 2).sum()) for i in range(n))
    assert identity_error(out, fit) < 1e-10


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [[]]])
def test_vectors_without_variance_have_no_components(spark, vectors):
    rows = fixed_point(rows_of(spark, vectors), "embedding", 64)
    fit = fit_whitening(rows, "x")
    out = whiten(rows, fit, "x")
    assert all(r.whitened == [] and r.deviation == 0 for r in out.collect())
    assert identity_error(out, fit) == 0
