"""Whitened embeddings against numpy's eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from pitlane.llm import jobs, whitening


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [7, 7, 7, 1, 1], [2, 2, 2, 2], [9, 0, 0], [1e9, 1, 1e-6, 1e-6], [3], [0, 0], np.linspace(1, 2, 40)])
def test_components_of_known_spectra(values):
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
    matrix = turn @ np.diag(np.array(values, dtype=float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.principal_components(matrix, 16)
    k = min(16, len(values))
    scale = max(np.abs(values).max(), 1)
    assert np.allclose(found, sorted(values, reverse=True)[:k], atol=1e-13 * scale * len(values))
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * scale * len(values))


def embeddings(rng) -> list[tuple]:
    """Made-up vectors with copies, and rows that can't be used."""
    vectors = (rng.standard_normal((300, 20)) * np.linspace(3, 0.5, 20)).astype(np.float32).tolist()
    bad = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19, [1.0, 2.0]]
    return list(enumerate(vectors + vectors[:1] * 150 + bad))


def test_whitened_embeddings(spark, scratch):
    rows = embeddings(np.random.default_rng(2))
    spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<float>, x string, n int").write.parquet(f"{scratch}/embeddings.parquet")
    found = jobs.whitened_embeddings(spark, scratch).collect()
    whole = {i: [int(np.floor(64 * np.float64(v))) + 1_000_000 for v in vector] for i, vector in rows[:450]}
    fit = np.array(sorted(set(map(tuple, whole.values()))))
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == 450 * 16 and {r.n for r in found} == {n}
    signs = {}
    for r in found:
        k = r.component - 1
        expected = (np.array(whole[r.vec_id]) - sums / n) @ vectors[:, k] / np.sqrt(values[k])
        signs.setdefault(k, np.sign(expected * r.whitened))
        assert r.whitened == pytest.approx(signs[k] * expected, abs=1e-9)
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-10)
        assert r.deviation == sum((n * x - int(s)) ** 2 for x, s in zip(whole[r.vec_id], sums))
        assert r.identity_error < 1e-10


def test_deviation_beyond_a_long_is_null():
    model = whitening.Whitening(10 ** 12, np.array([0]), np.ones(1), np.ones((1, 1)), 1.0)
    assert model.deviations(np.array([[1], [10 ** 6]])) == [10 ** 24 if 10 ** 24 < 1 << 63 else None, None]
    assert whitening.Whitening(10, np.array([20]), np.ones(1), np.ones((1, 1)), 1.0).deviations(np.array([[3]])) == [100]


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_tables_without_variance_have_no_components(spark, scratch, vectors):
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert jobs.whitened_embeddings(spark, scratch).count() == 0
