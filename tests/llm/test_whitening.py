"""Whitening against a covariance computed in one place."""

from __future__ import annotations

import os

import numpy as np
import pytest

from vigia.llm import whitening


def checked(rows, grid: np.ndarray, fitted: np.ndarray):
    """Compare whitened rows (id, component, ...) with the eigenvectors of the fitted vectors' covariance."""
    centred = fitted - fitted.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fitted))
    values, vectors = values[::-1], vectors[:, ::-1]
    for k in sorted({r.component for r in rows}):
        own = {r.vec_id: r for r in rows if r.component == k}
        expected = (grid - fitted.mean(axis=0)) @ vectors[:, k - 1] / np.sqrt(values[k - 1])
        got = np.array([own[i].whitened for i in range(len(grid))])
        assert min(np.abs(got - expected).max(), np.abs(got + expected).max()) < 1e-6
        assert own[0].explained == pytest.approx(values[k - 1] / values.sum(), rel=1e-6)
        assert own[0].identity_error < 1e-8


def written(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string").write.parquet(f"{folder}/embeddings.parquet")
    return whitening.embedding_whitening(spark, folder).collect()


def test_matches_covariance(spark, scratch_dir):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(300, 20)) @ draw.normal(size=(20, 20))).astype(np.float32)
    vectors[200:] = vectors[0]  # copies count once in the fit
    rows = written(spark, scratch_dir, [(i, v.tolist(), "x") for i, v in enumerate(vectors)])
    assert len(rows) == 300 * 16
    grid = np.floor(vectors.astype(float) * 64) + 1_000_000
    fitted = np.unique(grid, axis=0)
    checked(rows, grid, fitted)
    n, sums = len(fitted), fitted.astype(int).sum(axis=0)
    assert {(r.vec_id, r.n, r.deviation) for r in rows} == {
        (i, n, int(((n * g.astype(int) - sums) ** 2).sum())) for i, g in enumerate(grid)}


def test_dependent_and_constant_dimensions(spark, scratch_dir):
    draw = np.random.default_rng(5)
    two = draw.integers(-500, 500, size=(100, 2)) / 64
    vectors = np.column_stack((two, two[:, 0] + two[:, 1], np.full(100, 3.0)))
    rows = written(spark, scratch_dir, [(i, v.tolist(), None) for i, v in enumerate(vectors)])
    assert {r.component for r in rows} == {1, 2}
    grid = np.floor(vectors * 64) + 1_000_000
    checked(rows, grid, np.unique(grid, axis=0))


def test_unusable_vectors(spark, scratch_dir):
    bad = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1e30, 0.0], [1.0, 2.0, 3.0]]
    good = [[0.0, 1.0], [1.0, 0.5], [0.25, 0.25]]
    rows = written(spark, scratch_dir, [(i, v, None) for i, v in enumerate(good + bad)])
    assert {r.vec_id for r in rows} == {0, 1, 2}


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_nothing_to_tell_apart(spark, scratch_dir, vectors):
    assert written(spark, scratch_dir, [(i, v, None) for i, v in enumerate(vectors)]) == []


def test_odd_table(spark, odd):
    assert os.path.exists(odd)
    rows = whitening.embedding_whitening(spark, odd)
    assert rows.groupBy("vec_id", "component").count().count() > 0
    assert rows.filter("identity_error > 0.0001 or whitened is null").isEmpty()
