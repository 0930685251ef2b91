"""Whitening against numpy's own eigenvectors and against its definition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from wordgap.llm.whitening import (finite_vectors, fit_whitening, polar_factor, principal_components,
                                   whiten, whitened_embeddings)


def symmetric(values, seed=0) -> np.ndarray:
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return q * values @ q.T


@pytest.mark.parametrize("values", [
    [3.0], [2.0, 1.0], [1.0, 2.0, 3.0], [5.0] * 6, [1.0] * 5 + [1e-12] * 5, [0.0] * 4, [7.0, 0.0, 0.0],
    list(np.geomspace(1e-10, 1e6, 40)), list(range(64)), [1.0, 1.0 + 1e-13, 2.0], [-1.0, 0.0, 1.0]])
def test_components_are_eigenvectors(values):
    for matrix in (np.diag(values), symmetric(values)):
        found, vectors = principal_components(matrix)
        scale = max(map(abs, values))
        assert found == pytest.approx(sorted(values, reverse=True), abs=1e-14 * len(values) * scale + 1e-300)
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
        assert np.abs(matrix @ vectors - vectors * found).max() <= 2e-14 * len(values) * scale


def test_polar_factor():
    matrix = symmetric([4.0, 1e-9, -1e-12, -3.0])
    values, vectors = np.linalg.eigh(matrix)
    assert polar_factor(matrix) == pytest.approx(vectors * np.sign(values) @ vectors.T, abs=1e-6)


def table(spark, rows, tmp_path):
    folder = str(tmp_path)
    (spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened int, vector int")
     .repartition(3).write.parquet(f"{folder}/embeddings.parquet"))
    return folder


def test_against_the_definition(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 40)) @ rng.standard_normal((40, 40)) + 5).astype(np.float32)
    vectors[7] = vectors[8]
    odd = [(1000, None), (1001, []), (1002, [1.0, None]), (1003, [math.nan] * 40), (1004, [math.inf] * 40),
           (1005, [1.0]), (1006, [None] * 40)]
    rows = [(i, v.tolist(), 1, 1) for i, v in enumerate(vectors)] + [(i, v, 1, 1) for i, v in odd]
    found = whitened_embeddings(spark, table(spark, rows, tmp_path)).collect()
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    values, directions = values[::-1][:32], directions[:, ::-1][:, :32]
    expected = centred @ directions / np.sqrt(values)
    got = np.zeros((300, 32))
    for row in found:
        got[row.vec_id, row.component - 1] = row.whitened
        assert row.n == 300 and 0 <= row.identity_error < 1e-9
        assert row.deviation == sum((300 * int(a) - int(s))**2 for a, s in zip(x[row.vec_id], x.sum(0)))
        assert row.explained == pytest.approx(values[row.component - 1] / centred.var(0).sum(), rel=1e-9)
    assert len(found) == 300 * 32
    signs = np.sign((got * expected).sum(0))
    assert np.abs(got * signs - expected).max() < 1e-8


def test_directions_without_variance_are_left_out(spark):
    rows = [(i, [float(i % 3), 2.0 * (i % 3), 1.0, float(i)]) for i in range(20)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    model = fit_whitening(vectors)
    assert len(model.directions) == 2
    whitened = np.array([row.whitened for row in whiten(vectors, model).collect()])
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(2), abs=1e-12)
    assert fit_whitening(vectors.where("vec_id = 3")) is None


def test_no_usable_vectors(spark, tmp_path):
    folder = table(spark, [(1, None, 1, 1), (2, [math.nan], 1, 1)], tmp_path)
    rows = whitened_embeddings(spark, folder)
    assert rows.collect() == [] and rows.columns[0] == "vec_id"
    vectors = spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id long, vector array<double>")
    assert [row.vec_id for row in finite_vectors(vectors, "vector").collect()] == [2]
