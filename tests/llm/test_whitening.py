"""Whitening against numpy's own eigenvectors."""

import numpy as np
import pytest

from spinrate.llm.whitening import eigenvectors, identity_error, polar_factor, whitened, whitened_embeddings


def matrix(values, seed=1):
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    a = basis @ np.diag(values) @ basis.T
    return (a + a.T) / 2


@pytest.mark.parametrize("values", [
    np.linspace(1, 50, 40), np.geomspace(1e-9, 1e6, 30), np.array([3.0]), np.array([2.0, 2, 2, 5, 5, 1]), np.array([1.0, 1, 1]),
    np.array([1.0, 0, 0, 0]), 7 + np.arange(12) * 1e-9,
])
def test_eigenvectors(values):
    a = matrix(values)
    found = eigenvectors(a, len(a))
    assert np.abs(found.T @ found - np.eye(len(a))).max() < 1e-12
    reduced = found.T @ a @ found
    assert np.abs(reduced - np.diag(np.diag(reduced))).max() < 1e-13 * len(a) * np.abs(values).max()
    assert np.allclose(np.sort(np.diag(reduced)), np.sort(values), rtol=0, atol=1e-13 * len(a) * np.abs(values).max())
    few = eigenvectors(a, 2)
    assert np.isclose((few.T @ a @ few).diagonal().max(), values.max())


def test_polar_factor_has_the_signs_of_the_eigenvalues():
    values = np.array([-3, -1e-8, 1e-9, 2, 40.0])
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(5, 5)))[0]
    assert np.allclose(polar_factor(basis @ np.diag(values) @ basis.T), basis @ np.diag(np.sign(values)) @ basis.T, atol=1e-6)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    usable = 100 + rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    rows = [(i, x.tolist(), "x") for i, x in enumerate(usable)]
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6, [1.0] * 7]
    table = spark.createDataFrame([*rows, rows[0], *((None, x, None) for x in odd)], "vec_id long, v array<double>, whitened string").repartition(5)
    found, whitening = whitened(table, "v", 4)
    assert found.columns == ["vec_id", "v", "whitened"] and identity_error(found, 4) < 1e-9
    rows = sorted(found.collect())
    assert len(rows) == 301
    x = np.array([row.v for row in rows])
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(axis=0)) @ vectors / np.sqrt(values))[:, ::-1][:, :4]
    assert np.allclose(np.abs([row.whitened for row in rows]), np.abs(expected))
    assert np.allclose(whitening.explained, values[::-1][:4] / values.sum())


def test_vectors_that_hardly_differ(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, v array<float>")
    assert [row.whitened for row in whitened(same, "v")[0].collect()] == [[], []]
    line = same.union(spark.createDataFrame([(3, [2.0, 2.0])], same.schema))
    assert [len(row.whitened) for row in whitened(line, "v")[0].collect()] == [1, 1, 1]
    empty, whitening = whitened(same.limit(0), "v")
    assert empty.collect() == [] and whitening is None


def test_embeddings_in_steps(spark, scratch):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=3).tolist()) for i in range(50)] + [(50, None), (51, [1.0, None, 2.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = whitened_embeddings(spark, scratch).toPandas()
    steps = np.floor(64 * np.array([v for _, v in rows[:50]], np.float32).astype(float)).astype(int) + 1_000_000
    apart = 50 * steps - steps.sum(axis=0)
    assert len(found) == 150 and set(found.n) == {50} and found.identity_error.max() < 1e-9
    assert found.drop_duplicates("vec_id").set_index("vec_id").deviation.to_dict() == dict(enumerate((apart**2).sum(axis=1).tolist()))
    assert np.isclose(found.drop_duplicates("component").explained.sum(), 1)
