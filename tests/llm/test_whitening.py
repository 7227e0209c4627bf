"""Exact whitening against plain linear algebra; all vectors are made up."""

import numpy as np
import pytest

from yorumflow.llm import whitening as W

SCHEMA = "vec_id long, embedding array<float>, steps string, n int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, None, None) for i, v in enumerate(vectors)], SCHEMA)


def whitened(spark, vectors, tmp_path):
    table(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    return W.whitened_embeddings(spark, str(tmp_path)).collect()


def test_values_are_white_and_exact(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(150, 40)) * np.linspace(0.1, 3, 40) + 5).astype(np.float32)
    odd = [None, [None] + [1.0] * 39, [float("nan")] * 40, [float("inf")] * 40, [1.0, 2.0], []]
    rows = whitened(spark, [*vectors.tolist(), *odd], tmp_path)
    x = np.floor(vectors.astype(float) * 64)
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(rows) == n * 32 and {r.n for r in rows} == {n}
    got = np.zeros((n, 32))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.deviation == int(((n * x[r.vec_id] - x.sum(axis=0)) ** 2).sum())
    want = centred @ axes[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    assert np.allclose(np.cov(got.T, bias=True), np.eye(32), atol=1e-9)
    assert 0 <= rows[0].identity_error < 1e-9


def test_components_of_equal_variance_are_at_right_angles(spark, tmp_path):
    corners = [[a, b, c, 7.0] for a in (0.0, 2.0) for b in (0.0, 2.0) for c in (0.0, 1.0)]
    rows = whitened(spark, corners * 2, tmp_path)
    assert {r.component for r in rows} == {1, 2, 3}  # the last dimension never varies
    assert [round(r.explained, 12) for r in rows if r.vec_id == 0] == [round(s, 12) for s in (4 / 9, 4 / 9, 1 / 9)]
    assert rows[0].identity_error < 1e-12


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_without_variance_there_are_no_rows(spark, tmp_path, vectors):
    assert whitened(spark, vectors, tmp_path) == []


def test_products_of_large_numbers_are_exact():
    rows = np.random.default_rng(1).integers(-2**45, 2**45, (5000, 3))
    assert (W.exact_products(rows) == rows.astype(object).T @ rows.astype(object)).all()


def test_roots_close_together_are_told_apart():
    roots = [0, 0, 3, 3, 10**12, 10**12 + 1]
    coefficients = [1]
    for root in roots:
        coefficients = [b - root * a for a, b in zip([*coefficients, 0], [0, *coefficients], strict=True)]
    assert W.largest_roots(coefficients, 5) == [r << W.PLACES for r in (10**12 + 1, 10**12, 3, 3)]
