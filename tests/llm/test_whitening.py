"""Whitening against numpy's eigenvalues, on invented vectors."""

import numpy as np
import pytest

from gatewatch.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string, deviation int"
NAN, INF = float("nan"), float("inf")


def matrix(values):
    basis, _ = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values),) * 2))
    made = basis @ np.diag(values) @ basis.T
    return (made + made.T) / 2


@pytest.mark.parametrize("values", [[3.0], [5, 5, 5, 2, 1], [1] * 30, [9, 1, 0, 0, 0, 0], [1e6, 1 + 1e-9, 1, 1e-3, 0.5],
                                    list(np.random.default_rng(1).random(90) * 100)])
def test_leading_components(values):
    made = matrix(np.array(values, float))
    found, vectors = whitening.leading_components(made, 4)
    want = np.sort(values)[::-1][:4]
    want = want[want > 0]
    assert np.allclose(found, want, rtol=1e-12, atol=1e-10 * want[0])
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-13)
    assert np.abs(made @ vectors.T - vectors.T * found).max() <= 1e-12 * want[0]


def test_counts_are_those_of_the_eigenvalues():
    made = matrix(np.arange(12.0))
    form = whitening.tridiagonal(made)
    assert [whitening.count_above(*form, shift) for shift in (-1, 0.5, 5.5, 10.5, 12)] == [12, 11, 6, 1, 0]


def test_vectors_of_a_table(spark):
    rng = np.random.default_rng(7)
    own = (rng.normal(size=(80, 6)) * [5, 4, 3, 2, 1, 1] - 3).astype(np.float32)
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(own)]
    odd = [(900, None, "x", 1), (901, [], "x", 1), (902, [1.0] * 5 + [NAN], "x", 1), (903, [1.0] * 5 + [None], "x", 1),
           (904, [INF] + [0.0] * 5, "x", 1), (905, [1.0, 2.0], "x", 1)]
    repeats = [*rows[:20], (None, rows[0][1], "x", 1)]
    got, fitted = whitening.whiten(spark.createDataFrame(rows + odd + repeats, SCHEMA).repartition(4))
    x = np.floor(256 * own.astype(float))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert fitted.n == 80 and fitted.identity_error < 1e-9 and np.allclose(fitted.values, values[::-1][:4])
    found = got.collect()
    assert sorted(r.vec_id for r in found if r.vec_id is not None) == sorted([*range(80), *range(20)]) and len(found) == 101
    for r in found:
        if r.vec_id is not None:
            assert r.deviation == int(((80 * x[r.vec_id] - x.sum(0)) ** 2).sum())
            assert np.allclose(np.abs(r.whitened), np.abs((x[r.vec_id] - x.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])))


@pytest.mark.parametrize("vectors,sizes", [([], []), ([None], []), ([[1.0, 2.0]] * 3, [0] * 3), ([[1.0, 2.0], [2.0, 2.0]], [1, 1])])
def test_tables_with_little_variance(spark, vectors, sizes):
    got, _ = whitening.whiten(spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], SCHEMA))
    assert [len(r.whitened) for r in got.collect()] == sizes
