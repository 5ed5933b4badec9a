"""Eigenpairs and whitened vectors against numpy and exact integers."""

from __future__ import annotations

import numpy as np
import pytest

from monthwise.llm import whitening
from monthwise.llm.contour import count_above, largest_eigenpairs, tridiagonal


@pytest.fixture(scope="module")
def matrices():
    r = np.random.default_rng(2)
    thin = r.standard_normal((3, 20))
    spectra = [[5.0] * 6 + [1.0] * 9, [1e9, 1e3, 1, 1e-3, 0, 0, 0, 0, 0], [1, .9, .8, .7, .7 - 1e-12, .7 - 1e-7, *np.linspace(.6, 0, 30)]]
    made = []
    for values in spectra:
        turn = np.linalg.qr(r.standard_normal((len(values), len(values))))[0]
        made.append(turn @ np.diag(values) @ turn.T)
    return [thin.T @ thin, np.eye(9), np.zeros((5, 5)), *made, *(x @ x.T for n in (1, 2, 5, 40) for x in [r.standard_normal((n, n))])]


def test_largest_eigenpairs(matrices):
    for matrix in matrices:
        values, vectors = largest_eigenpairs(matrix, 4)
        scale = np.abs(matrix).max() + 1e-300
        assert np.allclose(values / scale, np.linalg.eigvalsh(matrix)[::-1][:4] / scale, atol=1e-13)
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * scale
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_pivots_count_eigenvalues(matrices):
    for matrix in matrices[-2:]:
        diagonal, off = tridiagonal(matrix)
        for bound in (-1.0, 0.5, 3.0, 20.0, 1e4):
            assert count_above(diagonal, np.append(0, off**2), bound) == (np.linalg.eigvalsh(matrix) > bound).sum()


def check(rows, vectors):
    """Compares the rows with exact sums over the distinct grid vectors."""
    grid = {i: tuple(int(np.floor(256 * float(c))) for c in v) for i, v in vectors.items()}
    fit = sorted(set(grid.values()))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    left = np.array([[(n * c - s) / n for c, s in zip(x, sums)] for x in fit])
    covariance = left.T @ left / n
    values, axes = np.linalg.eigh(covariance)
    got = {(r.vec_id, r.component): r for r in rows}
    shown = min(4, len(sums))
    assert set(got) == {(i, k + 1) for i in grid for k in range(shown)} and len(got) == len(rows)
    for k in range(shown):
        value, axis = values[-1 - k], axes[:, -1 - k]
        want = {i: np.dot([(n * c - s) / n for c, s in zip(x, sums)], axis) / np.sqrt(value) for i, x in grid.items()}
        largest = max(want, key=lambda i: abs(want[i]))
        sign = np.sign(want[largest] * got[largest, k + 1].whitened)
        for i, x in grid.items():
            r = got[i, k + 1]
            assert r.n == n and r.deviation == sum((n * c - s) ** 2 for c, s in zip(x, sums))
            assert abs(r.whitened - sign * want[i]) < 1e-7
            assert abs(r.explained - value / values.sum()) < 1e-9 and r.identity_error < 1e-9


def test_odd_vectors(spark):
    r = np.random.default_rng(4)
    made = [[float(c) for c in v] for v in r.standard_normal((60, 5)) * [3, 1, .5, 2, .1] + [1e6, 0, 0, 0, 0]]
    made += [made[0], made[0], [1e6, 0.0, 0.0, 0.0, 0.0], [1e6, -0.0, -0.0, 0.0, 0.0]]
    bad = [None, [], [1.0, None, 2.0, 3.0, 4.0], [float("nan")] * 5, [float("inf"), 0.0, 0.0, 0.0, 0.0]]
    rows = [(i, v, "x") for i, v in enumerate(made + bad)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(4)
    got = whitening.whiten(df, whitening.fit_whitening(df)).collect()
    check(got, dict(enumerate(made)))
    empty = df.where("vec_id < 0")
    assert whitening.fit_whitening(empty) == {} and whitening.whiten(empty, {}).count() == 0


def test_equal_vectors_and_other_lengths(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [0.0, 1.0, 5.0]), (4, [1.0, 1.0, 5.0]), (5, [1e300, 0.0, 5.0, 0.0]), (6, [0.0] * 4)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.vec_id, r.component): (r.n, r.deviation, round(abs(r.whitened), 9)) for r in
           whitening.whiten(df, whitening.fit_whitening(df)).collect()}
    assert got == {(3, 1): (2, 256**2, 1.0), (4, 1): (2, 256**2, 1.0), (5, 1): (2, None, 1.0), (6, 1): (2, None, 1.0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_embeddings(spark, data_root, folder):
    stored = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()
    vectors = {r.vec_id: r.embedding for r in stored
               if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()}
    check(whitening.whitened_embeddings(spark, f"{data_root}/{folder}").collect(), vectors)
