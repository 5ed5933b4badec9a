"""The largest eigenvalues of a symmetric matrix by contour integration.

A spectral projector is the integral of the matrix's resolvent along a circle
around the wanted eigenvalues.  A few complex solves at points of the circle
approximate it.  Applied to random vectors, it leaves little but the wanted
eigenspace; a small Rayleigh-Ritz problem gives the eigenpairs in it.

How many eigenvalues lie beyond a bound is known beforehand from the inertia of
the shifted matrix, so the circle can be laid through a gap, and none is missed.
"""

from __future__ import annotations

import numpy as np

CIRCLE_POINTS = 8
#: Vectors that the search space has beyond the number of wanted eigenvalues.
SPARE_VECTORS = 8
#: Eigenvalues that differ by less, as a part of the largest entry, are not told apart.
LEAST_GAP = 1e-8


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by Householder reflections."""
    a = matrix.copy()
    n = len(a)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        rest = a[k + 1 :, k + 1 :]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1, k] = length  # its sign doesn't matter
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, squares: np.ndarray, bound: float) -> int:
    """Eigenvalues above ``bound``: the positive pivots of the tridiagonal matrix shifted by it.

    ``squares`` holds the squares of the off-diagonal, with a leading zero.
    """
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot, found = 1.0, 0
    for d, s in zip(diagonal.tolist(), squares.tolist()):
        pivot = d - bound - s / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        found += pivot > 0
    return found


def _place(diagonal: np.ndarray, squares: np.ndarray, rank: int, low: float, high: float) -> float:
    """The eigenvalue that has ``rank`` - 1 larger ones, by bisection."""
    while True:
        middle = (low + high) / 2
        if not low < middle < high:
            return low
        if count_above(diagonal, squares, middle) >= rank:
            low = middle
        else:
            high = middle


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    A matrix with fewer rows gives all its eigenpairs.
    """
    n = len(matrix)
    wanted = min(wanted, n)
    scale = np.abs(matrix).max(initial=0)
    if not wanted or scale == 0:
        return np.zeros(wanted), np.eye(n)[:, :wanted]
    a = matrix / scale
    diagonal, off = tridiagonal(a)
    squares = np.append(0, off**2)
    reach = np.abs(a).sum(axis=1).max() * 1.01
    # Eigenvalues that lie close together are taken as a whole, so that the circle passes through a gap.
    inside, more = 0, wanted
    while more > inside:
        inside = more
        last = _place(diagonal, squares, inside, -reach, reach)
        more = count_above(diagonal, squares, last - LEAST_GAP)
    low = (last + _place(diagonal, squares, inside + 1, -reach, reach)) / 2 if inside < n else last - reach / 4
    high = _place(diagonal, squares, 1, -reach, reach)
    high += (high - low) / 4
    center, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(CIRCLE_POINTS)
    turns = radius * np.exp(0.5j * np.pi * (nodes + 1))
    size = min(n, inside + SPARE_VECTORS)
    random = np.random.default_rng(0)
    while True:
        space, before = random.standard_normal((n, size)), np.inf
        for _ in range(30):
            filtered = sum(w / 2 * (t * np.linalg.solve((center + t) * np.eye(n) - a, space.astype(complex))).real
                           for t, w in zip(turns, weights))
            basis = np.linalg.qr(filtered)[0]
            found, turn = np.linalg.eigh(basis.T @ a @ basis)
            space = basis @ turn
            held = found > low
            error = np.abs(a @ space[:, held] - space[:, held] * found[held]).max(initial=0)
            if held.sum() == inside and (error < 1e-15 or before / 2 <= error < 1e-12):
                return found[held][::-1][:wanted] * scale, space[:, held][:, ::-1][:, :wanted]
            before = error if held.sum() == inside else np.inf
        if size == n:
            raise ArithmeticError("the eigenvalues found do not agree with their number")
        size = min(n, 2 * size)
