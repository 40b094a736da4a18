"""Leading eigenvectors of a symmetric matrix that fits in memory.

The matrix is brought to tridiagonal form by Householder reflections. Counting
sign changes in Sturm sequences brackets each wanted eigenvalue, and inverse
iteration gives its vector. Vectors of close eigenvalues are made orthogonal
to each other again after every step.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit vectors of the reflections, in order; the k-th leaves rows 0 to k alone."""
    a = np.array(matrix, float)
    mirrors = []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        v = v / size if size else v
        below = a[k + 1:, k + 1:]
        p = below @ v
        w = 2 * (p - (v @ p) * v)
        below -= np.outer(v, w) + np.outer(w, v)
        a[k + 1:, k] -= 2 * (v @ a[k + 1:, k]) * v
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each value of ``at``."""
    tiny = EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0.0)) + np.finfo(float).tiny
    q = diagonal[0] - at
    found = (q < 0).astype(int)
    for a, b in zip(diagonal[1:], off):
        q = a - at - b * b / np.where(np.abs(q) < tiny, -tiny, q)
        found += q < 0
    return found


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    reach = np.abs(diagonal) + np.append(np.abs(off), 0) + np.insert(np.abs(off), 0, 0)
    rank = len(diagonal) - 1 - np.arange(count)  # eigenvalues below the wanted one
    low, high = np.full(count, -reach.max()), np.full(count, reach.max())
    for _ in range(64):  # beyond the precision of a double
        middle = (low + high) / 2
        beyond = count_below(diagonal, off, middle) > rank
        low, high = np.where(beyond, low, middle), np.where(beyond, middle, high)
    return (low + high) / 2


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) x = right for every column of ``right`` and its shift, with row exchanges."""
    n, tiny = len(diagonal), EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0), np.finfo(float).tiny)
    zero = np.zeros(len(shifts))
    off = np.append(off, 0.0)
    rows, own = [], (diagonal[0] - shifts, off[0] + zero, zero, right[0])
    for i in range(1, n):
        below = (off[i - 1] + zero, diagonal[i] - shifts, off[i] + zero, right[i])
        swap = np.abs(below[0]) > np.abs(own[0])
        upper = [np.where(swap, b, a) for a, b in zip(own, below)]
        lower = [np.where(swap, a, b) for a, b in zip(own, below)]
        upper[0] = np.where(np.abs(upper[0]) < tiny, tiny, upper[0])
        factor = lower[0] / upper[0]
        rows.append(upper)
        own = (lower[1] - factor * upper[1], lower[2] - factor * upper[2], zero, lower[3] - factor * upper[3])
    rows.append([np.where(np.abs(own[0]) < tiny, tiny, own[0]), *own[1:]])
    x = np.zeros((n + 2, len(shifts)))
    for i in reversed(range(n)):
        first, second, third, value = rows[i]
        x[i] = (value - second * x[i + 1] - third * x[i + 2]) / first
    return x[:n]


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as columns."""
    count = min(count, len(matrix))
    if not np.any(matrix):
        return np.zeros(count), np.eye(len(matrix), count)
    diagonal, off, mirrors = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, off, count)
    norm = np.abs(values).max()
    # Eigenvalues this close share a cluster, in which single vectors would lean towards each other.
    cluster = np.cumsum(np.insert(values[:-1] - values[1:] > 1e-3 * norm, 0, False))
    # Equal eigenvalues are told apart by a shift far below their own error.
    shifts = values - 4 * EPS * norm * np.arange(count)
    vectors = np.random.default_rng(0).standard_normal((len(matrix), count))
    for _ in range(4):
        vectors = solve_shifted(diagonal, off, shifts, vectors / np.linalg.norm(vectors, axis=0))
        for c in range(cluster[-1] + 1):
            members = np.flatnonzero(cluster == c)
            vectors[:, members] = np.linalg.qr(vectors[:, members] / np.linalg.norm(vectors[:, members], axis=0))[0]
    for k in reversed(range(len(mirrors))):
        v = mirrors[k]
        vectors[k + 1:] -= 2 * np.outer(v, v @ vectors[k + 1:])
    return values, vectors / np.linalg.norm(vectors, axis=0)
