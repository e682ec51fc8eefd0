"""Singular values and right singular vectors of a small matrix by quotient-difference arithmetic.

Householder reflections make the matrix bidiagonal. The squares q and e of its diagonal and upper
diagonal go through differential quotient-difference steps with shifts (dqds), which never subtract and so
keep every digit of small singular values. Each vector comes from a twisted factorisation: elimination
from both ends meets at the row where the remaining pivot is least.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor V of a square matrix A = U B V^T."""
    a, n = matrix.astype(float), len(matrix)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One dqds step; the last value is the least remainder, below zero if the shift was too large."""
    d = q[0] - shift
    least, new_q, new_e = d, [], []
    for k in range(len(e)):
        if d < 0:
            return q, e, d
        new_q.append(d + e[k])
        ratio = q[k + 1] / new_q[k]
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
        least = min(least, d)
    return [*new_q, d], new_e, least


def singular_squares(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, from the squares of its diagonal and upper diagonal."""
    found, waits = [], [(q.tolist(), e.tolist(), 0.0)]
    while waits:
        q, e, done = waits.pop()
        while q:
            cut = next((k for k in reversed(range(len(e))) if e[k] <= _EPS ** 2 * (done + min(q[k], q[k + 1])) or e[k] < 1e-290), None)
            if not e or cut == len(e) - 1:
                found.append(done + q.pop())
                e = e[:-1]
                continue
            if cut is not None:
                waits.append((q[:cut + 1], e[:cut], done))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            # The least eigenvalue of the last two rows is close to the least of all once the step settles.
            a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
            shift = max(0.0, (a * b - c) / ((a + b) / 2 + np.sqrt(((a - b) / 2) ** 2 + c)))
            for guess in (shift * (1 - 1e-10), shift / 2, shift / 16, 0.0):
                new_q, new_e, least = _step(q, e, guess)
                if least >= 0:
                    q, e, done = new_q, new_e, done + guess
                    break
    return np.sort(np.array(found))[::-1]


def _vector(a: np.ndarray, b: np.ndarray, square: float) -> np.ndarray:
    """The unit right singular vector of a bidiagonal matrix without zeros above its diagonal."""
    n, q, e, tiny = len(a), a * a, b * b, _EPS ** 2 * square + 1e-290
    up, down, above, below = np.empty(n), np.empty(n), np.empty(n), np.empty(n)
    above[0], below[-1] = -square, q[-1] - square
    for k in range(n - 1):
        up[k] = above[k] + q[k] or tiny
        above[k + 1] = e[k] * above[k] / up[k] - square
    for k in range(n - 2, -1, -1):
        down[k + 1] = e[k] + below[k + 1] or tiny
        below[k] = q[k] * below[k + 1] / down[k + 1] - square
    twist = int(np.abs(above + below + square).argmin())
    z = np.zeros(n)
    z[twist] = 1.0
    for k in range(twist - 1, -1, -1):
        z[k] = -a[k] * b[k] / up[k] * z[k + 1]
    for k in range(twist, n - 1):
        z[k + 1] = -a[k] * b[k] / down[k + 1] * z[k]
    return z / np.linalg.norm(z)


def _runs(squares: np.ndarray, gap: float) -> list[tuple[int, int]]:
    """Ranges of two or more neighbours, in falling order, that lie within a relative ``gap`` of each other."""
    apart = np.flatnonzero(squares[:-1] - squares[1:] > gap * squares[:-1]) + 1
    edges = [0, *apart.tolist(), len(squares)]
    return [(low, high) for low, high in zip(edges, edges[1:]) if high - low > 1 and squares[low] > 0]


def right_singular(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a square matrix in falling order, and the right singular vectors as columns."""
    a, b, right = bidiagonal(matrix)
    top = float(np.abs(np.concatenate([a, b, [0.0]])).max())
    squares, vectors = [], []
    if not top:
        return np.zeros(len(a)), right
    a, b = a / top, b / top
    # An entry within rounding of its neighbours parts the matrix, so equal values get vectors of their own.
    small = 16 * _EPS * np.minimum(np.abs(a[:-1]), np.abs(a[1:])) + _EPS ** 2
    edges = [0, *(np.flatnonzero(np.abs(b) <= small) + 1).tolist(), len(a)]
    for low, high in zip(edges, edges[1:]):
        own_a, own_b = a[low:high], b[low:high - 1]
        for square in singular_squares(own_a ** 2, own_b ** 2):
            vectors.append(np.zeros(len(a)))
            vectors[-1][low:high] = _vector(own_a, own_b, square)
            squares.append(square)
    order = np.argsort(-np.array(squares), kind="stable")
    squares, z = np.array(squares)[order], np.stack(vectors, axis=1)[:, order]
    # Equal values share a plane that single vectors cannot span: inverse iteration from several starts does.
    matrix = np.diag(a) + np.diag(b, 1)
    for low, high in _runs(squares, 1e-10):
        z[:, low:high] = np.random.default_rng(low).normal(size=(len(a), high - low))
        shifted = matrix.T @ matrix - squares[low:high].mean() * (1 + 1e-12) * np.eye(len(a))
        for _ in range(3):
            z[:, low:high] = np.linalg.qr(np.linalg.solve(shifted, z[:, low:high]))[0]
    # Vectors of nearly equal values may lean towards each other.
    for low, high in _runs(squares, 1e-3):
        z[:, low:high] = np.linalg.qr(z[:, low:high])[0]
    return squares * top ** 2, right @ z
