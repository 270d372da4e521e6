"""Leading singular values and right singular vectors of a small matrix, to full relative accuracy.

Householder reflections turn the matrix into a bidiagonal one.  The differential qd
algorithm with shifts finds its singular values without subtracting large numbers
from each other, and a twisted factorisation gives the vector of each one directly.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector u for which x - 2u(u.x) has only its first entry left; zeros if x has no other."""
    if not x[1:].any():
        return np.zeros_like(x)
    u = x / np.abs(x).max()
    u[0] += np.copysign(np.linalg.norm(u), u[0])
    return u / np.linalg.norm(u)


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor V of a square matrix U B V' with bidiagonal B."""
    b, v = matrix.astype(float), np.eye(len(matrix))
    for k in range(len(b) - 1):
        u = _reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(u, u @ b[k:, k:])
        u = _reflector(b[k, k + 1 :])
        b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ u, u)
        v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ u, u)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]] | None:
    """One transform with a shift below the smallest value; None if it turns out larger."""
    new_q, new_e, left = [], [], []
    d = q[0] - shift
    for k, off in enumerate(e):
        left.append(d)
        if d < 0 or d + off == 0:
            return None
        new_q.append(d + off)
        ratio = q[k + 1] / new_q[k]
        new_e.append(off * ratio)
        d = d * ratio - shift
    left.append(d)
    return None if d < 0 else (new_q + [d], new_e, left)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of all singular values of a bidiagonal matrix, the largest first."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if scale == 0:
        return np.zeros(len(diagonal))
    # Zeros on the diagonal are taken as far below the rounding of the other values.
    q = np.maximum((diagonal / scale) ** 2, 1e-40).tolist()
    e = ((above / scale) ** 2).tolist()
    found, total = [], 0.0
    q, e, left = _step(q, e, 0.0)
    while len(q) > 1:
        if e[-1] <= _EPS**2 * (total + q[-1]):
            found.append(total + q.pop())
            e.pop()
            left.pop()
            continue
        # The smallest value lies between these; a shift close to it makes the last entry vanish fast.
        low, high = 1 / sum(1 / max(d, 1e-300) for d in left), min(left)
        for shift in (high - min(e[-1], high / 2), (low + high) / 2, low * (1 - 1e-10), 0.0):
            if total + shift == total:
                shift = 0.0
            if done := _step(q, e, shift):
                break
        q, e, left = done
        total += shift
    found.append(total + q[0])
    return np.sort(found)[::-1] * scale**2


def _vector(diagonal: np.ndarray, above: np.ndarray, value: float, earlier: np.ndarray) -> np.ndarray:
    """Unit right singular vector for a squared singular value, at right angles to the ``earlier`` ones.

    The matrix B'B - value is factorised from both ends; the two parts meet where
    the least is left over, and there the vector has a large entry.  Of equal or
    nearly equal values, other meeting points give the further vectors.
    """
    main = diagonal**2 - value
    main[1:] += above**2
    off, n = diagonal[:-1] * above, len(diagonal)
    tiny = _EPS * _EPS * max(value, 1e-300)
    down, up = main.copy(), main.copy()
    for k in range(1, n):
        down[k - 1] = down[k - 1] if abs(down[k - 1]) > tiny else tiny
        down[k] -= off[k - 1] ** 2 / down[k - 1]
    for k in range(n - 2, -1, -1):
        up[k + 1] = up[k + 1] if abs(up[k + 1]) > tiny else tiny
        up[k] -= off[k] ** 2 / up[k + 1]
    best = np.zeros(n)
    for meet in np.argsort(np.abs(down + up - main)):
        z = np.zeros(n)
        z[meet] = 1.0
        for k in range(meet - 1, -1, -1):
            z[k] = -off[k] * z[k + 1] / down[k]
        for k in range(meet, n - 1):
            z[k + 1] = -off[k] * z[k] / up[k + 1]
        z /= np.abs(z).max()
        z /= np.linalg.norm(z)
        rest = z - earlier @ (earlier.T @ z)
        rest -= earlier @ (earlier.T @ rest)
        if np.linalg.norm(rest) > np.linalg.norm(best):
            best = rest
        if np.linalg.norm(best) > 0.1:
            break
    return best / np.linalg.norm(best)


def leading(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values but zeros, their right vectors as columns, and all values."""
    diagonal, above, v = bidiagonal(matrix)
    values = squared_singular_values(diagonal, above)
    scale, count = np.abs(matrix).max(initial=0), np.count_nonzero(values[:count])
    inner = np.zeros((len(matrix), 0))
    for value in values[:count]:
        z = _vector(diagonal / scale, above / scale, value / scale**2, inner)
        inner = np.column_stack([inner, z])
    return values[:count], v @ inner, values
