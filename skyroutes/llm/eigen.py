"""Leading eigenvectors of a symmetric matrix by contour integration (FEAST).

The eigenvectors of an interval span what remains of random vectors after a
contour integral of the shifted inverse around it. A quadrature turns the
integral into a few complex solves, and the Rayleigh-Ritz method takes the
eigenvectors out of that space. The inertia of the matrix, shifted by the ends
of an interval, tells how many there must be, so none is missed.
"""

from __future__ import annotations

import numpy as np

#: Points of the quadrature on half a circle, eigenvalues sought at a time, and rounds before the space grows.
POINTS, AT_A_TIME, ROUNDS = 8, 16, 20


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are greater than ``shift``: the positive inertia of the shifted matrix.

    Symmetric elimination takes the largest diagonal entry as its pivot, or
    two rows at once where an entry beside the diagonal is much larger; such a
    pair holds one positive and one negative eigenvalue.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        beside = np.abs(rest - np.diag(np.diag(rest)))
        one = int(diagonal.argmax())
        if diagonal[one] >= 0.64 * beside.max():
            if diagonal[one] == 0:
                return above
            pivots = [one]
            above += rest[one, one] > 0
        else:
            pivots = [int(x) for x in np.unravel_index(beside.argmax(), beside.shape)]
            above += 1
        others = np.delete(np.arange(len(rest)), pivots)
        links = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - links @ np.linalg.solve(rest[np.ix_(pivots, pivots)], links.T)
        rest = (rest + rest.T) / 2
    return above


def _leading_intervals(matrix: np.ndarray, most: int, least: float) -> list[tuple[float, float, int]]:
    """Intervals (low, high] with their numbers of eigenvalues, which hold the ``most`` largest above ``least``.

    Wide intervals are halved on a logarithmic scale, because eigenvalues
    just below a wide one would hardly be told from those in it.
    """
    top = float(np.abs(matrix).sum(1).max()) * (1 + 1e-9)
    open_intervals, found, wanted = [(least, top, eigenvalues_above(matrix, least))], [], most
    while open_intervals and wanted > 0:
        low, high, count = open_intervals.pop()
        if not count:
            continue
        if (high <= 2 * low and count <= AT_A_TIME) or high <= low * (1 + 1e-7):
            found.append((low, high, count))
            wanted -= count
            continue
        middle = float(np.sqrt(low * high))
        upper = eigenvalues_above(matrix, middle) - eigenvalues_above(matrix, high)
        open_intervals += [(low, middle, count - upper), (middle, high, upper)]
    return found


def eigenvectors_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues in (low, high] and their unit eigenvectors (columns)."""
    size, norm = len(matrix), np.abs(matrix).sum(1).max()
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(1j * np.pi / 2 * (1 - nodes))
    middle, radius = (low + high) / 2, (high - low) / 2
    width = min(size, 2 * count + 8)
    while True:
        space = np.random.default_rng(width).normal(size=(size, width))
        for _ in range(ROUNDS):
            if width < size:
                kept = np.zeros_like(space)
                for turn, weight in zip(turns, weights):
                    solved = np.linalg.solve((middle + radius * turn) * np.eye(size) - matrix, space)
                    kept += weight / 2 * np.real(radius * turn * solved)
                space = kept
            basis, _ = np.linalg.qr(space)
            values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
            space = basis @ inner
            error = np.linalg.norm(matrix @ space - space * values, axis=0)
            inside = (values > low) & (values <= high) & (error <= 1e-13 * norm * np.sqrt(size))
            if inside.sum() == count:
                return values[inside], space[:, inside]
            if width == size:
                # The whole space is solved; a value on an end of the interval may fall on either side.
                nearest = np.argsort(np.maximum(low - values, values - high), kind="stable")[:count]
                return values[nearest], space[:, nearest]
        width = min(size, 2 * width)


def leading_eigenvectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues of a covariance, falling, and their unit eigenvectors (columns).

    Eigenvalues that rounding can't tell from zero are left out.
    """
    trace = float(np.trace(matrix))
    if not trace > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    parts = [eigenvectors_between(matrix, *interval)
             for interval in _leading_intervals(matrix, most, trace * len(matrix) * 1e-14)]
    values = np.concatenate([values for values, _ in parts])
    vectors = np.concatenate([vectors for _, vectors in parts], 1)
    # One more Rayleigh-Ritz step over all intervals makes their vectors orthogonal to the last digit.
    basis, _ = np.linalg.qr(vectors[:, np.argsort(-values, kind="stable")[:most]])
    values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1], (basis @ inner)[:, ::-1]
