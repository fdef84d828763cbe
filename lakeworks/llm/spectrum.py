"""Eigendecompositions of scatter matrices that grow by one row at a time."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
STEPS = 60


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve 1 + sum(weights / (poles - root)) = 0 for all roots at once.

    ``poles`` rise strictly and ``weights`` are positive, so one root lies above each pole and
    below the next. Returns each root's nearest pole (its number) and its distance from it, which
    keeps all digits of roots close to a pole.
    """
    n = len(poles)
    upper = np.append(poles[1:], poles[-1] + weights.sum() * (1 + 4 * EPS))
    gap = upper - poles
    below = np.tri(n).T  # below[i, j]: whether pole i is at or below root j
    above = 1 - below
    total = lambda terms, side: np.einsum("ij,ij->j", terms, side)
    apart = poles[:, None] - poles
    middle = 1 + (weights[:, None] / (apart - gap / 2)).sum(axis=0)
    near = np.arange(n) + ((middle < 0) & (np.arange(n) < n - 1))
    offset = poles - poles[near]  # from the nearest pole down to the lower one
    apart = poles[:, None] - poles[near]
    low = np.where(middle < 0, offset + gap / 2, offset)
    high = np.where(middle < 0, offset + gap, offset + gap / 2)
    low[-1], high[-1] = (gap[-1] / 2, gap[-1]) if middle[-1] < 0 else (0.0, gap[-1] / 2)
    root = (low + high) / 2
    for _ in range(STEPS):
        distance = apart - root
        terms = weights[:, None] / distance
        left, right = total(terms, below), total(terms, above)
        value = 1 + left + right
        found = (np.abs(value) <= 8 * n * EPS * (1 + right - left)) | (high - low <= 2 * EPS * np.abs(root))
        if found.all():
            break
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        # Replace the terms on either side by one pole each that has the same value and slope.
        slopes = terms / distance
        left_slope, right_slope = total(slopes, below), total(slopes, above)
        d, e = offset - root, offset + gap - root
        p, q = left_slope * d * d, right_slope * e * e
        c = value - left_slope * d - right_slope * e
        a, b = c * (d + e) + p + q, d * e * value
        under = np.sqrt(np.maximum(a * a - 4 * b * c, 0.0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a <= 0, (a - under) / (2 * c), 2 * b / (a + under))
            step[-1] = d[-1] + p[-1] / c[-1]
        ahead = root + step
        root = np.where(found, root, np.where((ahead > low) & (ahead < high), ahead, (low + high) / 2))
    return near, root


class Spectrum:
    """Eigenvalues, rising, and eigenvectors of the scatter of ``count`` rows around their mean."""

    def __init__(self, size: int):
        self.count, self.mean = 0, np.zeros(size)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add_outer(self, vector: np.ndarray) -> None:
        """Add the product of a vector with itself to the matrix, and keep it diagonal."""
        z = self.vectors.T @ vector
        total = z @ z
        if total == 0:
            return
        tolerance = 8 * EPS * max(self.values[-1], total)
        # Equal eigenvalues leave their vectors free: turn them so that one takes the group's share of z.
        ends = np.flatnonzero(np.append(np.diff(self.values) > tolerance, True)) + 1
        for start, end in zip(np.append(0, ends[:-1]), ends):
            if end - start > 1 and np.any(z[start:end - 1]):
                share = z[start:end].copy()
                length = np.linalg.norm(share)
                sign = 1.0 if share[-1] >= 0 else -1.0
                share[-1] += sign * length
                group = self.vectors[:, start:end]
                group -= np.outer(group @ share, share * (2 / (share @ share)))
                z[start:end] = 0
                z[end - 1] = -sign * length
        # A vector that z hardly touches stays as it is.
        moved = np.flatnonzero(np.abs(z) * np.sqrt(total) > tolerance)
        if len(moved) == 0:
            return
        poles, weights = self.values[moved], z[moved] ** 2
        near, root = secular_roots(poles, weights)
        away = (poles[:, None] - poles[near]) - root
        # Weights for which the computed roots are exact give orthogonal vectors.
        others = poles[:, None] - poles
        np.fill_diagonal(others, 1.0)
        exact = np.sqrt(np.abs(np.prod(away / others, axis=1))) * np.sign(z[moved])
        turn = exact[:, None] / away
        turn /= np.linalg.norm(turn, axis=0)
        self.vectors[:, moved] = self.vectors[:, moved] @ turn
        self.values[moved] = poles[near] + root
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add(self, row: np.ndarray) -> None:
        """Take in one more row: the mean moves, and the scatter grows by one centred product."""
        self.count += 1
        off = row - self.mean
        self.mean = self.mean + off / self.count
        self.add_outer(off * np.sqrt((self.count - 1) / self.count))

    def merge(self, other: Spectrum) -> None:
        """Take in the rows of another spectrum, one eigenvector after the other."""
        if other.count == 0:
            return
        off, count = other.mean - self.mean, self.count + other.count
        for value, vector in zip(other.values, other.vectors.T):
            self.add_outer(np.sqrt(max(value, 0.0)) * vector)
        self.add_outer(off * np.sqrt(self.count * other.count / count))
        self.mean = self.mean + off * (other.count / count)
        self.count = count
