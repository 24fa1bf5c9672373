"""Eigenvalues and eigenvectors of a growing sum of outer products.

A spectrum `values`, `vectors` stands for the symmetric matrix
`vectors @ diag(values) @ vectors.T`. Adding the outer product of one vector
moves every eigenvalue up to the next at most; the new ones are the roots of the
secular equation 1 + sum(z_k^2 / (d_k - x)) = 0, where `z` is the added vector in
the old eigenvectors. Entries of `z` that are zero, or can be rotated to zero
because eigenvalues are equal, leave the equation first (deflation).
"""

from __future__ import annotations

import numpy as np

#: What counts as zero, relative to the size of the matrix.
TINY = 8 * np.finfo(np.float64).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each root of the secular equation, the pole it is measured from and its distance from that pole.

    `poles` rise strictly and `weights`, the squares of `z`, are positive. Root k
    lies between pole k and the next, the last at most the sum of the weights above
    all poles. Each is bisected from the closer of its two poles, so that its
    distances to all poles are exact.
    """
    last, gaps = len(poles) - 1, np.append(np.diff(poles), weights.sum())
    value = 1 + (weights / (poles - (poles + gaps / 2)[:, None])).sum(axis=1)
    left = (value >= 0) | (np.arange(len(poles)) == last)
    origin = np.arange(len(poles)) + ~left
    near, far = np.zeros(len(poles)), np.where(left, gaps / 2, -gaps / 2)
    far[last] = gaps[last]
    apart = poles - poles[origin][:, None]
    while True:
        # A root may be very close to its pole: then its exponent is halved first.
        low = np.maximum(np.abs(near), np.abs(far) * 1e-20)
        at = np.where(np.abs(far) > 4 * low, np.sign(far) * np.sqrt(low) * np.sqrt(np.abs(far)), (near + far) / 2)
        beyond = (1 + (weights / (apart - at[:, None])).sum(axis=1) >= 0) == left
        near, far = np.where(beyond, near, at), np.where(beyond, at, far)
        if (np.abs(far - near) <= 4 * np.finfo(np.float64).eps * np.abs(far)).all():
            return origin, (near + far) / 2


def _deflate(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, zero: float) -> np.ndarray:
    """Rotate `vectors` so that `z` is zero at all but one of equal `values`; returns where `z` is left."""
    kept: list[int] = []
    for k in np.flatnonzero(np.abs(z) * np.linalg.norm(z) > zero):
        if kept:
            before = kept[-1]
            length = np.hypot(z[before], z[k])
            cos, sin = z[k] / length, z[before] / length
            if abs(cos * sin * (values[k] - values[before])) <= zero:
                vectors[:, [before, k]] = vectors[:, [before, k]] @ np.array([[cos, sin], [-sin, cos]])
                values[before], values[k] = (
                    values[before] * cos**2 + values[k] * sin**2, values[before] * sin**2 + values[k] * cos**2
                )
                z[before], z[k] = 0, length
                kept.pop()
        kept.append(k)
    return np.array(kept, np.int64)


def add_outer_product(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum, by rising eigenvalue, of the matrix plus the outer product of `added` with itself."""
    values, vectors, z = values.copy(), vectors.copy(), vectors.T @ added
    kept = _deflate(values, vectors, z, TINY * max(np.abs(values).max(initial=0), z @ z))
    if len(kept):
        kept = kept[np.argsort(values[kept], kind="stable")]
        poles = values[kept]
        origin, distance = secular_roots(poles, z[kept] ** 2)
        above = distance - (poles[:, None] - poles[origin])
        # The vector whose update has exactly these roots: its eigenvectors are orthogonal to rounding.
        others = (poles - poles[:, None])[~np.eye(len(poles), dtype=bool)].reshape(len(poles), -1)
        exact = np.sqrt(np.abs(np.prod(above[:, :-1] / others, axis=1) * above[:, -1])) * np.sign(z[kept])
        turned = exact[:, None] / above
        vectors[:, kept] = vectors[:, kept] @ (turned / np.linalg.norm(turned, axis=0))
        values[kept] = poles[origin] + distance
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]
