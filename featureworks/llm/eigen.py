"""Largest eigenpairs of a symmetric matrix that is known only through its products with vectors.

Jacobi-Davidson iteration: a small search space gives approximate pairs
(Rayleigh-Ritz), and each pair that is not exact yet adds a correction to the
space.  Corrections solve the eigenvalue equation projected away from the
vectors found so far, by a few MINRES steps.  All open pairs are corrected
together, so a step costs one product with a block of vectors however many
pairs are open; for a distributed matrix, that is one job.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

ROUNDING = 64 * np.finfo(float).eps  # residuals below this share of the largest eigenvalue are rounding errors
INNER_STEPS = 8  # MINRES steps for one correction, at most
ROUNDS = 200


def _without(space: np.ndarray, block: np.ndarray) -> np.ndarray:
    """``block`` less its part inside the orthonormal columns of ``space``."""
    for _ in range(2):  # once leaves rounding errors of the size of the removed part
        block = block - space @ (space.T @ block)
    return block


def _orthonormal(space: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Orthonormal columns that extend ``space`` by the directions of ``block`` it does not hold yet."""
    length = np.linalg.norm(block, axis=0)
    block = _without(space, block[:, length > 0] / length[length > 0])
    left, size, _ = np.linalg.svd(block, full_matrices=False)
    block = _without(space, left[:, size > 1e-10])
    return np.linalg.qr(block)[0][:, : len(space) - space.shape[1]]


def _divide(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.divide(a, b, out=np.zeros_like(a), where=b != 0)


def minres(product: Product, right: np.ndarray, steps: int, accuracy: float) -> np.ndarray:
    """Solve ``product(x) = right`` for every column at once, by the least residual over growing Krylov spaces.

    ``product`` must act on each column as a symmetric matrix.  Stops after
    ``steps`` products, or when all residuals have shrunk to ``accuracy``.
    """
    beta = np.linalg.norm(right, axis=0)
    first, left = beta, beta.copy()
    x, before, v = np.zeros_like(right), np.zeros_like(right), _divide(right, np.broadcast_to(beta, right.shape))
    w1 = w2 = np.zeros_like(right)
    c1 = c2 = np.ones_like(beta)
    s1 = s2 = np.zeros_like(beta)
    for _ in range(steps):
        p = product(v)
        alpha = (v * p).sum(axis=0)
        p = p - alpha * v - beta * before
        following = np.linalg.norm(p, axis=0)
        # Two earlier rotations act on the new column of the tridiagonal matrix, a third one clears its last entry.
        diagonal, above, top = c1 * alpha - c2 * s1 * beta, s1 * alpha + c2 * c1 * beta, s2 * beta
        length = np.hypot(diagonal, following)
        c2, s2, c1, s1 = c1, s1, _divide(diagonal, length), _divide(following, length)
        w1, w2 = _divide(v - top * w2 - above * w1, np.broadcast_to(length, v.shape)), w1
        x = x + c1 * left * w1
        left = -s1 * left
        before, v, beta = v, _divide(p, np.broadcast_to(following, p.shape)), following
        if (np.abs(left) <= accuracy * first).all():
            break
    return x


def largest_eigenpairs(product: Product, width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` maps a (width, any) block to the matrix times that block.
    Vectors are locked in order once their residual is down to rounding errors,
    and the search goes on beside them.  Raises if ROUNDS are not enough.
    """
    count = min(count, width)
    locked, values = np.zeros((width, 0)), []
    space = _orthonormal(locked, np.random.default_rng(7).standard_normal((width, min(width, count + 4))))
    image = product(space)
    largest = 0.0
    for _ in range(ROUNDS):
        small = space.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        largest = max(largest, np.abs(ritz).max(), np.abs(values).max(initial=0.0))
        rest = _without(locked, image - ritz * space)
        size = np.linalg.norm(rest, axis=0)
        wanted = count - len(values)
        exact = size <= ROUNDING * largest
        done = wanted if exact[:wanted].all() else int(np.argmin(exact[:wanted]))
        if done:
            locked, values = np.hstack([locked, space[:, :done]]), [*values, *ritz[:done]]
            if len(values) == count:
                order = np.argsort(values, kind="stable")[::-1]
                return np.array(values)[order], locked[:, order]
            space, image, ritz, rest, exact = space[:, done:], image[:, done:], ritz[done:], rest[:, done:], exact[done:]
            wanted -= done
        at = np.flatnonzero(~exact[:wanted])
        found = np.hstack([locked, space[:, :wanted]])

        def equation(block: np.ndarray) -> np.ndarray:
            block = _without(found, block)
            return _without(found, product(block) - ritz[at] * block)

        step = minres(equation, -_without(found, rest[:, at]), INNER_STEPS, 0.01)
        if space.shape[1] > 4 * count:  # keep the memory bounded: restart from the best vectors
            space, image = space[:, : 2 * count], image[:, : 2 * count]
        new = _orthonormal(np.hstack([locked, space]), np.hstack([step, rest[:, at]]))
        if not new.shape[1]:  # nothing left to add but chance
            new = _orthonormal(np.hstack([locked, space]), np.random.default_rng(len(values)).standard_normal((width, 1)))
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])
    raise ArithmeticError(f"{count - len(values)} of {count} eigenpairs did not converge")
