"""Leading eigenpairs of a symmetric matrix that is known only by its products (Jacobi-Davidson)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

#: Residuals, as a share of the largest eigenvalue, that count as double precision.
PRECISION = 1e-13


def _orthonormal(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Directions of ``block`` that ``basis`` lacks, orthonormal; columns with nothing new are dropped."""
    block = block / np.maximum(np.linalg.norm(block, axis=0), np.finfo(float).tiny)
    for _ in range(2):  # the second time removes what rounding left
        block = block - basis @ (basis.T @ block)
        left, size, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, size > 1e-8]
    return block


def _minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right``, all columns side by side, after ``steps`` products."""

    def along(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        size = (b * b).sum(axis=0)
        return np.divide((a * b).sum(axis=0), size, out=np.zeros_like(size), where=size > 0)

    found, rest = np.zeros_like(right), right.copy()
    way, image = right, product(right)
    earlier: list[tuple[np.ndarray, np.ndarray]] = []
    for step in range(steps):
        length = along(rest, image)
        found, rest = found + length * way, rest - length * image
        if step == steps - 1:
            break
        earlier = [(way, image), *earlier[:1]]
        way, image = image, product(image)
        for old_way, old_image in earlier:  # keeps the images of all ways orthogonal
            share = along(image, old_image)
            way, image = way - share * old_way, image - share * old_image
    return found


def largest_eigenpairs(product: Product, size: int, count: int, inner_steps: int = 4, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    A search space grows by one correction for each pair that isn't final yet.
    Corrections solve the projected correction equation with a few steps of
    MINRES; all pairs take a step together, so that it costs one ``product``
    call.  A pair whose residual has reached double precision is locked: it
    gets no more corrections, and those of the others stay orthogonal to it.
    The space is cut back to its best directions when it gets large.
    """
    count = min(count, size)
    most = min(size, 5 * count)
    start = np.random.default_rng(seed).standard_normal((size, min(size, 2 * count)))
    basis = np.linalg.qr(start)[0]
    image = product(basis)
    for _ in range(1000):
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        found, value = basis[:, :count], values[:count]
        rest = image[:, :count] - found * value
        unlocked = np.linalg.norm(rest, axis=0) > PRECISION * abs(values[0])
        if not unlocked.any() or basis.shape[1] == size:  # nothing lies outside the whole space
            return value, found / np.linalg.norm(found, axis=0)
        if basis.shape[1] + unlocked.sum() > most < size:
            basis, image = basis[:, : 2 * count], image[:, : 2 * count]

        def outside(x: np.ndarray, known: np.ndarray = found) -> np.ndarray:
            return x - known @ (known.T @ x)

        def corrected(x: np.ndarray, shift: np.ndarray = value[unlocked]) -> np.ndarray:
            x = outside(x)
            return outside(product(x) - x * shift)

        new = _orthonormal(_minres(corrected, -outside(rest[:, unlocked]), inner_steps), basis)
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(seed + 1).standard_normal((size, 1)), basis)
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise RuntimeError("eigenpairs did not reach double precision")
