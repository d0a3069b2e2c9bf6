"""Precondition linear models with a cheap inverse Hessian approximation to speed up convergence.

Steps are computed as if the features were standardized, and as if the most frequent terms, which
co-occur in common phrases, were decorrelated. This changes the optimization path but not the
minimum.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np

from starsift.ml import kernels, lbfgs
from starsift.ml.blocks import SparseBlockTable

_CORRELATED_TERMS = 1_024
# Shrink the correlations slightly so the matrix stays invertible when terms always co-occur.
_CORRELATION_KEPT = 0.98


def _invert_positive_definite(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix by recursive block inversion.

    `np.linalg.inv` can deadlock in OpenBLAS once the process has forked, as it does to start Spark.
    """
    mid = len(matrix) // 2
    if not mid:
        return 1 / matrix
    top_inv = _invert_positive_definite(matrix[:mid, :mid])
    coupling = top_inv @ matrix[:mid, mid:]
    schur_inv = _invert_positive_definite(
        matrix[mid:, mid:] - matrix[mid:, :mid] @ coupling
    )
    off_diag = -coupling @ schur_inv
    return np.vstack(
        [
            np.hstack([top_inv - off_diag @ coupling.T, off_diag]),
            np.hstack([off_diag.T, schur_inv]),
        ]
    )


@dataclass(frozen=True)
class Scatter:
    """Column `means` and scatter statistics of the training vectors, with the intercept last.

    `squares` holds each column's sum of squared deviations, and `products` is the scatter matrix
    (summed cross-products of deviations) of the leading columns.
    """

    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def measure(cls, blocks: SparseBlockTable, width: int) -> "Scatter":
        """Compute the statistics in one pass. Vectors have `width` terms, most frequent first."""
        n_cols = width + 1
        n_leading = min(width, _CORRELATED_TERMS)
        compute_moments = partial(kernels.column_moments, leading=n_leading)
        totals = blocks.total(compute_moments, (2 * n_cols + n_leading * n_leading,))
        sums, squares, products = np.split(totals, [n_cols, 2 * n_cols])
        means = np.append(sums[:-1] / max(1, sums[-1]), 0.0)
        return cls(
            means,
            np.maximum(0, squares - sums * means),
            products.reshape(n_leading, n_leading)
            - np.outer(sums[:n_leading], means[:n_leading]),
        )

    def preconditioners(
        self, curvatures: Iterable[float]
    ) -> dict[float, lbfgs.Preconditioner]:
        """Return a preconditioner for each curvature (second derivative of the per-row loss)."""
        return {
            curvature: partial(
                self._step,
                1 + curvature * self._diagonal,
                self._corner_inverse(curvature),
            )
            for curvature in set(curvatures)
        }

    @property
    def _diagonal(self) -> np.ndarray:
        # Add-one smoothing keeps noise from dominating the scaling of rare terms.
        return 1 + self.squares

    def _corner_inverse(self, curvature: float) -> np.ndarray:
        leading_block = _CORRELATION_KEPT * self.products
        np.fill_diagonal(leading_block, self._diagonal[: len(leading_block)])
        return _invert_positive_definite(
            (np.eye(len(leading_block)) + curvature * leading_block).astype(np.float32)
        )

    def _step(
        self, diagonal: np.ndarray, inverse: np.ndarray, gradient: np.ndarray
    ) -> np.ndarray:
        n_leading = len(inverse)
        centred = gradient - gradient[-1] * self.means
        step = centred / diagonal
        step[:n_leading] = np.einsum(
            "ij,j", inverse, centred[:n_leading].astype(np.float32)
        )
        step[-1] -= lbfgs.dot(self.means, step)
        return step
