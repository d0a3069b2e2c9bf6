"""Randomized SVD of a tall sparse matrix whose rows are distributed across a cluster.

The matrix A is never materialized. In each pass, tasks generate their rows and compute partial sums
of A.T @ A @ Q for a thin random matrix Q. Only matrices the size of Q are broadcast or collected,
regardless of the row count (Halko, Martinsson and Tropp, SIAM Review 53, 2011, algorithms 4.4 and
5.5).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.llm.arrays import Batches
from starsift.llm.passages import Sparse

RowBlocks = Callable[[Batches], Iterator[Sparse]]

_PARTIAL_SUM_SCHEMA = "term long, sums array<float>"
_NOISE_FLOOR = 1e-6


def gram_product(
    df: DataFrame, to_blocks: RowBlocks, thin_matrix: np.ndarray
) -> np.ndarray:
    """Compute A.T @ A @ thin_matrix in one pass.

    `to_blocks` converts a partition of `df` into row blocks of A.
    """
    shape = thin_matrix.shape
    broadcast_matrix = df.sparkSession.sparkContext.broadcast(
        thin_matrix.astype(np.float32, order="C")
    )

    def to_batches(total: np.ndarray) -> Batches:
        terms = np.flatnonzero(total.any(axis=1))
        sums = pa.ListArray.from_arrays(
            np.arange(len(terms) + 1) * shape[1], total[terms].ravel()
        )
        yield pa.record_batch({"term": terms, "sums": sums})

    def multiply_partition(batches: Batches) -> Batches:
        total = np.zeros(shape, np.float32)
        for block in to_blocks(batches):
            total += block.transposed().times(block.times(broadcast_matrix.value))
        return to_batches(total)

    def sum_by_term(batches: Batches) -> np.ndarray:
        total = np.zeros(shape)
        for batch in batches:
            sums = batch["sums"].flatten().to_numpy().reshape(-1, shape[1])
            for term, row in zip(batch["term"].to_numpy(), sums):
                total[term] += row
        return total

    partial_sums = df.mapInArrow(multiply_partition, _PARTIAL_SUM_SCHEMA).repartition(
        "term"
    )
    sums = partial_sums.mapInArrow(
        lambda batches: to_batches(sum_by_term(batches).astype("f4")),
        _PARTIAL_SUM_SCHEMA,
    )
    try:
        return sum_by_term(sums.toArrow().to_batches())
    finally:
        broadcast_matrix.destroy()


def right_singular_vectors(
    multiply_gram: Callable[[np.ndarray], np.ndarray],
    initial_matrix: np.ndarray,
    rank: int,
    passes: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `rank` leading right singular vectors of A (as columns) and singular values.

    `multiply_gram` multiplies its argument by A.T @ A. `initial_matrix` is a random matrix with
    slightly more than `rank` columns. Passes after the first are power iterations.
    """
    sketch = initial_matrix
    for _ in range(passes):
        basis = np.linalg.qr(sketch).Q
        sketch = multiply_gram(basis)
    # F @ F.T approximates A.T @ A for F = sketch @ (basis.T @ sketch)^(-1/2), so taking the SVD of
    # F avoids another pass over the data.
    core = basis.T @ sketch
    eigenvalues, eigenvectors = np.linalg.eigh((core + core.T) / 2)
    is_significant = eigenvalues > _NOISE_FLOOR * eigenvalues[-1]
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    vectors, values, _ = np.linalg.svd(factor, full_matrices=False)
    return vectors[:, :rank], values[:rank]
