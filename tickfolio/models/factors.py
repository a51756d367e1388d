"""Extract common factors from asset returns by singular value decomposition.

The asset-by-day matrix stays distributed. Each iteration multiplies a block of vectors by its Gram
matrix, and the residuals of the current eigenvector estimates form the next block (block Krylov
iteration). Only these vectors, a few hundred values per day, are collected to the driver.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickfolio.models.vectors import (
    MIN_RETURNS,
    ReturnSpace,
    return_histories,
    to_list_array,
    to_matrix,
    vector_sum,
)

logger = logging.getLogger(__name__)

SEED = 7
MAX_ITERATIONS = 100

# Extra vectors per block beyond the number of factors. Speeds up convergence when eigenvalues are close.
OVERSAMPLING_DIMS = 120

# A factor has converged once its residual norm is at most this fraction of its eigenvalue.
TOLERANCE = 1e-6

# Factors with a lower explained variance ratio are rounding noise beyond the matrix's rank.
MIN_EXPLAINED_SHARE = 1e-12


def _multiply_by_gram_matrix(
    histories: DataFrame, space: ReturnSpace, basis: np.ndarray
) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros(basis.shape)
        for batch in batches:
            vectors = space.matrix(batch["date"], batch["daily_return"])
            products += vectors.T @ (vectors @ basis)
        yield pa.record_batch(
            {"day": np.arange(len(products)), "products": to_list_array(products)}
        )

    partial_sums = histories.mapInArrow(
        compute_partial_sums, "day bigint, products array<double>"
    ).groupBy("day")
    totals = (
        partial_sums.agg(vector_sum("products").alias("products"))
        .toArrow()
        .sort_by("day")
    )
    return to_matrix(totals["products"], basis.shape[1])


def _top_eigenpairs(
    histories: DataFrame, space: ReturnSpace, num_factors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix's largest eigenvalues and their eigenvectors, one per column."""
    day_count = len(space.days)
    block_size = min(num_factors + OVERSAMPLING_DIMS, day_count)
    eigvals, eigvecs, products = (
        np.zeros(0),
        np.zeros((day_count, 0)),
        np.zeros((day_count, 0)),
    )
    residuals = np.random.default_rng(SEED).normal(size=(day_count, block_size))
    for _ in range(MAX_ITERATIONS):
        next_block = np.linalg.qr(np.hstack([eigvecs, residuals]))[0][
            :, eigvecs.shape[1] :
        ]
        if not next_block.size:
            break
        basis = np.hstack([eigvecs, next_block])
        products = np.hstack(
            [products, _multiply_by_gram_matrix(histories, space, next_block)]
        )
        eigvals, coeffs = (
            np.flip(array, -1)[..., : 3 * block_size]
            for array in np.linalg.eigh(basis.T @ products)
        )
        eigvecs, products = basis @ coeffs, products @ coeffs
        residuals = (products - eigvecs * eigvals)[:, :block_size]
        tolerances = (
            TOLERANCE * eigvals[:num_factors] + MIN_EXPLAINED_SHARE * eigvals[0]
        )
        if (np.linalg.norm(residuals[:, :num_factors], axis=0) <= tolerances).all():
            break
    else:
        logger.warning("The factors had not settled after %d passes", MAX_ITERATIONS)
    return eigvals[:num_factors], eigvecs[:, :num_factors]


def return_factors(
    returns: DataFrame, num_factors: int = 5, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Return the leading factors as daily series: ``factor``, ``date``, ``factor_value`` and ``explained_share``.

    The series are orthonormal, and each is signed so that its largest-magnitude value is positive.
    """
    histories, space = return_histories(returns, min_returns)
    day_count = len(space.days)
    eigvals, eigvecs = _top_eigenpairs(histories, space, num_factors)
    # Every asset vector has unit norm, so all eigenvalues sum to the number of assets.
    variance_ratios = eigvals / max(histories.count(), 1)
    variance_ratios = variance_ratios[variance_ratios > MIN_EXPLAINED_SHARE]
    series = [
        values * np.sign(max(values, key=abs))
        for values in eigvecs.T[: len(variance_ratios)]
    ]
    table = pa.table(
        {
            "factor": np.repeat(
                np.arange(1, len(variance_ratios) + 1, dtype=np.int32), day_count
            ),
            "date": np.tile(space.days, len(variance_ratios)),
            "factor_value": np.ravel(series),
            "explained_share": np.repeat(variance_ratios, day_count),
        }
    )
    return returns.sparkSession.createDataFrame(table)
