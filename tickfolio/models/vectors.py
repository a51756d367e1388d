"""Represent assets as return vectors with one element per trading day.

Returns are mean-centred per asset, missing days are filled with 0, and each vector is scaled to
unit norm. The dot product of two vectors is then their correlation.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfolio.operators.calendar import TradingCalendar
from tickfolio.operators.daily_sums import pack_histories
from tickfolio.workspace import materialize

MIN_RETURNS = 60


@dataclass(frozen=True)
class ReturnSpace:
    """The date index of the return vectors, in ascending order."""

    days: np.ndarray

    def matrix(self, dates: pa.ListArray, returns: pa.ListArray) -> np.ndarray:
        """Convert a batch of histories to vectors, one per row. A constant history gives a zero vector."""
        lengths = returns.value_lengths().to_numpy()
        row_indices = np.repeat(np.arange(len(lengths)), lengths)
        values = returns.flatten().to_numpy()
        # Subtract the first return so that constant histories become exactly zero.
        values = values - values[(np.cumsum(lengths) - lengths)[row_indices]]
        centred = (
            values
            - (np.bincount(row_indices, values, len(lengths)) / lengths)[row_indices]
        )
        matrix = np.zeros((len(lengths), len(self.days)))
        matrix[
            row_indices,
            np.searchsorted(self.days, dates.flatten().to_numpy(zero_copy_only=False)),
        ] = centred
        return normalize_rows(matrix)


def return_histories(
    returns: DataFrame, min_returns: int = MIN_RETURNS, keep_flat: bool = False
) -> tuple[DataFrame, ReturnSpace]:
    """Return the packed non-null returns of assets with at least ``min_returns``, and their ``ReturnSpace``."""
    histories = pack_histories(returns).filter(F.size("daily_return") >= min_returns)
    if not keep_flat:
        histories = histories.filter(
            F.array_min("daily_return") < F.array_max("daily_return")
        )
    histories = materialize(histories)
    calendar = TradingCalendar.of(
        histories.select(F.explode("date").alias("date")), "date"
    )
    return histories, ReturnSpace(np.array(calendar.days, dtype="datetime64[D]"))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 0)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), width)


def vector_sum(column: str) -> Column:
    """Return an aggregate expression that sums arrays of doubles element-wise."""
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(column))))
