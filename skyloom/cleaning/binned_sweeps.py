"""Executor-side code for chained imputation on binned data, where columns serve as both features and labels."""

import sys
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from skyloom.models.forests import Forest
from skyloom.models.trees import Block, binned, lists_to_matrix


def _impute_column(
    bins: np.ndarray, observed: np.ndarray, index: int, forest: Forest
) -> np.ndarray:
    """Return predictions for one column's missing values, updating ``bins`` in place to match."""
    missing_rows = np.flatnonzero(np.isnan(observed[index]))
    predictions = forest.values(bins.take(missing_rows, axis=1))
    bins[index, missing_rows] = np.searchsorted(forest.edges[index], predictions)
    return predictions


def reestimated(
    forests: Iterable[tuple[int, Forest]], means: Sequence[float], block: Block
) -> Block:
    """Apply each forest in order to re-impute its column, and return the updated block."""
    bins = block.bins.copy()
    estimates = dict(block.estimates or {})
    for index, forest in forests:
        previous = estimates[index][1] if index in estimates else means[index]
        estimates[index] = previous, _impute_column(bins, block.labels, index, forest)
    return block._replace(bins=bins, estimates=estimates)


def moves(targets: Sequence[int], block: Block) -> np.ndarray:
    """Return each target's sum of squared changes in the last iteration and its count of imputed values."""
    deltas = [
        np.subtract(*(block.estimates or {}).get(index, ([], []))) for index in targets
    ]
    return np.array([[np.square(delta).sum(), len(delta)] for delta in deltas])


def apply_imputation_forests(
    measures: Column,
    forests: Sequence[tuple[int, Forest]],
    means: Sequence[float],
    targets: Sequence[int],
) -> Column:
    """Return the ``targets`` entries of the ``measures`` array, imputing nulls by applying ``forests`` in order."""

    def impute_batch(batch: pa.Array) -> pa.Array:
        matrix = lists_to_matrix(batch)
        imputed = np.where(np.isnan(matrix), means, matrix)
        incomplete_rows = np.flatnonzero(np.isnan(matrix[:, targets]).any(axis=1))
        bins = binned(imputed[incomplete_rows], forests[0][1].edges)
        observed = matrix[incomplete_rows].T
        for index, forest in forests:
            imputed[incomplete_rows[np.isnan(observed[index])], index] = _impute_column(
                bins, observed, index, forest
            )
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * len(targets)
        return pa.ListArray.from_arrays(offsets, imputed[:, targets].ravel())

    return arrow_udf(impute_batch, "array<double>")(measures)


# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
