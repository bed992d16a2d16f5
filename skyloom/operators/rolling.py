"""Rolling statistics over long windows.

Spark's sliding frames recompute every window from scratch, so a one-week window of hourly data costs 168
updates per row and statistic. Here Spark still shuffles and sorts the series, but each task computes a window
by merging its two halves (the pairwise update of Chan, Golub and LeVeque), which takes a few vectorized
operations per window size. Unlike subtracting cumulative sums, this is numerically stable: constant values
have a standard deviation of exactly 0, and an outlier has no effect once it leaves the window.
"""

import functools
import sys
from collections.abc import Iterator, Mapping, Sequence
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from skyloom.errors import require
from skyloom.operators.timeline import Timeline

Statistic = Literal["mean", "std", "min", "max", "sum"]


class RollingSpec(NamedTuple):
    """A statistic over the non-null values in a window of ``size`` rows ending ``skip`` rows before the current row.

    The result is ``default`` if the window has fewer than ``min_values`` values. "std" is the sample standard
    deviation and requires at least two.
    """

    column: str
    statistic: Statistic
    size: int
    min_values: int = 1
    skip: int = 0
    default: float | None = None


class _RollingWindows:
    """Rolling windows over one column of a sorted batch. ``position`` is each row's index within its series."""

    def __init__(self, values: np.ndarray, position: np.ndarray):
        is_present = ~np.isnan(values)
        self._position = position
        self._moments = {
            1: (
                is_present * 1.0,
                np.where(is_present, values, 0.0),
                np.zeros_like(values),
            )
        }
        self._extremes = {("min", 1): values, ("max", 1): values}

    def statistic(self, spec: RollingSpec) -> np.ndarray:
        """Compute the statistic for every row, using ``spec.default`` (NaN if unset) where it is undefined."""
        count, mean, m2 = self._count_mean_squares(spec.size)
        min_count = spec.min_values
        if spec.statistic == "std":
            values = np.sqrt(m2 / np.maximum(count - 1, 1))
            min_count = max(min_count, 2)
        elif spec.statistic == "mean":
            values = mean
        elif spec.statistic == "sum":
            values = mean * count
        else:
            values = self._extreme(spec.statistic, spec.size)
        fill_value = np.nan if spec.default is None else spec.default
        return self._earlier(
            np.where(count < min_count, fill_value, values), spec.skip, fill_value
        )

    def _earlier(
        self, values: np.ndarray, offset: int, fill_value: float
    ) -> np.ndarray:
        if offset == 0:
            return values
        shifted = np.roll(values, offset)
        shifted[self._position < offset] = fill_value
        return shifted

    def _count_mean_squares(self, size: int) -> tuple[np.ndarray, ...]:
        if size not in self._moments:
            half = size // 2
            new_count, new_mean, new_m2 = self._count_mean_squares(half)
            old_moments = self._count_mean_squares(size - half)
            old_count, old_mean, old_m2 = (
                self._earlier(moment, half, 0.0) for moment in old_moments
            )
            count = new_count + old_count
            delta = old_mean - new_mean
            mean_shift = delta * (old_count / np.maximum(count, 1))
            self._moments[size] = (
                count,
                new_mean + mean_shift,
                new_m2 + old_m2 + delta * new_count * mean_shift,
            )
        return self._moments[size]

    def _extreme(self, statistic: str, size: int) -> np.ndarray:
        if (statistic, size) not in self._extremes:
            half = size // 2
            merge_fn = np.fmin if statistic == "min" else np.fmax
            old_extremes = self._earlier(
                self._extreme(statistic, size - half), half, np.nan
            )
            self._extremes[statistic, size] = merge_fn(
                self._extreme(statistic, half), old_extremes
            )
        return self._extremes[statistic, size]


def _to_list_array(columns: Sequence[np.ndarray]) -> pa.ListArray:
    """Combine the columns into an Arrow array with one list per row, converting NaN to null."""
    flat = np.array(columns).T.ravel()
    offsets = np.arange(0, len(flat) + 1, len(columns), dtype=np.int32)
    validity = pa.py_buffer(np.packbits(~np.isnan(flat), bitorder="little"))
    values = pa.Array.from_buffers(
        pa.float64(), len(flat), [validity, pa.py_buffer(flat)]
    )
    return pa.ListArray.from_arrays(offsets, values)


def _roll(
    arrays: Mapping[str, Sequence[RollingSpec]],
    reach: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Append rolling statistics to each sorted batch, buffering only the rows that the longest window needs."""
    columns = sorted({spec.column for specs in arrays.values() for spec in specs})
    history = np.empty((len(columns) + 1, 0))
    for batch in batches:
        batch_values = [
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("_position", *columns)
        ]
        table = np.concatenate([history, np.array(batch_values, dtype=float)], axis=1)
        windows = {
            name: _RollingWindows(values, table[0])
            for name, values in zip(columns, table[1:])
        }
        for name, specs in arrays.items():
            statistics = [
                windows[spec.column].statistic(spec)[history.shape[1] :]
                for spec in specs
            ]
            batch = batch.append_column(name, _to_list_array(statistics))
        history = table[:, -reach - 1 :]
        yield batch


def with_rolling(
    df: DataFrame, timeline: Timeline, arrays: Mapping[str, Sequence[RollingSpec]]
) -> DataFrame:
    """Add ``array<double>`` columns with one element per spec. Windows are measured in rows, not time steps."""
    specs = [spec for array_specs in arrays.values() for spec in array_specs]
    require(all(arrays.values()), "every array needs at least one statistic")
    require(
        all(min(spec.size, spec.min_values) >= 1 and spec.skip >= 0 for spec in specs),
        "windows must look back",
    )
    max_lookback = max(spec.size + spec.skip for spec in specs) - 1
    array_fields = [StructField(name, ArrayType(DoubleType())) for name in arrays]

    def compute_rolling(block_df: DataFrame, block_timeline: Timeline) -> DataFrame:
        sorted_df = block_timeline.with_position(
            block_df, "_position"
        ).sortWithinPartitions(*block_timeline.row_key)
        schema = StructType(
            [StructField(field.name, field.dataType) for field in sorted_df.schema]
            + array_fields
        )
        return sorted_df.mapInArrow(
            functools.partial(_roll, dict(arrays), max_lookback), schema
        ).drop("_position")

    return timeline.with_neighbours(df, compute_rolling, behind=max_lookback)


# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
