"""Skew-tolerant, order-dependent operations on groups of any size.

A standard window processes each group in a single task. These operators produce the same results while
distributing large groups across tasks. Those that accept ``bounded`` use a standard window when the caller
has verified that every group fits in one task.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from skyloom.functions.basics import ColumnOrName, alias_columns
from skyloom.workspace import materialize

MAX_BROADCAST_BYTES = 48 << 20
VALUES_PER_TASK = 5_000_000

_BYTES_PER_FIELD = 8


def _max_size_bytes(data_type: DataType) -> float:
    if isinstance(data_type, StructType):
        return _BYTES_PER_FIELD + sum(
            _max_size_bytes(field.dataType) for field in data_type
        )
    is_fixed_width = isinstance(
        data_type,
        NumericType | BooleanType | DateType | TimestampType | TimestampNTZType,
    )
    return _BYTES_PER_FIELD if is_fixed_width else math.inf


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if the row count and fixed-width schema guarantee that ``df`` is small enough.

    Otherwise return ``df`` unchanged, for a regular shuffle join.
    """
    return (
        broadcast(df)
        if n_rows <= MAX_BROADCAST_BYTES / _max_size_bytes(df.schema)
        else df
    )


def estimate_num_partitions(
    df: DataFrame, n_rows: int, width: int | None = None
) -> int | None:
    """Estimate the partition count for a sort or aggregation, or return None if the data fits in one task.

    Spark sizes tasks by compressed bytes, but the data is many times larger in memory. ``width`` is the number of
    columns the DataFrame will eventually have.
    """
    n_values = n_rows * (width or len(df.columns))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        parallelism * math.ceil(n_values / (parallelism * VALUES_PER_TASK))
        if n_values > VALUES_PER_TASK
        else None
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, or let Spark choose the count if it is None."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows of each group, ranked by ``order``.

    Spark applies this limit in every task before the shuffle, so a hot key shuffles at most ``count`` rows
    per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number).filter(f"_place <= {count}").drop("_place")
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to ``version_columns``, treating nulls as oldest."""
    return get_top_n_per_group(df, keys, [desc(name) for name in version_columns])


def join_skewed_groups(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per group.

    Adaptive query execution splits a skewed join only if no downstream step relies on its partitioning, as
    grouping by the same keys would. Using a single struct as the join key prevents that dependency.
    """
    join_key = struct(*keys)
    keyed_lookup_df = lookup_df.withColumn("_group", join_key).drop(*keys)
    return (
        df.withColumn("_group", join_key)
        .join(keyed_lookup_df, "_group", how)
        .drop("_group")
    )


def with_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    bounded: bool = False,
) -> DataFrame:
    """Add group-level aggregates to every row."""
    if bounded:
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
    return join_skewed_groups(
        df, df.groupBy(*keys).agg(*alias_columns(aggregates)), keys
    )


def with_group_statistics(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``stats_df``, which has one row per group. Unmatched groups get nulls.

    If ``keys`` is empty, the single row of ``stats_df`` is added to every row.
    """
    if keys:
        return df.join(stats_df, list(keys), "left")
    return df.withColumns(
        {name: stats_df.select(name).scalar() for name in stats_df.columns}
    )


def _range_partition(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    tasks: int | None = None,
) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID ``_slice`` and increasing row ID ``_serial``.

    Range boundaries are sampled, so the result is materialized to ensure all consumers see the same partitions.
    """
    keyed_df = df.withColumn("_group", struct(*keys) if keys else lit(0))
    range_df = (
        keyed_df.repartitionByRange(tasks, *keys, *order)
        if tasks
        else keyed_df.repartitionByRange(*keys, *order)
    )
    sorted_df = range_df.sortWithinPartitions(*keys, *order)
    return materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )


def _partition_offset(column_name: str) -> Column:
    return F.sum(column_name).over(
        Window.partitionBy("_group").orderBy("_slice")
    ) - col(column_name)


def _join_partition_stats(
    partitioned_df: DataFrame, stats_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Without keys, the stats have one row per shuffle partition regardless of data size, so broadcasting is safe.
    return partitioned_df.join(
        stats_df if keys else broadcast(stats_df), ["_group", "_slice"]
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str = "place",
    first: int = 1,
    size: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add row numbers per group (globally without keys). ``size`` names an optional group size column."""
    partitioned_df = _range_partition(df, keys, order, tasks)
    counts_df = partitioned_df.groupBy("_group", "_slice").agg(
        F.count("*").alias("n"), F.min("_serial").alias("start")
    )
    offset = _partition_offset("n") - col("start") + first
    size_exprs = {size: F.sum("n").over(Window.partitionBy("_group"))} if size else {}
    joined_df = _join_partition_stats(
        partitioned_df,
        counts_df.select(
            "_group", "_slice", *alias_columns({"_shift": offset, **size_exprs})
        ),
        keys,
    )
    return joined_df.withColumn(name, expr("_serial + _shift")).drop(
        "_group", "_slice", "_serial", "_shift"
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str],
    bounded: bool = False,
) -> DataFrame:
    """Add each column's inclusive running sum ``{name}_through`` and total ``{name}_total`` per group."""

    def build_running_sums(*partition_keys: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {f"{name}_through": F.sum(name).over(window) for name in columns}

    def build_totals(*partition_keys: str) -> dict[str, Column]:
        return {
            f"{name}_total": F.sum(name).over(Window.partitionBy(*partition_keys))
            for name in columns
        }

    if bounded:
        return df.withColumns(build_running_sums(*keys)).withColumns(
            build_totals(*keys)
        )
    partitioned_df = _range_partition(df, keys, order)
    offsets = {f"_{name}_carried": _partition_offset(name) for name in columns}
    stats_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(*[F.sum(name).alias(name) for name in columns])
        .select(
            "_group",
            "_slice",
            *alias_columns(offsets),
            *alias_columns(build_totals("_group")),
        )
    )
    joined_df = _join_partition_stats(
        partitioned_df.withColumns(build_running_sums("_group", "_slice")),
        stats_df,
        keys,
    )
    running_totals = {
        f"{name}_through": col(f"{name}_through") + col(f"_{name}_carried")
        for name in columns
    }
    return joined_df.withColumns(running_totals).drop(
        "_group", "_slice", "_serial", *offsets
    )
