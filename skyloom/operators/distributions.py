"""Exact quantiles, box plots and histograms.

All are computed from value counts, which are partially aggregated before the shuffle. Unlike Spark's
``percentile``, these operators never collect a group's values in memory.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from skyloom.errors import require
from skyloom.functions.basics import is_constant, alias_columns
from skyloom.operators.groups import (
    join_skewed_groups,
    with_running_totals,
    with_totals,
)

IQR_MULTIPLIER = 1.5

# Floating-point tolerance for comparing a value with a computed boundary.
TOLERANCE = 1e-9


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences (``n``) of each ``value`` in each group."""
    return df.groupBy(*keys, "value").agg(count("*").alias("n"))


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], bounded: bool = False
) -> DataFrame:
    """Return ``value_counts`` with cumulative (``n_through``) and total (``n_total``) counts. Expects no null values."""
    counts = value_counts(df, keys).withColumn("mass", expr("value * n"))
    return with_running_totals(counts, keys, ["value"], ["n", "mass"], bounded)


def quantile(q: float) -> Column:
    """Aggregate ``compute_cumulative_counts`` output to the linearly interpolated value at position q(n-1)."""
    require(0 <= q <= 1, f"a quantile lies between 0 and 1, not at {q}")
    position = f"{q!r}d * (n_total - 1)"
    # Each value spans sorted positions n_through - n to n_through - 1 and is weighted by proximity to the target.
    distance = f"greatest(n_through - n - {position}, {position} - (n_through - 1), 0d)"
    return expr(f"sum(if({distance} < 1, value * (1 - {distance}), null))")


def mean() -> Column:
    """Aggregate ``compute_cumulative_counts`` output to the mean."""
    return expr("max(mass_total / n_total)")


def sample_stddev() -> Column:
    """Aggregate ``compute_cumulative_counts`` output to the sample standard deviation, exactly 0 for equal values."""
    sum_of_squares = (
        "sum(if(n = n_total, 0d, n * pow(value - mass_total / n_total, 2)))"
    )
    return expr(f"sqrt(try_divide({sum_of_squares}, sum(n) - 1))")


def compute_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    bounded: bool = False,
) -> DataFrame:
    """Return one row per group, with a column for each of the ``quantiles`` of the non-null ``value`` column."""
    aggregations = {name: quantile(q) for name, q in quantiles.items()}
    return (
        compute_cumulative_counts(df, keys, bounded)
        .groupBy(*keys)
        .agg(*alias_columns(aggregations))
    )


def iqr_bounds(q25: Column, q75: Column) -> tuple[Column, Column]:
    """Return the lower and upper outlier bounds (Tukey's fences)."""
    margin = (q75 - q25) * IQR_MULTIPLIER
    return q25 - margin, q75 + margin


def iqr_outlier_flags(value: Column, q25: Column, q75: Column) -> tuple[Column, Column]:
    """Return flags for ``value`` falling below the lower IQR bound and above the upper one."""
    low, high = iqr_bounds(q25, q75)
    return value < low - TOLERANCE, value > high + TOLERANCE


def compute_box_plot_stats(
    df: DataFrame, keys: Sequence[str], bounded: bool = False
) -> DataFrame:
    """Compute quartiles, whiskers, and low and high outlier counts per group."""
    quartiles = {"q25": quantile(0.25), "q50": quantile(0.5), "q75": quantile(0.75)}
    with_quartiles = with_totals(
        compute_cumulative_counts(df, keys, bounded), keys, quartiles, bounded
    )
    is_low_outlier, is_high_outlier = iqr_outlier_flags(
        col("value"), col("q25"), col("q75")
    )
    inlier_value = when(~is_low_outlier & ~is_high_outlier, col("value"))
    aggregations = {
        "n_values": F.sum("n"),
        **{name: first(name) for name in quartiles},
        "whisker_low": least(F.min(inlier_value), first("q25")),
        "whisker_high": greatest(F.max(inlier_value), first("q75")),
        "n_low": F.sum(when(is_low_outlier, col("n")).otherwise(0)),
        "n_high": F.sum(when(is_high_outlier, col("n")).otherwise(0)),
    }
    return with_quartiles.groupBy(*keys).agg(*alias_columns(aggregations))


def binned(
    df: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    n_bins: int,
    aggregations: Mapping[str, Column],
    include_max: bool = True,
) -> DataFrame:
    """Split each group's ``low..high`` range into equal-width bins and compute ``aggregations`` per bin.

    Returns one row per bin, including the other columns of ``ranges``. Aggregates of empty bins are filled with 0.
    Bins are right-open; ``include_max`` makes the last bin include its upper edge.
    """
    require(n_bins >= 1, "there must be at least one bin")
    ranges = ranges.withColumn("width", expr(f"(high - low) / {n_bins}"))
    bin_index = floor(try_divide(expr("value - low"), "width") + TOLERANCE).cast("int")
    non_empty_bins = (
        join_skewed_groups(df, ranges.select(*keys, "low", "width"), keys)
        .groupBy(
            *keys,
            (least(bin_index, lit(n_bins - 1)) if include_max else bin_index).alias(
                "bin"
            ),
        )
        .agg(*alias_columns(aggregations))
    )
    edges = {
        "bin_start": expr("low + bin * width"),
        "bin_end": expr("low + (bin + 1) * width"),
    }
    all_bins = ranges.withColumn(
        "bin", expr(f"explode(sequence(0, {n_bins - 1}))")
    ).withColumns(edges)
    return all_bins.join(non_empty_bins, [*keys, "bin"], "left").fillna(
        0, list(aggregations)
    )


def compute_histogram(
    counts: DataFrame,
    keys: Sequence[str],
    n_bins: int,
    group_aggregations: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute each group's histogram (``n`` and ``density`` per bin) from rows of ``value`` and its count ``n``.

    If all values in a group are equal, its range is padded by 0.5 on each side.
    """
    padding = when(is_constant("value"), 0.5).otherwise(0.0)
    range_aggregations = {
        "low": F.min("value") - padding,
        "high": F.max("value") + padding,
        "n_total": F.sum("n"),
    }
    ranges = counts.groupBy(*keys).agg(
        *alias_columns({**range_aggregations, **(group_aggregations or {})})
    )
    histogram = binned(counts, ranges, keys, n_bins, {"n": F.sum("n")})
    return histogram.withColumn("density", try_divide("n", "width") / col("n_total"))
