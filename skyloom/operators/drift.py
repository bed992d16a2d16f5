"""Distribution drift detection between reference and current data.

The KS statistic and PSI both take rows with an ``is_current`` flag, and only need the cumulative counts of the
two samples over each column's distinct values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when

from skyloom.operators.groups import with_running_totals
from skyloom.operators.reshape import (
    COLUMN_INDEX,
    melt,
    aggregate_per_column,
    total,
    with_column_names,
)
from skyloom.operators.timeline import Timeline

COUNT_COLUMNS = ("n_reference", "n_current")

# Lower bound on a bin's fraction, to avoid taking the logarithm of zero for empty bins.
MIN_BIN_FRACTION = 0.0001


def _compute_running_counts(
    df: DataFrame, keys: Sequence[str], bounded: bool
) -> DataFrame:
    counts = df.groupBy(*keys, "value").agg(
        expr("count_if(not is_current) as n_reference"),
        expr("count_if(is_current) as n_current"),
    )
    return with_running_totals(counts, keys, ["value"], COUNT_COLUMNS, bounded)


def compute_ks_statistic(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov statistic per column: the maximum distance between the two empirical CDFs."""
    counts = _compute_running_counts(
        melt(df, ["is_current"], columns), [COLUMN_INDEX], bounded=False
    )
    cdf_diff = "try_divide(n_reference_through, n_reference_total) - try_divide(n_current_through, n_current_total)"
    sample_sizes = {name: total(name) for name in COUNT_COLUMNS}
    return aggregate_per_column(
        counts,
        [],
        columns,
        {**sample_sizes, "ks_statistic": expr(f"max(abs({cdf_diff}))")},
    )


def compute_psi(
    df: DataFrame, timeline: Timeline, columns: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the population stability index (``psi``) per series and column, using reference quantiles as bin edges.

    Only combinations of series and column with both reference and current values are returned.
    """
    # The k-th edge is below a value if and only if at least k/n_bins of the reference values are.
    bin_index = expr(
        f"least({n_bins} * (n_reference_through - n_reference) div n_reference_total, {n_bins - 1})"
    )
    sample_sizes = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    fractions = [
        expr(
            f"greatest(sum({name}) / max({name}_total), {MIN_BIN_FRACTION}d) as {name}_share"
        )
        for name in COUNT_COLUMNS
    ]
    divergence = "(n_current_share - n_reference_share) * ln(n_current_share / n_reference_share)"
    group_keys = [*timeline.keys, COLUMN_INDEX]
    psi_scores = (
        _compute_running_counts(
            melt(df, [*timeline.keys, "is_current"], columns),
            group_keys,
            timeline.bounded,
        )
        .filter("n_reference_total > 0 and n_current_total > 0")
        .groupBy(*group_keys, bin_index)
        .agg(*sample_sizes, *fractions)
        .groupBy(*group_keys)
        .agg(*sample_sizes, expr(f"sum({divergence}) as psi"))
    )
    return with_column_names(psi_scores, columns)


def find_new_extremes(df: DataFrame, timeline: Timeline, value_col: str) -> DataFrame:
    """Return the rows whose ``value_col`` is outside the range of all earlier values in their series."""
    value = col(value_col)
    aggregations = {
        "history_min": ("min", value),
        "history_max": ("max", value),
        "n_history": ("sum", lit(1)),
    }
    with_history = timeline.running(
        df.dropna(subset=value_col), aggregations, include_current=False
    )
    below_min = col("history_min") - value
    above_max = value - col("history_max")
    exceedance = {
        "side": when(below_min > 0, "low").otherwise("high"),
        "margin": greatest(below_min, above_max),
    }
    return with_history.withColumns(exceedance).filter("margin > 0")
