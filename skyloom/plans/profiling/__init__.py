"""Data profiling and exploratory analysis of the observations."""

from skyloom.plans.profiling.associations import (
    contingency_table,
    correlation_matrix,
    correlation_ratio_matrix,
    cramers_v_matrix,
)
from skyloom.plans.profiling.columns import (
    approximate_distinct_counts,
    correlated_column_pruning,
    duplicate_columns,
    high_cardinality_columns,
    incomplete_hours,
    low_variance_columns,
    missing_value_patterns,
    missing_value_profile,
)
from skyloom.plans.profiling.distributions import (
    approximate_quantiles,
    box_plot_table,
    category_value_counts,
    numeric_summary,
    outlier_flags,
    seasonal_decomposition,
    value_histograms,
)

__all__ = [
    "approximate_distinct_counts",
    "approximate_quantiles",
    "box_plot_table",
    "category_value_counts",
    "contingency_table",
    "correlated_column_pruning",
    "correlation_matrix",
    "correlation_ratio_matrix",
    "cramers_v_matrix",
    "duplicate_columns",
    "high_cardinality_columns",
    "incomplete_hours",
    "low_variance_columns",
    "missing_value_patterns",
    "missing_value_profile",
    "numeric_summary",
    "outlier_flags",
    "seasonal_decomposition",
    "value_histograms",
]
