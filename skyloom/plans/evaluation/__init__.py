"""Jobs that evaluate past training runs from their logged predictions, trials and feature lists.

A prediction is scored only if both it and its label are finite. Rows are not deduplicated.
"""

from skyloom.plans.evaluation.diagnostics import (
    error_by_temperature_range,
    prediction_head_and_tail,
    residual_bands,
    residual_histogram,
    residual_normality,
)

__all__ = [
    "error_by_temperature_range",
    "prediction_head_and_tail",
    "residual_bands",
    "residual_histogram",
    "residual_normality",
]
