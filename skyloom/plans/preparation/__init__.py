"""Prepare observations for modelling, fitting all transformations on the training split only."""

from skyloom.plans.preparation.preprocessing import preprocess_daily, preprocess_hourly
from skyloom.plans.preparation.scaling import (
    encode_conditions,
    scaled_train_test_export,
    standardize_measures,
)

__all__ = [
    "encode_conditions",
    "preprocess_daily",
    "preprocess_hourly",
    "scaled_train_test_export",
    "standardize_measures",
]
