"""Split time series chronologically so that models are always evaluated on data after their training period."""

from skyloom.plans.splitting.folds import (
    expanding_time_folds,
    walk_forward_folds_daily,
    walk_forward_folds_hourly,
)
from skyloom.plans.splitting.splits import (
    chronological_splits,
    embargo_split,
    multi_horizon_targets,
)

__all__ = [
    "chronological_splits",
    "embargo_split",
    "expanding_time_folds",
    "multi_horizon_targets",
    "walk_forward_folds_daily",
    "walk_forward_folds_hourly",
]
