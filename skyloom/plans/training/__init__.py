"""Train and tune temperature models on data pooled across all locations."""

from skyloom.plans.training.next_hour import next_hour_forecast

__all__ = [
    "next_hour_forecast",
]
