"""Serve user requests in batch."""

from skyloom.plans.serving.observations import (
    asof_hourly_lookup,
    history_range_summary,
    latest_observations,
    request_context_windows,
)

__all__ = [
    "asof_hourly_lookup",
    "history_range_summary",
    "latest_observations",
    "request_context_windows",
]
