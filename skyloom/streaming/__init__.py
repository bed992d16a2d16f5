"""Structured Streaming jobs that incrementally update stored tables as data arrives.

Corrections may arrive years late, so no watermark could safely evict state. State is therefore kept in
stored tables, and each micro-batch rewrites only the affected time partitions. Every update is idempotent, so
replaying a batch after a failure is safe.
"""

from skyloom.streaming.jobs import (
    stream_daily_aggregates,
    stream_forecast_errors,
    stream_payload_upsert,
)

__all__ = [
    "stream_daily_aggregates",
    "stream_forecast_errors",
    "stream_payload_upsert",
]
