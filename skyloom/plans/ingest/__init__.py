"""Jobs that ingest raw payloads and exports into typed, validated tables."""

from skyloom.plans.ingest.history import (
    load_daily_csv,
    merge_overlapping_pulls,
    recent_days_extract,
)
from skyloom.plans.ingest.pulls import (
    collect_daily_table,
    collect_hourly_table,
    validate_payloads,
)
from skyloom.plans.ingest.quality import drop_repeated_rows, validate_physical_ranges

__all__ = [
    "collect_daily_table",
    "collect_hourly_table",
    "drop_repeated_rows",
    "load_daily_csv",
    "merge_overlapping_pulls",
    "recent_days_extract",
    "validate_payloads",
    "validate_physical_ranges",
]
