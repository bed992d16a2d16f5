"""Monitor published forecasts and incoming data, and retrain models when needed."""

from skyloom.plans.monitoring.drift import (
    extreme_weather_events,
    ks_drift,
    psi_drift,
    record_temperature_alerts,
)

__all__ = [
    "extreme_weather_events",
    "ks_drift",
    "psi_drift",
    "record_temperature_alerts",
]
