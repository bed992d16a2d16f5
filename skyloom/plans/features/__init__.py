"""Feature engineering jobs: calendar, solar, wind and rain features, lags and rolling statistics."""

from skyloom.plans.features.climate import (
    condition_season_interactions,
    heat_index_and_sun_position,
    monsoon_wind_features,
    season_and_sun_features,
    seasonal_anomalies,
    weather_indicators,
    wide_daily_feature_table,
)

__all__ = [
    "condition_season_interactions",
    "heat_index_and_sun_position",
    "monsoon_wind_features",
    "season_and_sun_features",
    "seasonal_anomalies",
    "weather_indicators",
    "wide_daily_feature_table",
]
