"""Feature engineering for daily observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, dayofyear, lit, month, weekday

from skyloom.features.history import HistoryFeatures
from skyloom.functions import calendar, solar, weather, wind
from skyloom.functions.basics import quoted
from skyloom.operators.timeline import Timeline

# Input columns for the daily models, and the measures used for lag and rolling features.
DAILY_INPUTS = tuple(
    "temp dew humidity precip precipcover windspeed winddir sealevelpressure cloudcover solarradiation "
    "sunrise sunset conditions".split()
)
BASE_MEASURES = (
    "humidity",
    "windspeed",
    "precip",
    "solarradiation",
    "cloudcover",
    "precipcover",
    "daylength_hours",
)

DAILY_HISTORY = HistoryFeatures(
    (*BASE_MEASURES, "dew"),
    lags=(1, 2, 3, 7),
    windows=(3, 7, 14, 60, 90),
    whole_windows=True,
)


def _get_sun_time_columns(df: DataFrame, time_column: str) -> tuple[str, str]:
    """Return the sunrise and sunset column names, or ``time_column`` twice (zero day length) if either is missing."""
    return (
        ("sunrise", "sunset")
        if {"sunrise", "sunset"} <= set(df.columns)
        else (time_column, time_column)
    )


def with_day_length(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add the ``daylength_hours`` column."""
    return df.withColumn(
        "daylength_hours", solar.day_length(*_get_sun_time_columns(df, timeline.time))
    )


def _calendar_features(df: DataFrame, time_column: str) -> dict[str, Column]:
    sunrise, sunset = _get_sun_time_columns(df, time_column)
    return {
        "month": month(time_column),
        "dayofyear": dayofyear(time_column),
        "dow": weekday(time_column),
        **calendar.day_of_year_features("doy", time_column),
        "daylength_hours": solar.day_length(sunrise, sunset),
        **calendar.day_of_year_features("season", sunrise),
    }


def _wind_features(df: DataFrame, calm_speed: float) -> dict[str, Column]:
    null_double = lit(None).cast("double")
    if "winddir" not in df.columns:
        return wind.wind_features(null_double, null_double) | {"is_calm": lit(0)}
    return wind.wind_features(
        "winddir", "windspeed" if "windspeed" in df.columns else null_double, calm_speed
    )


def with_daily_features(
    df: DataFrame,
    timeline: Timeline,
    history: HistoryFeatures = DAILY_HISTORY,
    calm_speed: float = wind.CALM_SPEED,
) -> DataFrame:
    """Add calendar, day length and wind features and the ``history`` arrays; drop sunrise, sunset and winddir."""
    history_df = history.add_arrays(with_day_length(df, timeline), timeline)
    features = _calendar_features(df, timeline.time) | _wind_features(df, calm_speed)
    passthrough_columns = df.drop("sunrise", "sunset", "winddir", *features).columns
    return history_df.withColumns(features).selectExpr(
        *map(quoted, [*passthrough_columns, *features, *history.arrays()])
    )


def estimate_temp_from_moisture() -> Column:
    """Derive a baseline temperature forecast from dew point and humidity, averaging current and 14-day estimates."""
    current_temp = weather.temp_from_dew_point("dew", "humidity")
    rolling_temp = weather.temp_from_dew_point(
        "dew_roll14d_mean", "humidity_roll14d_mean"
    )
    return coalesce((current_temp + rolling_temp) / 2, rolling_temp, current_temp)
