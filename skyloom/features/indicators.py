"""Daily domain features for a monsoon climate: seasons, solar times, indicators and anomalies."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    month,
    weekday,
    when,
)

from skyloom.functions import calendar, solar, weather
from skyloom.functions.basics import flag
from skyloom.operators.distributions import TOLERANCE, compute_quantiles
from skyloom.operators.groups import with_group_statistics
from skyloom.operators.timeline import Timeline

HEAVY_RAIN_QUANTILE = 0.9
WEEK_ROWS = 7
BASELINE_ROWS = 30


def _change(col_name: str, offset: int, window: WindowSpec) -> Column:
    return coalesce(col(col_name) - lag(col_name, offset).over(window), lit(0.0))


def with_season_and_solar_features(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add cyclical encodings, the season, monsoon period flags, solar times and the change in day length."""
    time_col = timeline.time
    sunrise = solar.clock_hour("sunrise")
    sunset = solar.clock_hour("sunset")
    features = {
        **calendar.cyclical_features("month", month(time_col), 12),
        **calendar.day_of_year_features("day", time_col),
        "day_of_week": weekday(time_col),
        "season": calendar.season_code(time_col),
        **calendar.monsoon_period_flags(time_col),
        "day_length_hours": solar.day_length(),
        "sunrise_hour": sunrise,
        "sunset_hour": sunset,
        "solar_noon": (sunrise + sunset) / 2,
        "solar_declination": solar.declination(time_col),
    }

    def build_day_length_change(window: WindowSpec) -> dict[str, Column]:
        return {"day_length_change": _change("day_length_hours", 1, window)}

    return timeline.with_windowed(
        df.withColumns(features), build_day_length_change, behind=1
    )


def compute_heavy_rain_thresholds(train_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute the 90th percentile of daily precipitation for each series in the training data."""
    precip_df = train_df.withColumn("value", col("precip")).dropna(subset="value")
    return compute_quantiles(
        precip_df,
        timeline.keys,
        {"heavy_rain_from": HEAVY_RAIN_QUANTILE},
        timeline.bounded,
    )


def with_indicators(
    df: DataFrame, timeline: Timeline, thresholds_df: DataFrame
) -> DataFrame:
    """Add pressure and cloud cover changes, rain indicators, solar efficiency, sky flags and weekly aggregates."""

    def build_indicators(window: WindowSpec) -> dict[str, Column]:
        week_window = window.rowsBetween(1 - WEEK_ROWS, 0)

        def aggregate_full_week(agg_expr: Column, col_name: str) -> Column:
            return when(
                count(col_name).over(week_window) == WEEK_ROWS,
                agg_expr.over(week_window),
            )

        return {
            "pressure_change_1d": _change("sealevelpressure", 1, window),
            "pressure_change_3d": _change("sealevelpressure", 3, window),
            "cloudcover_change": _change("cloudcover", 1, window),
            "precip_risk_score": weather.precip_risk("precipprob", "precipcover"),
            "solar_efficiency": weather.solar_efficiency(
                "solarradiation", "cloudcover"
            ),
            **weather.sky_flags("cloudcover"),
            "is_heavy_rain": flag(col("precip") > col("heavy_rain_from") + TOLERANCE),
            "precip_lag_1": lag("precip").over(window),
            "precip_sum_7": aggregate_full_week(F.sum("precip"), "precip"),
            "humidity_rolling_mean_7": aggregate_full_week(avg("humidity"), "humidity"),
        }

    joined_df = with_group_statistics(
        df, thresholds_df, thresholds_df.drop("heavy_rain_from").columns
    )
    return timeline.with_windowed(
        joined_df, build_indicators, behind=WEEK_ROWS - 1
    ).drop("heavy_rain_from")


def with_anomalies(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add lag-1 anomalies: humidity minus its seasonal mean, and pressure minus its trailing 30-row mean."""

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        return {
            "season": calendar.season_code(timeline.time),
            "humidity_lag_1": lag("humidity").over(window),
            "pressure_lag_1": lag("sealevelpressure").over(window),
            "pressure_baseline": avg("sealevelpressure").over(
                window.rowsBetween(-BASELINE_ROWS, -1)
            ),
        }

    lagged_df = timeline.with_windowed(df, build_lag_features, behind=BASELINE_ROWS)
    baseline_df = timeline.within("season").with_totals(
        lagged_df, {"humidity_seasonal_mean": avg("humidity_lag_1")}
    )
    anomalies = {
        "humidity_anomaly": expr("humidity_lag_1 - humidity_seasonal_mean"),
        "pressure_anomaly": expr("pressure_lag_1 - pressure_baseline"),
    }
    return baseline_df.withColumns(anomalies)
