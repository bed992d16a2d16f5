"""Seasonal, solar and monsoon features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from skyloom.features import indicators
from skyloom.functions import calendar, solar, weather, wind
from skyloom.functions.basics import alias_columns
from skyloom.operators.encoding import LabelEncoder, season_interactions
from skyloom.operators.selection import ColumnPruner
from skyloom.operators.splits import TRAIN_RATIO, train_rows, with_split
from skyloom.sources.tables import (
    ROW_KEY,
    daily_rows,
    load_daily_series,
    hourly_rows,
    with_sun_times,
)
from skyloom.workspace import materialize

_INDICATOR_INPUTS = "humidity precip precipprob precipcover sealevelpressure cloudcover solarradiation".split()

# Passthrough columns are used as features unchanged; source columns are only used to derive other features.
_WIDE_PASSTHROUGH_COLUMNS = (
    "dew",
    "humidity",
    "precip",
    "snow",
    "snowdepth",
    "windgust",
    "cloudcover",
    "solarradiation",
)
_WIDE_SOURCE_COLUMNS = (
    "sunrise",
    "sunset",
    "winddir",
    "windspeed",
    "precipprob",
    "precipcover",
    "sealevelpressure",
)
# Approximate peak number of values per row during the sorts that compute the features.
_WIDE_VALUES_PER_ROW = 100


def season_and_sun_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily time-of-year, season, monsoon period and sunrise/sunset features."""
    daily_df, timeline = load_daily_series(spark, input_dir, "sunrise", "sunset")
    return indicators.with_season_and_solar_features(daily_df, timeline).drop(
        "sunrise", "sunset"
    )


def monsoon_wind_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each day's wind vector, wind zone and alignment with the seasonal monsoon."""
    daily_df = daily_rows(spark, input_dir, "winddir", "windspeed")
    return daily_df.select(
        *ROW_KEY,
        *alias_columns(wind.monsoon_features("winddir", "windspeed", "datetime"))
    )


def weather_indicators(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily changes, rain risk, solar efficiency, sky condition flags and weekly rainfall.

    The heavy-rain threshold is fitted on each location's training rows.
    """
    daily_df, timeline = load_daily_series(spark, input_dir, *_INDICATOR_INPUTS)
    thresholds = indicators.compute_heavy_rain_thresholds(
        train_rows(with_split(daily_df, timeline)), timeline
    )
    return indicators.with_indicators(daily_df, timeline, thresholds).drop(
        *_INDICATOR_INPUTS
    )


def seasonal_anomalies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute previous-day anomalies: humidity against the seasonal mean, pressure against the trailing month."""
    daily_df, timeline = load_daily_series(
        spark, input_dir, "humidity", "sealevelpressure"
    )
    humidity_cols = ["humidity_lag_1", "humidity_seasonal_mean", "humidity_anomaly"]
    pressure_cols = ["pressure_lag_1", "pressure_baseline", "pressure_anomaly"]
    return indicators.with_anomalies(daily_df, timeline).select(
        *ROW_KEY, "season", *humidity_cols, *pressure_cols
    )


def heat_index_and_sun_position(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute hourly vapor pressure, heat index, part of day and sun position between sunrise and sunset."""
    features = {
        "vapor_pressure": weather.vapor_pressure("temp", "humidity"),
        "heat_index": weather.heat_index("temp", "humidity"),
        "day_part": calendar.day_part("datetime"),
        "sun_position": solar.sun_position("datetime"),
    }
    hourly_df = with_sun_times(
        hourly_rows(spark, input_dir, "temp", "humidity"), input_dir
    )
    return hourly_df.select(*ROW_KEY, *alias_columns(features))


def condition_season_interactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cross each day's weather condition with its month and the yearly cycle, returning only non-zero features."""
    conditions_df = daily_rows(spark, input_dir, "conditions").filter(
        isnotnull("conditions")
    )
    return conditions_df.select(*ROW_KEY, season_interactions("conditions", "datetime"))


def wide_daily_feature_table(
    spark: SparkSession,
    input_dir: str,
    *,
    train_ratio: float = TRAIN_RATIO,
    val_ratio: float = 0.1
) -> DataFrame:
    """Combine all climate features into one table for same-day temperature models, with a train/val/test split.

    Each split is treated as a separate series. The heavy-rain threshold, the label encoding and the constant
    columns to drop are determined from the training split. Rows with a null in any remaining column are dropped,
    followed by any columns that become constant as a result.
    """
    daily_df, timeline = load_daily_series(
        spark,
        input_dir,
        "temp",
        "conditions",
        *_WIDE_PASSTHROUGH_COLUMNS,
        *_WIDE_SOURCE_COLUMNS
    )
    split_df = materialize(with_split(daily_df, timeline, train_ratio, val_ratio))
    train_df = train_rows(split_df)
    split_timeline = timeline.within("split")
    wide_df = indicators.with_season_and_solar_features(
        timeline.colocated(split_df, _WIDE_VALUES_PER_ROW), split_timeline
    )
    wide_df = indicators.with_indicators(
        wide_df,
        split_timeline,
        indicators.compute_heavy_rain_thresholds(train_df, timeline),
    )
    wide_df = indicators.with_anomalies(wide_df, split_timeline)
    wide_df = wide_df.withColumns(
        wind.monsoon_features("winddir", "windspeed", "datetime")
    )
    encoded_df = (
        LabelEncoder("conditions").fit(train_df).transform(wide_df, "conditions_code")
    )

    def prune_columns(df: DataFrame) -> DataFrame:
        return (
            ColumnPruner(keep=[*ROW_KEY, "split", "temp"])
            .fit(train_rows(df))
            .transform(df)
        )

    features_df = prune_columns(
        prune_columns(
            materialize(
                encoded_df.drop("conditions", "monsoon_zone", *_WIDE_SOURCE_COLUMNS)
            )
        ).dropna()
    )
    return features_df.select(
        *ROW_KEY, "split", *features_df.drop(*ROW_KEY, "split").columns
    )
