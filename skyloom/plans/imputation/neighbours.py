"""Nearest-neighbour (KNN) imputation from hours with similar wind conditions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hypot, isnotnull, isnull, when

from skyloom.cleaning.weather import (
    DIRECTION_COMPONENTS,
    build_direction_imputer,
    fill_by_rule,
    build_gust_imputer,
)
from skyloom.functions import wind
from skyloom.sources.tables import ROW_KEY, hourly_rows, load_hourly_series
from skyloom.workspace import materialize

# Opposite directions cancel to a near-zero vector. Below this norm, the direction is undefined.
_NORM_EPSILON = 1e-9


def impute_wind_direction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing wind directions per location, treating direction as a circular variable.

    Short gaps are interpolated. Longer gaps use the mean of the five nearest neighbours by wind speed
    ('donors'), falling back to the mean of all hours if wind speed is missing.
    """
    hourly_df, timeline = load_hourly_series(spark, input_dir, "winddir", "windspeed")
    rule_filled_df = materialize(
        fill_by_rule(hourly_df, timeline, ["winddir"]).drop("winddir")
    )
    imputed_df = (
        build_direction_imputer(timeline.keys)
        .fit(rule_filled_df)
        .transform(rule_filled_df)
    )
    direction = when(
        hypot(*DIRECTION_COMPONENTS) >= _NORM_EPSILON,
        wind.vector_direction(*DIRECTION_COMPONENTS),
    )
    fill_source = (
        when(isnull("n_donors"), col("winddir_source"))
        .when(col("n_donors") > 0, "donors")
        .when(isnotnull("wd_sin"), "mean")
        .otherwise("none")
    )
    return imputed_df.select(
        *ROW_KEY,
        *DIRECTION_COMPONENTS,
        direction.alias("winddir_filled"),
        fill_source.alias("fill_source")
    )


def impute_gust_from_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute each missing wind gust from its five nearest neighbours by wind speed and direction.

    Neighbours are drawn from all locations, so locations that never report gusts also get estimates.
    """
    hourly_df = materialize(
        hourly_rows(spark, input_dir, "windspeed", "winddir", "windgust")
    )
    estimates_df = (
        build_gust_imputer(keys=())
        .fit(hourly_df.dropna())
        .estimate(hourly_df.filter("windgust is null"))
    )
    return estimates_df.selectExpr(*ROW_KEY, "windgust as windgust_filled", "n_donors")
