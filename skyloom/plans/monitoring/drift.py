"""Detect data drift and extreme weather in the observations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, struct, when

from skyloom.functions.basics import ColumnOrName, column, alias_columns
from skyloom.functions.calendar import add_hours
from skyloom.operators import drift
from skyloom.operators.reshape import get_measure_columns
from skyloom.operators.timeline import Timeline
from skyloom.sources.tables import (
    ROW_KEY,
    deduplicate_observations,
    load_daily_series,
    load_hourly_series,
    read_table,
)

WEEK_HOURS = 168
MAX_PSI = 0.2
KEY_FEATURES = ("temp", "dew", "humidity", "windspeed", "sealevelpressure", "precip")


def in_last_weeks(
    time: ColumnOrName, last_time: ColumnOrName = "last_time", weeks: int = 1
) -> Column:
    """Return whether ``time`` is later than ``last_time`` minus the given number of weeks."""
    return column(time) > add_hours(last_time, -weeks * WEEK_HOURS)


def with_last_week(hourly_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add each series' latest timestamp as ``last_time`` and flag rows in its last week as ``is_current``."""
    with_last_time_df = timeline.with_totals(
        hourly_df, {"last_time": F.max(timeline.time)}
    )
    return with_last_time_df.withColumn("is_current", in_last_weeks(timeline.time))


def psi_drift(
    spark: SparkSession, input_dir: str, *, max_psi: float = MAX_PSI
) -> DataFrame:
    """Compute the population stability index (PSI) of each location's last week against its history."""
    hourly_df, timeline = load_hourly_series(spark, input_dir, *KEY_FEATURES)
    psi_df = drift.compute_psi(
        with_last_week(hourly_df, timeline), timeline, KEY_FEATURES
    )
    return psi_df.withColumnRenamed("column_name", "feature_name").withColumn(
        "is_alert", col("psi") > max_psi
    )


def ks_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each measure's Kolmogorov-Smirnov statistic between the table's last week and all earlier data."""
    raw_df = read_table(spark, input_dir, "hourly_obs")
    last_time = raw_df.agg(F.max("datetime")).scalar()
    hourly_df = deduplicate_observations(raw_df).withColumn(
        "is_current", in_last_weeks("datetime", last_time)
    )
    return drift.compute_ks_statistic(
        hourly_df, get_measure_columns(hourly_df)
    ).withColumnRenamed("column_name", "feature_name")


def record_temperature_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return hourly observations that set a record low or high temperature for their location."""
    extremes_df = drift.find_new_extremes(
        *load_hourly_series(spark, input_dir, "temp"), "temp"
    )
    return extremes_df.select(
        *ROW_KEY, "temp", "side", "history_min", "history_max", "n_history", "margin"
    )


def extreme_weather_events(
    spark: SparkSession,
    input_dir: str,
    *,
    heat_from: float = 40.0,
    cold_up_to: float = 5.4,
    alert_days: int = 7
) -> DataFrame:
    """Detect heat waves and cold snaps per location and flag recent events as retraining alerts.

    An event is a maximal run of consecutive days with ``tempmax >= heat_from``, or with ``tempmin <= cold_up_to``.
    It is flagged if it ended less than ``alert_days`` days before the location's last observed date.
    """
    daily_df, timeline = load_daily_series(spark, input_dir, "tempmax", "tempmin")
    unpivot_expr = "stack(2, 'heat', tempmax, -tempmax, 'cold', tempmin, tempmin) as (kind, value, mildness)"
    unpivoted_df = timeline.with_totals(
        daily_df, {"last_day": F.max("datetime")}
    ).selectExpr(*ROW_KEY, "last_day", unpivot_expr)
    extremes_df = unpivoted_df.filter(
        col("mildness") <= when(col("kind") == "heat", -heat_from).otherwise(cold_up_to)
    )
    # Gaps and islands: the date minus the row position is constant within a run of consecutive days.
    runs_df = (
        timeline.within("kind")
        .with_position(extremes_df)
        .withColumn("run", timeline.tick() - col("row_position"))
    )
    peak = F.min(struct("mildness", "datetime", "value"))
    aggregations = {
        "start_date": F.min("datetime"),
        "end_date": F.max("datetime"),
        "n_days": count("*").cast("int"),
        "peak_value": peak["value"],
        "peak_date": peak["datetime"],
        "is_alert": datediff(F.max("last_day"), F.max("datetime")) < alert_days,
    }
    return (
        runs_df.groupBy("location_id", "kind", "run")
        .agg(*alias_columns(aggregations))
        .drop("run")
    )
