"""Serve queries that depend only on observation data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    floor,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    when,
)

from skyloom.functions import parsing
from skyloom.functions.calendar import seconds_between
from skyloom.operators.lookups import as_of, range_summaries, rows_around
from skyloom.operators.splits import HORIZONS
from skyloom.operators.timeline import DAILY
from skyloom.plans.serving.requests import hourly_requests
from skyloom.sources.tables import (
    daily_rows,
    hourly_rows,
    load_hourly_series,
    read_table,
)

FALLBACK_DAYS = 30


def latest_observations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each location's observed time range and latest temperature, at daily and hourly grain."""
    daily_df, hourly_df = (
        load_rows(spark, input_dir, "temp")
        .groupBy("location_id")
        .agg(
            lit(grain).alias("grain"),
            F.min("datetime").cast("timestamp_ntz").alias("first_time"),
            F.max("datetime").cast("timestamp_ntz").alias("last_time"),
            max_by("temp", "datetime").alias("last_temp"),
            count("*").alias("n_rows"),
        )
        for grain, load_rows in (("daily", daily_rows), ("hourly", hourly_rows))
    )
    return daily_df.unionByName(hourly_df)


def asof_hourly_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """As-of join each request to the latest hourly observation at or before ``requested_at``.

    ``matched`` is 'asof', 'first' if all the location's observations are later, or 'none' if it has no observations.
    """
    value_columns = ("temp", "humidity", "conditions")
    hourly_df, timeline = load_hourly_series(spark, input_dir, *value_columns)
    requests_df = read_table(
        spark,
        input_dir,
        "forecast_requests",
        "request_id",
        "location_id",
        "requested_at",
    )
    requests_with_spans_df = timeline.with_spans(
        requests_df, read_table(spark, input_dir, "hourly_obs")
    )
    joined_df = as_of(
        requests_with_spans_df, hourly_df, timeline, col("requested_at"), "observed_at"
    )
    age_seconds = floor(seconds_between("observed_at", "requested_at"))
    match_type = (
        when(age_seconds >= 0, "asof")
        .when(age_seconds < 0, "first")
        .otherwise("none")
        .alias("matched")
    )
    return joined_df.select(
        "request_id",
        "location_id",
        match_type,
        "observed_at",
        *value_columns,
        age_seconds.alias("age_seconds"),
    )


def request_context_windows(
    spark: SparkSession, input_dir: str, *, history_hours: int = 24
) -> DataFrame:
    """Return the temperatures observed around each request's base hour, for display alongside its forecast."""
    hourly_df, timeline = load_hourly_series(spark, input_dir, "temp")
    requests_df = hourly_requests(input_dir, hourly_df, timeline)
    context_df = rows_around(
        requests_df, hourly_df, timeline, "base", history_hours - 1, max(HORIZONS)
    )
    return context_df.selectExpr(
        "request_id",
        "datetime",
        "location_id",
        "base as base_time",
        "offset as offset_hours",
        "temp",
    )


def history_range_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mean, maximum and minimum daily temperature over each history request's date range.

    The dates may be in either order. If either cannot be parsed, falls back to the location's last 30 days.
    """
    parsed_dates = {
        bound: parsing.typed_date(f"{bound}_text", "requested_at", blank_is_now=True)
        for bound in ("start", "end")
    }
    has_invalid_date = isnull("start") | isnull("end")
    range_columns = {
        "start_date": when(
            has_invalid_date, date_sub("last_time", FALLBACK_DAYS)
        ).otherwise(least(*parsed_dates)),
        "end_date": when(has_invalid_date, col("last_time")).otherwise(
            greatest(*parsed_dates)
        ),
        "used_fallback": has_invalid_date,
    }
    requests_df = read_table(spark, input_dir, "history_requests").withColumns(
        parsed_dates
    )
    requests_with_spans_df = DAILY.with_spans(
        requests_df, read_table(spark, input_dir, "daily_obs")
    )
    ranges_df = requests_with_spans_df.withColumns(range_columns).select(
        "query_id", "location_id", "first_time", "last_time", *range_columns
    )
    summary_df = range_summaries(
        ranges_df,
        daily_rows(spark, input_dir, "temp"),
        DAILY,
        "temp",
        ["start_date", "end_date"],
    )
    return summary_df.selectExpr(
        "query_id",
        "location_id",
        *range_columns,
        "n_rows as n_days",
        "mean as avg_temp",
        "max as max_temp",
        "min as min_temp",
    )
