"""Flatten and validate the provider's JSON responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_size,
    coalesce,
    isnull,
    lit,
    transform,
)

from skyloom.concurrency import run_concurrently
from skyloom.functions import parsing
from skyloom.functions.basics import alias_columns
from skyloom.sources import payloads
from skyloom.sources.sinks import write_csv, write_parquet
from skyloom.workspace import materialize, resolve_output_dir


def _load_parsed_pulls(
    spark: SparkSession, input_dir: str, day_schema: str
) -> DataFrame:
    return materialize(
        payloads.parse_pulls(payloads.read_pulls(spark, input_dir), day_schema)
    )


def collect_daily_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the raw payloads to one row per pull and day.

    Overlapping pulls are not merged. Writes the table to ``daily`` as CSV. Invalid response bodies and records
    without a valid date are written to ``quarantine`` with a rejection reason.
    """
    output_path = resolve_output_dir(spark, output_dir, "collect_daily_table")
    parsed_df = _load_parsed_pulls(spark, input_dir, payloads.DAYS)
    daily_df = payloads.pulled_days(parsed_df).drop("name")
    run_concurrently(
        spark,
        lambda: write_csv(daily_df, f"{output_path}/daily"),
        lambda: write_parquet(
            payloads.rejected_days(parsed_df), f"{output_path}/quarantine"
        ),
    )
    return daily_df


def collect_hourly_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the raw payloads to one row per pull and hour.

    Duplicate hours are preserved. Writes the table to ``hourly`` as CSV. Invalid response bodies and records
    without a valid timestamp are written to ``quarantine`` with a rejection reason.
    """
    output_path = resolve_output_dir(spark, output_dir, "collect_hourly_table")
    parsed_df = _load_parsed_pulls(spark, input_dir, payloads.HOURS)
    hourly_df = payloads.pulled_hours(parsed_df).withColumnRenamed(
        "datetime", "full_datetime"
    )
    run_concurrently(
        spark,
        lambda: write_csv(hourly_df, f"{output_path}/hourly"),
        lambda: write_parquet(
            payloads.rejected_hours(parsed_df), f"{output_path}/quarantine"
        ),
    )
    return hourly_df


def validate_payloads(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the validation status and the daily and hourly record counts of each pull.

    Malformed response bodies are rejected in full. Rejected bodies are written unchanged to ``quarantine``.
    """
    output_path = resolve_output_dir(spark, output_dir, "validate_payloads")
    parsed_df = _load_parsed_pulls(spark, input_dir, payloads.OUTLINE)
    write_parquet(payloads.rejected_bodies(parsed_df), f"{output_path}/quarantine")

    def array_size_or_zero(array_column: Column | str) -> Column:
        return coalesce(array_size(array_column), lit(0)).cast("long")

    days = coalesce("days", array())
    per_day_columns = {
        "dates": transform(days, lambda day: parsing.iso_date(day.datetime)),
        "hours": transform(days, lambda day: array_size_or_zero(day.hours)),
    }
    metrics = {
        "n_days": array_size_or_zero("dates"),
        "n_bad_dates": array_size_or_zero(F.filter("dates", isnull)),
        "n_days_without_hours": array_size_or_zero(
            F.filter("hours", lambda count: count == 0)
        ),
        "n_hours": aggregate(
            "hours", lit(0).cast("long"), lambda acc, count: acc + count
        ),
        "first_date": array_min("dates"),
        "last_date": array_max("dates"),
    }
    return parsed_df.withColumns(per_day_columns).select(
        "pull_id", "location_id", "status", *alias_columns(metrics)
    )
