"""Streaming jobs. Each processes all available data and resumes from its checkpoint on the next run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit, trunc

from skyloom.concurrency import run_concurrently
from skyloom.functions.basics import alias_columns
from skyloom.functions.calendar import add_hours
from skyloom.operators import metrics
from skyloom.operators.groups import broadcast_if_small, get_top_n_per_group
from skyloom.plans.monitoring.forecasts import with_actuals, with_targets
from skyloom.sources import payloads
from skyloom.sources.schemas import HOURLY_VALUE_TYPES, PULL_TYPES
from skyloom.sources.sinks import write_parquet
from skyloom.sources.store import StoredTable
from skyloom.sources.tables import ROW_KEY, VERSION_COLUMN, read_table
from skyloom.streaming.landing import (
    BATCH_MEGABYTES,
    process_available_batches,
    read_table_stream,
)
from skyloom.workspace import materialize, resolve_output_dir


def stream_payload_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_megabytes: float = BATCH_MEGABYTES,
    period: str = "month",
) -> DataFrame:
    """Upsert incoming API payloads into the stored ``hourly`` table and return it.

    Each hour takes all its values from one record, regardless of arrival order: the latest fetch, with ties broken
    by highest pull ID, then last position in the body. Invalid bodies are written to ``quarantine``.
    """
    job_dir = resolve_output_dir(spark, output_dir, "stream_payload_upsert")
    hourly_table = StoredTable(spark, f"{job_dir}/hourly", "datetime", period)
    precedence = [VERSION_COLUMN, "pull_id", "day_index", "hour_index"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(payloads.parse_pulls(batch_df, payloads.HOURS))
        run_concurrently(
            batch_df.sparkSession,
            lambda: hourly_table.upsert(
                payloads.pulled_hours(parsed_df), ROW_KEY, precedence
            ),
            lambda: write_parquet(
                payloads.rejected_bodies(parsed_df),
                f"{job_dir}/quarantine/batch={batch_id}",
            ),
        )

    process_available_batches(
        read_table_stream(
            spark, input_dir, "api_payloads", job_dir, batch_megabytes, *PULL_TYPES
        ),
        process_batch,
        job_dir,
    )
    return hourly_table.read().select(
        *ROW_KEY, VERSION_COLUMN, "pull_id", *HOURLY_VALUE_TYPES
    )


def aggregate_daily(hourly_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated hourly observations by location and ``obs_date``."""
    daily_aggs = {
        "n_hours": count("*"),
        "temp_mean": avg("temp"),
        "temp_min": F.min("temp"),
        "temp_max": F.max("temp"),
        "humidity_mean": avg("humidity"),
        "precip_sum": F.sum("precip"),
        "rain_hours": count_if(col("precip") > 0),
    }
    return hourly_df.groupBy(
        "location_id", col("datetime").cast("date").alias("obs_date")
    ).agg(*alias_columns(daily_aggs))


def _upsert_hourly_batch(
    hourly_table: StoredTable, batch_df: DataFrame, **time_bucket: Column
) -> tuple[list[int], DataFrame]:
    """Upsert a batch and return the affected periods and the distinct (location, ``time_bucket``) keys."""
    periods, affected_keys_df = run_concurrently(
        batch_df.sparkSession,
        lambda: hourly_table.upsert(batch_df, ROW_KEY, [VERSION_COLUMN]),
        lambda: materialize(
            batch_df.select("location_id", *alias_columns(time_bucket)).distinct()
        ),
    )
    return periods, broadcast_if_small(affected_keys_df, affected_keys_df.count())


def stream_daily_aggregates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_megabytes: float = BATCH_MEGABYTES,
    period: str = "month",
) -> DataFrame:
    """Maintain the stored ``daily`` table from hourly observations that include duplicates and corrections.

    A correction can invalidate a daily minimum or maximum, so each batch re-aggregates the affected days, and only
    those, from the stored ``hours`` table.
    """
    job_dir = resolve_output_dir(spark, output_dir, "stream_daily_aggregates")
    hourly_table = StoredTable(spark, f"{job_dir}/hours", "datetime", period)
    daily_table = StoredTable(spark, f"{job_dir}/daily", "obs_date", period)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        obs_date = col("datetime").cast("date")
        periods, affected_keys_df = _upsert_hourly_batch(
            hourly_table, batch_df, obs_date=obs_date
        )
        daily_table.upsert(
            aggregate_daily(
                hourly_table.read(periods, affected_keys_df, obs_date=obs_date)
            ),
            affected_keys_df.columns,
        )

    columns = (*ROW_KEY, VERSION_COLUMN, "temp", "humidity", "precip")
    process_available_batches(
        read_table_stream(
            spark, input_dir, "hourly_obs", job_dir, batch_megabytes, *columns
        ),
        process_batch,
        job_dir,
    )
    return daily_table.read()


def stream_forecast_errors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_megabytes: float = BATCH_MEGABYTES,
    period: str = "month",
) -> DataFrame:
    """Maintain error metrics for issued forecasts in the stored ``errors`` table as observations arrive.

    Errors are summed per location and period. Each batch recomputes the affected sums from the stored ``hours``
    table, so a corrected hour replaces its earlier errors and a temperature corrected to null removes them.
    """
    job_dir = resolve_output_dir(spark, output_dir, "stream_forecast_errors")
    hourly_table = StoredTable(spark, f"{job_dir}/hours", "datetime", period)
    error_sums_table = StoredTable(
        spark, f"{job_dir}/error_sums", "period_start", period
    )
    errors_table = StoredTable(spark, f"{job_dir}/errors")
    forecasts_df = read_table(spark, input_dir, "issued_forecasts")
    min_horizon, max_horizon = (
        forecasts_df.agg(F.min("horizon"), F.max("horizon")).fillna(0).first()
    )
    series_keys = ["location_id", "horizon"]
    period_aggs = {
        "n": count("residual"),
        "signed": F.sum("residual"),
        "absolute": expr("sum(abs(residual))"),
        "squared": expr("sum(residual * residual)"),
        "last_target": expr("max(if(residual is null, null, target_time))"),
    }
    overall_aggs = {
        "n_scored": F.sum("n"),
        "mae": expr("try_divide(sum(absolute), sum(n))"),
        "rmse": expr("sqrt(try_divide(sum(squared), sum(n)))"),
        "bias": expr("try_divide(sum(signed), sum(n))"),
        "last_target": F.max("last_target"),
    }

    def truncate_to_period(time_column: str) -> Column:
        return (
            col(time_column).cast("date")
            if period == "day"
            else trunc(time_column, period)
        )

    def get_affected_forecasts(affected_keys_df: DataFrame) -> DataFrame:
        """Return forecasts targeting the affected periods. The ``base_time`` filter lets the scan skip the rest."""
        start_date, end_date = affected_keys_df.agg(
            F.min("period_start"), expr(f"max(period_start) + interval 1 {period}")
        ).first()
        start_ts, end_ts = (
            lit(day).cast("timestamp_ntz") for day in (start_date, end_date)
        )
        is_in_range = col("base_time").between(
            add_hours(start_ts, -max_horizon), add_hours(end_ts, -min_horizon)
        )
        candidates_df = with_targets(forecasts_df.filter(is_in_range))
        matched_df = candidates_df.withColumn(
            "period_start", truncate_to_period("target_time")
        ).join(affected_keys_df, affected_keys_df.columns, "semi")
        return get_top_n_per_group(matched_df, ["forecast_id"], ["feature_time"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        periods, affected_keys_df = _upsert_hourly_batch(
            hourly_table, batch_df, period_start=truncate_to_period("datetime")
        )
        outcomes_df = with_actuals(
            get_affected_forecasts(affected_keys_df),
            hourly_table.read(
                periods, affected_keys_df, period_start=truncate_to_period("datetime")
            ),
        )
        period_keys = [*series_keys, "period_start"]
        error_sums_table.upsert(
            metrics.with_residual(outcomes_df)
            .groupBy(*period_keys)
            .agg(*alias_columns(period_aggs)),
            period_keys,
        )
        errors_table.upsert(
            error_sums_table.read(among=affected_keys_df.select("location_id"))
            .groupBy(*series_keys)
            .agg(*alias_columns(overall_aggs)),
            series_keys,
        )

    columns = (*ROW_KEY, VERSION_COLUMN, "temp")
    process_available_batches(
        read_table_stream(
            spark, input_dir, "hourly_obs", job_dir, batch_megabytes, *columns
        ),
        process_batch,
        job_dir,
    )
    return errors_table.read().filter("n_scored > 0")
