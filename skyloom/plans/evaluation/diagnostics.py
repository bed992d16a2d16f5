"""Source tables for diagnostic plots of predictions and residuals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc, coalesce, col, desc, lit, row_number

from skyloom.functions.basics import finite_or_null, alias_columns
from skyloom.operators import residuals
from skyloom.operators.metrics import filter_scorable
from skyloom.sources.tables import read_table


def _read_scorable_backtests(spark: SparkSession, input_dir: str) -> DataFrame:
    return filter_scorable(read_table(spark, input_dir, "backtests"))


def error_by_temperature_range(
    spark: SparkSession, input_dir: str, *, bins: int = 10, include_max: bool = False
) -> DataFrame:
    """Compute prediction error by observed temperature bin for each model type and dataset.

    All bins are right-open, so the maximum temperature is excluded unless ``include_max`` is set.
    """
    return residuals.compute_error_by_label_bin(
        _read_scorable_backtests(spark, input_dir),
        ["model", "dataset"],
        bins,
        include_max,
    )


def residual_histogram(
    spark: SparkSession, input_dir: str, *, bins: int = 50
) -> DataFrame:
    """Compute a residual histogram and fitted normal curve for each model type and dataset."""
    return residuals.compute_residual_histogram(
        _read_scorable_backtests(spark, input_dir), ["model", "dataset"], bins
    )


def residual_normality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test the residuals of each run and dataset for normality."""
    return residuals.run_normality_test(
        _read_scorable_backtests(spark, input_dir), ["run_id", "dataset"]
    )


def residual_bands(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize residuals per run and dataset, and count those within one and two standard deviations of 0."""
    return residuals.compute_sigma_bands(
        _read_scorable_backtests(spark, input_dir), ["run_id", "dataset"]
    )


def prediction_head_and_tail(
    spark: SparkSession, input_dir: str, *, points: int = 10
) -> DataFrame:
    """Return the test predictions for the first and last ``points`` days of each run and horizon."""
    series_keys = ["run_id", "horizon"]
    test_df = read_table(spark, input_dir, "backtests").filter("dataset = 'test'")
    days_df = test_df.select(*series_keys, "feature_time").distinct()

    def select_top_days(label: str, order_by: Column) -> DataFrame:
        # Spark applies the rank limit within each task before the window shuffle.
        rank = row_number().over(Window.partitionBy(*series_keys).orderBy(order_by))
        return days_df.withColumns({"series_end": lit(label), "place": rank}).filter(
            col("place") <= points
        )

    output_columns = {
        "target_time": coalesce("target_time", "feature_time"),
        "y_true": finite_or_null("y_true"),
        "y_pred": finite_or_null("y_pred"),
    }
    head_tail_df = select_top_days("head", asc("feature_time")).unionByName(
        select_top_days("tail", desc("feature_time"))
    )
    selected_df = test_df.join(head_tail_df, [*series_keys, "feature_time"])
    return selected_df.select(
        *series_keys,
        "series_end",
        "place",
        "feature_time",
        *alias_columns(output_columns)
    )
