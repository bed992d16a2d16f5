"""Compute correlation and association statistics between columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.functions.basics import is_true
from skyloom.operators import association
from skyloom.operators.correlation import correlations
from skyloom.operators.reshape import get_measure_columns
from skyloom.sources.tables import daily_rows, load_daily_series, hourly_rows

WEATHER_CATEGORICAL_COLUMNS = ("conditions", "description", "icon")


def correlation_matrix(
    spark: SparkSession, input_dir: str, *, threshold: float = 0.9
) -> DataFrame:
    """Compute pairwise correlations of daily measures across all locations and flag collinear pairs."""
    daily_df = daily_rows(spark, input_dir)
    correlations_df = correlations(daily_df, get_measure_columns(daily_df))
    return correlations_df.select(
        "column_a",
        "column_b",
        "n_pairs",
        "r",
        is_true(F.abs("r") > threshold).alias("is_collinear"),
    )


def cramers_v_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute Cramer's V for each pair of daily categorical columns, per location."""
    categorical_columns = (*WEATHER_CATEGORICAL_COLUMNS, "stations")
    daily_df, timeline = load_daily_series(spark, input_dir, *categorical_columns)
    return association.cramers_v(
        timeline.colocated(daily_df),
        timeline.keys,
        categorical_columns,
        timeline.bounded,
    )


def correlation_ratio_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the correlation ratio between each daily measure and each categorical weather column."""
    daily_df = daily_rows(spark, input_dir)
    return association.compute_correlation_ratios(
        daily_df, get_measure_columns(daily_df), WEATHER_CATEGORICAL_COLUMNS
    )


def contingency_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cross-tabulate hourly ``conditions`` against ``icon``, with the expected counts under independence."""
    return association.build_contingency_table(
        hourly_rows(spark, input_dir, "conditions", "icon"), "conditions", "icon"
    )
