"""Identify sparse, constant, redundant and high-cardinality columns for feature selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lit,
    regexp_count,
    row_number,
    split,
    when,
)

from skyloom.features.training_sets import MODEL_MEASURES
from skyloom.functions.basics import is_true, alias_columns
from skyloom.operators import profiles
from skyloom.operators.distributions import TOLERANCE
from skyloom.operators.reshape import get_measure_columns, get_string_columns
from skyloom.operators.selection import MAX_CORRELATION, MAX_LABELS, redundant_columns
from skyloom.sources.sinks import write_parquet
from skyloom.sources.tables import (
    ROW_KEY,
    deduplicate_observations,
    hourly_rows,
    read_table,
)
from skyloom.workspace import materialize, resolve_output_dir

ENCODING_EXCLUDED_COLUMNS = ("stations", "conditions")


def low_variance_columns(
    spark: SparkSession, input_dir: str, *, threshold: float = 0.01
) -> DataFrame:
    """Flag all-null, constant and low-variance hourly columns for each location."""
    hourly_df = hourly_rows(spark, input_dir)
    is_empty = col("n_values") == 0
    is_measure = col("column_name").isin(get_measure_columns(hourly_df))
    flag_columns = {
        "is_empty_or_constant": is_empty | col("is_constant"),
        "is_low_variance": is_measure
        & (is_empty | (col("variance") <= threshold + TOLERANCE)),
    }
    stats_df = profiles.spreads(
        hourly_df, ["location_id"], hourly_df.drop(*ROW_KEY).columns
    )
    return stats_df.drop("n_rows").withColumns(flag_columns)


def correlated_column_pruning(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = MAX_CORRELATION,
) -> DataFrame:
    """Flag hourly features to drop because they are highly correlated with an earlier column.

    All locations are pooled, and the target ``temp`` is not a feature. Writes the observations without the
    dropped columns to ``pruned``.
    """
    hourly_df = deduplicate_observations(read_table(spark, input_dir, "hourly_obs"))
    redundancy_df = materialize(
        redundant_columns(
            hourly_df, get_measure_columns(hourly_df.drop("temp")), threshold
        )
    )
    dropped_columns = [
        row.column_name for row in redundancy_df.filter("is_dropped").collect()
    ]
    write_parquet(
        hourly_df.drop(*dropped_columns),
        f"{resolve_output_dir(spark, output_dir, 'correlated_column_pruning')}/pruned",
    )
    return redundancy_df


def high_cardinality_columns(
    spark: SparkSession, input_dir: str, *, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Flag daily string columns that have high cardinality in the raw table or are excluded from encoding."""
    raw_df = read_table(spark, input_dir, "daily_obs")
    is_excluded = col("column_name").isin(*ENCODING_EXCLUDED_COLUMNS)
    reason = when(col("n_distinct") > max_labels, "cardinality").when(
        is_excluded, "listed"
    )
    counts_df = profiles.count_distinct_values(
        raw_df, [], get_string_columns(raw_df)
    ).select("column_name", "n_distinct")
    return counts_df.withColumns({"reason": reason, "is_dropped": isnotnull(reason)})


def duplicate_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find hourly measures that are exact duplicates of an earlier column, per location."""
    hourly_df = hourly_rows(spark, input_dir)
    return profiles.find_duplicate_columns(
        hourly_df, ["location_id"], get_measure_columns(hourly_df)
    )


def missing_value_profile(
    spark: SparkSession, input_dir: str, *, max_percent: float = 80.0
) -> DataFrame:
    """Count nulls per column in the raw observation tables and flag columns more than ``max_percent`` percent null."""
    hourly_df, daily_df = (
        profiles.count_missing(read_table(spark, input_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("hourly_obs", "daily_obs")
    )
    # Window partitions stay small: one row per column of the profiled table.
    rank_window = Window.partitionBy("table_name").orderBy(
        desc("n_missing"), "column_name"
    )
    derived_columns = {
        "is_dropped": is_true(col("pct_missing") > max_percent),
        "place": row_number().over(rank_window),
    }
    return hourly_df.unionByName(daily_df).withColumns(derived_columns)


def missing_value_patterns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the combinations of hourly measures that are missing together."""
    hourly_df = hourly_rows(spark, input_dir)
    patterns_df = hourly_df.select(
        "location_id",
        profiles.missing_pattern(get_measure_columns(hourly_df)).alias("pattern"),
    )
    aggregations = {"n_rows": count("*"), "n_locations": count_distinct("location_id")}
    counts_df = materialize(
        patterns_df.groupBy("pattern").agg(*alias_columns(aggregations))
    )
    return counts_df.select(
        "pattern",
        regexp_count("pattern", lit("[^,]+")).alias("n_columns"),
        (col("pattern") != "").alias("any_missing"),
        *aggregations,
        (col("n_rows") / counts_df.agg(F.sum("n_rows")).scalar()).alias("share"),
    )


def incomplete_hours(
    spark: SparkSession, input_dir: str, *, measures: Sequence[str] = MODEL_MEASURES
) -> DataFrame:
    """Return hourly rows that are missing a required measure, with the names of the missing columns."""
    patterns_df = hourly_rows(spark, input_dir, *measures).withColumn(
        "pattern", profiles.missing_pattern(measures)
    )
    return patterns_df.filter("pattern != ''").select(
        *ROW_KEY, split("pattern", ",").alias("missing_columns")
    )


def approximate_distinct_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in the raw hourly table without shuffling its rows."""
    raw_df = read_table(spark, input_dir, "hourly_obs")
    return profiles.compute_approx_distinct_counts(raw_df, raw_df.columns)
