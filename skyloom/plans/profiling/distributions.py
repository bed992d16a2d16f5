"""Profile the value distribution of each column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from skyloom.operators import distributions, profiles
from skyloom.operators.groups import with_running_totals
from skyloom.operators.outliers import find_statistical_outliers
from skyloom.operators.reshape import (
    COLUMN_INDEX,
    get_measure_columns,
    melt,
    aggregate_per_column,
    total,
    with_column_names,
)
from skyloom.operators.seasonality import decompose_yearly_seasonality
from skyloom.sources.tables import (
    daily_rows,
    load_daily_series,
    hourly_rows,
    load_hourly_series,
    read_table,
)
from skyloom.workspace import materialize

DAILY_CATEGORICAL_COLUMNS = ("conditions", "description", "icon", "stations")
SCREENED_MEASURES = ("temp", "dew", "humidity", "windspeed", "sealevelpressure")


def numeric_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each hourly measure across all locations: count, mean, stddev, min, max and exact quantiles."""
    hourly_df = hourly_rows(spark, input_dir)
    measures = get_measure_columns(hourly_df)
    aggregations = {
        "n_values": total("n"),
        "mean_value": distributions.mean(),
        "std_value": distributions.sample_stddev(),
        "min_value": F.min("value"),
        **{
            f"q{percentile}": distributions.quantile(percentile / 100)
            for percentile in (25, 50, 75, 90, 99)
        },
        "max_value": F.max("value"),
    }
    return aggregate_per_column(
        distributions.compute_cumulative_counts(
            melt(hourly_df, [], measures), [COLUMN_INDEX]
        ),
        [],
        measures,
        aggregations,
    )


def approximate_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate per-location quantiles of the raw hourly table for outlier bounds and median imputation."""
    raw_df = read_table(spark, input_dir, "hourly_obs")
    probabilities = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}
    return profiles.compute_approx_quantiles(
        raw_df, ["location_id"], get_measure_columns(raw_df), probabilities
    )


def category_value_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the values of each daily categorical column and rank them by frequency."""
    counts_df = distributions.value_counts(
        melt(daily_rows(spark, input_dir), [], DAILY_CATEGORICAL_COLUMNS),
        [COLUMN_INDEX],
    )
    ranked_df = with_running_totals(
        counts_df.withColumn("one", lit(1)),
        [COLUMN_INDEX],
        [desc("n"), "value"],
        ["n", "one"],
    )
    return with_column_names(ranked_df, DAILY_CATEGORICAL_COLUMNS).selectExpr(
        "column_name",
        "value as category",
        "n as n_rows",
        "n / n_total as share",
        "one_through as place",
    )


def box_plot_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each daily measure, per location."""
    daily_df, timeline = load_daily_series(spark, input_dir, counted_tasks=True)
    measures = get_measure_columns(daily_df)
    unpivoted_df = melt(timeline.colocated(daily_df), timeline.keys, measures)
    return with_column_names(
        distributions.compute_box_plot_stats(
            unpivoted_df, [*timeline.keys, COLUMN_INDEX], timeline.bounded
        ),
        measures,
    )


def value_histograms(
    spark: SparkSession, input_dir: str, *, bins: int = 50
) -> DataFrame:
    """Compute a histogram of each hourly measure across all locations."""
    hourly_df = hourly_rows(spark, input_dir)
    measures = get_measure_columns(hourly_df)
    counts_df = materialize(
        distributions.value_counts(melt(hourly_df, [], measures), [COLUMN_INDEX])
    )
    histogram_df = with_column_names(
        distributions.compute_histogram(counts_df, [COLUMN_INDEX], bins), measures
    )
    return histogram_df.selectExpr(
        "column_name", "bin", "bin_start", "bin_end", "n as n_values", "density"
    )


def outlier_flags(
    spark: SparkSession, input_dir: str, *, max_z: float = 3.0
) -> DataFrame:
    """Return hourly readings that are outliers for their location by IQR bounds or z-score."""
    hourly_df, timeline = load_hourly_series(spark, input_dir, *SCREENED_MEASURES)
    return find_statistical_outliers(hourly_df, timeline, SCREENED_MEASURES, max_z)


def seasonal_decomposition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decompose each location's daily temperature into ``trend``, ``seasonal`` and ``residual`` components."""
    daily_df, timeline = load_daily_series(spark, input_dir, "temp")
    return decompose_yearly_seasonality(daily_df, timeline, "temp")
