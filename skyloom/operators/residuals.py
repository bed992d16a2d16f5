"""Residual diagnostics for scorable predictions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    cbrt,
    col,
    count,
    exp,
    hypot,
    log,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from skyloom.functions.basics import is_constant, alias_columns
from skyloom.operators.distributions import binned, compute_histogram
from skyloom.operators.groups import with_totals
from skyloom.operators.metrics import core_metrics

MIN_ROWS_FOR_NORMALITY = 20
SIGNIFICANCE_LEVEL = 0.05


def compute_error_by_label_bin(
    scored_df: DataFrame, keys: Sequence[str], bins: int, include_max: bool
) -> DataFrame:
    """Compute the row count and mean absolute error per equal-width label bin."""
    ranges_df = scored_df.groupBy(*keys).agg(
        F.min("y_true").alias("low"), F.max("y_true").alias("high")
    )
    values_df = scored_df.withColumn("value", col("y_true"))
    binned_df = binned(
        values_df, ranges_df, keys, bins, core_metrics("n_samples", "mae"), include_max
    )
    return binned_df.select(*keys, "bin", "bin_start", "bin_end", "n_samples", "mae")


def compute_residual_histogram(
    scored_df: DataFrame, keys: Sequence[str], bins: int
) -> DataFrame:
    """Compute a histogram of the residuals, with the fitted normal density at each bin's midpoint."""
    normal_params = {
        "mu": avg("value"),
        "sigma": when(~is_constant("value"), stddev_pop("value")),
    }
    histogram_df = compute_histogram(
        scored_df.selectExpr(*keys, "residual as value", "1L as n"),
        keys,
        bins,
        normal_params,
    )
    z = F.expr("try_divide((bin_start + bin_end) / 2 - mu, sigma)")
    normal_pdf = try_divide(exp(z * z / -2), col("sigma") * math.sqrt(2 * math.pi))
    bin_stats = alias_columns(
        {"n_samples": col("n"), "density": col("density"), "normal_density": normal_pdf}
    )
    return histogram_df.select(*keys, "bin", "bin_start", "bin_end", *bin_stats)


def compute_sigma_bands(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize the residuals and count those within one, between one and two, and beyond two sigmas of zero."""
    aggregates = {
        "n_samples": "count(*)",
        "mean_residual": "avg(residual)",
        "sample_std": "stddev_samp(residual)",
        "sigma": "first(sigma)",
        "min_residual": "min(residual)",
        "max_residual": "max(residual)",
        "n_within_1": "count_if(abs(residual) <= sigma)",
        "n_between": "count_if(abs(residual) > sigma and abs(residual) <= 2 * sigma)",
        "n_beyond_2": "count_if(abs(residual) > 2 * sigma)",
    }
    with_sigma_df = with_totals(scored_df, keys, {"sigma": stddev_pop("residual")})
    return with_sigma_df.groupBy(*keys).agg(
        *[F.expr(f"{expr} as {name}") for name, expr in aggregates.items()]
    )


def _skewness_z(skewness: Column, n: Column) -> Column:
    """Transform the sample skewness to a z-score (D'Agostino, 1970)."""
    standardized = skewness / sqrt((n - 2) * 6 / ((n + 1) * (n + 3)))
    sampling_kurtosis = (
        (n * n + n * 27 - 70)
        * (n + 1)
        * (n + 3)
        * 3
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = sqrt((sampling_kurtosis - 1) * 2) - 1
    return asinh(standardized * sqrt((w_squared - 1) / 2)) / sqrt(log(w_squared) / 2)


def _kurtosis_z(kurtosis: Column, n: Column) -> Column:
    """Transform the sample kurtosis to a z-score (Anscombe and Glynn, 1983)."""
    variance = n * (n - 2) * (n - 3) * 24 / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    standardized = (kurtosis - (n - 1) * 3 / (n + 1)) / sqrt(variance)
    sampling_skewness = (n * n - n * 5 + 2) * 6 / ((n + 7) * (n + 9))
    sampling_skewness *= sqrt((n + 3) * (n + 5) * 6 / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / sampling_skewness * (
        2 / sampling_skewness + hypot(1.0, 2 / sampling_skewness)
    )
    cube_root = cbrt(try_divide(1 - 2 / a, 1 + standardized * sqrt(2 / (a - 4))))
    return (1 - 2 / (a * 9) - cube_root) / sqrt(2 / (a * 9))


def run_normality_test(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run the D'Agostino-Pearson normality test per group, skipping groups with too few or constant residuals."""
    is_testable = (count("*") >= MIN_ROWS_FOR_NORMALITY) & ~is_constant("residual")
    aggregates = {
        "n_samples": count("*"),
        "skewness": F.skewness("residual"),
        "kurtosis": F.kurtosis("residual") + 3,
    }
    stats_df = (
        scored_df.groupBy(*keys)
        .agg(*alias_columns(aggregates), is_testable.alias("is_testable"))
        .filter("is_testable")
    )
    n = col("n_samples").cast("double")
    k2 = _skewness_z(col("skewness"), n) ** 2 + _kurtosis_z(col("kurtosis"), n) ** 2
    results_df = stats_df.select(*keys, *aggregates, k2.alias("k2")).withColumn(
        "p_value", F.expr("exp(-k2 / 2)")
    )
    return results_df.withColumn("looks_normal", col("p_value") > SIGNIFICANCE_LEVEL)
