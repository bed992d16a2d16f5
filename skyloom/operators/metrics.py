"""Regression metrics and overfitting grades computed from ``y_true`` and ``y_pred`` columns."""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    stddev_pop,
    struct,
    when,
)

from skyloom.functions.basics import is_constant, is_finite, alias_columns
from skyloom.operators.distributions import compute_quantiles

DATASETS = ("train", "test")

# MAPE denominators: the absolute label floored at epsilon, the label plus epsilon, or the raw label.
_MAPE_DIVISORS = {
    "floored": "greatest(abs(y_true), 1e-10d)",
    "shifted": "y_true + 1e-8d",
    "plain": "y_true",
}

# Thresholds for each level as (R2 decrease, RMSE increase) from train to test, in percent.
OVERFIT_THRESHOLDS = {"severe": (10, 20), "moderate": (5, 10), "slight": (2, 5)}


def is_scorable() -> Column:
    """Check whether both the label and the prediction are finite."""
    return is_finite("y_true") & is_finite("y_pred")


def with_residual(predictions_df: DataFrame) -> DataFrame:
    """Add ``residual`` (label minus prediction), setting all three columns to null in unscorable rows."""
    exprs = {
        "y_true": col("y_true"),
        "y_pred": col("y_pred"),
        "residual": F.expr("y_true - y_pred"),
    }
    is_valid = is_scorable()
    return predictions_df.withColumns(
        {name: when(is_valid, expr) for name, expr in exprs.items()}
    )


def filter_scorable(predictions_df: DataFrame) -> DataFrame:
    """Filter to scorable rows and add ``residual``."""
    return predictions_df.filter(is_scorable()).withColumn(
        "residual", F.expr("y_true - y_pred")
    )


def mape(variant: Literal["floored", "shifted", "plain"]) -> Column:
    """Return the mean absolute percentage error aggregate, excluding rows with a zero denominator."""
    return F.expr(f"100 * avg(abs(try_divide(residual, {_MAPE_DIVISORS[variant]})))")


def r2(if_constant: Column | float | None = 0.0) -> Column:
    """Return the R2 (coefficient of determination) aggregate, using ``if_constant`` for constant labels."""
    r_squared = F.expr("1 - try_divide(avg(residual * residual), var_pop(y_true))")
    return when(is_constant("y_true"), if_constant).otherwise(r_squared)


def core_metrics(*names: str) -> dict[str, Column]:
    """Return the requested aggregates by name: n_samples, n_rejected, mse, rmse, mae, bias, mape or r2."""
    metrics = {
        "n_samples": count("residual"),
        "n_rejected": F.expr("count_if(residual is null)"),
        "mse": F.expr("avg(residual * residual)"),
        "rmse": F.expr("sqrt(avg(residual * residual))"),
        "mae": F.expr("avg(abs(residual))"),
        "bias": avg("residual"),
        "mape": mape("shifted"),
        "r2": r2(),
    }
    return {name: metrics[name] for name in names}


def score(
    predictions_df: DataFrame, keys: Sequence[str], metrics: Mapping[str, Column]
) -> DataFrame:
    """Compute ``metrics`` for each group with at least one scorable row."""
    return filter_scorable(predictions_df).groupBy(*keys).agg(*alias_columns(metrics))


def compute_all_metrics(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute all metrics and the rejected row count for each group with at least one scorable row.

    With constant labels, R2 and explained variance are 1 for a perfect fit and 0 otherwise.
    """
    explained_variance = when(
        is_constant("y_true"), is_constant("residual").cast("double")
    ).otherwise(F.expr("1 - try_divide(var_pop(residual), var_pop(y_true))"))
    correlation = F.expr(
        "try_divide(covar_pop(y_true, y_pred), stddev_pop(y_true) * stddev_pop(y_pred))"
    )
    base_metrics = {
        **core_metrics("n_samples", "n_rejected", "mse", "rmse", "mae"),
        "max_error": F.expr("max(abs(residual))"),
    }
    fit_metrics = {
        "mean_residual": avg("residual"),
        "std_residual": stddev_pop("residual"),
        "r2": r2(if_constant=F.expr("double(max(abs(residual)) = 0)")),
        "explained_variance": explained_variance,
        "mape": mape("floored"),
        "mape_plain": mape("plain"),
        "mean_pct_error": F.expr("100 * avg(try_divide(residual, y_true))"),
        "correlation": when(
            ~is_constant("y_true") & ~is_constant("y_pred"), correlation
        ),
    }
    metrics_df = (
        with_residual(predictions_df)
        .groupBy(*keys)
        .agg(*alias_columns(base_metrics | fit_metrics))
    )
    abs_errors_df = filter_scorable(predictions_df).withColumn(
        "value", F.abs("residual")
    )
    medians_df = compute_quantiles(abs_errors_df, keys, {"median_abs_error": 0.5})
    return metrics_df.join(medians_df, list(keys)).select(
        *keys, *base_metrics, "median_abs_error", *fit_metrics
    )


def compute_train_test_metrics(
    predictions_df: DataFrame, keys: Sequence[str], metrics: Mapping[str, Column]
) -> DataFrame:
    """Return one row per group with ``train`` and ``test`` metric structs, each null if it has no scorable rows."""
    metrics_struct = when(count("residual") > 0, struct(*alias_columns(metrics))).alias(
        "metrics"
    )
    metrics_df = (
        with_residual(predictions_df).groupBy(*keys, "dataset").agg(metrics_struct)
    )
    pivot_exprs = [
        F.expr(f"first(metrics) filter (where dataset = '{name}') as {name}")
        for name in DATASETS
    ]
    return metrics_df.groupBy(*keys).agg(*pivot_exprs)


def flatten_train_test_metrics(*names: str) -> list[Column]:
    """Return ``train_{name}`` and ``test_{name}`` columns for the output of ``compute_train_test_metrics``."""
    return [
        F.expr(f"{dataset}.{name} as {dataset}_{name}")
        for name in names
        for dataset in DATASETS
    ]


class Degradation(NamedTuple):
    """Train-to-test degradation of a metric, as a difference and as a percentage of train (0 if train is 0)."""

    difference: Column
    difference_pct: Column


def compute_degradation(metric: str) -> Degradation:
    """Compute the degradation of ``metric`` from the output of ``compute_train_test_metrics``."""
    difference = (
        f"train.{metric} - test.{metric}"
        if metric == "r2"
        else f"test.{metric} - train.{metric}"
    )
    difference_pct = (
        f"if(train.{metric} = 0, 0d, try_divide(100 * ({difference}), train.{metric}))"
    )
    return Degradation(F.expr(difference), F.expr(difference_pct))


def overfit_level(
    r2_drop_pct: Column,
    rmse_rise_pct: Column,
    levels: Sequence[str] = ("severe", "moderate"),
) -> Column:
    """Return the first of ``levels`` for which either threshold is exceeded, or 'good' if there is none."""
    level_exprs = [
        when(
            (r2_drop_pct > OVERFIT_THRESHOLDS[level][0])
            | (rmse_rise_pct > OVERFIT_THRESHOLDS[level][1]),
            level,
        )
        for level in levels
    ]
    return coalesce(*level_exprs, lit("good"))


def overfit_grade() -> Column:
    """Grade a ``compute_train_test_metrics`` row as 'good', 'moderate' or 'severe' based on R2 and RMSE."""
    return overfit_level(
        compute_degradation("r2").difference_pct,
        compute_degradation("rmse").difference_pct,
    )
