"""Random forest imputation using the other measures in a row as predictors."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from skyloom.cleaning.chained import (
    DEFAULT_FOREST_SETTINGS,
    MAX_ITERATIONS,
    ChainedImputer,
)
from skyloom.cleaning.weather import PRECIP_PREDICTORS, SOLAR_PREDICTORS, fill_by_rule
from skyloom.sources.tables import (
    ROW_KEY,
    daily_rows,
    load_hourly_series,
    load_latitudes,
)
from skyloom.workspace import materialize, resolve_output_dir


def _estimated(
    rule_filled_df: DataFrame,
    target: str,
    predictors: tuple[str, ...],
    trees: int,
    sweeps: int,
) -> DataFrame:
    forest_settings = replace(DEFAULT_FOREST_SETTINGS, max_trees=trees)
    df = materialize(rule_filled_df.withColumn("by_rule", col(target)))
    return ChainedImputer([target], predictors, forest_settings, sweeps).fit_transform(
        df
    )


def impute_precipitation(
    spark: SparkSession,
    input_dir: str,
    *,
    trees: int = DEFAULT_FOREST_SETTINGS.max_trees,
    sweeps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Impute hourly precipitation: use 0 where rain is ruled out, fill short gaps, then apply chained random forests.

    ``precip_rule`` is the value after rule-based imputation, and ``fill_source`` is the step that produced it.
    """
    predictors = (*PRECIP_PREDICTORS, "temp")
    hourly_df, timeline = load_hourly_series(spark, input_dir, "precip", *predictors)
    return _estimated(
        fill_by_rule(hourly_df, timeline, ["precip"]),
        "precip",
        predictors,
        trees,
        sweeps,
    ).selectExpr(
        *ROW_KEY,
        "by_rule as precip_rule",
        "precip_source as fill_source",
        "precip as precip_filled",
    )


def impute_solar_by_elevation(
    spark: SparkSession,
    input_dir: str,
    *,
    trees: int = DEFAULT_FOREST_SETTINGS.max_trees,
    sweeps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Set solar radiation to 0 at night, interpolate short daytime gaps, and impute the rest with random forests.

    ``solar_rule`` is the value after rule-based imputation, and ``fill_source`` is the step that produced it.
    """
    predictors = (*SOLAR_PREDICTORS, "temp")
    hourly_df, timeline = load_hourly_series(
        spark, input_dir, "solarradiation", *predictors
    )
    rule_filled_df = fill_by_rule(
        hourly_df.join(load_latitudes(spark, input_dir), "location_id", "left"),
        timeline,
        ["solarradiation"],
    )
    return _estimated(
        rule_filled_df, "solarradiation", predictors, trees, sweeps
    ).selectExpr(
        *ROW_KEY,
        "solar_elev",
        "by_rule as solar_rule",
        "solarradiation_source as fill_source",
        "solarradiation as solar_filled",
    )


def chained_imputation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    trees: int = DEFAULT_FOREST_SETTINGS.max_trees,
    depth: int = 8,
    max_sweeps: int = 10,
    tolerance: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Jointly impute five related daily measures, iteratively predicting each from the others until convergence.

    Saves the fitted ``ChainedImputer`` to the ``imputer`` subdirectory so that it can be applied to new data.
    """
    measures = ("solarradiation", *SOLAR_PREDICTORS)
    null_count = expr(" + ".join(f"int({name} is null)" for name in measures))
    daily_df = materialize(
        daily_rows(spark, input_dir, *measures).withColumn("n_imputed", null_count)
    )
    # Solar measures tend to be missing together. Subsample features per split so trees also use cloud and humidity.
    forest_settings = replace(
        DEFAULT_FOREST_SETTINGS,
        max_trees=trees,
        max_depth=depth,
        feature_share=0.5,
        seed=seed,
    )
    imputer = ChainedImputer(
        measures, forest=forest_settings, max_sweeps=max_sweeps, tolerance=tolerance
    )
    imputed_df = imputer.fit_transform(daily_df)
    imputer.save(
        spark, f"{resolve_output_dir(spark, output_dir, 'chained_imputation')}/imputer"
    )
    return imputed_df.select(
        *ROW_KEY, "n_imputed", lit(len(imputer.sweeps)).alias("n_rounds"), *measures
    )
