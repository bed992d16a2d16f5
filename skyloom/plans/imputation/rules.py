"""Rule-based imputation and interpolation within each series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from skyloom.cleaning.weather import SOLAR_MEASURES, fill_solar_measures
from skyloom.functions import solar
from skyloom.operators.gaps import SHORT_GAP_ROWS, interpolate, insert_missing_steps
from skyloom.sources.tables import ROW_KEY, load_hourly_series, with_sun_times

SMOOTH_MEASURES = ("temp", "humidity", "sealevelpressure")
HEAVY_CLOUD_THRESHOLD = 90


def regular_grid_interpolation(
    spark: SparkSession, input_dir: str, *, limit: int = SHORT_GAP_ROWS
) -> DataFrame:
    """Resample each series to an hourly grid and interpolate the first ``limit`` hours of each gap by time."""
    hourly_df, timeline = load_hourly_series(spark, input_dir, *SMOOTH_MEASURES)
    null_count = expr(" + ".join(f"int({name} is null)" for name in SMOOTH_MEASURES))
    grid_df = insert_missing_steps(hourly_df, timeline).withColumn(
        "n_missing", null_count
    )
    imputed_df = interpolate(grid_df, timeline.on_grid, SMOOTH_MEASURES, limit=limit)
    return imputed_df.select(
        *ROW_KEY,
        "is_inserted",
        *SMOOTH_MEASURES,
        (col("n_missing") - null_count).alias("n_filled"),
    )


def impute_solar_night_cloud(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill missing solar measures with 0 at night or under heavy cloud, and by interpolation otherwise."""
    hourly_df, timeline = load_hourly_series(
        spark, input_dir, "cloudcover", *SOLAR_MEASURES
    )
    flagged_df = with_sun_times(hourly_df, input_dir).withColumn(
        "is_night", solar.is_night("datetime")
    )
    is_dark = col("is_night") | (col("cloudcover") >= HEAVY_CLOUD_THRESHOLD)
    imputed_df = fill_solar_measures(
        flagged_df.drop("sunrise", "sunset"), timeline, is_dark
    )
    return imputed_df.select(*ROW_KEY, "is_night", *SOLAR_MEASURES)
