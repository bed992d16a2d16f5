"""Build cross-validation folds for each time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from skyloom.operators import folds as layouts
from skyloom.sources.sinks import write_parquet
from skyloom.sources.tables import (
    ROW_KEY,
    load_daily_series,
    load_hourly_series,
    read_table,
)
from skyloom.workspace import resolve_output_dir

HOURS_PER_YEAR = 8760
HOURS_PER_MONTH = 720


def walk_forward_folds_daily(
    spark: SparkSession,
    input_dir: str,
    *,
    folds: int = 5,
    val_rows: int = 365,
    gap: int = 91,
) -> DataFrame:
    """Assign daily rows to each walk-forward fold's train and validation sets, for expanding and rolling windows."""
    daily_df, timeline = load_daily_series(spark, input_dir, *ROW_KEY)
    layouts_by_mode = {
        mode: layouts.daily_walk_forward(folds, val_rows, gap, mode)
        for mode in layouts.WINDOW_MODES
    }
    assignments_df = layouts.fold_rows(
        timeline.numbered(daily_df), layouts_by_mode, "window_mode"
    )
    return assignments_df.select(
        "location_id", "window_mode", "fold", "datetime", "fold_role"
    )


def walk_forward_folds_hourly(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    folds: int = 5,
    val_rows: int = 365,
    gap: int = 24,
) -> DataFrame:
    """Summarize the walk-forward folds of each hourly series. A 'too_short' series gets only a placeholder fold 0.

    Writes each fold's hourly rows and their roles to ``fold_rows``.
    """
    hourly_df, timeline = load_hourly_series(spark, input_dir, *ROW_KEY)
    layouts_by_mode = {
        mode: layouts.hourly_walk_forward(folds, val_rows, gap, mode)
        for mode in layouts.WINDOW_MODES
    }
    output_path = resolve_output_dir(spark, output_dir, "walk_forward_folds_hourly")
    assignments_df = write_parquet(
        layouts.fold_rows(timeline.numbered(hourly_df), layouts_by_mode, "window_mode"),
        f"{output_path}/fold_rows",
    )
    fold_bounds_df = layouts.fold_extents(assignments_df, timeline, "window_mode")

    join_keys = ["location_id", "window_mode"]
    locations_df = read_table(spark, input_dir, "hourly_obs", "location_id").distinct()
    joined_df = locations_df.withColumn(
        "window_mode", explode(lit(list(layouts_by_mode)))
    ).join(fold_bounds_df, join_keys, "left")
    status = expr("if(fold = 0, 'too_short', 'ok') as status")
    summary_df = joined_df.fillna(0, ["fold", "n_train", "n_val"])
    return summary_df.select(
        *join_keys, "fold", status, *fold_bounds_df.drop(*join_keys, "fold").columns
    )


def expanding_time_folds(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize expanding-window folds, with the last test block aligned to the end of each hourly series.

    The 'even' scheme uses five test blocks, each a sixth of the series. The 'yearly' scheme uses six one-year
    blocks with a one-month gap after training. Writes each fold's hourly rows and their roles to ``fold_rows``.
    """
    hourly_df, timeline = load_hourly_series(spark, input_dir, *ROW_KEY)
    schemes = {
        "even": layouts.trailing_blocks(5),
        "yearly": layouts.trailing_blocks(6, HOURS_PER_YEAR, gap=HOURS_PER_MONTH),
    }
    assignments_df = layouts.fold_rows(
        timeline.numbered(hourly_df), schemes, "scheme"
    ).replace("val", "test", ["fold_role"])
    written_df = write_parquet(
        assignments_df,
        f"{resolve_output_dir(spark, output_dir, 'expanding_time_folds')}/fold_rows",
    )
    return layouts.fold_extents(written_df, timeline, "scheme", roles=("train", "test"))
