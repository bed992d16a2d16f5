"""Build train/test splits and forecast targets."""

from pyspark.sql import DataFrame, SparkSession

from skyloom.operators.groups import (
    repartition_by_keys,
    with_row_number,
    estimate_num_partitions,
)
from skyloom.operators.splits import (
    HORIZONS,
    TRAIN_RATIO,
    horizon_column_name,
    explode_horizons,
    split_label,
    with_lead_columns,
)
from skyloom.sources.sinks import write_parquet
from skyloom.sources.tables import (
    ROW_KEY,
    deduplicate_observations,
    load_daily_series,
    load_hourly_series,
    read_table,
)
from skyloom.workspace import resolve_output_dir


def chronological_splits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    train_ratio: float = TRAIN_RATIO,
    val_ratio: float = 0.1,
) -> DataFrame:
    """Split the pooled hourly rows of all locations chronologically, at exact row positions, for a global model.

    ``two_way`` is train/test and ``three_way`` adds a validation split. Writes the rows with all columns to
    ``splits``, partitioned by ``three_way``.
    """
    split_columns = {
        "two_way": split_label(train_ratio),
        "three_way": split_label(train_ratio, val_ratio),
    }
    raw_df = read_table(spark, input_dir, "hourly_obs")
    # Full rows are sorted twice, so size the partitions by row count to avoid sorting whole input splits.
    num_partitions = estimate_num_partitions(raw_df, raw_df.count())
    hourly_df = deduplicate_observations(
        repartition_by_keys(raw_df, ROW_KEY, num_partitions)
    )
    numbered_df = with_row_number(
        hourly_df,
        [],
        ["datetime", "location_id"],
        "row_position",
        first=0,
        size="series_rows",
        tasks=num_partitions,
    )
    output_path = resolve_output_dir(spark, output_dir, "chronological_splits")
    written_df = write_parquet(
        numbered_df.withColumns(split_columns).drop("series_rows"),
        f"{output_path}/splits",
        ["three_way"],
    )
    return written_df.select(*ROW_KEY, "row_position", *split_columns)


def embargo_split(
    spark: SparkSession,
    input_dir: str,
    *,
    train_ratio: float = TRAIN_RATIO,
    embargo_rows: int = 720,
) -> DataFrame:
    """Split each hourly series with an embargo gap before the test set to prevent leakage from lag features."""
    hourly_df, timeline = load_hourly_series(spark, input_dir, *ROW_KEY)
    split_column = split_label(train_ratio, embargo_rows=embargo_rows)
    return timeline.numbered(hourly_df).select(
        *ROW_KEY, "row_position", split_column.alias("split")
    )


def multi_horizon_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each day's temperature targets from its next five rows, dropping days with any missing target."""
    daily_df, timeline = load_daily_series(spark, input_dir, "temp")
    labelled_df = with_lead_columns(daily_df, timeline, ["temp", "datetime"]).dropna(
        subset=[horizon_column_name("temp", h) for h in HORIZONS]
    )
    targets_df = labelled_df.select(
        "*", explode_horizons(HORIZONS, target_time="datetime", target="temp")
    )
    return targets_df.selectExpr(
        "location_id",
        "datetime as feature_time",
        "horizon",
        "temp",
        "target_time",
        "target",
    )
