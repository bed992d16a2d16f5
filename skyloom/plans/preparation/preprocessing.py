"""Preprocess the hourly and daily observation tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count_if, isnotnull, isnull, struct, when

from skyloom.cleaning.daily import DailyPreprocessor
from skyloom.cleaning.hourly import EXCLUDED_COLUMNS, HourlyPreprocessor
from skyloom.cleaning.weather import IMPUTED_MEASURES
from skyloom.concurrency import run_concurrently
from skyloom.operators.reshape import get_string_columns
from skyloom.operators.selection import MAX_CORRELATION, MAX_LABELS
from skyloom.operators.splits import TRAIN_RATIO, train_rows, with_split
from skyloom.operators.timeline import HOURLY
from skyloom.sources.files import report
from skyloom.sources.sinks import write_csv, write_parquet, write_splits
from skyloom.sources.tables import (
    ROW_KEY,
    VERSION_COLUMN,
    deduplicate_observations,
    load_daily_series,
    read_table,
)
from skyloom.workspace import resolve_output_dir, materialize_as_parquet

_HOURLY_OUTPUT_COLUMNS = (
    "split temp dew humidity precip precipprob windgust windspeed winddir sealevelpressure cloudcover "
    "visibility solarradiation icon"
).split()


def _null_counts(df: DataFrame) -> list[Column]:
    return [count_if(isnull(name)).alias(name) for name in df.columns]


def _sum_counts(counts: Sequence[Row]) -> dict[str, int]:
    return {name: sum(row[name] for row in counts) for name in counts[0].asDict()}


def preprocess_hourly(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    train_ratio: float = TRAIN_RATIO,
    val_ratio: float = 0.1,
    max_correlation: float = MAX_CORRELATION,
    max_labels: int = MAX_LABELS,
    max_plain_rows: int = 1_000_000,
) -> DataFrame:
    """Split each hourly series into train/val/test, prune columns, clip outliers and impute missing values.

    Writes ``train``, ``val`` and ``test`` as CSV without the pruned columns, the fitted
    ``HourlyPreprocessor`` to ``preprocessor``, and a change summary to ``changes.json``. The result includes
    the main measures even if pruned. CSV files are gzipped when the input has more than ``max_plain_rows`` rows.
    """
    raw_df = read_table(spark, input_dir, "hourly_obs")
    timeline = HOURLY.sized_for(raw_df)
    output_path = resolve_output_dir(spark, output_dir, "preprocess_hourly")
    # Excluded string columns are only needed for null counts, so blank their values to reduce shuffle size.
    blanked_columns = {
        name: when(isnotnull(name), "")
        for name in get_string_columns(raw_df)
        if name in EXCLUDED_COLUMNS
    }
    hourly_df = with_split(
        deduplicate_observations(raw_df.withColumns(blanked_columns)).drop(
            VERSION_COLUMN
        ),
        timeline,
        train_ratio,
        val_ratio,
    )
    nulls_before = Observation()
    materialized_df = materialize_as_parquet(
        hourly_df.observe(nulls_before, *_null_counts(hourly_df)), ["split"]
    )
    preprocessor = HourlyPreprocessor(max_correlation, max_labels).fit(
        train_rows(materialized_df), timeline
    )
    cleaned_df, _ = run_concurrently(
        spark,
        lambda: preprocessor.clean(materialized_df, timeline.within("split")),
        lambda: preprocessor.save(spark, f"{output_path}/preprocessor"),
    )

    def export_split(split_df: DataFrame, path: str) -> tuple[Row, Row]:
        observation = Observation()
        null_counts = struct(*_null_counts(split_df.drop("clipped"))).alias("nulls")
        clip_counts = struct(*preprocessor.clipper.change_counts()).alias("clips")
        write_csv(
            split_df.observe(observation, clip_counts, null_counts).drop("clipped"),
            path,
            gzip=timeline.n_rows > max_plain_rows,
        )
        return observation.get["clips"], observation.get["nulls"]

    split_metrics = write_splits(
        preprocessor.pruner.transform(cleaned_df),
        output_path,
        ("train", "val", "test"),
        export_split,
    )
    clip_totals, nulls_after = map(_sum_counts, zip(*split_metrics))
    changes = {
        "dropped_columns": preprocessor.pruner.dropped,
        "clipped_values": clip_totals,
    }
    report(
        spark,
        output_path,
        "changes",
        {**changes, "nulls_before": nulls_before.get, "nulls_after": nulls_after},
    )
    return cleaned_df.select(*ROW_KEY, *_HOURLY_OUTPUT_COLUMNS)


def preprocess_daily(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute daily precipitation, wind direction and solar radiation, recording the source of each value.

    Writes the full table to ``prepared``, without constant columns and with ``conditions`` one-hot
    encoded, and the fitted ``DailyPreprocessor`` to ``preprocessor``.
    """
    daily_df, timeline = load_daily_series(spark, input_dir, colocated=True)
    output_path = resolve_output_dir(spark, output_dir, "preprocess_daily")
    preprocessor = DailyPreprocessor()
    imputed_df = preprocessor.fit_impute(daily_df, timeline)
    run_concurrently(
        spark,
        lambda: write_parquet(
            preprocessor.encode(imputed_df), f"{output_path}/prepared"
        ),
        lambda: preprocessor.save(spark, f"{output_path}/preprocessor"),
    )
    imputed_columns = [
        f"{name}{suffix}" for name in IMPUTED_MEASURES for suffix in ("", "_source")
    ]
    return imputed_df.select(*ROW_KEY, "temp", "conditions", *imputed_columns)
