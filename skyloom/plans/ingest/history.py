"""Load, upsert and extract historical observations."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, isnull, lit, when

from skyloom.concurrency import run_concurrently
from skyloom.errors import require
from skyloom.sources import payloads
from skyloom.sources.csv_lines import parse_export_lines
from skyloom.sources.sinks import write_csv, write_parquet
from skyloom.sources.store import StoredTable
from skyloom.sources.tables import (
    ROW_KEY,
    VERSION_COLUMN,
    deduplicate_observations,
    read_table,
)
from skyloom.workspace import materialize, resolve_output_dir

_MERGE_REPORT_COLUMNS = (
    "temp tempmax tempmin dew humidity precip precipcover windspeed winddir sealevelpressure cloudcover "
    "solarradiation conditions"
).split()


def load_daily_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse daily CSV exports into typed columns with a status per line. Unparseable values become null.

    Writes valid rows to ``daily`` and invalid rows, with their raw text, to ``quarantine``.
    """
    lineage_columns = ["file_id", "line_no", "location_id"]
    parsed_df = materialize(
        parse_export_lines(
            read_table(spark, input_dir, "daily_csv_lines", *lineage_columns, "line")
        )
    )
    output_path = resolve_output_dir(spark, output_dir, "load_daily_csv")
    valid_df = parsed_df.filter("status = 'ok'")
    invalid_df = parsed_df.filter("status != 'ok'")
    run_concurrently(
        spark,
        lambda: write_parquet(valid_df.drop("line", "status"), f"{output_path}/daily"),
        lambda: write_parquet(
            invalid_df.select(*lineage_columns, "status", "line"),
            f"{output_path}/quarantine",
        ),
    )
    return parsed_df.drop("line")


def merge_overlapping_pulls(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    period: str = "year",
) -> DataFrame:
    """Upsert pulled daily records into the history table and return each row with its merge action.

    The latest fetch replaces the entire row. Ties prefer pulled rows over stored rows, then the highest pull ID,
    then the highest day index. ``action`` is 'kept', 'updated' or 'inserted', relative to ``daily_obs``.

    The first run initializes the ``history`` table from ``daily_obs``. Each run upserts only the pulled
    days and is idempotent and safe to restart. Invalid response bodies are written to ``quarantine``.
    """
    output_path = resolve_output_dir(spark, output_dir, "merge_overlapping_pulls")
    existing_df = read_table(spark, input_dir, "daily_obs")
    history_table = StoredTable(spark, f"{output_path}/history", "datetime", period)
    null_pull_columns = {
        "pull_id": lit(None).cast("long"),
        "day_index": lit(None).cast("int"),
    }

    def initialize_history() -> None:
        if not history_table.version():
            history_table.replace(
                deduplicate_observations(existing_df).withColumns(null_pull_columns)
            )

    def load_updates() -> DataFrame:
        parsed_df = materialize(
            payloads.parse_pulls(payloads.read_pulls(spark, input_dir), payloads.DAYS)
        )
        write_parquet(payloads.rejected_bodies(parsed_df), f"{output_path}/quarantine")
        return payloads.pulled_days(parsed_df).withColumn(
            "stations", array_join("stations", ",")
        )

    _, updates_df = run_concurrently(spark, initialize_history, load_updates)
    history_table.upsert(updates_df, ROW_KEY, [VERSION_COLUMN, *null_pull_columns])

    matched_keys_df = (
        existing_df.select(*ROW_KEY)
        .distinct()
        .join(updates_df.select(*ROW_KEY).distinct(), list(ROW_KEY), "semi")
    )
    action = (
        when(isnull("pull_id"), "kept")
        .when(col("was_stored"), "updated")
        .otherwise("inserted")
    )
    merged_df = history_table.read().join(
        matched_keys_df.withColumn("was_stored", lit(True)), list(ROW_KEY), "left"
    )
    return merged_df.select(
        *ROW_KEY,
        VERSION_COLUMN,
        "pull_id",
        action.alias("action"),
        *_MERGE_REPORT_COLUMNS,
    )


def recent_days_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    days: int = 15,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Extract recent hourly observations and overwrite the CSV table ``extract``.

    The date range is ``start`` to ``end``, inclusive. ``end`` defaults to the latest date in the table, and
    ``start`` defaults to ``days`` days before ``end``.
    """
    raw_df = read_table(spark, input_dir, "hourly_obs")
    end = end or raw_df.agg(F.max("datetime").cast("date")).first()[0] or date.today()
    start = start or end - timedelta(days)
    require(start <= end, f"the extract would start on {start}, after its end on {end}")
    start_ts, end_ts = (
        lit(day).cast("timestamp_ntz") for day in (start, end + timedelta(1))
    )
    extract_df = materialize(
        deduplicate_observations(
            raw_df.filter((col("datetime") >= start_ts) & (col("datetime") < end_ts))
        )
    )
    write_csv(
        extract_df,
        f"{resolve_output_dir(spark, output_dir, 'recent_days_extract')}/extract",
    )
    return extract_df
