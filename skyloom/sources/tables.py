"""Input table readers. Each table is a ``{name}.parquet`` (or ``{name}.csv``) file or directory in ``input_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from skyloom.errors import require
from skyloom.functions.basics import quoted
from skyloom.operators.groups import (
    repartition_by_keys,
    get_latest_records,
    estimate_num_partitions,
)
from skyloom.operators.reshape import get_measure_columns
from skyloom.operators.timeline import DAILY, HOURLY, Timeline
from skyloom.sources import files
from skyloom.sources.schemas import TABLE_SCHEMAS
from skyloom.sources.sinks import read_csv

ROW_KEY = ("location_id", "datetime")
VERSION_COLUMN = "fetched_at"

# A single-location export has no location or version column; it is read as a single pull for location 1.
_SINGLE_SERIES_DEFAULTS = {
    "location_id": "1L",
    VERSION_COLUMN: "timestamp_ntz'1970-01-01'",
}


def table_path(input_dir: str, table_name: str, extension: str = "parquet") -> str:
    """Return the path of a table in the input directory."""
    return f"{str(input_dir).rstrip('/')}/{table_name}.{extension}"


def _read_typed_csv(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    raw_df = read_csv(spark, path)
    column_types = TABLE_SCHEMAS[table_name]
    default_exprs = [
        f"{value} as {name}"
        for name, value in _SINGLE_SERIES_DEFAULTS.items()
        if name in column_types.keys() - raw_df.columns
    ]
    cast_exprs = [
        f"try_cast({quoted(name)} as {column_types.get(name, 'string')}) as {quoted(name)}"
        for name in raw_df.columns
    ]
    return raw_df.selectExpr(*default_exprs, *cast_exprs)


def read_table(
    spark: SparkSession, input_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read the given ``columns`` of a table (all by default). Fails if the table or any column is missing."""
    parquet_path = table_path(input_dir, table_name)
    csv_path = table_path(input_dir, table_name, "csv")
    if files.exists(spark, parquet_path):
        df = spark.read.parquet(parquet_path)
    else:
        require(
            table_name in TABLE_SCHEMAS and files.exists(spark, csv_path),
            f"input table {parquet_path} does not exist",
        )
        df = _read_typed_csv(spark, csv_path, table_name)
    missing_columns = sorted(set(columns) - set(df.columns))
    require(
        not missing_columns, f"table {table_name} lacks the columns {missing_columns}"
    )
    return df.selectExpr(*map(quoted, dict.fromkeys(columns))) if columns else df


def deduplicate_observations(observations_df: DataFrame) -> DataFrame:
    """Keep the entire latest record for each location and time, replacing NaN with null."""
    latest_df = get_latest_records(observations_df, ROW_KEY, [VERSION_COLUMN])
    return latest_df.withColumns(
        {
            name: expr(f"nanvl({quoted(name)}, null)")
            for name in get_measure_columns(latest_df)
        }
    )


def _read_raw_observations(
    spark: SparkSession, input_dir: str, table_name: str, columns: tuple[str, ...]
) -> DataFrame:
    return read_table(
        spark,
        input_dir,
        table_name,
        *((*ROW_KEY, VERSION_COLUMN, *columns) if columns else ()),
    )


def hourly_rows(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated hourly observations with the row key and ``columns`` (all by default)."""
    return deduplicate_observations(
        _read_raw_observations(spark, input_dir, "hourly_obs", columns)
    ).drop(VERSION_COLUMN)


def daily_rows(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated daily observations with the row key and ``columns`` (all by default)."""
    return deduplicate_observations(
        _read_raw_observations(spark, input_dir, "daily_obs", columns)
    ).drop(VERSION_COLUMN)


def load_hourly_series(
    spark: SparkSession, input_dir: str, *columns: str
) -> tuple[DataFrame, Timeline]:
    """Return the same rows as ``hourly_rows``, along with a timeline sized for them."""
    raw_df = _read_raw_observations(spark, input_dir, "hourly_obs", columns)
    return deduplicate_observations(raw_df).drop(VERSION_COLUMN), HOURLY.sized_for(
        raw_df
    )


def load_daily_series(
    spark: SparkSession,
    input_dir: str,
    *columns: str,
    counted_tasks: bool = False,
    colocated: bool = False,
) -> tuple[DataFrame, Timeline]:
    """Return the same rows as ``daily_rows``, along with a timeline sized for them.

    With ``counted_tasks``, a large table is repartitioned before deduplication to bound the number of values per
    task. Otherwise Spark sorts entire input splits and shuffle partitions, which are large for wide rows.
    With ``colocated``, it is repartitioned by series, so per-series windows need no further shuffle or sort.
    """
    raw_df = _read_raw_observations(spark, input_dir, "daily_obs", columns)
    timeline = DAILY.sized_for(raw_df)
    if colocated:
        raw_df = timeline.colocated(raw_df)
    elif counted_tasks and (
        num_partitions := estimate_num_partitions(raw_df, timeline.n_rows)
    ):
        raw_df = repartition_by_keys(raw_df, ROW_KEY, num_partitions)
    return deduplicate_observations(raw_df).drop(VERSION_COLUMN), timeline


def load_latitudes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the nullable ``latitude`` of each known location."""
    return read_table(spark, input_dir, "locations", "location_id", "latitude")


def with_sun_times(hourly_df: DataFrame, input_dir: str) -> DataFrame:
    """Add ``sunrise`` and ``sunset`` by left-joining the daily observations on location and date."""
    daily_df = daily_rows(
        hourly_df.sparkSession, input_dir, "sunrise", "sunset"
    ).withColumnRenamed("datetime", "_day")
    keyed_df = hourly_df.withColumn("_day", col("datetime").cast("date"))
    return keyed_df.join(daily_df, ["location_id", "_day"], "left").drop("_day")
