"""Data quality checks for ingested hourly observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from skyloom.operators.groups import repartition_by_keys, estimate_num_partitions
from skyloom.operators.outliers import find_range_violations
from skyloom.sources.files import report
from skyloom.sources.tables import ROW_KEY, VERSION_COLUMN, hourly_rows, read_table
from skyloom.workspace import materialize, resolve_output_dir

# Documented (min, max) bounds for each measure, inclusive.
PHYSICAL_RANGES = {
    "temp": (-5, 40),
    "humidity": (0, 100),
    "precip": (0, None),
    "windspeed": (0, None),
    "winddir": (0, 360),
    "sealevelpressure": (950, 1050),
    "cloudcover": (0, 100),
    "solarradiation": (0, None),
}


def validate_physical_ranges(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return hourly readings outside their physical range and report the violation count per column."""
    hourly_df = hourly_rows(spark, input_dir, *PHYSICAL_RANGES)
    violations_df = materialize(
        find_range_violations(hourly_df, ROW_KEY, PHYSICAL_RANGES)
    )
    counts = dict.fromkeys(PHYSICAL_RANGES, 0) | dict(
        violations_df.groupBy("column_name").count().collect()
    )
    report(
        spark,
        resolve_output_dir(spark, output_dir, "validate_physical_ranges"),
        "violations",
        counts,
    )
    return violations_df


def drop_repeated_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate hourly rows that differ only in version, keeping the earliest, and report the number removed.

    Versions of an hour that differ in any other column are all kept. ``n_copies`` counts each row's occurrences.
    """
    raw_df = read_table(spark, input_dir, "hourly_obs")
    # Repartition first: most rows are distinct, so map-side aggregation would hold a whole input split in memory.
    grouped = repartition_by_keys(
        raw_df, ROW_KEY, estimate_num_partitions(raw_df, raw_df.count())
    ).groupBy(*raw_df.drop(VERSION_COLUMN).columns)
    earliest_df = grouped.agg(
        F.min(VERSION_COLUMN).alias(VERSION_COLUMN), count("*").alias("n_copies")
    )
    deduplicated_df = materialize(earliest_df.select(*raw_df.columns, "n_copies"))
    row_counts = deduplicated_df.selectExpr(
        "count(*) as rows_kept", "coalesce(sum(n_copies - 1), 0) as rows_removed"
    ).first()
    report(
        spark,
        resolve_output_dir(spark, output_dir, "drop_repeated_rows"),
        "repeats",
        row_counts.asDict(),
    )
    return deduplicated_df
