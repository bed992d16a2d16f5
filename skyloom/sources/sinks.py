"""CSV, JSON and Parquet exports that round-trip without loss. A rerun overwrites the previous export."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import ArrayType, StructType

from skyloom.concurrency import parallel_map
from skyloom.errors import require
from skyloom.operators.reshape import get_columns_of_type
from skyloom.sources import files

# Spark's defaults would trim strings, escape quotes with a backslash and truncate timestamps to milliseconds.
_TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_TIME_FORMAT,
}

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}

# Entries in a Spark output directory: part files, marker files and partition directories.
_EXPORT_PART_PATTERN = re.compile(r"part-.*|_.*|\w+=.*")


def _get_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Fails if ``path`` contains anything other than a previous export."""
    spark = rows.sparkSession
    existing_files = (
        files.list_directory(spark, path) if files.exists(spark, path) else []
    )
    unexpected_files = [
        name for name in existing_files if not _EXPORT_PART_PATTERN.fullmatch(name)
    ]
    require(
        not unexpected_files,
        f"refusing to replace {path}, which holds other files than an export: {unexpected_files[:3]}",
    )
    return rows.write.mode("overwrite")


def write_csv(rows: DataFrame, path: str, gzip: bool = False) -> None:
    """Write UTF-8 CSV with a header, as ``.csv.gz`` part files if ``gzip`` is set. Arrays are serialized as JSON."""
    serialized_df = rows.withColumns(
        {name: to_json(name) for name in get_columns_of_type(rows, ArrayType)}
    )
    _get_overwrite_writer(serialized_df, path).options(
        **CSV_DIALECT, **(_GZIP_OPTIONS if gzip else {})
    ).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header, treating every column as a string. Quoted fields may span lines."""
    return spark.read.options(**CSV_DIALECT, multiLine="true").csv(path)


def write_json(rows: DataFrame, path: str) -> None:
    """Write one JSON record per line."""
    _get_overwrite_writer(rows, path).options(
        **_TIME_FORMAT, ignoreNullFields="false"
    ).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_json``, failing on any record that does not match ``schema``."""
    return spark.read.schema(schema).options(**_TIME_FORMAT, mode="FAILFAST").json(path)


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet and return the written table, so downstream steps can read it instead of recomputing it."""
    _get_overwrite_writer(rows, path).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_splits[Result](
    rows: DataFrame,
    output_dir: str,
    splits: Sequence[str],
    write_fn: Callable[[DataFrame, str], Result],
) -> list[Result]:
    """Write each split of the materialized ``rows`` to ``{output_dir}/{split}``, including empty splits."""

    def write_split(split: str) -> Result:
        return write_fn(rows.filter(col("split") == split), f"{output_dir}/{split}")

    return parallel_map(rows.sparkSession, write_split, splits)
