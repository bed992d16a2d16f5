"""Helpers to read a table as a file stream and process all available micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, pmod, raise_error, xxhash64

from skyloom.errors import require
from skyloom.sources import files
from skyloom.sources.schemas import PULL_TYPES, TABLE_SCHEMAS
from skyloom.sources.sinks import write_parquet
from skyloom.sources.tables import ROW_KEY, VERSION_COLUMN, read_table, table_path

BATCH_MEGABYTES = 1024.0

_REPLAY_BATCHES = 3
_NON_NULL_COLUMNS = (*ROW_KEY, VERSION_COLUMN, "pull_id")


def _replay_table(df: DataFrame, landing_dir: str) -> int:
    """Copy a table to ``landing_dir`` once, in several partitions, and return the largest partition size in bytes."""
    spark = df.sparkSession
    if not files.exists(spark, f"{landing_dir}/_SUCCESS"):
        write_parquet(
            df.withColumn("delivery", pmod(xxhash64(VERSION_COLUMN), _REPLAY_BATCHES)),
            landing_dir,
            ["delivery"],
        )
    return max(
        files.get_size_bytes(spark, f"{landing_dir}/{name}")
        for name in files.list_directory(spark, landing_dir)
    )


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    job_dir: str,
    batch_megabytes: float,
    *columns: str,
) -> DataFrame:
    """Stream a table's ``columns`` in batches of up to ``batch_megabytes``, with at least one file per batch.

    A directory table, partitioned or not, is monitored for new files. A single-file table cannot grow, so it is
    replayed from ``{job_dir}/landing`` in several batches. A row with a null key fails the stream.
    """
    require(batch_megabytes > 0, "a batch needs a positive size")
    source_df = read_table(spark, input_dir, table_name, *columns)
    source_path = table_path(input_dir, table_name)
    batch_bytes = int(batch_megabytes * 2**20)
    if not files.is_directory(spark, source_path):
        source_path = f"{job_dir}/landing"
        batch_bytes = min(batch_bytes, _replay_table(source_df, source_path))
    column_types = TABLE_SCHEMAS.get(table_name, PULL_TYPES)
    reader = spark.readStream.schema(
        ", ".join(f"{column} {column_types[column]}" for column in columns)
    )
    stream_df = (
        reader.option("maxBytesPerTrigger", max(batch_bytes, 1))
        .parquet(source_path)
        .select(*columns)
    )
    keys = [key for key in columns if key in _NON_NULL_COLUMNS]
    return stream_df.withColumns(
        {
            key: coalesce(key, raise_error(f"a row of {table_name} has no {key}"))
            for key in keys
        }
    )


def process_available_batches(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None], job_dir: str
) -> None:
    """Process all pending micro-batches, checkpointing to ``{job_dir}/progress``.

    If no batch has ever been committed, an empty batch is processed to initialize the stored tables.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{job_dir}/progress"
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not files.list_directory(stream_df.sparkSession, f"{job_dir}/progress/commits"):
        process_batch(stream_df.sparkSession.createDataFrame([], stream_df.schema), 0)
