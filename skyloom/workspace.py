"""The shared directory used for checkpoints that truncate lineage and as the default output location."""

import functools
import re
import tempfile
import threading
import uuid
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from skyloom.errors import require

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_lock = threading.Lock()


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="skyloom-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a temporary folder that lasts as long
    as the process.
    """
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if not shared_dir:
            is_local = re.fullmatch(r"local(\[.*\])?", sc.master) is not None
            require(
                is_local,
                f"set {CHECKPOINT_SETTING} to a folder that all executors share",
            )
            shared_dir = _get_local_temp_dir().name
        shared_dir = shared_dir.rstrip("/")
        if not checkpoint_dir or urlparse(shared_dir).path not in checkpoint_dir:
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if set, otherwise a unique path for this job run under the shared directory."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"


def mounted_folder(spark: SparkSession, job_name: str) -> str | None:
    """Return a unique local path under the shared directory, or ``None`` if it is not on a mounted file system."""
    get_shared_dir(spark)
    scheme, _, path = spark.sparkContext.getCheckpointDir().partition(":")
    return f"{path}/{job_name}-{uuid.uuid4().hex[:12]}" if scheme == "file" else None


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it survives executor loss without recomputation."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_as_parquet(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``df`` as Parquet, so readers of a wide table benefit from column and partition pruning."""
    path = resolve_output_dir(df.sparkSession, None, "staged")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
