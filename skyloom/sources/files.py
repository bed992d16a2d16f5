"""I/O for small metadata files (reports, fitted parameters, table versions) via the Hadoop FileSystem API."""

import json
import logging
import uuid
from typing import Any

from pyspark.sql import SparkSession

from skyloom.errors import SkyloomError, require

log = logging.getLogger(__name__)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the files and directories directly under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or directory at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_json_file(spark: SparkSession, path: str) -> Any:
    """Read and parse a single JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    require(fs.exists(hadoop_path), f"{path} does not exist")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json_file(
    spark: SparkSession, path: str, content: Any, indent: int | None = 2
) -> None:
    """Write ``content`` as a single JSON file."""
    encoded = json.dumps(
        content, indent=indent, ensure_ascii=False, default=str
    ).encode()
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(encoded))
    finally:
        stream.close()


def publish_document(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a JSON file by renaming a temporary file. Fails if ``path`` already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json_file(spark, temp_path, content)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise SkyloomError(f"{path} was written by another process")


def report(spark: SparkSession, folder: str, name: str, findings: Any) -> None:
    """Log a job's findings and write them to ``{name}.json`` alongside its outputs."""
    log.info("%s: %s", name, findings)
    write_json_file(spark, f"{folder}/{name}.json", findings)
