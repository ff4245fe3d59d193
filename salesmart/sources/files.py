"""File utilities for any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in any context."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return the path, or raise ``FileNotFoundError`` if it doesn't exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {description} at {path}")
    return path


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Check whether the last write to a directory completed, even without a ``_SUCCESS`` marker."""
    if exists(spark, f"{directory}/_SUCCESS"):
        return True
    entries = list_directory(spark, directory)
    return bool(entries) and "_temporary" not in entries


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. The destination must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_filesystem_and_path(spark, new_path)[1]
    ):
        raise FileExistsError(f"Couldn't rename {path} to {new_path}")


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    content = json.dumps(document, indent=2).encode()
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
