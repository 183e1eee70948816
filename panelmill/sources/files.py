"""Helpers for listing folders and handling small text files on any file system Spark is configured for."""

import uuid
from typing import Any

from pyspark.sql import SparkSession

# By default a stream skips files moved into its folder with a modification time more than a week old.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d"}


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_size_in_bytes(spark: SparkSession, path: str) -> int | None:
    """Return the total size of a file or folder, or ``None`` if the path does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength()
        if fs.exists(hadoop_path)
        else None
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark treats as hidden, or ``[]`` if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    names = (
        (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else ()
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def find_last_file_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the last file name, in sort order, that matches a glob pattern, without fetching the other names."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def create_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> bool:
    """Create a text file atomically by renaming a temporary file. Return ``False`` if the target already exists."""
    fs, temp_path = _get_filesystem_and_path(
        spark, f"{folder}/.{name}.{uuid.uuid4().hex}"
    )
    _, target_path = _get_filesystem_and_path(spark, f"{folder}/{name}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return not fs.exists(target_path) and fs.rename(temp_path, target_path)
