"""Read and write a folder of delivered CSV files, each named ``<file_id>.csv`` and with its own header.

Each file is read whole, and Spark distributes the files across tasks. For exports too large to read this way, use the
bulk feed reader in :mod:`panelmill.sources.feed`.
"""

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelmill.sources import files

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _with_file_id(files_df: DataFrame) -> DataFrame:
    file_id = F.regexp_extract(
        "_metadata.file_name", r"\A(-?[0-9]+)\.csv\z", 1
    ).try_cast("long")
    return files_df.select(
        file_id.alias("file_id"), "_metadata.file_name", F.col("content").cast("string")
    )


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``file_id``, ``file_name`` and ``content`` of every CSV file in the folder.

    ``file_id`` is null if the file name is not a valid id. Spark skips zero-byte files.
    """
    return _with_file_id(
        spark.read.load(folder, "binaryFile", _FILE_SCHEMA, pathGlobFilter="*.csv")
    )


def watch_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream files as they arrive in the folder, with the same schema as :func:`read_deliveries`."""
    reader = spark.readStream.options(
        **files.FILE_STREAM_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return _with_file_id(
        reader.load(folder, "binaryFile", _FILE_SCHEMA, pathGlobFilter="*.csv")
    )


def land_deliveries(deliveries: DataFrame, folder: str) -> None:
    """Write each non-null ``content`` value to ``<folder>/<file_id>.csv``.

    The executors write the files directly, because Spark's writers cannot set file names. Each write is atomic
    and idempotent, so task retries are safe. Empty content is written as a single newline, because Spark skips
    zero-byte files.
    """
    # PyArrow uses s3: instead of Hadoop's s3a:, and only accepts an unescaped local path if it has no scheme.
    folder_uri = re.sub("^file:(//)?", "", re.sub("^s3a:", "s3:", folder))

    def write_files(rows: Iterable[Row]) -> None:
        from pyarrow.fs import FileSystem

        fs, path = FileSystem.from_uri(folder_uri)
        for file_id, content in rows:
            temp_path = f"{path}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(content.encode() or b"\n")
            fs.move(temp_path, f"{path}/{file_id}.csv")

    files.create_folder(deliveries.sparkSession, folder)
    deliveries.filter("content IS NOT NULL").select(
        "file_id", "content"
    ).foreachPartition(write_files)
