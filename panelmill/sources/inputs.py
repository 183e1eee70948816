"""Read Parquet input tables, in batch from ``<data_dir>/<name>.parquet`` or as a stream from a folder."""

from pyspark.sql import DataFrame, SparkSession

from panelmill.schema import RAW_COLUMNS, UPDATE_COLUMNS, to_ddl
from panelmill.sources.files import FILE_STREAM_OPTIONS

# Explicit schemas make reads fail on type mismatches and avoid a schema inference job.
INPUT_COLUMNS = {
    "raw_reports": RAW_COLUMNS,
    "report_updates": UPDATE_COLUMNS,
    "daily_loads": UPDATE_COLUMNS,
    "feed_files": {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "content": "string",
    },
    "refresh_runs": {
        "run_id": "bigint",
        "execution_date": "date",
        "run_kind": "string",
        "requested_at": "timestamp_ntz",
    },
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, or infer the schema if none is declared."""
    reader = (
        spark.read.schema(to_ddl(INPUT_COLUMNS[name]))
        if name in INPUT_COLUMNS
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def watch_updates(
    spark: SparkSession, folder: str, bytes_per_batch: int = 10 * 2**30
) -> DataFrame:
    """Stream updates from Parquet files arriving in ``folder``. A backlog is processed in size-limited batches."""
    reader = spark.readStream.options(
        **FILE_STREAM_OPTIONS, maxBytesPerTrigger=bytes_per_batch
    )
    return reader.schema(to_ddl(UPDATE_COLUMNS)).parquet(folder)
