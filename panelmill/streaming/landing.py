"""Streaming ingestion of delivered CSV files into landing tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelmill.execution import cached
from panelmill.functions.cells import parse_date
from panelmill.plans.deliveries import check_files, file_records
from panelmill.schema import TEXT_COLUMNS, Table
from panelmill.sources.warehouse import Warehouse
from panelmill.streaming.runner import start_warehouse_stream

LANDED_RECORDS = Table(
    "landed_records",
    "The records of accepted files, as text, with their file and position",
    {"file_id": "bigint", "position": "bigint", **TEXT_COLUMNS},
    ("file_id", "position"),
)
LANDED_FILES = Table(
    "landed_files",
    "Every file that arrived, with the verdict on its name and header",
    {
        "file_id": "bigint",
        "file_name": "string",
        "status": "string",
        "size_mib": "double",
        "missing_columns": "string",
    },
    ("file_id",),
)


def start_file_landing(
    deliveries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each new file's validation result, and its records if its name and header are valid, exactly once."""
    return start_warehouse_stream(
        deliveries, warehouse, "file_landing", _land_batch, interval
    )


def _land_batch(warehouse: Warehouse, deliveries: DataFrame) -> None:
    # Opening many small files costs more than parsing them, so cache the batch to open each file only once.
    with cached(deliveries):
        warehouse.append(LANDED_FILES, check_files(deliveries))
        warehouse.append(LANDED_RECORDS, file_records(deliveries), gather=False)


def build_landing_report(warehouse: Warehouse) -> DataFrame:
    """Summarize each file: accepted flag, record count, and the count and date range of records with a valid key."""
    keyed_date = F.when(F.isnotnull("county_fips"), parse_date(F.col("report_date")))
    record_stats_df = (
        warehouse.read(LANDED_RECORDS)
        .withColumn("keyed_date", keyed_date)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("records"),
            F.count("keyed_date").alias("keyed_records"),
            F.min("keyed_date").alias("first_date"),
            F.max("keyed_date").alias("last_date"),
        )
    )
    files_df = warehouse.read(LANDED_FILES).select(
        "file_id", F.col("status").isin("ok", "no_rows").alias("accepted")
    )
    return files_df.join(record_stats_df, "file_id", "left").fillna(0)
