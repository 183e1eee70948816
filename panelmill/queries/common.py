"""Input readers and temporary warehouse helpers shared by the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from panelmill.execution import scratch_folder, rebalance_if_underpartitioned
from panelmill.jobs.ingest import import_raw
from panelmill.plans.staging import staged_rows
from panelmill.schema import RAW, RAW_COLUMNS
from panelmill.sources.feed import Feed, write_feed
from panelmill.sources.inputs import read_input
from panelmill.sources.warehouse import Warehouse


def raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_reports")


def read_reports_for_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw reports, rebalancing if needed so a full write uses all cores even with a single input file."""
    return rebalance_if_underpartitioned(raw_reports(spark, data_dir), "report_date")


def report_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "report_updates")


def case_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "case_feed")


def read_staged_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_rows(raw_reports(spark, data_dir))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def create_warehouse_with_raw(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse and load the raw reports into its raw table."""
    warehouse = create_empty_warehouse(spark)
    import_raw(warehouse, read_reports_for_write(spark, data_dir))
    return warehouse


def read_raw_table(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(RAW).select(*RAW_COLUMNS)


def export_feed_csv(spark: SparkSession, data_dir: str) -> Feed:
    """Export the bulk feed in the upstream provider's CSV format."""
    return write_feed(case_feed(spark, data_dir), scratch_folder(spark, "feed"))
