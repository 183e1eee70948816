"""Queries that validate the feed, delivered files and updates, and load them into the raw table."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.errors import EmptyLoadError
from panelmill.execution import (
    run_concurrently,
    scratch_folder,
    rebalance_if_underpartitioned,
)
from panelmill.functions.cells import null_if_missing
from panelmill.jobs import ingest
from panelmill.jobs.deliveries import DELIVERY_AUDIT, load_deliveries
from panelmill.jobs.strict_ingest import LOAD_LEDGER, load_all_or_nothing
from panelmill.plans import intake, quality
from panelmill.plans.deliveries import check_files
from panelmill.queries.common import (
    case_feed,
    create_empty_warehouse,
    export_feed_csv,
    raw_reports,
    report_updates,
    read_raw_table,
    create_warehouse_with_raw,
)
from panelmill.sources.deliveries import land_deliveries
from panelmill.sources.feed import read_feed
from panelmill.sources.inputs import read_input

FEED_LOAD_TIME = datetime(2024, 7, 19, 6)


def ingest_feed(
    spark: SparkSession, data_dir: str, ingested_at: datetime = FEED_LOAD_TIME
) -> DataFrame:
    """Validate, deduplicate and upsert the bulk CSV feed, and return the updated raw table."""
    warehouse, feed_path = run_concurrently(
        spark,
        lambda: create_warehouse_with_raw(spark, data_dir),
        lambda: export_feed_csv(spark, data_dir),
    )
    ingest.load_feed(warehouse, feed_path, ingested_at)
    return read_raw_table(warehouse)


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a directory of delivered CSV files with differing headers into a new raw table and return it."""
    deliveries_df = read_input(spark, data_dir, "feed_files")
    warehouse = create_empty_warehouse(spark)
    landing_dir = scratch_folder(spark, "deliveries")
    land_deliveries(
        rebalance_if_underpartitioned(deliveries_df, "file_id"), landing_dir
    )
    load_deliveries(warehouse, landing_dir, register=deliveries_df)
    return read_raw_table(warehouse)


def delivery_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files in two batches and return the audit log.

    The log records each file's load results and the size of the raw table after that file.
    """
    deliveries_df = read_input(spark, data_dir, "feed_files")
    warehouse = create_empty_warehouse(spark)
    is_first_batch = (
        F.col("file_id")
        <= deliveries_df.agg(F.approx_percentile("file_id", 0.5)).first()[0]
    )
    for batch_df in (
        deliveries_df.filter(is_first_batch),
        deliveries_df.filter(~is_first_batch),
    ):
        landing_dir = scratch_folder(spark, "deliveries")
        land_deliveries(rebalance_if_underpartitioned(batch_df, "file_id"), landing_dir)
        # An empty load is audited before it raises, and must not block the next batch.
        with suppress(EmptyLoadError):
            load_deliveries(warehouse, landing_dir, register=batch_df)
    return warehouse.read(DELIVERY_AUDIT)


def ingest_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each daily load atomically, rolling it back if any row is invalid, and return the load ledger."""
    warehouse = create_warehouse_with_raw(spark, data_dir)
    load_all_or_nothing(warehouse, report_updates(spark, data_dir))
    return warehouse.read(LOAD_LEDGER)


def raw_upsert_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all daily loads and return the raw table.

    For each key, measures come from the latest load; names and the ingestion timestamp come from the first.
    """
    warehouse = create_warehouse_with_raw(spark, data_dir)
    ingest.load_updates(warehouse, report_updates(spark, data_dir))
    return read_raw_table(warehouse)


def post_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily loads and audit the raw table. ``passed`` is false if no rows were loaded."""
    warehouse = create_warehouse_with_raw(spark, data_dir)
    return ingest.audit_raw(
        warehouse, ingest.load_updates(warehouse, report_updates(spark, data_dir))
    )


def feed_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival status, size and missing required columns of each expected file."""
    return check_files(read_input(spark, data_dir, "feed_files").drop("received_at"))


def read_feed_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every CSV feed row into the raw table's schema, with a per-row count of unparseable values."""
    return intake.typed_feed(read_feed(spark, export_feed_csv(spark, data_dir)))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null keys, negative daily counts and duplicates across the whole feed, with warning flags."""
    return quality.ingest_quality(intake.normalize_feed(case_feed(spark, data_dir)))


def load_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null keys, negative daily counts and duplicates per daily load, with warning flags."""
    return quality.ingest_quality(report_updates(spark, data_dir), by=["load_id"])


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by date and county, keeping the last row and flagging conflicting duplicates."""
    return intake.last_lines(case_feed(spark, data_dir)).select(
        "report_date",
        F.col("county_fips").alias("county_fips_number"),
        "line_no",
        F.col("positive_new_cases").alias("new_cases_text"),
        "versions",
        "conflicting",
    )


def feed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid feed rows to send back to their source, each with all the rules it violates."""
    violations_df = ingest.list_violations(
        create_empty_warehouse(spark), case_feed(spark, data_dir)
    )
    return violations_df.select(
        "line_no", null_if_missing(F.col("data_source")).alias("data_source"), "reasons"
    )


def feed_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the feed load and return row counts by month and outcome."""
    return intake.line_fates(case_feed(spark, data_dir), raw_reports(spark, data_dir))


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unvalidated updates that violate each constraint of the raw and staging tables."""
    return quality.constraint_report(report_updates(spark, data_dir))
