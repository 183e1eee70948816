"""Queries that clean raw reports into the staging table and validate it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.functions.dates import month_of
from panelmill.jobs.staging import STAGING_QUARANTINE, backfill, refresh_month
from panelmill.plans.quality import validate_staging
from panelmill.plans.staging import clean_reports, rejected_rows
from panelmill.queries.common import (
    create_empty_warehouse,
    raw_reports,
    report_updates,
    read_reports_for_write,
    read_staged_reports,
)
from panelmill.schema import PRIMARY_KEY, REPORT_COLUMNS, STAGING
from panelmill.sources.inputs import read_input

EXECUTION_DATE = date(2024, 2, 15)


def staging_month_refresh(
    spark: SparkSession, data_dir: str, execution_date: date = EXECUTION_DATE
) -> DataFrame:
    """Clean one month of raw reports, add fatality rates and anomaly flags, and return the staging table."""
    warehouse = create_empty_warehouse(spark)
    refresh_month(warehouse, raw_reports(spark, data_dir), execution_date)
    return warehouse.read(STAGING)


def staging_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill staging from the full raw history and return a summary per month, including empty months."""
    return backfill(
        create_empty_warehouse(spark), read_reports_for_write(spark, data_dir)
    ).select(
        "month_start",
        (F.col("staged_rows") + F.col("quarantined_rows")).alias("raw_rows"),
        "staged_rows",
        "quarantined_rows",
        "anomalies",
        "avg_rate",
        "new_cases",
        "new_deaths",
    )


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reports quarantined during staging, with their rejection reasons."""
    warehouse = create_empty_warehouse(spark)
    warehouse.replace(STAGING_QUARANTINE, rejected_rows(raw_reports(spark, data_dir)))
    return warehouse.read(STAGING_QUARANTINE).select(
        *PRIMARY_KEY, "case_fatality_rate", "reasons"
    )


def staging_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly rate and warning for each month with a requested refresh."""
    months_df = read_input(spark, data_dir, "refresh_runs").select(
        month_of("execution_date").alias("month_start")
    )
    return validate_staging(read_staged_reports(spark, data_dir), months_df.distinct())


def repair_unchecked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the staging cleanup, fatality rate and anomaly flag to updates that bypassed raw-layer validation."""
    return clean_reports(
        report_updates(spark, data_dir).select("update_id", *REPORT_COLUMNS).distinct()
    )
