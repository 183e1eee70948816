"""Rebuild monthly partitions of the staging table from the raw table."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from panelmill.execution import materialize, run_concurrently
from panelmill.functions.dates import month_of, months_between, months_of
from panelmill.operators.constraints import OnViolation, enforce_constraints
from panelmill.operators.selection import date_bounds, filter_months, create_months_df
from panelmill.plans import quality
from panelmill.plans.metrics import daily_totals
from panelmill.plans.staging import rejected_rows, staged_rows, with_lineage
from panelmill.schema import PRIMARY_KEY, RAW, RAW_COLUMNS, STAGING, Table
from panelmill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

STAGING_QUARANTINE = Table(
    "staging_quarantine",
    "Raw rows that the staging table refused, whole, with their reasons",
    RAW_COLUMNS | {"case_fatality_rate": "double", "reasons": "string"},
    PRIMARY_KEY,
    "report_date",
)


def stage_months(
    warehouse: Warehouse,
    raw: DataFrame,
    months: Sequence[date] | None = None,
    on_violation: OnViolation = "quarantine",
    processed_at: datetime | None = None,
) -> None:
    """Overwrite ``months`` (default: all) of the staging and staging quarantine tables from ``raw``.

    Takes one scan per output table regardless of the number of months, and does not shuffle the staged rows.
    """
    source_df = raw if months is None else filter_months(raw, "report_date", months)
    rejected_df = rejected_rows(source_df)
    enforce_constraints(rejected_df, on_violation)
    with warehouse.one_release():
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(
                STAGING,
                with_lineage(staged_rows(source_df), processed_at),
                months,
                gather=False,
            ),
            lambda: warehouse.replace(STAGING_QUARANTINE, rejected_df, months),
        )


def unstaged_months(
    warehouse: Warehouse, among: Sequence[date] | None = None
) -> list[date]:
    """Return the months whose raw rows changed since they were last staged, optionally limited to ``among``.

    Only months written since then are checked, by comparing checksums with the release that staged them.
    """
    staged_releases = warehouse.outdated_months(
        RAW, derived=[STAGING, STAGING_QUARANTINE]
    )
    candidates = [
        month for month in staged_releases if among is None or month in months_of(among)
    ]
    return [
        month
        for month in candidates
        if not _raw_checksums_match(warehouse, staged_releases[month], month)
    ]


def _raw_checksums_match(warehouse: Warehouse, release: int, month: date) -> bool:
    def compute_checksum(df: DataFrame) -> Row:
        # xxhash64 skips nulls, so also hash each column's null flag.
        return df.agg(
            F.count("*"),
            F.bit_xor(F.xxhash64(*RAW_COLUMNS, *map(F.isnull, RAW_COLUMNS))),
        ).first()

    if not 0 < release <= warehouse.release:
        return False
    try:
        snapshot_df = Warehouse(warehouse.spark, warehouse.root, release).read(
            RAW, [month]
        )
    except AnalysisException as error:
        # A missing path means a retention policy has deleted the snapshot.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return compute_checksum(snapshot_df) == compute_checksum(
        warehouse.read(RAW, [month])
    )


def check_consistency(warehouse: Warehouse, validated: DataFrame | None = None) -> int:
    """Count the rows of the whole staging table that have more deaths than cases, and warn if there are any.

    Months that were just ``validated`` have their count in the summary of :func:`validate_months`, and are not read.
    """
    validated_counts = (
        {}
        if validated is None
        else dict(validated.select("month_start", "inconsistent_rows").collect())
    )
    remaining_df = warehouse.read(
        STAGING, set(warehouse.months(STAGING)) - validated_counts.keys()
    )
    if (
        inconsistent_count := sum(validated_counts.values())
        + quality.inconsistent_rows(remaining_df).count()
    ):
        logger.warning(
            "The whole staging table has %d rows with more deaths than cases",
            inconsistent_count,
        )
    return inconsistent_count


def validate_months(
    warehouse: Warehouse, months: Sequence[date], totals: DataFrame
) -> DataFrame:
    """Log and return a summary of each staged month from its daily ``totals``. Failed checks only log warnings."""
    quarantined_by_month = warehouse.read(STAGING_QUARANTINE, months).groupBy(
        month_of("report_date").alias("month_start")
    )
    months_df = create_months_df(warehouse.spark, months).join(
        quarantined_by_month.agg(F.count("*").alias("quarantined_rows")),
        "month_start",
        "left",
    )
    summary_df = materialize(
        quality.check_monthly_anomalies(quality.staging_summary(totals), months_df)
    )
    for month in sorted(summary_df.collect()):
        label = f"{month.month_start:%Y-%m}"
        logger.info(
            "%s: %d rows, %d anomalies, mean rate %.2f%%, %d new cases, %d new deaths",
            label,
            month.staged_rows,
            month.anomalies,
            month.avg_rate,
            month.new_cases,
            month.new_deaths,
        )
        if month.warning == "empty":
            logger.warning("%s has no staged rows", label)
        if month.warning == "high_anomaly_rate":
            logger.warning(
                "%s: %.2f%% of the rows are anomalous", label, month.anomaly_pct
            )
        if month.inconsistent_rows:
            logger.warning(
                "%s: %d rows have more deaths than cases",
                label,
                month.inconsistent_rows,
            )
    return summary_df


def refresh_month(
    warehouse: Warehouse, raw: DataFrame, execution_date: date
) -> DataFrame:
    """Rebuild and validate the calendar month of ``execution_date``, and return its summary."""
    return backfill(warehouse, raw, execution_date, execution_date)


def backfill(
    warehouse: Warehouse,
    raw: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Rebuild and validate a range of months (default: the date range of ``raw``), and return their summaries."""
    if start_date is None or end_date is None:
        min_date, max_date = date_bounds(raw, "report_date").first()
        start_date = start_date or min_date
        end_date = end_date or max_date
    months = months_between(start_date, end_date) if start_date and end_date else []
    stage_months(warehouse, raw, months)
    totals_df = daily_totals(warehouse.read(STAGING, months))
    summary_df, _ = run_concurrently(
        warehouse.spark,
        lambda: validate_months(warehouse, months, totals_df),
        lambda: check_consistency(warehouse),
    )
    return summary_df
