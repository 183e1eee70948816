"""Raw-to-staging transformations: cleaning, fatality rate, anomaly flag and staging table constraints."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.functions.cleaning import (
    clamp_to_zero,
    fatality_rate,
    fill_count,
    fill_label,
    is_anomaly,
)
from panelmill.functions.dates import audit_timestamp
from panelmill.operators.constraints import Rules, check_constraints, passes_rules
from panelmill.operators.selection import drop_null_keys, filter_dates, get_latest_date
from panelmill.schema import (
    DAILY_COUNT_COLUMNS,
    PRIMARY_KEY,
    NAME_COLUMNS,
    TOTAL_COLUMNS,
)

# Length constraints on the staging table's string columns: rule name -> (column, max characters).
MAX_LENGTHS = {
    "code_length": ("county_fips", 16),
    "county_length": ("county_name", 64),
    "state_length": ("state_name", 32),
    "source_length": ("data_source", 32),
}


def _longer_than(column: str, limit: int) -> Column:
    """Check whether ``column`` exceeds ``limit`` characters.

    Counting characters scans the whole string, so the cheaper byte length check runs first to short-circuit it.
    """
    return (F.octet_length(column) > limit) & (F.length(column) > limit)


def staging_rules() -> Rules:
    """Return the staging table's rejection conditions by rule name. Requires a ``case_fatality_rate`` column."""
    length_rules = {
        rule: _longer_than(column, limit)
        for rule, (column, limit) in MAX_LENGTHS.items()
    }
    return {"rate_range": ~F.col("case_fatality_rate").between(0, 100), **length_rules}


def clean_reports(reports: DataFrame) -> DataFrame:
    """Drop reports with null keys, clean the rest, and add ``case_fatality_rate`` and ``is_anomaly``.

    This is deliberately a single projection: the rate and flag must use the original totals, not the cleaned ones.
    """
    return drop_null_keys(reports, PRIMARY_KEY).withColumns(
        {"case_fatality_rate": fatality_rate(), "is_anomaly": is_anomaly()}
        | {name: fill_label(name) for name in NAME_COLUMNS}
        | {name: fill_count(name) for name in DAILY_COUNT_COLUMNS}
        | {name: clamp_to_zero(name) for name in TOTAL_COLUMNS}
    )


def daily_counts(reports: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the key, state and daily counts from unvalidated reports, followed by ``extra_columns``.

    Null states and counts are filled, and columns are renamed to match the metric tables.
    """
    return reports.select(
        F.col("report_date").alias("metric_date"),
        "county_fips",
        fill_label("state_name").alias("state_name"),
        fill_count("positive_new_cases").cast("long").alias("new_cases"),
        fill_count("death_new_count").cast("long").alias("new_deaths"),
        *extra_columns,
    )


def staged_rows(raw: DataFrame) -> DataFrame:
    """Return the cleaned rows that pass the staging rules. Anomalies are flagged, not rejected."""
    return clean_reports(raw).filter(passes_rules(staging_rules()))


def latest_staged_date(raw: DataFrame) -> date | None:
    """Return the latest date in :func:`staged_rows`.

    This is usually the latest raw date, which only needs a single-column scan, so that date is checked first.
    """
    max_date = get_latest_date(raw, "report_date")
    if (
        max_date is None
        or not staged_rows(
            filter_dates(raw, "report_date", max_date, max_date)
        ).isEmpty()
    ):
        return max_date
    return get_latest_date(staged_rows(raw), "report_date")


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows with non-null keys that fail the staging rules.

    Original values are preserved, and the uncapped ``case_fatality_rate`` and rejection ``reasons`` are added.
    """
    rules = staging_rules()
    with_rate = drop_null_keys(raw, PRIMARY_KEY).withColumn(
        "case_fatality_rate", fatality_rate()
    )
    return check_constraints(with_rate.filter(~passes_rules(rules)), rules)


def surrogate_id() -> Column:
    """Generate a surrogate key. It needs no coordination between tasks, so it is not stable across reruns.

    The high bits are unique within the write that stores a month. The low 10 bits encode the month and wrap around
    after 85 years.
    """
    month_number = F.year("report_date") * 12 + F.month("report_date")
    return F.shiftleft(F.monotonically_increasing_id(), 10) + month_number.bitwiseAND(
        1023
    )


def with_lineage(staged: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    """Add the ``id`` and ``processed_at`` columns, and rename ``ingested_at`` to ``raw_ingested_at``."""
    with_audit_columns = staged.withColumns(
        {"id": surrogate_id(), "processed_at": audit_timestamp(processed_at)}
    )
    return with_audit_columns.withColumnRenamed("ingested_at", "raw_ingested_at")
