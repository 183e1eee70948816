"""Case report schemas and table definitions for the raw, staging and metric layers."""

from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. If ``date_column`` is set, the table is partitioned by that column's calendar month."""

    name: str
    description: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    date_column: str | None = None


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to data types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


# Maps each required CSV header name to its report column.
FEED_HEADER = {
    "REPORT_DATE": "report_date",
    "COUNTY_FIPS_NUMBER": "county_fips",
    "COUNTY_NAME": "county_name",
    "PROVINCE_STATE_NAME": "state_name",
    "PEOPLE_POSITIVE_NEW_CASES_COUNT": "positive_new_cases",
    "PEOPLE_POSITIVE_CASES_COUNT": "positive_total",
    "PEOPLE_DEATH_NEW_COUNT": "death_new_count",
    "PEOPLE_DEATH_COUNT": "death_total",
    "DATA_SOURCE_NAME": "data_source",
}

REPORT_COLUMNS = {
    "report_date": "date",
    "county_fips": "string",
    "county_name": "string",
    "state_name": "string",
    "positive_new_cases": "int",
    "positive_total": "int",
    "death_new_count": "int",
    "death_total": "int",
    "data_source": "string",
}
RAW_COLUMNS = REPORT_COLUMNS | {"ingested_at": "timestamp_ntz"}
UPDATE_COLUMNS = {
    "update_id": "bigint",
    "load_id": "bigint",
    "received_at": "timestamp_ntz",
} | REPORT_COLUMNS
TEXT_COLUMNS = dict.fromkeys(REPORT_COLUMNS, "string")

PRIMARY_KEY = ("report_date", "county_fips")
# Key order for grouping and joins. Spark sorts on a prefix of the first column, and dates would cause many ties.
SORT_KEY = ("county_fips", "report_date")
NAME_COLUMNS = ("county_name", "state_name")
DAILY_COUNT_COLUMNS = ("positive_new_cases", "death_new_count")
TOTAL_COLUMNS = ("positive_total", "death_total")
NUMERIC_COLUMNS = (
    "positive_new_cases",
    "positive_total",
    "death_new_count",
    "death_total",
)
# Columns overwritten by a correction. Names and the ingestion timestamp keep their original values.
VALUE_COLUMNS = (*NUMERIC_COLUMNS, "data_source")

# The two update ids track which updates supplied a row's names and values, so an out-of-order update cannot
# overwrite them. Only the stream sets first_update_id: names written by a batch load are final.
RAW = Table(
    "raw",
    "Reports as loaded, one per date and county",
    RAW_COLUMNS | {"first_update_id": "bigint", "last_update_id": "bigint"},
    PRIMARY_KEY,
    "report_date",
)

STAGING = Table(
    "staging",
    "Cleaned reports with fatality rate and anomaly flag",
    {
        "id": "bigint",
        "report_date": "date",
        "county_fips": "string",
        "county_name": "string",
        "state_name": "string",
        "positive_new_cases": "int",
        "positive_total": "int",
        "death_new_count": "int",
        "death_total": "int",
        "case_fatality_rate": "double",
        "is_anomaly": "boolean",
        "data_source": "string",
        "processed_at": "timestamp_ntz",
        "raw_ingested_at": "timestamp_ntz",
    },
    PRIMARY_KEY,
    "report_date",
)

NATIONAL_METRICS = Table(
    "daily_national_metrics",
    "Nationwide sums, averages, growth, coverage and quality per day",
    {
        "metric_date": "date",
        "new_cases_total": "bigint",
        "new_deaths_total": "bigint",
        "cumulative_cases": "bigint",
        "cumulative_deaths": "bigint",
        "avg_case_fatality_rate": "double",
        "cases_7day_avg": "double",
        "deaths_7day_avg": "double",
        "cases_growth_rate": "double",
        "deaths_growth_rate": "double",
        "counties_reporting": "bigint",
        "states_reporting": "bigint",
        "data_quality_score": "double",
        "created_at": "timestamp_ntz",
    },
    ("metric_date",),
    "metric_date",
)

STATE_METRICS = Table(
    "state_metrics",
    "Sums, averages and ranks per day and state",
    {
        "metric_date": "date",
        "state_name": "string",
        "new_cases": "bigint",
        "new_deaths": "bigint",
        "cumulative_cases": "bigint",
        "cumulative_deaths": "bigint",
        "case_fatality_rate": "double",
        "cases_7day_avg": "double",
        "deaths_7day_avg": "double",
        "cases_rank": "int",
        "deaths_rank": "int",
        "counties_count": "bigint",
        "created_at": "timestamp_ntz",
    },
    ("metric_date", "state_name"),
    "metric_date",
)

COUNTY_METRICS = Table(
    "county_metrics",
    "Each day's counties with most new cases, with average and trend",
    {
        "metric_date": "date",
        "state_name": "string",
        "county_name": "string",
        "county_fips": "string",
        "new_cases": "bigint",
        "new_deaths": "bigint",
        "cumulative_cases": "bigint",
        "cumulative_deaths": "bigint",
        "case_fatality_rate": "double",
        "cases_7day_avg": "double",
        "trend_direction": "string",
        "created_at": "timestamp_ntz",
    },
    ("metric_date", "county_fips"),
    "metric_date",
)

METRIC_TABLES = (NATIONAL_METRICS, STATE_METRICS, COUNTY_METRICS)
LAYER_TABLES = (RAW, STAGING, *METRIC_TABLES)
