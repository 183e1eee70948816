"""Reports for the overview and national pages."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.functions.dates import date_literal
from panelmill.functions.display import format_count, growth_band, format_percent
from panelmill.operators.selection import filter_dates, filter_trailing_days

RECENT_DAYS = 30


def count_distinct_in_range(
    metrics_df: DataFrame, column: str, start: date, end: date
) -> Column:
    """Return a scalar subquery that counts a column's distinct values within a date range."""
    return (
        filter_dates(metrics_df, "metric_date", start, end)
        .agg(F.count_distinct(column))
        .scalar()
    )


def build_overview(
    national_df: DataFrame,
    states_df: DataFrame,
    counties_df: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Build one row with the available date bounds and the range's latest metrics and state and county counts.

    Hotspot counties are counted by name, so those that share a name count once.
    """
    date_in_range = F.when(
        F.col("metric_date").between(date_literal(start), date_literal(end)),
        F.col("metric_date"),
    )
    latest_df = national_df.agg(
        F.min("metric_date").alias("min_date"),
        F.max("metric_date").alias("max_date"),
        F.max(date_in_range).alias("latest_date"),
        F.max_by("new_cases_total", date_in_range).alias("latest_cases"),
        F.max_by("new_deaths_total", date_in_range).alias("latest_deaths"),
        F.max_by("data_quality_score", date_in_range).alias("quality_score"),
    )
    return latest_df.select(
        "*",
        count_distinct_in_range(states_df, "state_name", start, end).alias(
            "states_reporting"
        ),
        count_distinct_in_range(counties_df, "county_name", start, end).alias(
            "counties_tracked"
        ),
    )


def get_national_series(national_df: DataFrame, start: date, end: date) -> DataFrame:
    """Return the national metrics for a date range in date order, with a colour band for each day's growth rate."""
    series_df = filter_dates(national_df, "metric_date", start, end).select(
        "metric_date",
        "new_cases_total",
        "new_deaths_total",
        "cumulative_cases",
        "cumulative_deaths",
        "cases_7day_avg",
        "deaths_7day_avg",
        "cases_growth_rate",
        "avg_case_fatality_rate",
        "data_quality_score",
        "counties_reporting",
        "states_reporting",
        growth_band(F.col("cases_growth_rate")).alias("growth_band"),
    )
    return series_df.orderBy("metric_date")


def build_kpi_cards(national_df: DataFrame, start: date, end: date) -> DataFrame:
    """Return the five KPIs for the latest date in a range as display text, or no rows if the range has no data."""
    latest_df = (
        filter_dates(national_df, "metric_date", start, end)
        .orderBy(F.desc("metric_date"))
        .limit(1)
    )
    return latest_df.select(
        "metric_date",
        format_count("new_cases_total").alias("cases_text"),
        format_count("new_deaths_total").alias("deaths_text"),
        format_percent("cases_growth_rate", 1).alias("growth_text"),
        format_percent("avg_case_fatality_rate", 2).alias("rate_text"),
        format_percent(F.col("data_quality_score") * 100, 1).alias("quality_text"),
    )


def recent_trend(national_df: DataFrame, lookback_days: int = RECENT_DAYS) -> DataFrame:
    """Return new cases and their moving average for the latest date and the prior ``lookback_days``, in date order."""
    recent_df = filter_trailing_days(national_df, "metric_date", lookback_days)
    return recent_df.select("metric_date", "new_cases_total", "cases_7day_avg").orderBy(
        "metric_date"
    )
