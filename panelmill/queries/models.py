"""Queries that fit statistical models to the raw reports or the daily loads."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from panelmill.models import (
    clusters,
    early_warning,
    forecast,
    growth,
    imputation,
    nowcast,
    outliers,
    policy,
    reproduction,
)
from panelmill.operators.selection import get_latest_date
from panelmill.queries.common import create_empty_warehouse, raw_reports
from panelmill.sources.inputs import read_input

TREATED_STATES = ("Kelmarra", "Dunvessa", "Tessomar", "Évrasca")
POLICY_START = date(2024, 1, 15)
HELD_OUT_DAYS_BACK = (20, 30, 40)


def impute_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute new cases for each county's missing days from its baseline level and its state's daily pattern."""
    return imputation.impute_missing_days(raw_reports(spark, data_dir))


def county_growth_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each county's exponential growth over the last four weeks, a more stable signal than its trend label."""
    return growth.fit_county_growth(raw_reports(spark, data_dir))


def death_lag_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's case-to-death lag in days and its deaths per case."""
    return growth.fit_death_lag(raw_reports(spark, data_dir))


def county_case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier weeks and return each county's forecast and actual cases for the last week of data."""
    return forecast.forecast_cases(raw_reports(spark, data_dir))


def hotspot_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's predicted risk of reaching the top 100 in the last week of data, and the actual outcome."""
    return early_warning.hotspot_risk(raw_reports(spark, data_dir))


def county_curve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group counties into five clusters by case curve shape, independent of scale."""
    return clusters.cluster_counties(
        create_empty_warehouse(spark), raw_reports(spark, data_dir)
    )


def unusual_report_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score reports as outliers within their county, labeling backlogs, placeholder totals and large corrections."""
    return outliers.score_reports(raw_reports(spark, data_dir))


def state_reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effective reproduction number per state and day over a seven-day sliding window."""
    return reproduction.estimate_reproduction_numbers(raw_reports(spark, data_dir))


def late_report_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast each state's last seven days to correct for reporting delay, as of the latest and backtest dates."""
    updates_df = read_input(spark, data_dir, "daily_loads")
    latest_date = (
        get_latest_date(nowcast.select_valid_counts(updates_df), "received_on")
        or date.max
    )
    return nowcast.backtest_nowcast(
        updates_df,
        latest_date,
        [latest_date - timedelta(days=days) for days in HELD_OUT_DAYS_BACK],
    )


def policy_impact_study(
    spark: SparkSession,
    data_dir: str,
    treated_states: Sequence[str] = TREATED_STATES,
    start_date: date = POLICY_START,
) -> DataFrame:
    """Estimate a policy's weekly effect on cases by difference-in-differences, with all other states as controls."""
    return policy.estimate_policy_impact(
        raw_reports(spark, data_dir), treated_states, start_date
    )
