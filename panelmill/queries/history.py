"""Trend, rollup, monitoring and lineage queries over the full history of raw reports."""

from pyspark.sql import DataFrame, SparkSession

from panelmill.plans import identity, monitoring, revisions, rollups, trends
from panelmill.queries.common import raw_reports, report_updates


def county_trends_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average, growth, trend and rank per county and day, without resetting at month boundaries."""
    return trends.county_trends(raw_reports(spark, data_dir))


def hotspot_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each county's streaks of consecutive days in the top 100."""
    return trends.hotspot_streaks(raw_reports(spark, data_dir))


def state_calendar_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's rolling 7-day average and week-over-week growth, counting missing days as 0."""
    return trends.state_calendar_averages(raw_reports(spark, data_dir))


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each state's weekly cases, deaths, end-of-week total, growth and rank change."""
    return rollups.weekly_summary(raw_reports(spark, data_dir))


def monthly_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly counts, month-end totals and the pooled fatality rate at county, state and national level."""
    return rollups.monthly_rollup(raw_reports(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each county's daily reporting, including ongoing gaps."""
    return monitoring.reporting_gaps(raw_reports(spark, data_dir))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing counties per state and day, and measure the resulting undercount in the state's case total."""
    return monitoring.daily_completeness(raw_reports(spark, data_dir))


def count_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a county's daily count does not match the change in its cumulative total."""
    return monitoring.count_total_mismatches(raw_reports(spark, data_dir))


def anomaly_review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous reports for review, each with its reason and the county's last valid totals."""
    return monitoring.anomalies_with_context(raw_reports(spark, data_dir))


def source_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize anomalies, missing values, corrections and coverage by source and month."""
    return monitoring.source_quality_trend(raw_reports(spark, data_dir))


def load_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion latency in days by state and month."""
    return monitoring.load_delays(raw_reports(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and new cases excluded each day by staging and by the top-100 filter."""
    return monitoring.layer_reconciliation(raw_reports(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each corrected county-day record, with its validity period."""
    return revisions.revision_history(
        raw_reports(spark, data_dir), report_updates(spark, data_dir)
    )


def national_cases_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's national case count as of each delivery date, reflecting late and corrected reports."""
    return revisions.cases_as_known(
        raw_reports(spark, data_dir), report_updates(spark, data_dir)
    )


def backdated_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's daily cases with negative corrections subtracted from the preceding days."""
    return trends.backdate_corrections(raw_reports(spark, data_dir))


def county_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county and state names reported for each FIPS code, with the dates they were used."""
    return identity.name_history(raw_reports(spark, data_dir))
