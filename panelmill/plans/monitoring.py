"""Monitoring of the stored reports: completeness, consistency, accuracy and timeliness.

The raw table has one row per county and date, so county window partitions are bounded by the number of dates.
States and sources can be heavily skewed, so they are only windowed after aggregation.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelmill.functions.arithmetic import percent, sum_or_zero
from panelmill.functions.cleaning import (
    anomaly_reason,
    fill_count,
    fill_label,
    is_anomaly,
)
from panelmill.functions.dates import month_of
from panelmill.operators.constraints import passes_rules
from panelmill.operators.panel import fill_calendar
from panelmill.operators.ranking import rank_from_counts
from panelmill.operators.selection import latest
from panelmill.plans.metrics import HOTSPOT_RANKS
from panelmill.plans.quality import MAX_ANOMALY_PCT
from panelmill.plans.staging import clean_reports, staging_rules
from panelmill.schema import (
    DAILY_COUNT_COLUMNS,
    PRIMARY_KEY,
    NUMERIC_COLUMNS,
    RAW,
    TOTAL_COLUMNS,
    Table,
)

# Maps each measure to its daily count and cumulative total columns.
MEASURES = {
    "cases": ("positive_new_cases", "positive_total"),
    "deaths": ("death_new_count", "death_total"),
}


def _county_window() -> WindowSpec:
    return Window.partitionBy("county_fips").orderBy("report_date")


def reporting_gaps(raw: DataFrame) -> DataFrame:
    """Find date ranges with no reports, from each county's first report through the table's latest date."""
    with_next_date = raw.withColumn(
        "next_date", F.lead("report_date").over(_county_window())
    )
    gap_end = F.coalesce(F.date_sub("next_date", 1), latest(raw, "report_date"))
    gaps = with_next_date.withColumn("gap_end", gap_end).filter(
        F.col("gap_end") > F.col("report_date")
    )
    return gaps.select(
        "county_fips",
        F.date_add("report_date", 1).alias("gap_start"),
        "gap_end",
        F.datediff("gap_end", "report_date").alias("missing_days"),
        "state_name",
        F.isnull("next_date").alias("still_open"),
    )


def daily_completeness(raw: DataFrame) -> DataFrame:
    """Count expected and reporting counties per state and calendar day, with reported and forward-filled case totals.

    A county is expected from its first report onward, in that report's state. ``carried_total`` forward-fills the
    totals of non-reporting counties. It is a running sum of deltas, which avoids building a county-by-day grid.
    """
    county_window = _county_window()
    previous_total = F.last("positive_total", ignorenulls=True).over(
        county_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    reports = raw.select(
        F.first("state_name").over(county_window).alias("state_name"),
        F.col("report_date").alias("metric_date"),
        "positive_total",
        (F.row_number().over(county_window) == 1).alias("is_first"),
        (F.col("positive_total").cast("long") - fill_count(previous_total)).alias(
            "total_change"
        ),
    )
    state_totals = reports.groupBy("state_name", "metric_date").agg(
        F.count_if("is_first").alias("joined"),
        F.count("*").alias("reporting_counties"),
        F.sum("positive_total").alias("reported_total"),
        F.sum("total_change").alias("total_change"),
    )
    calendar = fill_calendar(
        state_totals, "metric_date", ["state_name"], through=latest(raw, "report_date")
    ).fillna(0)
    running_window = Window.partitionBy("state_name").orderBy("metric_date")
    expected_counties = F.sum("joined").over(running_window)
    return calendar.select(
        "state_name",
        "metric_date",
        expected_counties.alias("expected_counties"),
        "reporting_counties",
        (F.col("reporting_counties") / expected_counties).alias("completeness"),
        "reported_total",
        F.sum("total_change").over(running_window).alias("carried_total"),
    )


def count_total_mismatches(raw: DataFrame) -> DataFrame:
    """Find measures whose daily count differs from the change in their total since the previous calendar day."""
    county_window = _county_window()
    comparisons = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.col(count_column).cast("long").alias("daily_count"),
            (
                F.col(total_column).cast("long")
                - F.lag(total_column).over(county_window)
            ).alias("total_change"),
        )
        for measure, (count_column, total_column) in MEASURES.items()
    )
    days_since_previous = F.datediff(
        "report_date", F.lag("report_date").over(county_window)
    )
    return (
        raw.select(
            *PRIMARY_KEY,
            F.when(days_since_previous == 1, F.array(*comparisons)).alias("compared"),
        )
        .select(*PRIMARY_KEY, F.inline("compared"))
        .withColumn("difference", F.col("daily_count") - F.col("total_change"))
        .filter("difference <> 0")
        .withColumn("total_fell", F.col("total_change") < 0)
    )


def anomalies_with_context(raw: DataFrame) -> DataFrame:
    """Return anomalous reports with their ``reason`` and the county's most recent prior report with valid totals."""
    is_valid = (
        F.isnull("reason") & F.isnotnull("positive_total") & F.isnotnull("death_total")
    )
    preceding_window = _county_window().rowsBetween(Window.unboundedPreceding, -1)
    context_columns = {
        "sound_date": "report_date",
        "sound_cases": "positive_total",
        "sound_deaths": "death_total",
    }
    last_valid_values = {
        name: F.last(F.when(is_valid, F.col(column)), ignorenulls=True).over(
            preceding_window
        )
        for name, column in context_columns.items()
    }
    classified = raw.select(
        *PRIMARY_KEY, "state_name", *TOTAL_COLUMNS, anomaly_reason().alias("reason")
    )
    return classified.withColumns(last_valid_values).filter(F.isnotnull("reason"))


def source_quality_trend(
    raw: DataFrame, max_anomaly_pct: float = MAX_ANOMALY_PCT
) -> DataFrame:
    """Summarize each source's coverage, missing values, corrections and anomalies, month over month."""
    is_incomplete = F.expr(" OR ".join(f"{name} IS NULL" for name in NUMERIC_COLUMNS))
    source = fill_label("data_source").alias("data_source")
    monthly_stats = raw.groupBy(
        month_of("report_date").alias("month_start"), source
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("county_fips").alias("counties"),
        F.count_if(is_incomplete).alias("incomplete_rows"),
        F.count_if(F.least(*DAILY_COUNT_COLUMNS) < 0).alias("corrections"),
        percent(F.count_if(is_anomaly()), F.count("*")).alias("anomaly_pct"),
    )
    month_number = F.year("month_start") * 12 + F.month("month_start")
    previous_month_window = (
        Window.partitionBy("data_source").orderBy(month_number).rangeBetween(-1, -1)
    )
    return monthly_stats.withColumns(
        {
            "high_anomaly_rate": F.col("anomaly_pct") > max_anomaly_pct,
            "previous_anomaly_pct": F.first("anomaly_pct").over(previous_month_window),
            "previous_counties": F.first("counties").over(previous_month_window),
        }
    )


def load_delays(raw: DataFrame) -> DataFrame:
    """Compute the exact distribution of days from report date to first load, per state and month.

    Percentiles come from a histogram of delays, which avoids sorting or buffering all of a state's rows.
    """
    group_keys = ["state_name", "month_start"]
    load_date = F.to_date("ingested_at")
    histogram = raw.groupBy(
        "state_name",
        month_of("report_date").alias("month_start"),
        F.datediff(load_date, "report_date").alias("delay"),
    ).agg(
        F.count("*").alias("reports"),
        F.count_if(load_date > F.last_day("report_date")).alias("after_month_end"),
    )
    group_window = Window.partitionBy(*group_keys)
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("reports").over(group_window.orderBy("delay")),
            "in_group": F.sum("reports").over(group_window),
        }
    )

    def percentile(pct: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("in_group") * pct, F.col("delay"))
        )

    return cumulative.groupBy(*group_keys).agg(
        F.sum("reports").alias("row_count"),
        (F.sum(F.col("delay") * F.col("reports")) / F.sum("reports")).alias(
            "mean_delay"
        ),
        percentile(50).alias("median_delay"),
        percentile(90).alias("p90_delay"),
        percentile(99).alias("p99_delay"),
        F.max("delay").alias("max_delay"),
        F.sum("after_month_end").alias("after_month_end"),
    )


def layer_reconciliation(raw: DataFrame, k: int = HOTSPOT_RANKS) -> DataFrame:
    """Reconcile daily row counts and new cases across raw, staging and the top ``k`` counties in a single scan."""
    histogram = (
        clean_reports(raw)
        .groupBy("report_date", "positive_new_cases")
        .agg(
            F.count("*").alias("raw"),
            F.count_if(passes_rules(staging_rules())).alias("staged"),
        )
    )
    rank = rank_from_counts("report_date", "positive_new_cases", "staged")
    layers = ("raw", "staged", "hotspot")
    layer_totals = (
        histogram.withColumn("hotspot", F.when(rank <= k, F.col("staged")))
        .groupBy("report_date")
        .agg(
            *(sum_or_zero(layer).alias(f"{layer}_rows") for layer in layers),
            *(
                sum_or_zero(F.col(layer) * F.col("positive_new_cases")).alias(
                    f"{layer}_cases"
                )
                for layer in layers
            ),
        )
    )
    staged_cases = F.col("staged_cases")
    return layer_totals.withColumn(
        "hotspot_share", F.when(staged_cases > 0, F.col("hotspot_cases") / staged_cases)
    )


def table_inventory(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """List each table's description, latest date, row count and lag in days behind the raw table."""
    summaries = (
        df.agg(
            F.lit(table.name).alias("table_name"),
            F.lit(table.description).alias("description"),
            F.max(table.date_column).alias("latest_date"),
            F.count("*").alias("row_count"),
        )
        for table, df in tables.items()
    )
    raw_latest = F.max(
        F.when(F.col("table_name") == RAW.name, F.col("latest_date"))
    ).over(Window.partitionBy())
    return reduce(DataFrame.unionByName, summaries).withColumn(
        "days_behind_raw", F.datediff(raw_latest, "latest_date")
    )
