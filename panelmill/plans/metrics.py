"""National, state and county metrics computed from staged rows.

State and national fatality rates are the unweighted mean of the rounded county rates, not total deaths divided
by total cases. Rows flagged as anomalies are included unless ``exclude_anomalies`` is set.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmill.functions.arithmetic import rounded_ratio, to_hundredths, sum_or_zero
from panelmill.functions.series import Scope, growth_rate, moving_average, series_period
from panelmill.operators.panel import Panel, top_k_with_trend

# A county is a hotspot on a day if fewer than this many counties have more new cases.
HOTSPOT_RANKS = 100
COUNTY_PANEL = Panel(
    date="report_date", entity="county_fips", measure="positive_new_cases"
)

# Maps each summed metric to its source column in staging.
_SUMS = {
    "new_cases": "positive_new_cases",
    "new_deaths": "death_new_count",
    "cumulative_cases": "positive_total",
    "cumulative_deaths": "death_total",
}


def daily_totals(staged: DataFrame, exclude_anomalies: bool = False) -> DataFrame:
    """Pre-aggregate additive totals per date and state for validation, state metrics and national metrics.

    Staging has one row per county and day, so a row count gives distinct counties without shuffling their codes.
    """
    is_included = ~F.col("is_anomaly") if exclude_anomalies else F.lit(True)
    measures = {name: F.col(column) for name, column in _SUMS.items()}
    measures["rate_hundredths"] = to_hundredths(F.col("case_fatality_rate"))
    return staged.groupBy(F.col("report_date").alias("metric_date"), "state_name").agg(
        *(
            sum_or_zero(F.when(is_included, measure)).alias(name)
            for name, measure in measures.items()
        ),
        F.count_if(is_included).alias("summed_counties"),
        F.count("*").alias("counties"),
        F.count_if("is_anomaly").alias("anomalies"),
        F.count_if(F.col("death_total") > F.col("positive_total")).alias(
            "inconsistent_rows"
        ),
    )


def _repartition_by_period(totals: DataFrame, scope: Scope) -> DataFrame:
    """Repartition the daily state totals by period so that later aggregations and windows need no shuffle."""
    return totals.withColumn("period", series_period("metric_date", scope)).repartition(
        "period"
    )


def _mean_rate() -> Column:
    county_count = F.col("summed_counties")
    return F.when(
        county_count > 0, rounded_ratio(F.col("rate_hundredths"), county_count * 100)
    )


def national_metrics(totals: DataFrame, scope: Scope = "month") -> DataFrame:
    """Compute national sums, averages, growth, coverage and quality per date from :func:`daily_totals`.

    The quality score is the share of non-anomalous rows. It uses all rows even if the sums exclude anomalies.
    """
    additive_columns = (
        name for name in totals.columns if name not in ("metric_date", "state_name")
    )
    by_day = _repartition_by_period(totals, scope).groupBy("period", "metric_date")
    national_totals = by_day.agg(
        *(F.sum(name).alias(name) for name in additive_columns),
        F.count("*").alias("states_reporting"),
    )
    period_window = Window.partitionBy("period").orderBy("metric_date")
    return national_totals.select(
        "metric_date",
        F.col("new_cases").alias("new_cases_total"),
        F.col("new_deaths").alias("new_deaths_total"),
        "cumulative_cases",
        "cumulative_deaths",
        _mean_rate().alias("avg_case_fatality_rate"),
        moving_average("new_cases", period_window).alias("cases_7day_avg"),
        moving_average("new_deaths", period_window).alias("deaths_7day_avg"),
        growth_rate("new_cases", period_window).alias("cases_growth_rate"),
        growth_rate("new_deaths", period_window).alias("deaths_growth_rate"),
        F.col("counties").alias("counties_reporting"),
        "states_reporting",
        rounded_ratio(F.col("counties") - F.col("anomalies"), F.col("counties")).alias(
            "data_quality_score"
        ),
        "anomalies",
    )


def state_metrics(totals: DataFrame, scope: Scope = "month") -> DataFrame:
    """Compute sums, averages and daily state rankings per date and state from :func:`daily_totals`."""
    state_window = Window.partitionBy("period", "state_name").orderBy("metric_date")
    date_window = Window.partitionBy("period", "metric_date")
    return _repartition_by_period(totals, scope).select(
        "metric_date",
        "state_name",
        *_SUMS,
        _mean_rate().alias("case_fatality_rate"),
        moving_average("new_cases", state_window).alias("cases_7day_avg"),
        moving_average("new_deaths", state_window).alias("deaths_7day_avg"),
        F.rank().over(date_window.orderBy(F.desc("new_cases"))).alias("cases_rank"),
        F.rank().over(date_window.orderBy(F.desc("new_deaths"))).alias("deaths_rank"),
        F.col("counties").alias("counties_count"),
    )


def county_metrics(
    staged: DataFrame,
    k: int = HOTSPOT_RANKS,
    scope: Scope = "month",
    since: date | None = None,
) -> DataFrame:
    """Return each day's top ``k`` counties by new cases, including ties, with trends. Start at ``since`` if given."""
    return top_k_with_trend(staged, COUNTY_PANEL, k, scope, since).select(
        F.col("report_date").alias("metric_date"),
        "state_name",
        "county_name",
        "county_fips",
        *(F.col(column).cast("long").alias(name) for name, column in _SUMS.items()),
        "case_fatality_rate",
        F.col("moving_avg").alias("cases_7day_avg"),
        "trend_direction",
    )
