"""Time series over the full raw history. Unlike the metric tables, these do not reset at month boundaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmill.functions.arithmetic import percent_change, sum_or_zero
from panelmill.functions.cleaning import clamp_to_zero, fill_count
from panelmill.functions.series import (
    growth_rate,
    moving_average,
    series_window,
    trend_direction,
)
from panelmill.operators.panel import fill_calendar, assign_run_ids
from panelmill.operators.ranking import add_daily_rank, top_k_per_day
from panelmill.operators.selection import latest
from panelmill.plans.metrics import HOTSPOT_RANKS


def county_cases(raw: DataFrame) -> DataFrame:
    """Select ``metric_date``, ``county_fips`` and ``new_cases`` from each report, filling null counts with 0."""
    new_cases = fill_count("positive_new_cases").cast("long")
    return raw.select(
        F.col("report_date").alias("metric_date"),
        "county_fips",
        new_cases.alias("new_cases"),
    )


def county_trends(raw: DataFrame) -> DataFrame:
    """Compute the moving average, growth rate, trend and daily rank for each county and report date."""
    county_window = series_window("metric_date", "county_fips", scope="continuous")
    return add_daily_rank(
        county_cases(raw), "metric_date", "new_cases", "cases_rank"
    ).select(
        "metric_date",
        "county_fips",
        "new_cases",
        moving_average("new_cases", county_window).alias("cases_7day_avg"),
        growth_rate("new_cases", county_window).alias("growth_rate"),
        trend_direction("new_cases", county_window).alias("trend_direction"),
        F.col("cases_rank").cast("int"),
    )


def backdate_corrections(raw: DataFrame) -> DataFrame:
    """Return each county's daily cases with a non-negative ``adjusted_cases`` column.

    A negative count retracts previously reported cases. It is subtracted from the preceding days, most recent
    first, so each county's total is preserved unless that total is itself negative.
    """
    asc_window = Window.partitionBy("county_fips").orderBy("metric_date")
    desc_window = Window.partitionBy("county_fips").orderBy(F.desc("metric_date"))
    return (
        county_cases(raw)
        .withColumn("so_far", F.sum("new_cases").over(asc_window))
        .withColumn("never_withdrawn", clamp_to_zero(F.min("so_far").over(desc_window)))
        .withColumn(
            "adjusted_cases",
            F.col("never_withdrawn")
            - F.lead("never_withdrawn", 1, 0).over(desc_window),
        )
        .drop("so_far", "never_withdrawn")
    )


def hotspot_streaks(raw: DataFrame, k: int = HOTSPOT_RANKS) -> DataFrame:
    """Find each county's streaks of consecutive days in the top ``k``. Tied peaks resolve to the earliest date."""
    hotspots = top_k_per_day(county_cases(raw), "metric_date", "new_cases", k)
    streaks = (
        assign_run_ids(hotspots, "metric_date", "county_fips")
        .groupBy("county_fips", "run")
        .agg(
            F.min("metric_date").alias("start_date"),
            F.max("metric_date").alias("end_date"),
            F.count("*").cast("int").alias("day_count"),
            F.sum("new_cases").alias("total_cases"),
            F.max("new_cases").alias("peak_cases"),
            F.min_by("metric_date", F.struct(-F.col("new_cases"), "metric_date")).alias(
                "peak_date"
            ),
        )
    )
    return streaks.drop("run").withColumn(
        "ongoing", F.col("end_date") == latest(raw, "report_date")
    )


def state_calendar_averages(raw: DataFrame) -> DataFrame:
    """Compute each state's rolling 7-day sum, average and week-over-week growth, counting missing days as 0."""
    daily_cases = raw.groupBy(
        "state_name", F.col("report_date").alias("metric_date")
    ).agg(sum_or_zero("positive_new_cases").alias("reported_cases"))
    state_window = Window.partitionBy("state_name").orderBy("metric_date")
    rolling_window = state_window.rowsBetween(-6, 0)
    rolling_totals = fill_calendar(daily_cases, "metric_date", ["state_name"]).select(
        "state_name",
        "metric_date",
        F.isnotnull("reported_cases").alias("reported"),
        fill_count("reported_cases").alias("new_cases"),
        fill_count(F.sum("reported_cases").over(rolling_window)).alias("week_cases"),
        F.count("reported_cases")
        .over(rolling_window)
        .cast("int")
        .alias("days_reported"),
    )
    return rolling_totals.withColumns(
        {
            "daily_avg": F.col("week_cases") / 7,
            "weekly_growth": percent_change(
                F.col("week_cases"), F.lag("week_cases", 7).over(state_window)
            ),
        }
    )
