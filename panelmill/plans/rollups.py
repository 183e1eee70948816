"""Daily, weekly and monthly summaries of raw reports.

Daily counts are additive across days and counties. Cumulative totals are additive across counties only, so each
period uses a county's closing total: the last one it reported in that period.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmill.execution import materialize
from panelmill.functions.arithmetic import percent, percent_change, sum_or_zero
from panelmill.functions.cleaning import clamp_to_zero
from panelmill.functions.dates import month_of, week_of
from panelmill.session import session_defaults

# Keep input splits small, since each task holds every distinct county and month of its split in memory.
_COUNT_SCAN_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}


def _summed_counts() -> list[Column]:
    return [
        sum_or_zero("positive_new_cases").alias("new_cases"),
        sum_or_zero("death_new_count").alias("new_deaths"),
    ]


def _closing_total(total_column: str) -> Column:
    return clamp_to_zero(
        F.max_by(total_column, F.when(F.isnotnull(total_column), F.col("report_date")))
    )


def state_daily_totals(raw: DataFrame) -> DataFrame:
    """Aggregate new cases, new deaths and reporting counties per date and state."""
    by_state = raw.groupBy(F.col("report_date").alias("metric_date"), "state_name")
    return by_state.agg(*_summed_counts(), F.count("*").alias("counties_count"))


def weekly_summary(raw: DataFrame) -> DataFrame:
    """Summarize each state by week (Monday to Sunday), with its rank and week-over-week changes."""
    county_totals = raw.groupBy(
        week_of("report_date").alias("week_start_date"), "state_name", "county_fips"
    ).agg(
        *_summed_counts(),
        _closing_total("positive_total").alias("closing_cases"),
        # A weekday bitmask lets the state aggregation count distinct dates without a second pass.
        F.expr("bit_or(shiftleft(1, weekday(report_date)))").alias("weekdays"),
    )
    state_totals = county_totals.groupBy("week_start_date", "state_name").agg(
        F.bit_count(F.bit_or("weekdays")).alias("days_reported"),
        *(
            F.sum(name).alias(name)
            for name in ("new_cases", "new_deaths", "closing_cases")
        ),
    )
    rank = F.rank().over(
        Window.partitionBy("week_start_date").orderBy(F.desc("new_cases"))
    )
    previous_week_window = (
        Window.partitionBy("state_name")
        .orderBy(F.unix_date("week_start_date"))
        .rangeBetween(-7, -7)
    )
    return state_totals.withColumn("cases_rank", rank).withColumns(
        {
            "growth_rate": percent_change(
                F.col("new_cases"), F.first("new_cases").over(previous_week_window)
            ),
            "rank_gain": F.first("cases_rank").over(previous_week_window)
            - F.col("cases_rank"),
        }
    )


def monthly_rollup(raw: DataFrame) -> DataFrame:
    """Roll up monthly metrics at county, state and national level, identified by ``scope``.

    A county is assigned to the state in its last report of the month. ``pooled_rate`` is closing deaths over closing
    cases, so unlike the mean rate in the metric tables it weights counties by case count.
    """
    county_totals = raw.groupBy(
        month_of("report_date").alias("month_start"), "county_fips"
    ).agg(
        F.max_by("state_name", "report_date").alias("state_name"),
        *_summed_counts(),
        _closing_total("positive_total").alias("closing_cases"),
        _closing_total("death_total").alias("closing_deaths"),
    )
    group_keys = ["month_start", "state_name", "county_fips"]
    metric_columns = ["new_cases", "new_deaths", "closing_cases", "closing_deaths"]
    scope = F.when(F.grouping("county_fips") == 0, "county").when(
        F.grouping("state_name") == 0, "state"
    )
    rollup = county_totals.groupingSets(
        [group_keys, group_keys[:2], group_keys[:1]], *group_keys
    ).agg(
        scope.otherwise("nation").alias("scope"),
        F.count("*").alias("counties"),
        *(F.sum(name).alias(name) for name in metric_columns),
    )
    return rollup.select(
        "scope",
        "month_start",
        F.coalesce("county_fips", "state_name", F.lit("all")).alias("entity"),
        "state_name",
        "counties",
        *metric_columns,
        percent(F.col("closing_deaths"), F.col("closing_cases")).alias("pooled_rate"),
    )


def partition_report(df: DataFrame) -> DataFrame:
    """Return the label, half-open bounds, size and date range of each non-empty month. Counts are computed eagerly."""
    monthly_stats = df.groupBy(month_of("report_date").alias("month_start")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("county_fips").alias("counties"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
    )
    with session_defaults(df.sparkSession, _COUNT_SCAN_CONF):
        monthly_stats = materialize(monthly_stats)
    return monthly_stats.select(
        F.date_format("month_start", "yyyy_MM").alias("partition_label"),
        "month_start",
        F.add_months("month_start", 1).alias("next_month_start"),
        "row_count",
        "counties",
        "first_date",
        "last_date",
    )
