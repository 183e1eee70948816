"""Policy impact on cases: a weekly comparison of treated and control states, before and after adoption."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmill.functions.dates import date_literal

BASE_WEEK = -1


def estimate_policy_impact(
    raw_df: DataFrame, treated_states: Sequence[str], start_date: date
) -> DataFrame:
    """Estimate the treated-to-control ``case_ratio`` and its ``log_std_error`` per ``week_no`` from ``start_date``.

    Uses difference-in-differences. A county's weekly level is its mean ``ln(1 + cases)``, and its change is measured
    against the week before ``start_date``. A state's change is the mean over its counties, each assigned to the state
    of its first report. Pre-treatment ratios near 1 indicate that the groups are comparable. Null and negative counts
    are excluded, as are weeks in which either group has no states.
    """
    week_no = (
        F.floor(F.datediff("report_date", date_literal(start_date)) / 7)
        .cast("int")
        .alias("week_no")
    )
    weekly = raw_df.filter("positive_new_cases >= 0").groupBy("county_fips", week_no)
    weekly = weekly.agg(
        F.avg(F.log1p("positive_new_cases")).alias("level"),
        F.min(F.struct("report_date", "state_name")).alias("first"),
    )
    county_window = Window.partitionBy("county_fips")
    base_level = F.max(F.when(F.col("week_no") == BASE_WEEK, F.col("level"))).over(
        county_window
    )
    state_name = F.min("first").over(county_window)["state_name"]
    change = F.col("level") - base_level
    county_changes_df = weekly.select(
        "week_no", state_name.alias("state_name"), change.alias("change")
    )
    county_changes_df = county_changes_df.filter(
        F.isnotnull("change") & (F.col("week_no") != BASE_WEEK)
    )
    state_changes_df = county_changes_df.groupBy("week_no", "state_name").agg(
        F.avg("change").alias("change")
    )

    def variance_of_mean(values: Column) -> Column:
        return F.try_divide(F.var_samp(values), F.count(values))

    is_treated = F.col("state_name").isin(list(treated_states))
    treated = F.when(is_treated, F.col("change"))
    control = F.when(~is_treated, F.col("change"))
    comparison_df = state_changes_df.groupBy("week_no").agg(
        F.count(treated).alias("treated_states"),
        F.count(control).alias("control_states"),
        F.exp(F.avg(treated) - F.avg(control)).alias("case_ratio"),
        F.sqrt(variance_of_mean(treated) + variance_of_mean(control)).alias(
            "log_std_error"
        ),
    )
    return comparison_df.filter("treated_states > 0 AND control_states > 0")
