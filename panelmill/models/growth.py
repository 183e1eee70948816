"""Closed-form least-squares fits, computed in one pass with Spark's regression aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmill.functions.arithmetic import sum_or_zero
from panelmill.functions.dates import date_literal
from panelmill.operators.selection import get_latest_date

# Correlations within this tolerance of a state's maximum are ties, so floating-point error cannot decide the lag.
CORRELATION_TOLERANCE = 1e-9


def fit_county_growth(
    raw: DataFrame, lookback_days: int = 28, min_points: int = 7, horizon: int = 7
) -> DataFrame:
    """Fit exponential growth to each county's new cases in the table's last ``lookback_days`` days.

    ``daily_factor`` is 1 for a flat series. ``fitted_level`` is the fit on the latest date and ``projected_level``
    the fit ``horizon`` days later, both expressed as ``1 + cases``. Missing days and negative counts are excluded.
    """
    latest_date = date_literal(get_latest_date(raw, "report_date"))
    recent = raw.filter(
        (F.col("report_date") > F.date_sub(latest_date, lookback_days))
        & (F.col("positive_new_cases") >= 0)
    )
    log_cases = F.log1p("positive_new_cases")
    day_offset = F.datediff("report_date", latest_date)
    fits = recent.groupBy("county_fips").agg(
        F.count("*").cast("int").alias("points"),
        F.regr_slope(log_cases, day_offset).alias("slope"),
        F.regr_intercept(log_cases, day_offset).alias("intercept"),
    )
    return fits.filter(F.col("points") >= min_points).select(
        "county_fips",
        "points",
        F.exp("slope").alias("daily_factor"),
        F.exp("intercept").alias("fitted_level"),
        F.exp(F.col("intercept") + F.col("slope") * horizon).alias("projected_level"),
    )


def fit_death_lag(raw: DataFrame, max_lag: int = 28, min_pairs: int = 30) -> DataFrame:
    """Estimate each state's lag in days from cases to deaths, and its deaths per case.

    Selects the shortest lag with the highest Pearson correlation, among lags with at least ``min_pairs`` pairs of
    days where neither series is constant.
    """
    daily_totals = raw.groupBy("state_name", "report_date").agg(
        sum_or_zero("positive_new_cases").alias("cases"),
        sum_or_zero("death_new_count").alias("deaths"),
    )
    lookback_window = (
        Window.partitionBy("state_name")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(-max_lag, 0)
    )
    lagged_cases = F.collect_list(
        F.struct(F.col("report_date").alias("case_date"), "cases")
    ).over(lookback_window)
    pairs = daily_totals.withColumn("earlier", lagged_cases).select(
        "state_name", "report_date", "deaths", F.inline("earlier")
    )
    # Spark's built-in corr raises an error on a constant series in ANSI mode.
    correlation = F.try_divide(
        F.covar_pop("deaths", "cases"), F.stddev_pop("deaths") * F.stddev_pop("cases")
    )
    lag_stats = pairs.groupBy(
        "state_name", F.datediff("report_date", "case_date").alias("lag_days")
    ).agg(
        F.count("*").cast("int").alias("pairs"),
        correlation.alias("correlation"),
        F.regr_slope("deaths", "cases").alias("deaths_per_case"),
        ((F.min("cases") < F.max("cases")) & (F.min("deaths") < F.max("deaths"))).alias(
            "both_vary"
        ),
    )
    return (
        lag_stats.filter(F.col("both_vary") & (F.col("pairs") >= min_pairs))
        .withColumn(
            "highest", F.max("correlation").over(Window.partitionBy("state_name"))
        )
        .filter(F.col("correlation") >= F.col("highest") - CORRELATION_TOLERANCE)
        .groupBy("state_name")
        .agg(
            F.min(
                F.struct("lag_days", "pairs", "correlation", "deaths_per_case")
            ).alias("best")
        )
        .select("state_name", "best.*")
    )
