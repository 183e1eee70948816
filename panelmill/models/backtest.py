"""Backtesting utilities for the week-ahead models. Weeks count back from a cutoff one week before the latest date.

Week 0 ends on the cutoff and is the prediction input. Week -1 is the holdout period. Weeks 1 and up form the
training set, because their labels, taken from the following week, were known by the cutoff.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmill.errors import NotEnoughHistoryError
from panelmill.functions.cleaning import fill_count
from panelmill.functions.dates import date_literal
from panelmill.operators.selection import get_latest_date
from panelmill.schema import PRIMARY_KEY

WEEK_DAYS = 7
# Distributed floating-point sums vary slightly between runs. Rounding predictions keeps them reproducible.
PREDICTION_DECIMALS = 6


def county_days(raw: DataFrame) -> DataFrame:
    """Return each report's ``new_cases`` (0 if null), ``week`` index and ``age`` in days at the end of that week."""
    cutoff = F.date_sub(date_literal(get_latest_date(raw, "report_date")), WEEK_DAYS)
    days_before_cutoff = F.datediff(cutoff, "report_date")
    return raw.select(
        *PRIMARY_KEY,
        "state_name",
        fill_count("positive_new_cases").cast("long").alias("new_cases"),
        F.floor(days_before_cutoff / WEEK_DAYS).alias("week"),
        F.pmod(days_before_cutoff, WEEK_DAYS).alias("age"),
    )


def require_history(train_df: DataFrame) -> DataFrame:
    """Return ``train_df`` unchanged, or raise :class:`NotEnoughHistoryError` if it is empty."""
    if train_df.isEmpty():
        raise NotEnoughHistoryError(
            "to learn from, a county must have reported in two weeks before the last one"
        )
    return train_df


def lag_weeks(column: str, weeks: int) -> Column:
    """Lag ``column`` by ``weeks`` over county-week rows, or lead if negative. Returns null if that week is missing."""
    return F.first(column).over(
        Window.partitionBy("county_fips").orderBy("week").rangeBetween(weeks, weeks)
    )


def feature_vector(*features: Column) -> Column:
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")
