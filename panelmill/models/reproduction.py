"""The effective reproduction number: the average number of secondary cases per case. Above 1, an outbreak grows.

Uses the method of Cori, Ferguson, Fraser and Cauchemez, "A new framework and software to estimate time-varying
reproduction numbers during epidemics" (American Journal of Epidemiology, 2013).
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmill.functions.cleaning import clamp_to_zero
from panelmill.operators.panel import fill_calendar

# Gamma prior from the paper, with a mean and standard deviation of 5.
PRIOR_SHAPE, PRIOR_RATE = 1.0, 0.2


def serial_interval(mean: float, deviation: float, days: int) -> tuple[float, ...]:
    """Discretize a gamma-distributed serial interval into normalized weights for lags of 1 to ``days`` days."""
    shape = (mean / deviation) ** 2
    scale = deviation**2 / mean
    density = [
        lag ** (shape - 1) * math.exp(-lag / scale) for lag in range(1, days + 1)
    ]
    return tuple(weight / sum(density) for weight in density)


# COVID-19 estimates from Nishiura, Linton and Akhmetzhanov (International Journal of Infectious Diseases, 2020).
SERIAL_INTERVAL = serial_interval(mean=4.7, deviation=2.9, days=14)


def estimate_reproduction_numbers(
    raw_df: DataFrame,
    shares: Sequence[float] = SERIAL_INTERVAL,
    window_days: int = 7,
    min_cases: int = 12,
) -> DataFrame:
    """Estimate each state's daily ``reproduction_number`` and ``standard_error``, from its first report to its last.

    Compares cases in the trailing window with earlier cases, weighted by the serial interval in ``shares``. Missing
    days and negative counts are treated as 0. ``status`` is ``short_history`` if the lookback starts before the
    state's first report (the estimate is null), ``few_cases`` if the window has fewer than ``min_cases`` cases (the
    prior dominates the estimate), and ``sound`` otherwise.
    """
    cases_df = raw_df.groupBy(
        "state_name", F.col("report_date").alias("metric_date")
    ).agg(F.sum(clamp_to_zero("positive_new_cases")).alias("cases"))
    state_window = Window.partitionBy("state_name").orderBy("metric_date")
    trailing_window = state_window.rowsBetween(1 - window_days, 0)
    infectivity = sum(
        F.lag("cases", lag).over(state_window) * weight
        for lag, weight in enumerate(shares, start=1)
    )
    daily_df = (
        fill_calendar(cases_df, "metric_date", ["state_name"])
        .fillna(0)
        .withColumn("infectious", infectivity)
    )
    windowed_df = daily_df.withColumns(
        {
            "window_cases": F.sum("cases").over(trailing_window),
            "rate": F.sum("infectious").over(trailing_window) + PRIOR_RATE,
            "has_history": F.count("infectious").over(trailing_window) == window_days,
        }
    )
    posterior_shape = F.when(F.col("has_history"), F.col("window_cases") + PRIOR_SHAPE)
    status = F.when(~F.col("has_history"), "short_history").when(
        F.col("window_cases") < min_cases, "few_cases"
    )
    return windowed_df.select(
        "state_name",
        "metric_date",
        "window_cases",
        (posterior_shape / F.col("rate")).alias("reproduction_number"),
        (F.sqrt(posterior_shape) / F.col("rate")).alias("standard_error"),
        status.otherwise("sound").alias("status"),
    )
