"""Compute an outlier score for each report relative to its county's history.

The rule-based anomaly checks only compare deaths with cases. These scores catch anomalies those rules miss by
estimating each county's level, weekly seasonality and noise from medians, which are robust to outliers.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmill.functions.cleaning import clamp_to_zero, fill_count
from panelmill.schema import PRIMARY_KEY

OUTLIER_THRESHOLD = 6.0
# Number of reports on each side of the current row in the rolling window.
NEIGHBOURS = 7
# The median absolute deviation of a normal distribution, in standard deviations.
MAD_PER_SIGMA = 0.6745
# Each task sorts its partition three times, using about 15 times the partition's shuffle size in memory.
REPORTS_PER_TASK = 250_000


def score_reports(raw: DataFrame, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Return each report with ``expected_cases``, a non-negative ``score`` and, above ``threshold``, a ``signal``.

    The score is the greater of the daily count's absolute robust z-score and the cumulative total's deviation from
    its rolling median, scaled by the case volume in the window. The signals are ``backlog_dump``, ``sudden_drop``,
    ``large_correction`` and ``filler_total``; other reports have ``none``.
    """
    county_window = Window.partitionBy("county_fips")
    rolling_window = county_window.orderBy("report_date").rowsBetween(
        -NEIGHBOURS, NEIGHBOURS
    )
    weekday_window = Window.partitionBy("county_fips", F.weekday("report_date"))
    cases = F.col("positive_new_cases").cast("long")
    total = F.col("positive_total").cast("long")
    valid_count = F.when(cases >= 0, cases)

    n_partitions = max(
        math.ceil(raw.count() / REPORTS_PER_TASK),
        raw.sparkSession.sparkContext.defaultParallelism,
    )
    windowed = raw.repartition(n_partitions, "county_fips").select(
        *PRIMARY_KEY,
        "state_name",
        "positive_new_cases",
        "positive_total",
        F.collect_list(valid_count).over(rolling_window).alias("counts"),
        F.collect_list(total).over(rolling_window).alias("totals"),
        fill_count(F.sum(F.abs(cases)).over(rolling_window)).alias("turnover"),
    )
    total_deviation = F.abs(total - _median("totals")) / (F.col("turnover") + 1)
    rolling_stats = windowed.withColumns(
        {
            "level": fill_count(_median("counts")),
            "total_score": fill_count(total_deviation),
        }
    )
    weekday_factor = F.coalesce(
        F.median((valid_count + 1) / (F.col("level") + 1)).over(weekday_window),
        F.lit(1.0),
    )
    expected = rolling_stats.withColumn(
        "expected_cases", clamp_to_zero((F.col("level") + 1) * weekday_factor - 1)
    )
    residuals = expected.withColumn(
        "residual",
        _anscombe_transform(cases) - _anscombe_transform(F.col("expected_cases")),
    )
    # Poisson noise has a standard deviation of 1 after the Anscombe transform, so use that as the lower bound.
    robust_stddev = F.greatest(
        F.median(F.abs("residual")).over(county_window) / MAD_PER_SIGMA, F.lit(1.0)
    )
    scored = residuals.withColumn(
        "count_score", fill_count(F.abs("residual") / robust_stddev)
    )

    score = F.greatest("count_score", "total_score")
    signal = (
        F.when(score <= threshold, "none")
        .when(F.col("total_score") > F.col("count_score"), "filler_total")
        .when(cases < 0, "large_correction")
        .when(F.col("residual") > 0, "backlog_dump")
        .otherwise("sudden_drop")
    )
    return scored.select(
        *PRIMARY_KEY,
        "state_name",
        "positive_new_cases",
        "positive_total",
        "expected_cases",
        score.alias("score"),
        signal.alias("signal"),
    )


def _median(array_col: str) -> Column:
    """Return the upper median of an array column, or null if the array is empty."""
    return F.get(F.sort_array(array_col), F.shiftright(F.array_size(array_col), 1))


def _anscombe_transform(count: Column) -> Column:
    """Apply the variance-stabilising Anscombe transform, mirrored for negative counts."""
    return F.signum(count) * 2 * (F.sqrt(F.abs(count) + 3 / 8) - (3 / 8) ** 0.5)
