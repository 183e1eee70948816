"""Tests for moving average, growth rate and trend against hand-calculated values."""

import pytest

from panelmill.functions.series import (
    growth_rate,
    moving_average,
    series_window,
    trend_direction,
)
from tests.support import day, make_df, values

# Date and new cases, followed by the hand-calculated moving average, growth rate and trend.
SERIES = [
    (day("2020-01-24"), 10, 10.00, 0.00, "stable"),
    (day("2020-01-25"), 20, 15.00, 100.00, "stable"),
    (day("2020-01-26"), 0, 10.00, -100.00, "stable"),
    (day("2020-01-27"), 30, 15.00, 0.00, "increasing"),
    (day("2020-01-28"), -5, 11.00, -116.67, "decreasing"),
    (day("2020-01-29"), 5, 10.00, 0.00, "stable"),
    (day("2020-01-30"), 40, 14.29, 700.00, "decreasing"),
    (day("2020-01-31"), 1, 13.00, -97.50, "increasing"),
    (day("2020-02-01"), 8, 8.00, 0.00, "stable"),
    (day("2020-02-02"), 12, 10.00, 50.00, "stable"),
]


def compute_series_metrics(spark, series, scope="month"):
    window = series_window("on", scope=scope)
    metrics = (
        metric("cases", window)
        for metric in (moving_average, growth_rate, trend_direction)
    )
    return values(
        make_df(spark, "on date, cases int", [row[:2] for row in series]).select(
            "*", *metrics
        )
    )


def test_month_scope_resets_window_each_month(spark):
    assert compute_series_metrics(spark, SERIES) == SERIES


def test_window_frames_ignore_date_gaps(spark):
    series_with_gap = [(day("2020-01-02"), *SERIES[0][1:]), *SERIES[1:]]
    assert compute_series_metrics(spark, series_with_gap) == series_with_gap


def test_continuous_scope_spans_month_boundary(spark):
    assert compute_series_metrics(spark, SERIES, "continuous")[8] == (
        day("2020-02-01"),
        8,
        11.29,
        700.00,
        "increasing",
    )


def test_extreme_counts_do_not_overflow(spark):
    extremes = [(day("2020-01-01"), 2**31 - 1), (day("2020-01-02"), -(2**31))]
    assert compute_series_metrics(spark, extremes)[1][2:] == (-0.5, -200.0, "stable")


def test_unknown_scope_raises_value_error(spark):
    with pytest.raises(ValueError, match="scope"):
        series_window("on", scope="week")
