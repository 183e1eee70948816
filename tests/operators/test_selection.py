"""Tests for filtering rows by date and position, and for conforming columns."""

import pytest

from panelmill.functions.dates import date_literal
from panelmill.operators import selection
from panelmill.operators.panel import fill_calendar
from tests.support import day, make_df, values


@pytest.fixture(scope="module")
def days(spark):
    """One row per day from 1 January through 9 April 2024, plus a row with a null date."""
    return make_df(
        spark,
        "on date",
        [(None,), *((day("2024-01-01", offset),) for offset in range(100))],
    )


def get_count_and_date_range(df):
    dates = values(df, "on")
    return len(dates), dates[0].isoformat(), dates[-1].isoformat()


def test_filter_dates_includes_both_bounds(days):
    filtered_df = selection.filter_dates(
        days, "on", day("2024-01-30"), day("2024-02-01")
    )
    assert get_count_and_date_range(filtered_df) == (3, "2024-01-30", "2024-02-01")


def test_filter_months_accepts_any_day_of_month_and_non_contiguous_months(days):
    assert get_count_and_date_range(
        selection.filter_months(days, "on", [day("2024-02-15")])
    ) == (29, "2024-02-01", "2024-02-29")
    assert (
        selection.filter_months(
            days, "on", [day("2024-03-31"), day("2024-01-01")]
        ).count()
        == 62
    )
    assert selection.filter_months(days, "on", []).count() == 0


def test_thirty_trailing_days_span_thirty_one_dates(days):
    assert get_count_and_date_range(selection.filter_trailing_days(days, "on", 30)) == (
        31,
        "2024-03-10",
        "2024-04-09",
    )


def test_rows_per_month_returns_counts_in_month_order(days):
    assert list(selection.rows_per_month(days, "on").values()) == [31, 29, 31, 9]


def test_latest_snapshot_excludes_entities_missing_on_the_latest_date(spark):
    df = make_df(
        spark,
        "on date, state string",
        [(day("2024-01-01"), "a"), (day("2024-01-02"), "b")],
    )
    assert values(selection.latest_snapshot(df, "on"), "state") == ["b"]


@pytest.mark.parametrize("size", [1, 3, 4, 6, 9])
def test_head_sample_returns_lowest_positions_regardless_of_gaps(spark, size):
    positions = [-7, 0, 5, 6, 2**53, 2**53 + 1, 2**63 - 1]
    df = make_df(
        spark, "line bigint", [(position,) for position in reversed(positions)]
    )
    assert values(selection.head_sample(df, "line", size), "line") == positions[:size]


def test_conform_columns_renames_reorders_and_drops(spark):
    df = make_df(
        spark,
        "`a.b` string, extra string, rate double",
        [("NA", "x", float("nan")), (" NA", "y", 1.5)],
    )
    conformed_df = selection.normalize_nulls(
        selection.conform_columns(df, {"rate": "r", "a.b": "name"})
    )
    assert conformed_df.columns == ["r", "name"]
    assert values(conformed_df) == [(None, None), (1.5, " NA")]


def test_fill_calendar_adds_missing_dates_with_null_measures(spark):
    df = make_df(
        spark,
        "state string, on date, cases int",
        [("a", day("2024-02-28"), 1), ("a", day("2024-03-01"), 2)],
    )
    filled_df = fill_calendar(
        df, "on", ["state"], through=date_literal(day("2024-03-02"))
    )
    assert values(filled_df) == [
        ("a", day("2024-02-28", n), cases) for n, cases in enumerate([1, None, 2, None])
    ]
