"""Tests for date helpers and display formatting."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from panelmill.functions.dates import (
    audit_timestamp,
    date_literal,
    month_end,
    months_between,
    months_of,
    week_of,
)
from panelmill.functions.display import (
    TREND_SYMBOLS,
    format_count,
    growth_band,
    map_labels,
    format_percent,
)
from tests.support import day


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_month_helpers_return_month_boundaries():
    assert month_end(day("2024-02-10")) == day("2024-02-29")
    assert months_of(map(day, ["2024-02-29", "2023-12-31", "2024-02-01"])) == [
        day("2023-12-01"),
        day("2024-02-01"),
    ]
    assert months_between(day("2023-12-31"), day("2024-01-01")) == [
        day("2023-12-01"),
        day("2024-01-01"),
    ]
    assert months_between(day("2024-02-01"), day("2024-01-31")) == []


def test_weeks_start_on_monday_across_year_boundary(spark):
    assert evaluate(spark, week_of(date_literal(day("2023-01-01")))) == [
        day("2022-12-26")
    ]


def test_date_literal_supports_min_max_and_null(spark):
    assert evaluate(spark, *map(date_literal, [date.min, date.max, None])) == [
        date.min,
        date.max,
        None,
    ]


def test_audit_timestamp_converts_to_utc(spark):
    local_time = datetime(2024, 1, 1, 2, tzinfo=timezone(timedelta(hours=9)))
    assert evaluate(spark, audit_timestamp(local_time)) == [datetime(2023, 12, 31, 17)]


def test_growth_band_thresholds_are_exclusive(spark):
    bands = evaluate(
        spark, *(growth_band(F.lit(growth)) for growth in (10.01, 10, 0.01, 0, -1))
    )
    assert bands == ["red", "orange", "orange", "green", "green"]


def test_unmapped_label_becomes_null(spark):
    symbols = evaluate(
        spark,
        *(
            map_labels(F.lit(label), TREND_SYMBOLS)
            for label in ("increasing", "sideways")
        )
    )
    assert symbols == ["\N{UPWARDS BLACK ARROW}\N{VARIATION SELECTOR-16}", None]


def test_formats_counts_and_percentages(spark):
    formatted = (
        format_count(F.lit(-1204)),
        format_percent(F.lit(1.7), 2),
        format_percent(F.lit(1234.56), 1),
    )
    assert evaluate(spark, *formatted) == ["-1,204", "1.70%", "1234.6%"]
