"""Moving average, growth rate and trend for daily integer time series.

Window frames are row-based, not date-based, so they skip dates on which an entity did not report.
"""

from typing import Literal

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from panelmill.functions.arithmetic import rounded_ratio, rounded_percent
from panelmill.functions.dates import month_of

Scope = Literal["month", "continuous"]

FRAME_ROWS = 7
RECENT_ROWS = 3
TRENDS = ("increasing", "decreasing", "stable")


def series_period(date_column: str, scope: Scope) -> Column:
    """Return the time period used as the window partition key.

    With ``"month"`` a series restarts on the first of each month, so each month can be rebuilt independently.
    With ``"continuous"`` it never restarts.
    """
    if scope not in ("month", "continuous"):
        raise ValueError(f"scope must be 'month' or 'continuous', not {scope!r}")
    return month_of(date_column) if scope == "month" else F.lit("all")


def series_window(
    date_column: str, *entity_columns: str, scope: Scope = "month"
) -> WindowSpec:
    """Return a window partitioned by period and entity, ordered by date.

    With one row per entity and date, partition size is bounded by the number of days in the period.
    """
    return Window.partitionBy(
        series_period(date_column, scope), *entity_columns
    ).orderBy(date_column)


def moving_average(value: str, series: WindowSpec, rows: int = FRAME_ROWS) -> Column:
    """Return the rounded mean of the current row and up to ``rows - 1`` preceding rows."""
    frame = series.rowsBetween(1 - rows, 0)
    return rounded_ratio(F.sum(value).over(frame), F.count(value).over(frame))


def growth_rate(value: str, series: WindowSpec) -> Column:
    """Return the rounded percent change from the previous row, or 0 if the previous value is null or not positive."""
    previous = F.lag(value).over(series).cast("long")
    return rounded_percent(F.col(value) - previous, previous)


def trend_direction(
    value: str,
    series: WindowSpec,
    rows: int = FRAME_ROWS,
    recent_rows: int = RECENT_ROWS,
) -> Column:
    """Return the :func:`trend_label` for the current row and up to ``rows - 1`` preceding rows."""
    frame = series.rowsBetween(1 - rows, 0)
    recent_sum = F.sum(value).over(series.rowsBetween(1 - recent_rows, 0))
    return trend_label(
        F.sum(value).over(frame), F.count(value).over(frame), recent_sum, recent_rows
    )


def trend_label(
    frame_sum: Column,
    frame_rows: Column,
    recent_sum: Column,
    recent_rows: int = RECENT_ROWS,
) -> Column:
    """Classify a trend by comparing the mean of a frame's last ``recent_rows`` rows with the mean of its earlier rows.

    The trend is stable if the means are equal or there are no earlier rows. Comparing against the mean of the whole
    frame is equivalent, and cross-multiplying avoids rounding errors.
    """
    increasing, decreasing, stable = TRENDS
    scaled_diff = recent_sum * frame_rows - frame_sum * F.least(
        frame_rows, F.lit(recent_rows)
    )
    return (
        F.when(scaled_diff > 0, increasing)
        .when(scaled_diff < 0, decreasing)
        .otherwise(stable)
    )
