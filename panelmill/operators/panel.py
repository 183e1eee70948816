"""Operators for daily panel data: any table with at most one row per date and entity."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmill.execution import materialize, with_join_hint
from panelmill.functions.dates import date_literal
from panelmill.functions.series import (
    Scope,
    moving_average,
    series_period,
    trend_direction,
)
from panelmill.operators.ranking import daily_cutoffs, filter_by_cutoff


@dataclass(frozen=True)
class Panel:
    """Names of a panel's date, entity and integer measure columns. All three columns must be non-null."""

    date: str
    entity: str
    measure: str


def top_k_with_trend(
    df: DataFrame,
    panel: Panel,
    k: int,
    scope: Scope = "month",
    since: date | None = None,
) -> DataFrame:
    """Return each day's top ``k`` rows, including ties, with ``moving_avg`` and trend, optionally ``since`` a date.

    Window frames include the days on which the entity was outside the top ``k``. The top rows are found first, so
    only series that reach the top ``k`` at least once are shuffled and windowed, not the whole panel.
    """
    series_key = [panel.entity, "_period"]
    period_df = df.withColumn("_period", series_period(panel.date, scope))
    candidates_df = (
        period_df
        if since is None
        else period_df.filter(F.col(panel.date) >= date_literal(since))
    )
    cutoffs_df = materialize(daily_cutoffs(candidates_df, panel.date, panel.measure, k))
    # Ties can put any number of rows in the top k, so count them before deciding whether to broadcast.
    top_row_count = sum(row.leaders for row in cutoffs_df.collect())
    top_keys_df = filter_by_cutoff(
        candidates_df, cutoffs_df, panel.date, panel.measure
    ).select(*series_key)
    series_window = Window.partitionBy(*series_key).orderBy(panel.date)
    trends_df = period_df.join(
        with_join_hint(top_keys_df, top_row_count), series_key, "left_semi"
    ).select(
        *df.columns,
        moving_average(panel.measure, series_window).alias("moving_avg"),
        trend_direction(panel.measure, series_window).alias("trend_direction"),
    )
    return filter_by_cutoff(trends_df, cutoffs_df, panel.date, panel.measure)


def assign_run_ids(df: DataFrame, date_column: str, entity_column: str) -> DataFrame:
    """Add a ``run`` ID shared by an entity's rows on consecutive calendar days (gaps and islands)."""
    row_number = F.row_number().over(
        Window.partitionBy(entity_column).orderBy(date_column)
    )
    return df.withColumn("run", F.unix_date(date_column) - row_number)


def fill_calendar(
    df: DataFrame, date_column: str, by: Sequence[str], through: Column | None = None
) -> DataFrame:
    """Add a row for each missing date in a ``by`` group, from its first date to its last or to ``through``.

    Added rows are null in all other columns. Each row is exploded into the dates before the next, avoiding a join.
    """
    day_before_next = F.date_sub(
        F.lead(date_column).over(Window.partitionBy(*by).orderBy(date_column)), 1
    )
    spans_df = df.withColumn("_until", day_before_next).withColumn(
        "_until",
        F.coalesce("_until", F.col(date_column) if through is None else through),
    )
    is_original = F.col("_day") == F.col(date_column)
    value_columns = [
        name for name in df.columns if name != date_column and name not in by
    ]
    return spans_df.withColumn(
        "_day", F.explode(F.sequence(date_column, "_until"))
    ).select(
        *by,
        F.col("_day").alias(date_column),
        *(F.when(is_original, F.col(name)).alias(name) for name in value_columns),
    )
