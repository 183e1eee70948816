"""State page reports. Ranks are nationwide regardless of which states are selected; state name breaks ties."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmill.functions.dates import days_between
from panelmill.operators.ranking import top_n_rows
from panelmill.operators.reshape import pivot
from panelmill.operators.selection import filter_dates, filter_members, latest_snapshot

TOP_STATES = 10
# Maps each box plot statistic to its quantile.
BOX_PLOT_QUANTILES = {
    "min_rate": 0.0,
    "q1": 0.25,
    "median_rate": 0.5,
    "q3": 0.75,
    "max_rate": 1.0,
}


def get_state_options(states_df: DataFrame) -> DataFrame:
    """Return the distinct state names for the state selector, numbered in code point order."""
    names_df = states_df.select("state_name").distinct()
    return names_df.withColumn(
        "place", F.row_number().over(Window.orderBy("state_name"))
    )


def top_states(states_df: DataFrame, limit: int = TOP_STATES) -> DataFrame:
    """Return the top-ranked states on the latest date in ``states_df``, which may already be filtered."""
    latest_df = latest_snapshot(states_df, "metric_date").select(
        "metric_date", "state_name", "new_cases", "cases_rank"
    )
    return top_n_rows(latest_df, ["cases_rank", "state_name"], limit)


def select_states(
    states_df: DataFrame, start: date, end: date, state_names: Sequence[str] = ()
) -> DataFrame:
    """Filter state metrics by date range and state name, using :func:`top_states` if no names are given."""
    in_range_df = filter_dates(states_df, "metric_date", start, end)
    if state_names:
        return filter_members(in_range_df, "state_name", state_names)
    return in_range_df.join(
        F.broadcast(top_states(states_df).select("state_name")),
        "state_name",
        "left_semi",
    )


def compare_states(
    states_df: DataFrame, start: date, end: date, state_names: Sequence[str] = ()
) -> DataFrame:
    """Return the daily metrics from :func:`select_states`, ordered by date and then rank."""
    metrics_df = select_states(states_df, start, end, state_names).select(
        "metric_date",
        "state_name",
        "new_cases",
        "new_deaths",
        "cumulative_cases",
        "cumulative_deaths",
        "case_fatality_rate",
        "cases_7day_avg",
        "cases_rank",
    )
    return metrics_df.orderBy("metric_date", "cases_rank", "state_name")


def get_latest_rankings(
    states_df: DataFrame, start: date, end: date, state_names: Sequence[str] = ()
) -> DataFrame:
    """Return the top-ranked selected states on the latest date in the selection."""
    return top_states(select_states(states_df, start, end, state_names))


def rate_distribution(
    states_df: DataFrame, start: date, end: date, state_names: Sequence[str] = ()
) -> DataFrame:
    """Compute one row of box plot statistics for state fatality rates on the latest date in the selection."""
    quantiles = F.percentile("case_fatality_rate", list(BOX_PLOT_QUANTILES.values()))
    return latest_snapshot(
        select_states(states_df, start, end, state_names), "metric_date"
    ).agg(
        F.max("metric_date").alias("metric_date"),
        F.count("*").alias("states"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(BOX_PLOT_QUANTILES)
        ),
    )


def pivot_series_by_state(
    states_df: DataFrame, start: date, end: date, state_names: Sequence[str]
) -> DataFrame:
    """Pivot new cases and their moving average to one column per selected state, for stacked charts.

    Missing values are filled with 0. Column names are lowercased state names, with underscores appended on collision.
    """
    selected_df = filter_members(
        filter_dates(states_df, "metric_date", start, end), "state_name", state_names
    )
    unpivoted_df = selected_df.unpivot(
        ["metric_date", "state_name"],
        ["new_cases", "cases_7day_avg"],
        "measure",
        "figure",
    )
    index_columns = ["metric_date", "measure"]
    column_names = {}
    for state_name in dict.fromkeys(state_names):
        column_name = state_name.lower()
        while column_name in (*index_columns, *column_names.values()):
            column_name += "_"
        column_names[state_name] = column_name
    return pivot(
        unpivoted_df, index_columns, "state_name", "figure", column_names, fill=0
    )


def build_heatmap(
    states_df: DataFrame,
    start: date,
    end: date,
    state_names: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot new cases for the selected states (all by default) to one column per day. Missing values stay null."""
    in_range_df = filter_dates(states_df, "metric_date", start, end)
    selected_df = (
        in_range_df
        if state_names is None
        else filter_members(in_range_df, "state_name", state_names)
    )
    column_names = {day: f"d_{day:%Y_%m_%d}" for day in days_between(start, end)}
    return pivot(selected_df, ["state_name"], "metric_date", "new_cases", column_names)
