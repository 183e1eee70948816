"""Builders for the four dashboard pages, each a mapping of panel name to DataFrame.

Each page reads a single warehouse release, so its panels stay consistent during a concurrent refresh,
and scans only the month partitions it displays.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from panelmill.functions.dates import month_start
from panelmill.operators.selection import latest_snapshot
from panelmill.plans.monitoring import table_inventory
from panelmill.reports import hotspots, national, states
from panelmill.schema import (
    COUNTY_METRICS,
    METRIC_TABLES,
    NATIONAL_METRICS,
    STATE_METRICS,
    Table,
)
from panelmill.sources.warehouse import Warehouse

Page = dict[str, DataFrame]


def read_latest_date(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the rows for a table's latest date, scanning only the latest month partition."""
    return latest_snapshot(
        warehouse.read(table, warehouse.months(table)[-1:]), table.date_column
    )


def read_range(warehouse: Warehouse, table: Table, start: date, end: date) -> DataFrame:
    """Read the month partitions that overlap a date range, plus the latest one for the current rankings."""
    stored_months = warehouse.months(table)
    return warehouse.read(
        table,
        [month for month in stored_months if month_start(start) <= month <= end]
        + stored_months[-1:],
    )


def build_overview_page(warehouse: Warehouse, start: date, end: date) -> Page:
    national_df = warehouse.read(NATIONAL_METRICS)
    in_range_dfs = (
        read_range(warehouse, table, start, end)
        for table in (STATE_METRICS, COUNTY_METRICS)
    )
    return {
        "headline": national.build_overview(national_df, *in_range_dfs, start, end),
        "top_states": states.top_states(read_latest_date(warehouse, STATE_METRICS)),
        "top_counties": hotspots.top_counties(
            read_latest_date(warehouse, COUNTY_METRICS)
        ),
        "recent_trend": national.recent_trend(national_df),
        "tables": table_inventory(
            {table: warehouse.read(table) for table in METRIC_TABLES}
        ).drop("days_behind_raw"),
    }


def build_national_page(warehouse: Warehouse, start: date, end: date) -> Page:
    national_df = read_range(warehouse, NATIONAL_METRICS, start, end)
    return {
        "cards": national.build_kpi_cards(national_df, start, end),
        "series": national.get_national_series(national_df, start, end),
    }


def build_state_page(
    warehouse: Warehouse, start: date, end: date, state_names: Sequence[str] = ()
) -> Page:
    """Build the state page, defaulting to the top ten states on the latest date if none are selected."""
    states_df = read_range(warehouse, STATE_METRICS, start, end)
    state_names = state_names or [
        row.state_name for row in states.top_states(states_df).collect()
    ]
    return {
        "choices": states.get_state_options(warehouse.read(STATE_METRICS)),
        "comparison": states.compare_states(states_df, start, end, state_names),
        "rankings": states.get_latest_rankings(states_df, start, end, state_names),
        "rate_distribution": states.rate_distribution(
            states_df, start, end, state_names
        ),
        "series": states.pivot_series_by_state(states_df, start, end, state_names),
        "heatmap": states.build_heatmap(states_df, start, end, state_names),
    }


def build_hotspot_page(
    warehouse: Warehouse, trend: str = "All", length: int = hotspots.DEFAULT_LIST_LENGTH
) -> Page:
    hotspots_df = hotspots.get_top_hotspots(
        read_latest_date(warehouse, COUNTY_METRICS), trend, length
    )
    return {
        "hotspots": hotspots_df,
        "summary": hotspots.summarize_hotspots(hotspots_df),
        "by_state": hotspots.count_hotspots_by_state(hotspots_df),
        "by_trend": hotspots.count_hotspots_by_trend(hotspots_df),
        "table": hotspots.format_hotspot_table(hotspots_df),
    }
