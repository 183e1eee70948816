"""Queries for the dashboard's pages and panels.

The four page queries read from persisted metric tables. The individual panel queries apply the same report
functions to metrics computed on demand.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from panelmill.execution import materialize, run_concurrently
from panelmill.functions.dates import month_end, month_start
from panelmill.jobs.metrics import store_metrics
from panelmill.operators.selection import filter_dates
from panelmill.plans import metrics
from panelmill.plans.staging import latest_staged_date
from panelmill.queries.common import (
    create_empty_warehouse,
    raw_reports,
    read_staged_reports,
)
from panelmill.reports import hotspots, national, states
from panelmill.reports.pages import read_latest_date, read_range
from panelmill.schema import COUNTY_METRICS, NATIONAL_METRICS, STATE_METRICS, Table
from panelmill.sources.warehouse import Warehouse

START, END = date(2023, 12, 15), date(2024, 3, 10)
HEATMAP_START = date(2024, 2, 22)
HEATMAP_END = date(2024, 3, 6)
CHARTED_STATES = ("Orvanth", "Kelmarra", "Dunvessa", "Tessomar")
COMPARED_STATES = (*CHARTED_STATES, "Brae'Lunor", "Évrasca")


def _create_warehouse_with_metrics(staged: DataFrame, *tables: Table) -> Warehouse:
    warehouse = create_empty_warehouse(staged.sparkSession)
    store_metrics(warehouse, staged, tables=tables)
    return warehouse


def _get_latest_date(spark: SparkSession, data_dir: str) -> date:
    """Return the latest staged date, or ``date.max`` as an arbitrary placeholder if there are no staged rows."""
    return latest_staged_date(raw_reports(spark, data_dir)) or date.max


def _read_staged_months(
    spark: SparkSession, data_dir: str, start: date, end: date
) -> DataFrame:
    """Read staged rows for every month overlapping the date range. Its metrics depend only on those months."""
    return filter_dates(
        read_staged_reports(spark, data_dir),
        "report_date",
        month_start(start),
        month_end(end),
    )


def _compute_national_metrics(
    spark: SparkSession, data_dir: str, start: date, end: date
) -> DataFrame:
    return metrics.national_metrics(
        metrics.daily_totals(_read_staged_months(spark, data_dir, start, end))
    )


def _compute_state_metrics(
    spark: SparkSession, data_dir: str, start: date, end: date
) -> DataFrame:
    return metrics.state_metrics(
        metrics.daily_totals(_read_staged_months(spark, data_dir, start, end))
    )


def _compute_latest_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    latest_date = _get_latest_date(spark, data_dir)
    return metrics.county_metrics(
        _read_staged_months(spark, data_dir, latest_date, latest_date),
        since=latest_date,
    )


def dashboard_overview(
    spark: SparkSession, data_dir: str, start: date = START, end: date = END
) -> DataFrame:
    """Return the overview summary: available dates, plus the latest metrics and state and hotspot counts in range."""
    warehouse = create_empty_warehouse(spark)
    staged_months = _read_staged_months(spark, data_dir, start, end)
    with warehouse.one_release():
        run_concurrently(
            spark,
            lambda: store_metrics(
                warehouse,
                read_staged_reports(spark, data_dir),
                tables=[NATIONAL_METRICS, STATE_METRICS],
            ),
            lambda: store_metrics(warehouse, staged_months, tables=[COUNTY_METRICS]),
        )
    metrics_in_range = (
        read_range(warehouse, table, start, end)
        for table in (STATE_METRICS, COUNTY_METRICS)
    )
    return national.build_overview(
        warehouse.read(NATIONAL_METRICS), *metrics_in_range, start, end
    )


def dashboard_national(
    spark: SparkSession, data_dir: str, start: date = START, end: date = END
) -> DataFrame:
    """Return the national page's daily time series, with each day's growth band."""
    warehouse = _create_warehouse_with_metrics(
        read_staged_reports(spark, data_dir), NATIONAL_METRICS
    )
    return national.get_national_series(
        read_range(warehouse, NATIONAL_METRICS, start, end), start, end
    )


def dashboard_states(
    spark: SparkSession, data_dir: str, start: date = START, end: date = END
) -> DataFrame:
    """Return the state page's default view: daily metrics for the top 10 states as of the latest date."""
    warehouse = _create_warehouse_with_metrics(
        read_staged_reports(spark, data_dir), STATE_METRICS
    )
    return states.compare_states(
        read_range(warehouse, STATE_METRICS, start, end), start, end
    )


def dashboard_hotspots(
    spark: SparkSession,
    data_dir: str,
    trend: str = "All",
    length: int = hotspots.DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Return the hotspot page's list of top counties by new cases on the latest date."""
    latest_date = _get_latest_date(spark, data_dir)
    warehouse = _create_warehouse_with_metrics(
        _read_staged_months(spark, data_dir, latest_date, latest_date), COUNTY_METRICS
    )
    return hotspots.get_top_hotspots(
        read_latest_date(warehouse, COUNTY_METRICS), trend, length
    )


def national_kpi_cards(
    spark: SparkSession, data_dir: str, start: date = START, end: date = END
) -> DataFrame:
    """Return the national page's five KPIs, formatted for display."""
    return national.build_kpi_cards(
        _compute_national_metrics(spark, data_dir, start, end), start, end
    )


def national_recent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national new cases and their moving average for the last 30 days of data."""
    end = _get_latest_date(spark, data_dir)
    start = end - timedelta(days=national.RECENT_DAYS)
    return national.recent_trend(
        materialize(_compute_national_metrics(spark, data_dir, start, end))
    )


def top_states_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 states by new cases on the latest date."""
    latest_date = _get_latest_date(spark, data_dir)
    return states.top_states(
        materialize(_compute_state_metrics(spark, data_dir, latest_date, latest_date))
    )


def state_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states available for comparison, ordered by name."""
    return states.get_state_options(read_staged_reports(spark, data_dir))


def state_comparison(
    spark: SparkSession,
    data_dir: str,
    state_names: Sequence[str] = COMPARED_STATES,
    start: date = START,
    end: date = END,
) -> DataFrame:
    """Return daily metrics and national ranks for the selected states."""
    return states.compare_states(
        _compute_state_metrics(spark, data_dir, start, end), start, end, state_names
    )


def latest_state_rankings(
    spark: SparkSession,
    data_dir: str,
    state_names: Sequence[str] = COMPARED_STATES,
    start: date = START,
    end: date = END,
) -> DataFrame:
    """Return the selected states ordered by national rank on the latest date in the selection."""
    return states.get_latest_rankings(
        materialize(_compute_state_metrics(spark, data_dir, start, end)),
        start,
        end,
        state_names,
    )


def state_rate_distribution(
    spark: SparkSession,
    data_dir: str,
    state_names: Sequence[str] = COMPARED_STATES,
    start: date = START,
    end: date = END,
) -> DataFrame:
    """Compute box plot statistics for the selected states' fatality rates on the latest date in the selection."""
    return states.rate_distribution(
        materialize(_compute_state_metrics(spark, data_dir, start, end)),
        start,
        end,
        state_names,
    )


def state_series_pivot(
    spark: SparkSession,
    data_dir: str,
    state_names: Sequence[str] = CHARTED_STATES,
    start: date = START,
    end: date = END,
) -> DataFrame:
    """Return new cases and their moving average by date, pivoted to one column per selected state."""
    return states.pivot_series_by_state(
        _compute_state_metrics(spark, data_dir, start, end), start, end, state_names
    )


def state_heatmap(
    spark: SparkSession,
    data_dir: str,
    state_names: Sequence[str] | None = None,
    start: date = HEATMAP_START,
    end: date = HEATMAP_END,
) -> DataFrame:
    """Return new cases by state, pivoted to one column per day. The default range covers 14 days."""
    return states.build_heatmap(
        _compute_state_metrics(spark, data_dir, start, end), start, end, state_names
    )


def top_counties_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hotspots by moving average on the latest date."""
    return hotspots.top_counties(_compute_latest_hotspots(spark, data_dir))


def hotspots_by_trend(
    spark: SparkSession, data_dir: str, trend: str = "All"
) -> DataFrame:
    """Return the top 20 hotspots per trend direction on the latest date."""
    top_hotspots = hotspots.get_top_hotspots(
        _compute_latest_hotspots(spark, data_dir), trend, per_trend=True
    )
    return top_hotspots.select(
        "trend_direction",
        "place",
        "county_fips",
        "state_name",
        "new_cases",
        "cases_7day_avg",
    )


def hotspot_detail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hotspots formatted for the detail table, with display column names."""
    return hotspots.format_hotspot_table(
        hotspots.get_top_hotspots(_compute_latest_hotspots(spark, data_dir))
    )


def hotspot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the top 20 hotspots: counts of increasing and decreasing counties, and the mean fatality rate."""
    return hotspots.summarize_hotspots(
        hotspots.get_top_hotspots(_compute_latest_hotspots(spark, data_dir))
    )


def hotspots_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top 100 hotspots by state, returning the first 10 states by name and the top 10 by count."""
    top_hotspots = materialize(
        hotspots.get_top_hotspots(
            _compute_latest_hotspots(spark, data_dir), length=metrics.HOTSPOT_RANKS
        )
    )
    return hotspots.count_hotspots_by_state(top_hotspots, "name").unionByName(
        hotspots.count_hotspots_by_state(top_hotspots, "count")
    )


def hotspot_trend_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of increasing, decreasing and stable counties among the top 100 hotspots."""
    top_hotspots = hotspots.get_top_hotspots(
        _compute_latest_hotspots(spark, data_dir), length=metrics.HOTSPOT_RANKS
    )
    return hotspots.count_hotspots_by_trend(top_hotspots)
