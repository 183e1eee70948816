"""Queries that replay stored updates or files through the streaming jobs, with restarts, and read the output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelmill.execution import scratch_folder
from panelmill.functions.dates import month_of
from panelmill.jobs.refresh import rebuild_months, rebuild_stale_months
from panelmill.operators.selection import is_in_dates
from panelmill.plans.quality import inconsistent_rows
from panelmill.queries.common import (
    create_empty_warehouse,
    report_updates,
    read_raw_table,
    create_warehouse_with_raw,
)
from panelmill.reports.layers import reconcile_layers_by_month
from panelmill.schema import RAW, STAGING
from panelmill.sources.deliveries import land_deliveries, watch_deliveries
from panelmill.sources.inputs import read_input, watch_updates
from panelmill.sources.warehouse import Warehouse
from panelmill.streaming import boards, landing, monitors, raw, spells, trends
from panelmill.streaming.replay import replay


def _replay_updates(
    warehouse: Warehouse,
    data_dir: str,
    start_query: Callable[[DataFrame, Warehouse], StreamingQuery],
) -> Warehouse:
    spark = warehouse.spark
    source_dir = scratch_folder(spark, "updates")
    replay(
        report_updates(spark, data_dir),
        deliver=lambda batch_df: batch_df.write.mode("append").parquet(source_dir),
        start=lambda: start_query(watch_updates(spark, source_dir), warehouse),
    )
    return warehouse.latest()


def stream_file_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV files from a watched directory and report what was ingested from each file."""
    warehouse = create_empty_warehouse(spark)
    source_dir = scratch_folder(spark, "deliveries")
    replay(
        read_input(spark, data_dir, "feed_files"),
        deliver=lambda batch_df: land_deliveries(batch_df, source_dir),
        start=lambda: landing.start_file_landing(
            watch_deliveries(spark, source_dir), warehouse
        ),
    )
    return landing.build_landing_report(warehouse.latest())


def stream_raw_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after upserting a stream of late, duplicate and corrected reports."""
    return read_raw_table(
        _replay_updates(
            create_warehouse_with_raw(spark, data_dir), data_dir, raw.start_raw_upsert
        )
    )


def stale_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the months made stale by streaming upserts and return each month's totals with a ``rebuilt`` flag."""
    initial_warehouse = create_warehouse_with_raw(spark, data_dir)
    rebuild_months(initial_warehouse, initial_warehouse.months(RAW))
    updated_warehouse = _replay_updates(
        initial_warehouse, data_dir, raw.start_raw_upsert
    )
    is_rebuilt = is_in_dates(
        F.col("month_start"), rebuild_stale_months(updated_warehouse)
    ).alias("rebuilt")
    before_df = reconcile_layers_by_month(initial_warehouse).select(
        "month_start", F.col("staged_cases").alias("cases_before")
    )
    inconsistent_by_month = inconsistent_rows(updated_warehouse.read(STAGING)).groupBy(
        month_of("report_date").alias("month_start")
    )
    monthly_df = reconcile_layers_by_month(updated_warehouse).join(
        before_df, "month_start", "left"
    )
    monthly_df = monthly_df.join(
        inconsistent_by_month.agg(F.count("*").alias("inconsistent_rows")),
        "month_start",
        "left",
    ).fillna(0)
    after_columns = (
        F.col("staged_cases").alias("cases_after"),
        "state_rows",
        "county_rows",
        "inconsistent_rows",
    )
    return monthly_df.select("month_start", is_rebuilt, "cases_before", *after_columns)


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each incoming report with impossible or unrealistic totals."""
    return _replay_updates(
        create_empty_warehouse(spark), data_dir, monitors.start_anomaly_alerts
    ).read(monitors.ANOMALY_ALERTS)


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys and negative values per source over one-day windows that slide every six hours."""
    warehouse = _replay_updates(
        create_empty_warehouse(spark), data_dir, monitors.start_quality_windows
    )
    return warehouse.read(monitors.QUALITY_WINDOWS)


def stream_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live daily totals per state, where a correction replaces the county's previous value."""
    start_query = partial(boards.start_boards, boards=[boards.LIVE_STATE_TOTALS])
    return _replay_updates(create_empty_warehouse(spark), data_dir, start_query).read(
        boards.LIVE_STATE_TOTALS
    )


def stream_hotspot_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live top 100 counties per day, re-ranked as corrections arrive."""
    start_query = partial(boards.start_boards, boards=[boards.LIVE_HOTSPOTS])
    return _replay_updates(create_empty_warehouse(spark), data_dir, start_query).read(
        boards.LIVE_HOTSPOTS
    )


def stream_county_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's live moving average and trend, updated as late and corrected reports arrive."""
    warehouse = _replay_updates(
        create_empty_warehouse(spark), data_dir, trends.start_county_trends
    )
    return warehouse.read(trends.LIVE_COUNTY_TRENDS).drop("frame")


def stream_delivery_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's delivery sessions, flagging those closed by an inactivity gap."""
    return spells.read_delivery_sessions(
        _replay_updates(
            create_empty_warehouse(spark), data_dir, spells.start_delivery_spells
        )
    )
