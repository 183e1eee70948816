"""Queries that build the metric tables, standalone or as the last step of an end-to-end pipeline run."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.errors import JobStoppedError
from panelmill.execution import materialize
from panelmill.functions.dates import month_of
from panelmill.jobs import refresh
from panelmill.jobs.ingest import load_updates
from panelmill.jobs.metrics import refresh_metrics
from panelmill.jobs.staging import stage_months
from panelmill.operators.panel import Panel, top_k_with_trend
from panelmill.operators.selection import drop_null_keys
from panelmill.plans import metrics, monitoring
from panelmill.queries.common import (
    create_empty_warehouse,
    export_feed_csv,
    raw_reports,
    report_updates,
    read_reports_for_write,
    read_staged_reports,
    create_warehouse_with_raw,
)
from panelmill.queries.staging import EXECUTION_DATE
from panelmill.reports.layers import (
    reconcile_layers_by_month,
    union_metric_tables,
    diff_state_metrics,
)
from panelmill.reports.states import compare_states
from panelmill.schema import (
    COUNTY_METRICS,
    LAYER_TABLES,
    NATIONAL_METRICS,
    RAW,
    STATE_METRICS,
    Table,
)
from panelmill.sources.inputs import read_input


def _build_metric_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    warehouse = create_empty_warehouse(spark)
    stage_months(warehouse, read_reports_for_write(spark, data_dir))
    refresh_metrics(warehouse, tables=[table])
    return warehouse.read(table).drop("created_at")


def national_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the national metric table for all months: daily totals, moving averages, growth, coverage and quality."""
    return _build_metric_table(spark, data_dir, NATIONAL_METRICS)


def state_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state metric table for all months: daily totals, moving averages and ranks."""
    return _build_metric_table(spark, data_dir, STATE_METRICS)


def county_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the county metric table for all months: daily top 100 including ties, with moving average and trend."""
    return _build_metric_table(spark, data_dir, COUNTY_METRICS)


def metrics_month_refresh(
    spark: SparkSession, data_dir: str, execution_date: date = EXECUTION_DATE
) -> DataFrame:
    """Rebuild staging and metrics for one month and return the union of the three metric tables."""
    warehouse = create_empty_warehouse(spark)
    refresh.rebuild_months(
        warehouse, [execution_date], raw=raw_reports(spark, data_dir)
    )
    return union_metric_tables(warehouse)


def monthly_catchup_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the refresh requests with a mid-run interruption and restart, then summarize each requested month."""
    requests_df = read_input(spark, data_dir, "refresh_runs")
    warehouse = create_empty_warehouse(spark)
    raw_df = read_reports_for_write(spark, data_dir)
    median_run_id = requests_df.agg(F.approx_percentile("run_id", 0.5)).first()[0]
    with suppress(JobStoppedError):
        refresh.process_refresh_requests(
            warehouse,
            requests_df,
            raw=raw_df,
            must_stop=lambda run_id: run_id >= median_run_id,
        )
    reopened_warehouse = warehouse.latest()
    refresh.process_refresh_requests(reopened_warehouse, requests_df, raw=raw_df)
    runs_by_month = reopened_warehouse.read(refresh.FINISHED_RUNS).groupBy(
        month_of("execution_date").alias("month_start")
    )
    run_stats_df = runs_by_month.agg(
        F.count("*").alias("runs"), F.max("run_id").alias("last_run_id")
    )
    row_count_cols = ["staged_rows", "national_rows", "state_rows", "county_rows"]
    layer_stats_df = reconcile_layers_by_month(reopened_warehouse).select(
        "month_start", *row_count_cols, F.col("staged_cases").alias("new_cases")
    )
    return run_stats_df.join(layer_stats_df, "month_start", "left").fillna(0)


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from the CSV feed alone and return the history of the top ten states."""
    warehouse = create_empty_warehouse(spark)
    refresh.process_feed(warehouse, export_feed_csv(spark, data_dir))
    history_df = compare_states(warehouse.read(STATE_METRICS), date.min, date.max)
    return history_df.select(
        "metric_date",
        "state_name",
        "new_cases",
        "new_deaths",
        "cases_7day_avg",
        "cases_rank",
    )


def corrections_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load late-arriving and corrected reports and return the published state metrics that changed."""
    warehouse = create_warehouse_with_raw(spark, data_dir)
    refresh.rebuild_months(warehouse, warehouse.months(RAW))
    before_df = warehouse.read(STATE_METRICS)
    refresh.process_updates(warehouse, report_updates(spark, data_dir))
    return diff_state_metrics(before_df, warehouse.read(STATE_METRICS))


def refresh_under_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly layer reconciliation seen by readers opened before, during and after a reload.

    The second reader opens after the new raw months are written but before staging and metrics are rebuilt.
    All three read only after the reload completes. Each sees a consistent snapshot whose layers are ``balanced``:
    either all old or all new.
    """
    warehouse = create_warehouse_with_raw(spark, data_dir)
    refresh.rebuild_months(warehouse, warehouse.months(RAW))
    readers = {"before": warehouse.latest()}
    with warehouse.one_release():
        load_result = load_updates(warehouse, report_updates(spark, data_dir))
        readers["during"] = warehouse.latest()
        refresh.rebuild_months(warehouse, load_result.months)
    readers["after"] = warehouse.latest()
    before_df, during_df, after_df = (
        reconcile_layers_by_month(reader).select(
            F.lit(phase).alias("opened"), F.lit(reader.release).alias("release"), "*"
        )
        for phase, reader in readers.items()
    )
    return before_df.unionByName(during_df).unionByName(after_df)


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and freshness of the tables in every layer."""
    warehouse = create_empty_warehouse(spark)
    raw_df = raw_reports(spark, data_dir)
    stage_months(warehouse, read_reports_for_write(spark, data_dir))
    refresh_metrics(warehouse)
    return monitoring.table_inventory(
        {
            table: raw_df if table is RAW else warehouse.read(table)
            for table in LAYER_TABLES
        }
    )


def national_without_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute national daily metrics, excluding anomalous reports from all metrics except the quality score."""
    daily_totals_df = metrics.daily_totals(
        read_staged_reports(spark, data_dir), exclude_anomalies=True
    )
    return metrics.national_metrics(daily_totals_df).select(
        "metric_date",
        F.col("anomalies").alias("excluded_rows"),
        "data_quality_score",
        "new_cases_total",
        "new_deaths_total",
        "cumulative_cases",
        "cumulative_deaths",
        "avg_case_fatality_rate",
        "cases_7day_avg",
    )


def events_panel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the county metric logic to user event data and return the 100 most active users per day."""
    events_df = drop_null_keys(read_input(spark, data_dir, "events"), ["ts", "user_id"])
    daily_activity_df = events_df.groupBy(
        F.to_date("ts").alias("metric_date"), "user_id"
    ).agg(F.count_distinct("event_id").alias("event_count"))
    panel = Panel(date="metric_date", entity="user_id", measure="event_count")
    return top_k_with_trend(
        materialize(daily_activity_df), panel, metrics.HOTSPOT_RANKS
    )
