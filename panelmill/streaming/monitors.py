"""Streaming data quality monitors for incoming reports."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelmill.execution import materialize
from panelmill.functions.cleaning import anomaly_reason, fill_label
from panelmill.operators.selection import drop_null_keys
from panelmill.plans.quality import negative_cells, null_key_cells, with_ingest_warnings
from panelmill.schema import PRIMARY_KEY, TOTAL_COLUMNS, Table
from panelmill.sources.warehouse import Warehouse
from panelmill.streaming.arrivals import DeduplicatedBatch, start_deduplicated_stream
from panelmill.streaming.revise import get_affected_rows, replace_affected_rows

ANOMALY_ALERTS = Table(
    "anomaly_alerts",
    "One alert per update with impossible or unrealistic totals",
    {
        "update_id": "bigint",
        "received_at": "timestamp_ntz",
        "report_date": "date",
        "county_fips": "string",
        "state_name": "string",
        "positive_total": "int",
        "death_total": "int",
        "reason": "string",
    },
    ("update_id",),
    "received_at",
)
QUALITY_WINDOWS = Table(
    "quality_windows",
    "Each source's null keys and negative counts over sliding windows of arrival time",
    {
        "window_start": "timestamp_ntz",
        "data_source": "string",
        "total_rows": "bigint",
        "null_key_cells": "bigint",
        "negative_cells": "bigint",
        "null_warning": "boolean",
        "negative_warning": "boolean",
    },
    ("window_start", "data_source"),
)


def start_anomaly_alerts(
    updates: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends one alert per anomalous update, ignoring duplicate deliveries."""
    checked_df = drop_null_keys(updates, PRIMARY_KEY).select(
        "update_id",
        "received_at",
        *PRIMARY_KEY,
        fill_label("state_name").alias("state_name"),
        *TOTAL_COLUMNS,
        anomaly_reason().alias("reason"),
    )
    alerts_df = checked_df.filter(F.isnotnull("reason"))
    return start_deduplicated_stream(
        alerts_df, warehouse, "anomaly_alerts", _append_alerts, interval
    )


def _append_alerts(warehouse: Warehouse, alerts: DeduplicatedBatch) -> None:
    warehouse.append(ANOMALY_ALERTS, alerts.rows, gather=False)


def start_quality_windows(
    updates: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Upsert sliding-window quality metrics per source, using the same warning thresholds as a batch load."""
    metrics_df = updates.select(
        "update_id",
        "received_at",
        fill_label("data_source").alias("data_source"),
        null_key_cells().alias("null_key_cells"),
        negative_cells(updates).alias("negative_cells"),
    )
    update_windows = partial(_update_quality_windows, length=length, slide=slide)
    return start_deduplicated_stream(
        metrics_df, warehouse, "quality_windows", update_windows, interval
    )


def _update_quality_windows(
    warehouse: Warehouse, batch: DeduplicatedBatch, length: str, slide: str
) -> None:
    metric_columns = ("total_rows", "null_key_cells", "negative_cells")

    def sum_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy(*QUALITY_WINDOWS.key).agg(
            *(F.sum(name).alias(name) for name in metric_columns)
        )

    def add_batch_metrics(windows_df: DataFrame) -> DataFrame:
        return with_ingest_warnings(
            sum_metrics(windows_df.unionByName(delta_df, allowMissingColumns=True))
        )

    window_start = F.window("received_at", length, slide)["start"]
    delta_df = materialize(
        sum_metrics(
            batch.rows.withColumns(
                {"window_start": window_start, "total_rows": F.lit(1)}
            )
        )
    )
    affected_df = get_affected_rows(
        warehouse.read_located(QUALITY_WINDOWS),
        delta_df,
        QUALITY_WINDOWS.key,
        delta_df.count(),
    )
    replace_affected_rows(warehouse, QUALITY_WINDOWS, affected_df, add_batch_metrics)
