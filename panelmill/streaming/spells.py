"""Sessionization of each county's updates and detection of inactive counties."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelmill.functions.dates import date_literal
from panelmill.operators.selection import drop_null_keys, latest
from panelmill.schema import Table
from panelmill.sources.warehouse import Warehouse
from panelmill.streaming.arrivals import DeduplicatedBatch, start_deduplicated_stream
from panelmill.streaming.revise import get_affected_rows, replace_affected_rows

# An inactivity gap of at least this length ends a session.
SESSION_GAP_HOURS = 36

DELIVERY_SESSIONS = Table(
    "delivery_spells",
    "Each county's unbroken spells of arriving updates",
    {
        "county_fips": "string",
        "first_received": "timestamp_ntz",
        "last_received": "timestamp_ntz",
        "updates": "bigint",
        "latest_report_date": "date",
    },
    ("county_fips", "first_received"),
    "last_received",
)


def start_delivery_spells(
    updates: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that merges deduplicated updates into each county's delivery sessions.

    Spark's session windows emit a session only when a watermark closes it. These sessions are published while still
    open, and a late update can merge two of them into one.
    """
    keyed_df = drop_null_keys(updates, ["county_fips"]).select(
        "update_id", "county_fips", "received_at", "report_date"
    )
    return start_deduplicated_stream(
        keyed_df, warehouse, "delivery_spells", _update_delivery_sessions, interval
    )


def _update_delivery_sessions(warehouse: Warehouse, batch: DeduplicatedBatch) -> None:
    # Updates in one tumbling window as long as the session gap belong to the same session. Pre-aggregating them
    # leaves only a few rows per county and day to merge, regardless of update volume.
    fragments_df = batch.rows.groupBy(
        "county_fips", F.window("received_at", f"{SESSION_GAP_HOURS} hours")
    ).agg(
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count("*").alias("updates"),
        F.max("report_date").alias("latest_report_date"),
    )
    # Skip sessions that ended a full session gap before the batch's earliest update, since they cannot change.
    cutoff_date = batch.first_day - timedelta(days=math.ceil(SESSION_GAP_HOURS / 24))
    existing_df = warehouse.read_located(
        DELIVERY_SESSIONS,
        warehouse.months_of_days(DELIVERY_SESSIONS, cutoff_date, date.max),
    )
    recent_df = existing_df.filter(
        F.col("last_received") >= date_literal(cutoff_date).cast("timestamp_ntz")
    )
    affected_df = get_affected_rows(recent_df, batch.rows, ["county_fips"], batch.count)
    replace_affected_rows(
        warehouse,
        DELIVERY_SESSIONS,
        affected_df,
        lambda df: _merge_session_fragments(
            df.unionByName(fragments_df.drop("window"))
        ),
    )


def _merge_session_fragments(fragments_df: DataFrame) -> DataFrame:
    """Merge each county's session fragments that overlap or are less than the session gap apart."""
    county_window = Window.partitionBy("county_fips").orderBy(
        "first_received", "last_received"
    )
    previous_end = F.max("last_received").over(
        county_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments_df.withColumn(
            "starts_spell", _is_session_gap(previous_end, F.col("first_received"))
        )
        .withColumn("spell", F.count_if("starts_spell").over(county_window))
        .groupBy("county_fips", "spell")
        .agg(
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
            F.sum("updates").alias("updates"),
            F.max("latest_report_date").alias("latest_report_date"),
        )
    )


def read_delivery_sessions(warehouse: Warehouse) -> DataFrame:
    """Read the sessions, setting ``fell_silent`` on those that had timed out by the latest update from any county."""
    sessions_df = warehouse.read(DELIVERY_SESSIONS)
    return sessions_df.withColumn(
        "fell_silent",
        _is_session_gap(F.col("last_received"), latest(sessions_df, "last_received")),
    )


def _is_session_gap(start: Column, end: Column) -> Column:
    return end >= start + F.expr(f"INTERVAL {SESSION_GAP_HOURS} HOURS")
