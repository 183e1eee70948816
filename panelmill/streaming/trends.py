"""Streaming moving average and trend for each county."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelmill.functions.arithmetic import rounded_ratio
from panelmill.functions.cleaning import fill_count
from panelmill.functions.series import FRAME_ROWS, RECENT_ROWS, trend_label
from panelmill.operators.selection import drop_null_keys
from panelmill.schema import PRIMARY_KEY, Table
from panelmill.sources.warehouse import Warehouse
from panelmill.streaming.revise import get_affected_rows, replace_affected_rows
from panelmill.streaming.runner import start_warehouse_stream

LIVE_COUNTY_TRENDS = Table(
    "live_county_trends",
    "Each county's average and trend over its latest reports, which are kept in its frame, newest first",
    {
        "county_fips": "string",
        "latest_date": "date",
        "new_cases": "bigint",
        "frame_rows": "int",
        "cases_7day_avg": "double",
        "trend_direction": "string",
        "frame": "array<struct<report_date: date, update_id: bigint, new_cases: bigint>>",
    },
    ("county_fips",),
)


def start_county_trends(
    updates: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Recompute trends for the counties in each micro-batch, and publish those that changed.

    State holds only the latest report for each of a county's seven most recent dates. Dates are never deleted, so
    one that has left the window frame is never needed again, and the state per county stays bounded.
    """
    return start_warehouse_stream(
        updates, warehouse, "county_trends", _update_county_trends, interval
    )


def _update_county_trends(warehouse: Warehouse, updates: DataFrame) -> None:
    new_cases = fill_count("positive_new_cases").alias("new_cases")
    incoming_df = drop_null_keys(updates, PRIMARY_KEY).select(
        *PRIMARY_KEY, "update_id", new_cases
    )
    affected_df = get_affected_rows(
        warehouse.read_located(LIVE_COUNTY_TRENDS),
        incoming_df,
        ["county_fips"],
        incoming_df.count(),
    )
    replace_affected_rows(
        warehouse,
        LIVE_COUNTY_TRENDS,
        affected_df,
        lambda df: _compute_trends(df, incoming_df),
    )


def _compute_trends(trends_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    existing_reports_df = trends_df.select("county_fips", F.inline("frame"))
    latest_reports_df = (
        existing_reports_df.unionByName(incoming_df)
        .groupBy(*PRIMARY_KEY)
        .agg(
            F.max("update_id").alias("update_id"),
            F.max_by("new_cases", "update_id").alias("new_cases"),
        )
    )
    recency_rank = F.row_number().over(
        Window.partitionBy("county_fips").orderBy(F.desc("report_date"))
    )
    return (
        latest_reports_df.withColumn("recency", recency_rank)
        .filter(F.col("recency") <= FRAME_ROWS)
        .groupBy("county_fips")
        .agg(
            F.max("report_date").alias("latest_date"),
            F.max_by("new_cases", "report_date").alias("new_cases"),
            F.count("*").alias("frame_rows"),
            rounded_ratio(F.sum("new_cases"), F.count("*")).alias("cases_7day_avg"),
            trend_label(F.sum("new_cases"), F.count("*"), _sum_recent_cases()).alias(
                "trend_direction"
            ),
            F.sort_array(
                F.collect_list(F.struct("report_date", "update_id", "new_cases")),
                asc=False,
            ).alias("frame"),
        )
    )


def _sum_recent_cases() -> Column:
    return F.sum(F.when(F.col("recency") <= RECENT_ROWS, F.col("new_cases")))
