"""Live state totals and daily hotspot rankings, in which a correction replaces a county's earlier value.

The current report for a date and county is the update with the highest id. Each batch is converted to signed
changes: +1 for a new current report, -1 for the one it replaces. The live tables are updated incrementally from
these changes. Current reports are only rescanned for dates with too few counties left in the ranking.
"""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelmill.execution import materialize, run_concurrently, with_join_hint
from panelmill.operators.ranking import value_ranks
from panelmill.operators.selection import drop_null_keys, is_in_dates
from panelmill.plans.metrics import HOTSPOT_RANKS
from panelmill.plans.staging import daily_counts
from panelmill.schema import PRIMARY_KEY, Table
from panelmill.sources.warehouse import Warehouse
from panelmill.streaming.revise import get_affected_rows, replace_affected_rows
from panelmill.streaming.runner import start_warehouse_stream

_COUNTY_DAY_KEY = ["county_fips", "metric_date"]
_REPORT_VALUE_COLUMNS = {
    "update_id": "bigint",
    "state_name": "string",
    "new_cases": "bigint",
    "new_deaths": "bigint",
}

CURRENT_REPORTS = Table(
    "current_reports",
    "The update with the highest id for each date and county",
    {"metric_date": "date", "county_fips": "string", **_REPORT_VALUE_COLUMNS},
    ("metric_date", "county_fips"),
    "metric_date",
)
LIVE_STATE_TOTALS = Table(
    "live_state_totals",
    "Sums of the current reports per date and state",
    {
        "metric_date": "date",
        "state_name": "string",
        "new_cases": "bigint",
        "new_deaths": "bigint",
        "counties_count": "bigint",
    },
    ("metric_date", "state_name"),
    "metric_date",
)
LIVE_HOTSPOTS = Table(
    "live_hotspots",
    "The current reports that rank highest on their date",
    {
        "metric_date": "date",
        "county_fips": "string",
        "state_name": "string",
        "new_cases": "bigint",
        "cases_rank": "int",
    },
    ("metric_date", "county_fips"),
    "metric_date",
)


def start_boards(
    updates: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    boards: Sequence[Table] = (LIVE_STATE_TOTALS, LIVE_HOTSPOTS),
) -> StreamingQuery:
    """Start a stream that updates ``boards`` on each batch. They share state, so restarts must pass the same tables."""
    return start_warehouse_stream(
        updates,
        warehouse,
        "boards",
        partial(_update_live_tables, boards=boards),
        interval,
    )


def _update_live_tables(
    warehouse: Warehouse, updates: DataFrame, boards: Sequence[Table]
) -> None:
    reports_df = daily_counts(drop_null_keys(updates, PRIMARY_KEY), "update_id")
    rows_per_day = dict(reports_df.groupBy("metric_date").count().collect())

    def get_latest_reports(existing_df: DataFrame) -> DataFrame:
        latest_df = (
            existing_df.unionByName(reports_df)
            .groupBy(*_COUNTY_DAY_KEY)
            .agg(F.max(F.struct(*_REPORT_VALUE_COLUMNS)).alias("report"))
        )
        return latest_df.select(*_COUNTY_DAY_KEY, "report.*")

    existing_df = _read_rows_for_dates(warehouse, CURRENT_REPORTS, rows_per_day)
    affected_df = get_affected_rows(
        existing_df, reports_df, _COUNTY_DAY_KEY, sum(rows_per_day.values())
    )
    changes_df = replace_affected_rows(
        warehouse, CURRENT_REPORTS, affected_df, get_latest_reports
    )
    if days := _collect_distinct_dates(changes_df):
        updaters = {
            LIVE_STATE_TOTALS: _update_state_totals,
            LIVE_HOTSPOTS: _update_hotspot_ranks,
        }
        run_concurrently(
            warehouse.spark,
            *(
                partial(updaters[table], warehouse, changes_df, days)
                for table in boards
            ),
        )


def _collect_distinct_dates(df: DataFrame) -> list[date]:
    return [day for (day,) in df.select("metric_date").distinct().collect()]


def _read_rows_for_dates(
    warehouse: Warehouse, table: Table, days: Collection[date]
) -> DataFrame:
    return warehouse.read_located(table, days).filter(
        is_in_dates(F.col("metric_date"), days)
    )


def _update_state_totals(
    warehouse: Warehouse, changes_df: DataFrame, days: list[date]
) -> None:
    """Apply the signed changes to the existing state totals, deleting rows whose county count drops to zero."""
    group_keys = LIVE_STATE_TOTALS.key
    metrics = ("new_cases", "new_deaths", "counties_count")
    deltas_df = changes_df.withColumn("counties_count", F.lit(1)).select(
        *group_keys, *((F.col(name) * F.col("sign")).alias(name) for name in metrics)
    )

    def apply_deltas(existing_df: DataFrame) -> DataFrame:
        totals_df = (
            existing_df.unionByName(deltas_df)
            .groupBy(*group_keys)
            .agg(*(F.sum(name).alias(name) for name in metrics))
        )
        return totals_df.filter("counties_count > 0")

    replace_affected_rows(
        warehouse,
        LIVE_STATE_TOTALS,
        _read_rows_for_dates(warehouse, LIVE_STATE_TOTALS, days),
        apply_deltas,
    )


def _update_hotspot_ranks(
    warehouse: Warehouse, changes_df: DataFrame, days: list[date]
) -> None:
    """Re-rank dates with a change at or above the lowest ranked value, or any change if the ranking is not full."""
    cutoff = F.when(F.count("*") >= HOTSPOT_RANKS, F.min("new_cases")).alias("cutoff")
    hotspots_by_day = _read_rows_for_dates(warehouse, LIVE_HOTSPOTS, days).groupBy(
        "metric_date"
    )
    cutoffs_df = hotspots_by_day.agg(cutoff, F.count("*").alias("places"))
    top_changes_df = changes_df.join(
        with_join_hint(cutoffs_df, len(days)), "metric_date", "left"
    )
    top_changes_df = materialize(
        top_changes_df.filter("(new_cases < cutoff) IS NOT TRUE")
    )
    is_underfilled = F.max("cutoff").isNotNull() & (
        F.max("places") + F.sum("sign") < HOTSPOT_RANKS
    )
    rescan_by_day = dict(
        top_changes_df.groupBy("metric_date").agg(is_underfilled).collect()
    )
    days_to_rescan = [day for day in rescan_by_day if rescan_by_day[day]]
    columns = [name for name in LIVE_HOTSPOTS.columns if name != "cases_rank"]

    def recompute_ranks(hotspots_df: DataFrame) -> DataFrame:
        unchanged_df = hotspots_df.join(
            top_changes_df.filter("sign < 0"), _COUNTY_DAY_KEY, "left_anti"
        ).select(columns)
        incremental_df = unchanged_df.union(
            top_changes_df.filter("sign > 0").select(columns)
        )
        rescanned_df = _read_rows_for_dates(
            warehouse, CURRENT_REPORTS, days_to_rescan
        ).select(columns)
        candidates_df = incremental_df.filter(
            ~is_in_dates(F.col("metric_date"), days_to_rescan)
        ).union(rescanned_df)
        ranks_df = value_ranks(
            candidates_df, "metric_date", "new_cases", HOTSPOT_RANKS
        ).withColumnRenamed("rank", "cases_rank")
        return candidates_df.join(
            with_join_hint(ranks_df, HOTSPOT_RANKS * len(rescan_by_day)),
            ["metric_date", "new_cases"],
        )

    if rescan_by_day:
        replace_affected_rows(
            warehouse,
            LIVE_HOTSPOTS,
            _read_rows_for_dates(warehouse, LIVE_HOTSPOTS, rescan_by_day),
            recompute_ranks,
        )
