"""Streaming upsert of late, duplicate and corrected reports into the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelmill.execution import materialize, run_concurrently
from panelmill.jobs.ingest import UPDATE_QUARANTINE
from panelmill.operators.constraints import (
    filter_valid,
    check_constraints,
    filter_rejected,
)
from panelmill.operators.selection import is_in_dates
from panelmill.operators.versions import first_and_last_per_key, semi_join_keys
from panelmill.plans.intake import report_rules
from panelmill.schema import VALUE_COLUMNS, NAME_COLUMNS, RAW, SORT_KEY
from panelmill.sources.warehouse import Warehouse
from panelmill.streaming.runner import start_warehouse_stream


def start_raw_upsert(
    updates: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert valid updates into the raw table, and quarantine each invalid one once.

    For each key, value columns come from the highest update id. Name columns and ``ingested_at`` are preserved if a
    batch load wrote them. Otherwise they come from the lowest update id, even if that update arrives last.
    """
    return start_warehouse_stream(
        updates, warehouse, "raw_upsert", _upsert_batch, interval
    )


def _upsert_batch(warehouse: Warehouse, updates: DataFrame) -> None:
    checked_df = check_constraints(updates, report_rules())
    run_concurrently(
        warehouse.spark,
        lambda: _merge_into_raw(warehouse, filter_valid(checked_df)),
        lambda: warehouse.insert_new(
            UPDATE_QUARANTINE, filter_rejected(checked_df).distinct()
        ),
    )


def _merge_into_raw(warehouse: Warehouse, updates: DataFrame) -> None:
    rows_per_day = dict(updates.groupBy("report_date").count().collect())
    update_id = F.col("update_id")
    incoming_df = updates.withColumns(
        {
            "ingested_at": F.col("received_at"),
            "first_update_id": update_id,
            "last_update_id": update_id,
        }
    ).select(*RAW.columns)
    existing_df = warehouse.read_located(RAW, rows_per_day).filter(
        is_in_dates(F.col("report_date"), rows_per_day)
    )
    affected_df = semi_join_keys(
        existing_df, incoming_df, SORT_KEY, at_most=sum(rows_per_day.values())
    )
    first_columns = ["first_update_id", *NAME_COLUMNS, "ingested_at"]
    last_columns = ["last_update_id", *VALUE_COLUMNS]
    # Carry each key's existing version through the aggregation, so merging and change detection share one shuffle.
    version = F.struct(*first_columns, *last_columns)
    versions_df = affected_df.unionByName(incoming_df, allowMissingColumns=True)
    existing_version = F.max(F.when(F.isnotnull("data_file"), version))
    merged_df = first_and_last_per_key(
        versions_df,
        SORT_KEY,
        first_columns,
        last_columns,
        before=existing_version,
        data_files=F.collect_list("data_file"),
    )
    is_changed = ~version.eqNullSafe(F.col("before")) | (F.size("data_files") > 1)
    changes_df = materialize(merged_df.filter(is_changed).drop("before"))
    if not changes_df.isEmpty():
        warehouse.exchange(
            RAW, changes_df.withColumn("data_file", F.explode("data_files")), changes_df
        )
