"""Load updates under the strict policy: each load is atomic, and a single invalid row rolls it back."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.execution import broadcast_if_small, cached, run_concurrently
from panelmill.jobs.ingest import upsert_raw
from panelmill.operators.selection import rows_per_month
from panelmill.plans import intake
from panelmill.schema import RAW, SORT_KEY, Table
from panelmill.sources.warehouse import Warehouse

LOAD_LEDGER = Table(
    "load_ledger",
    "What became of each load under the strict policy",
    {
        "load_id": "bigint",
        "status": "string",
        "rows_submitted": "bigint",
        "violations": "bigint",
        "rows_inserted": "bigint",
        "rows_updated": "bigint",
    },
    ("load_id",),
)


def load_all_or_nothing(warehouse: Warehouse, updates: DataFrame) -> list[date]:
    """Apply loads not yet recorded in the ledger, in ``load_id`` order, and return the months that changed.

    Each load is marked ``committed``, ``rolled_back`` or ``empty``. Its status depends only on its own rows, so all
    loads are validated in one pass and all committed loads are applied in a single upsert.
    """
    pending_df = updates.join(
        warehouse.read(LOAD_LEDGER).select("load_id"), "load_id", "left_anti"
    )
    with cached(intake.check_loads(pending_df)) as checked_df:
        count_aggs = F.count("*").alias("rows_submitted"), F.count_if(
            F.col("reasons") != ""
        ).alias("violations")
        load_stats_df = broadcast_if_small(
            checked_df.groupBy("load_id").agg(*count_aggs)
        )
        committed_df = checked_df.join(
            load_stats_df.filter("violations > 0"), "load_id", "left_anti"
        )
        with cached(
            intake.collapse_loads(
                committed_df.withColumnRenamed("received_at", "ingested_at"), "load_id"
            )
        ) as deduped_df:
            month_counts = rows_per_month(deduped_df, "report_date")
            new_keys_df = deduped_df.join(
                warehouse.read(RAW, month_counts), list(SORT_KEY), "left_anti"
            )
            ledger_df = _build_ledger(pending_df, load_stats_df, new_keys_df)
            with warehouse.one_release():
                changed_months, _ = run_concurrently(
                    warehouse.spark,
                    lambda: upsert_raw(warehouse, deduped_df, month_counts),
                    lambda: warehouse.append(LOAD_LEDGER, ledger_df),
                )
    return changed_months


def _build_ledger(
    pending_df: DataFrame, load_stats_df: DataFrame, new_keys_df: DataFrame
) -> DataFrame:
    """Build one ledger row per load.

    A new key counts as an insert for the first committed load that contains it; all other committed rows are updates.
    """
    inserts_df = new_keys_df.groupBy(F.col("first_load").alias("load_id")).agg(
        F.count("*").alias("rows_inserted")
    )
    loads_df = (
        pending_df.select("load_id")
        .distinct()
        .join(load_stats_df, "load_id", "left")
        .join(inserts_df, "load_id", "left")
    )
    is_rolled_back = F.col("violations") > 0
    rows_submitted = F.col("rows_submitted")
    return loads_df.fillna(0).withColumns(
        {
            "status": F.when(is_rolled_back, "rolled_back")
            .when(rows_submitted > 0, "committed")
            .otherwise("empty"),
            "rows_updated": F.when(is_rolled_back, 0).otherwise(
                rows_submitted - F.col("rows_inserted")
            ),
        }
    )
