"""Streaming deduplication: each update is processed once, however late its duplicates arrive.

Without a watermark, Spark's state store would have to retain every update id indefinitely, so the ids are stored in a
month-partitioned table instead. A duplicate has the same ``received_at`` as its original, so each batch is only checked
against ids received on the same dates. Duplicates within a batch are combined map-side, before the shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelmill.execution import materialize, run_concurrently
from panelmill.operators.selection import is_in_dates
from panelmill.schema import Table
from panelmill.sources.warehouse import Warehouse
from panelmill.streaming.runner import start_warehouse_stream


@dataclass(frozen=True)
class DeduplicatedBatch:
    """The previously unseen updates in a micro-batch, with their row count and earliest received date."""

    rows: DataFrame
    count: int
    first_day: date


def start_deduplicated_stream(
    updates: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_handler: Callable[[Warehouse, DeduplicatedBatch], None],
    interval: str | None,
) -> StreamingQuery:
    """Like :func:`start_warehouse_stream`, but deduplicate by ``update_id``. Rows must also have ``received_at``."""
    columns = {"update_id": "bigint", "received_on": "date"}
    seen_table = Table(
        f"{name}_seen",
        f"The updates that {name} has counted",
        columns,
        ("update_id",),
        "received_on",
    )

    def process_batch(snapshot: Warehouse, batch_df: DataFrame) -> None:
        days = [
            day
            for (day,) in batch_df.select("received_on").dropna().distinct().collect()
        ]
        seen_df = snapshot.read(seen_table, days).filter(
            is_in_dates(F.col("received_on"), days)
        )
        new_df = materialize(
            batch_df.dropDuplicates(["update_id"]).join(
                seen_df, "update_id", "left_anti"
            )
        )
        deduplicated_batch = DeduplicatedBatch(
            new_df, *new_df.agg(F.count("*"), F.min("received_on")).first()
        )
        if deduplicated_batch.count:
            run_concurrently(
                snapshot.spark,
                lambda: batch_handler(snapshot, deduplicated_batch),
                lambda: snapshot.append(seen_table, new_df, gather=False),
            )

    dated_updates_df = updates.withColumn("received_on", F.to_date("received_at"))
    return start_warehouse_stream(
        dated_updates_df, warehouse, name, process_batch, interval
    )
