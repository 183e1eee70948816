"""Incremental table updates whose cost scales with the rows a batch changes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.execution import materialize
from panelmill.operators.versions import semi_join_keys
from panelmill.schema import Table
from panelmill.sources.warehouse import Warehouse


def get_affected_rows(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    join_keys: Sequence[str],
    max_incoming_rows: int,
) -> DataFrame:
    """Materialize and return the existing rows that match an incoming row on ``join_keys``."""
    return materialize(
        semi_join_keys(existing_df, incoming_df, join_keys, max_incoming_rows)
    )


def replace_affected_rows(
    warehouse: Warehouse,
    table: Table,
    affected_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replace rows read by :meth:`Warehouse.read_located` with the output of ``transform``, and return the changes.

    The changes are full rows, with ``sign`` -1 for deletes and 1 for inserts. Unchanged rows are neither returned
    nor written, so a batch of duplicates writes nothing.
    """
    before_df = affected_df.withColumn("sign", F.lit(-1))
    after_df = transform(affected_df.select(*table.columns)).select(
        *table.columns, F.lit(1).alias("sign")
    )
    grouped = before_df.unionByName(after_df, allowMissingColumns=True).groupBy(
        *table.columns
    )
    net_df = grouped.agg(
        F.sum("sign").alias("sign"), F.max("data_file").alias("data_file")
    )
    changes_df = materialize(net_df.filter("sign <> 0"))
    if not changes_df.isEmpty():
        warehouse.exchange(
            table, changes_df.filter("sign < 0"), changes_df.filter("sign > 0")
        )
    return changes_df.drop("data_file")
