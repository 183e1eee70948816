"""Ad-hoc SQL queries over warehouse tables."""

from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from panelmill.operators.selection import filter_dates
from panelmill.schema import LAYER_TABLES, Table
from panelmill.sources.warehouse import Warehouse


def read_tables(
    warehouse: Warehouse,
    tables: Iterable[Table] = LAYER_TABLES,
    first: date = date.min,
    last: date = date.max,
) -> dict[str, DataFrame]:
    """Return DataFrames keyed by table name, filtered to the dates from ``first`` through ``last``.

    Partitions outside the range are not listed. Filtering on a table's ``month`` column prunes further partitions.
    """

    def read_date_range(table: Table) -> DataFrame:
        df = warehouse.read_partitioned(
            table, warehouse.months_of_days(table, first, last)
        )
        return filter_dates(df, table.date_column, first, last)

    return {table.name: read_date_range(table) for table in tables}


def run_query(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    sql: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``tables`` as temporary views and run ``sql``, binding ``parameters`` to its ``:name`` markers.

    Values are bound after parsing, which prevents SQL injection. An invalid query raises an error.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(parameters or {}))
