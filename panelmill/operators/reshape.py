"""Pivots, shares of a total and running totals."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

RUNNING_TOTAL_BUCKETS = 1024


def pivot(
    df: DataFrame,
    index: Sequence[str],
    on: str,
    value_column: str,
    aliases: Mapping[Any, str],
    fill: int | None = None,
) -> DataFrame:
    """Pivot column ``on``, summing ``value_column`` per ``index``. ``aliases`` maps pivot values to column names.

    Empty cells default to ``fill``. Listing the pivot values up front saves a scan and fixes the output schema.
    """
    aggregates = (
        F.coalesce(
            F.sum(F.when(F.col(on) == pivot_value, F.col(value_column))), F.lit(fill)
        ).alias(alias)
        for pivot_value, alias in aliases.items()
    )
    return (
        df.groupBy(*index).agg(*aggregates) if aliases else df.select(*index).distinct()
    )


def share_of_total(df: DataFrame, count_column: str) -> DataFrame:
    """Add each row's ``share`` of the ``count_column`` total. Intended for small inputs, such as chart data."""
    return df.withColumn(
        "share",
        F.try_divide(count_column, F.sum(count_column).over(Window.partitionBy())),
    )


def running_totals(
    df: DataFrame, order_column: str, aggregates: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Replace each column in ``aggregates`` with its cumulative sum, minimum or maximum.

    ``order_column`` must hold unique integers. Its range is split into buckets that are windowed separately, each
    starting with a carry-in row that aggregates all earlier buckets. This avoids moving all rows to one partition.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {name: agg_fn(name).over(window) for name, agg_fn in aggregates.items()}

    low, high = df.agg(F.min(order_column), F.max(order_column)).fillna(0).first()
    bucketed_df = df.withColumn(
        "_range",
        F.expr(f"{order_column} div {(high - low) // RUNNING_TOTAL_BUCKETS + 1}"),
    )
    totals_df = bucketed_df.groupBy("_range").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )
    carry_df = totals_df.withColumns(
        aggregate_over(
            Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    combined_df = bucketed_df.unionByName(carry_df, allowMissingColumns=True)
    cumulative_df = combined_df.withColumns(
        aggregate_over(Window.partitionBy("_range").orderBy(order_column))
    )
    return cumulative_df.filter(F.isnotnull(order_column)).drop("_range")
