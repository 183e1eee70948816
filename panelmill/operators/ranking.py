"""Daily ranking and top-k selection.

``rank()`` partitioned by date would sort all of a date's rows in one task. Instead, rows are counted per date and
value, and ranks are computed from the counts and joined back. Whole numbers that sum to ``s`` have at most about
``sqrt(2 * s)`` distinct values, so window partitions stay small regardless of date skew or ties.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmill.execution import broadcast_if_small


def rank_from_counts(date_column: str, value_column: str, count_column: str) -> Column:
    """Compute rank from row counts per date and value: 1 plus the number of rows with a greater value that date."""
    window = (
        Window.partitionBy(date_column)
        .orderBy(F.desc(value_column))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(count_column).over(window), F.lit(0)) + 1


def value_ranks(
    df: DataFrame, date_column: str, value_column: str, k: int | None = None
) -> DataFrame:
    """Return the ``rank`` and row count (``holders``) of each date's distinct values, optionally only the top ``k``."""
    counts_df = df.groupBy(date_column, value_column).agg(F.count("*").alias("holders"))
    rank = rank_from_counts(date_column, value_column, "holders")
    if k is None:
        return counts_df.withColumn("rank", rank)
    top_df = top_n_rows(counts_df, [F.desc(value_column)], k, by=[date_column]).drop(
        "place"
    )
    return top_df.withColumn("rank", rank).filter(F.col("rank") <= k)


def add_daily_rank(
    df: DataFrame, date_column: str, value_column: str, rank_column: str
) -> DataFrame:
    """Rank rows within each date by descending, non-null ``value_column``. Ties share a rank and leave gaps."""
    ranks_df = value_ranks(df, date_column, value_column).select(
        date_column, value_column, F.col("rank").alias(rank_column)
    )
    return df.join(broadcast_if_small(ranks_df), [date_column, value_column]).select(
        *df.columns, rank_column
    )


def daily_cutoffs(
    df: DataFrame, date_column: str, value_column: str, k: int
) -> DataFrame:
    """Return each date's lowest top-``k`` value (``cutoff``) and the number of rows at or above it (``leaders``)."""
    top_df = value_ranks(df, date_column, value_column, k)
    return top_df.groupBy(date_column).agg(
        F.min(value_column).alias("cutoff"), F.sum("holders").alias("leaders")
    )


def join_cutoffs(df: DataFrame, cutoffs_df: DataFrame, date_column: str) -> DataFrame:
    """Inner-join the ``cutoff`` from :func:`daily_cutoffs`. With one row per date, it is safe to broadcast."""
    return df.join(F.broadcast(cutoffs_df.select(date_column, "cutoff")), date_column)


def filter_by_cutoff(
    df: DataFrame, cutoffs_df: DataFrame, date_column: str, value_column: str
) -> DataFrame:
    """Keep rows whose ``value_column`` is at or above their date's cutoff, without shuffling ``df``."""
    return (
        join_cutoffs(df, cutoffs_df, date_column)
        .filter(F.col(value_column) >= F.col("cutoff"))
        .select(*df.columns)
    )


def top_k_per_day(
    df: DataFrame, date_column: str, value_column: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows for each date, including all ties."""
    return filter_by_cutoff(
        df, daily_cutoffs(df, date_column, value_column, k), date_column, value_column
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, overall or per ``by`` group, numbered from 1 in ``place``.

    In both cases, each task applies the limit locally before the shuffle.
    """
    candidates_df = df if by else df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates_df.select(row_number.alias("place"), "*").filter(
        F.col("place") <= n
    )
