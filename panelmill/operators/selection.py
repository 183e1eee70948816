"""Row filtering, column selection and normalization."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.functions.cells import NULL_TOKENS, named, null_if_missing
from panelmill.functions.dates import (
    date_literal,
    month_end,
    month_of,
    months_between,
    months_of,
)


def conform_columns(
    df: DataFrame, mapping: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, followed by the ``mapping`` columns under their new names. Drop all others."""
    return df.select(*keep, *map(named, mapping)).toDF(*keep, *mapping.values())


def normalize_nulls(
    df: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Replace ``null_tokens`` in string columns and NaN in floating-point columns with null."""
    normalized_columns = {}
    for name, dtype in df.dtypes:
        if dtype == "string":
            normalized_columns[name] = null_if_missing(named(name), null_tokens)
        elif dtype in ("float", "double"):
            normalized_columns[name] = F.when(~F.isnan(named(name)), named(name))
    return df.withColumns(normalized_columns)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. Unlike ``dropna``, these filters are pushed down to a Parquet scan."""
    for key in keys:
        df = df.filter(F.isnotnull(key))
    return df


def filter_dates(
    df: DataFrame, date_column: str, start_date: date, end_date: date
) -> DataFrame:
    """Keep rows from ``start_date`` to ``end_date``, inclusive."""
    return df.filter(
        F.col(date_column).between(date_literal(start_date), date_literal(end_date))
    )


def is_in_dates(column: Column, dates: Iterable[date]) -> Column:
    """Return a predicate that checks whether a date column is in ``dates``."""
    return column.isin([day.isoformat() for day in dates])


def filter_months(df: DataFrame, date_column: str, dates: Iterable[date]) -> DataFrame:
    """Keep rows in the calendar month of any of ``dates``, using a date range filter to enable data skipping."""
    months = months_of(dates)
    if not months:
        return df.filter(F.lit(False))
    df = filter_dates(df, date_column, months[0], month_end(months[-1]))
    is_contiguous = months == months_between(months[0], months[-1])
    return (
        df if is_contiguous else df.filter(is_in_dates(month_of(date_column), months))
    )


def filter_members(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Keep rows whose ``column`` exactly matches one of ``values``."""
    return df.filter(F.col(column).isin(list(values)))


def latest(df: DataFrame, column: str) -> Column:
    """Return the maximum of ``column`` as a scalar subquery that can be used in any plan."""
    return df.select(F.max(column)).scalar()


def get_latest_date(df: DataFrame, date_column: str) -> date | None:
    """Collect the latest date to the driver. Unlike a subquery, the result can be pushed down into later scans."""
    return df.agg(F.max(date_column)).first()[0]


def latest_snapshot(df: DataFrame, date_column: str) -> DataFrame:
    """Return all rows for the latest date. Entities that did not report on that date are omitted."""
    return df.filter(F.col(date_column) == latest(df, date_column))


def filter_trailing_days(df: DataFrame, date_column: str, days: int) -> DataFrame:
    """Keep rows from the latest date and the ``days`` calendar days before it."""
    return df.filter(
        F.col(date_column) >= df.select(F.date_sub(F.max(date_column), days)).scalar()
    )


def head_sample(df: DataFrame, position_column: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest ``position_column``, such as a line number. Positions may have gaps.

    A histogram with power-of-two buckets gives an upper bound on the last position needed, so the scan of the other
    columns can skip everything above it. A plain sort and limit would send every task's first rows to a single task.
    """
    log2_bucket = F.ceil(F.log2(F.greatest(position_column, F.lit(1))))
    cumulative_count = 0
    for _, count, max_position in sorted(
        df.groupBy(log2_bucket).agg(F.count("*"), F.max(position_column)).collect()
    ):
        cumulative_count += count
        if cumulative_count >= n:
            return (
                df.filter(F.col(position_column) <= max_position)
                .orderBy(position_column)
                .limit(n)
            )
    return df


def date_bounds(df: DataFrame, date_column: str) -> DataFrame:
    """Return one row with ``min_date`` and ``max_date``, both null for empty input."""
    return df.agg(
        F.min(date_column).alias("min_date"), F.max(date_column).alias("max_date")
    )


def rows_per_month(df: DataFrame, date_column: str) -> dict[date, int]:
    """Return the row count of each non-empty calendar month, in chronological order."""
    return dict(
        sorted(
            drop_null_keys(df, [date_column])
            .groupBy(month_of(date_column))
            .count()
            .collect()
        )
    )


def list_months(df: DataFrame, date_column: str) -> list[date]:
    """List the non-empty calendar months in chronological order."""
    return list(rows_per_month(df, date_column))


def create_months_df(spark: SparkSession, months: Iterable[date]) -> DataFrame:
    """Create a date spine with one ``month_start`` row per month. Join a summary to it to include empty months."""
    month_starts = F.lit([month.isoformat() for month in months_of(months)]).cast(
        "array<date>"
    )
    return spark.tvf.explode(month_starts).toDF("month_start")
