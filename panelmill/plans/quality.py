"""Data quality metrics for loads and the staging table. Thresholds only warn, and only when strictly exceeded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelmill.execution import materialize
from panelmill.functions.arithmetic import percent, sum_or_zero
from panelmill.functions.cells import parse_count
from panelmill.functions.cleaning import fatality_rate
from panelmill.functions.dates import month_of
from panelmill.operators.constraints import count_violations
from panelmill.plans.metrics import daily_totals
from panelmill.plans.staging import staging_rules
from panelmill.schema import DAILY_COUNT_COLUMNS, PRIMARY_KEY

# Warning thresholds for the percentage of null key cells, negative daily counts and anomalous rows.
MAX_NULL_PCT = 10
MAX_NEGATIVE_PCT = 5
MAX_ANOMALY_PCT = 10


def null_key_cells() -> Column:
    """How many of a row's two key cells are null."""
    date_is_null, code_is_null = (F.isnull(name).cast("int") for name in PRIMARY_KEY)
    return date_is_null + code_is_null


def negative_cells(df: DataFrame) -> Column:
    """How many of a row's two daily counts are negative, whether ``rows`` holds them as text or typed."""

    def is_negative(name: str) -> Column:
        column = F.col(name)
        return (
            column.startswith("-") & (parse_count(column) < 0)
            if dict(df.dtypes)[name] == "string"
            else column < 0
        )

    negative_cases, negative_deaths = (
        F.when(is_negative(name), 1).otherwise(0) for name in DAILY_COUNT_COLUMNS
    )
    return negative_cases + negative_deaths


def key_quality_aggregates(df: DataFrame) -> dict[str, Column]:
    """Return per-key aggregates for :func:`quality_from_key_aggregates`. Loads compute them during deduplication."""
    return {"lines": F.count("*"), "negative_cells": F.sum(negative_cells(df))}


def ingest_quality(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Measure null keys, negative daily counts and duplicates in uncleaned rows, overall or per ``by`` group."""
    aggregates = (
        aggregate.alias(name) for name, aggregate in key_quality_aggregates(df).items()
    )
    return quality_from_key_aggregates(
        df.groupBy(*by, *PRIMARY_KEY)
        .agg(*aggregates)
        .withColumn("null_cells", null_key_cells()),
        by,
    )


def quality_from_key_aggregates(
    key_stats: DataFrame, by: Sequence[str] = (), **extra_aggregates: Column
) -> DataFrame:
    """Compute :func:`ingest_quality` from one row per key with :func:`key_quality_aggregates` and ``null_cells``.

    ``extra_aggregates`` are computed in the same pass.
    """
    totals = key_stats.groupBy(*by).agg(
        sum_or_zero("lines").alias("total_rows"),
        sum_or_zero(F.col("lines") * F.col("null_cells")).alias("null_key_cells"),
        sum_or_zero("negative_cells").alias("negative_cells"),
        sum_or_zero(F.col("lines") - 1).alias("duplicate_rows"),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )
    return with_ingest_warnings(totals)


def overall_quality(spark: SparkSession, groups: Sequence[Row]) -> Row:
    """Combine per-group :func:`ingest_quality` results into one row. The ``groups`` must have disjoint keys."""
    count_columns = "total_rows", "null_key_cells", "negative_cells", "duplicate_rows"
    totals = (
        F.lit(sum(group[name] for group in groups)).cast("long").alias(name)
        for name in count_columns
    )
    return with_ingest_warnings(spark.range(1, numPartitions=1).select(*totals)).first()


def with_ingest_warnings(
    totals: DataFrame,
    max_null_pct: float = MAX_NULL_PCT,
    max_negative_pct: float = MAX_NEGATIVE_PCT,
) -> DataFrame:
    """Add cell-level percentages and warning flags. Each row has two key cells and two daily count cells."""
    cell_count = F.col("total_rows") * 2
    null_pct = percent(F.col("null_key_cells"), cell_count)
    negative_pct = percent(F.col("negative_cells"), cell_count)
    return totals.withColumns(
        {
            "null_pct": null_pct,
            "negative_pct": negative_pct,
            "null_warning": null_pct > max_null_pct,
            "negative_warning": negative_pct > max_negative_pct,
        }
    )


def post_load_check(raw: DataFrame, rows_loaded: int) -> DataFrame:
    """Summarize the raw table's size, null keys and date range in one row. ``passed`` is true if rows were loaded.

    Null keys are counted with a pushed-down filter, so Parquet skips row groups whose statistics show none.
    """
    null_key_rows = raw.filter(F.isnull("report_date") | F.isnull("county_fips"))
    return raw.agg(
        F.lit(rows_loaded).cast("long").alias("rows_loaded"),
        F.count("*").alias("table_rows"),
        null_key_rows.agg(F.count("*")).scalar().alias("null_key_rows"),
        F.min("report_date").alias("min_date"),
        F.max("report_date").alias("max_date"),
        F.lit(rows_loaded > 0).alias("passed"),
    )


def constraint_report(updates: DataFrame) -> DataFrame:
    """Count the distinct updates that violate each raw and staging table constraint."""
    rules = {
        "date_not_null": F.isnull("report_date"),
        "code_not_null": F.isnull("county_fips"),
        "state_not_null": F.isnull("state_name"),
        "cases_not_negative": F.col("positive_total") < 0,
        "deaths_not_negative": F.col("death_total") < 0,
        **staging_rules(),
    }
    # Evaluate the rules before deduplicating, so the shuffle carries boolean flags instead of name columns.
    flagged = updates.withColumn("case_fatality_rate", fatality_rate()).withColumns(
        rules
    )
    deduplicated = flagged.select("update_id", *PRIMARY_KEY, *rules).distinct()
    return count_violations(
        deduplicated, {name: F.col(name) for name in rules}, PRIMARY_KEY
    )


def inconsistent_rows(staged: DataFrame) -> DataFrame:
    """The staged rows with more deaths than cases."""
    return staged.filter("death_total > positive_total")


def staging_summary(totals: DataFrame) -> DataFrame:
    """Aggregate :func:`daily_totals` by month: rows, anomalies, inconsistent rows, summed counts and mean rate."""
    return totals.groupBy(month_of("metric_date").alias("month_start")).agg(
        F.sum("counties").alias("staged_rows"),
        *(
            F.sum(name).alias(name)
            for name in ("anomalies", "inconsistent_rows", "new_cases", "new_deaths")
        ),
        (F.sum("rate_hundredths") / (F.sum("counties") * 100)).alias("avg_rate"),
    )


def check_monthly_anomalies(
    summary: DataFrame, months: DataFrame, max_anomaly_pct: float = MAX_ANOMALY_PCT
) -> DataFrame:
    """Return the :func:`staging_summary` for each ``month_start`` in ``months``, with ``anomaly_pct`` and ``warning``."""
    anomaly_pct = percent(F.col("anomalies"), F.col("staged_rows"))
    warning = (
        F.when(F.col("staged_rows") == 0, "empty")
        .when(anomaly_pct > max_anomaly_pct, "high_anomaly_rate")
        .otherwise("none")
    )
    filled = months.join(summary, "month_start", "left").fillna(0)
    return filled.withColumns({"anomaly_pct": anomaly_pct, "warning": warning})


def validate_staging(staged: DataFrame, months: DataFrame) -> DataFrame:
    """The anomaly verdict on each of ``months``, beside the rows of the whole table with more deaths than cases."""
    summary = materialize(staging_summary(daily_totals(staged)))
    inconsistent_count = summary.agg(sum_or_zero("inconsistent_rows")).scalar()
    return check_monthly_anomalies(summary, months).select(
        "month_start",
        F.col("staged_rows").alias("total_rows"),
        "anomalies",
        "anomaly_pct",
        "warning",
        inconsistent_count.alias("inconsistent_rows"),
    )
