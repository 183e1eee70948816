"""Rebuild monthly partitions of the national, state and county metric tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from panelmill.errors import NotStagedError
from panelmill.execution import materialize, run_concurrently
from panelmill.functions.dates import audit_timestamp
from panelmill.jobs.staging import unstaged_months, validate_months
from panelmill.plans import metrics
from panelmill.schema import (
    COUNTY_METRICS,
    METRIC_TABLES,
    NATIONAL_METRICS,
    STAGING,
    STATE_METRICS,
    Table,
)
from panelmill.sources.warehouse import Warehouse

Months = Sequence[date] | None

_METRIC_BUILDERS = {
    NATIONAL_METRICS: metrics.national_metrics,
    STATE_METRICS: metrics.state_metrics,
    COUNTY_METRICS: metrics.county_metrics,
}


def refresh_metrics(
    warehouse: Warehouse, months: Months = None, tables: Sequence[Table] = METRIC_TABLES
) -> DataFrame | None:
    """Rebuild the metric tables from staging for ``months`` (default: all). Any date in a month selects that month.

    If ``months`` is given, those months are also validated and their summary is returned.
    Raises :class:`NotStagedError` instead of publishing metrics that would lag behind the raw table.
    """
    if unstaged := unstaged_months(warehouse, among=months):
        raise NotStagedError(
            f"stage these months first: {', '.join(f'{month:%Y-%m}' for month in unstaged)}"
        )
    return store_metrics(warehouse, warehouse.read(STAGING, months), months, tables)


def store_metrics(
    warehouse: Warehouse,
    staged_df: DataFrame,
    months: Months = None,
    tables: Sequence[Table] = METRIC_TABLES,
) -> DataFrame | None:
    """Compute the metric tables concurrently from the staged rows of ``months`` and publish them in a single release.

    Months are overwritten rather than upserted, so a county that leaves the top ranks after a correction is removed.
    Returns the summary from :func:`validate_months` if ``months`` is given.
    """
    tasks = [lambda: _store_aggregate_metrics(warehouse, staged_df, months, tables)]
    if COUNTY_METRICS in tables:
        tasks.append(
            lambda: _store_metric_table(warehouse, COUNTY_METRICS, months, staged_df)
        )
    with warehouse.one_release():
        summary_df, *_ = run_concurrently(warehouse.spark, *tasks)
    return summary_df


def _store_aggregate_metrics(
    warehouse: Warehouse, staged_df: DataFrame, months: Months, tables: Sequence[Table]
) -> DataFrame | None:
    """Write the national and state tables and validate ``months``, sharing daily totals computed in a single scan."""
    tasks = [
        partial(_store_metric_table, warehouse, table, months)
        for table in tables
        if table is not COUNTY_METRICS
    ]
    if months:
        tasks.append(partial(validate_months, warehouse, months))
    totals_df = metrics.daily_totals(staged_df)
    totals_df = materialize(totals_df) if len(tasks) > 1 else totals_df
    results = run_concurrently(
        warehouse.spark, *(partial(task, totals_df) for task in tasks)
    )
    return results[-1] if months else None


def _store_metric_table(
    warehouse: Warehouse, table: Table, months: Months, source: DataFrame
) -> None:
    metrics_df = _METRIC_BUILDERS[table](source).withColumn(
        "created_at", audit_timestamp()
    )
    # Each plan's final shuffle sizes the tasks. Repartitioning by date would put all of a day's tied counties in one task.
    warehouse.replace(table, metrics_df, months, gather=False)
