"""Jobs that span multiple warehouse layers. Each publishes its layers atomically to keep them consistent."""

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.errors import JobStoppedError
from panelmill.execution import materialize
from panelmill.functions.dates import audit_timestamp, month_of, months_of
from panelmill.jobs.deliveries import record_deliveries, require_loaded_file
from panelmill.jobs.ingest import LoadResult, load_feed, load_updates
from panelmill.jobs.metrics import refresh_metrics
from panelmill.jobs.staging import check_consistency, stage_months, unstaged_months
from panelmill.operators.constraints import OnViolation
from panelmill.operators.selection import drop_null_keys, filter_months
from panelmill.schema import METRIC_TABLES, RAW, STAGING, Table
from panelmill.sources.feed import Feed
from panelmill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

FINISHED_RUNS = Table(
    "finished_runs",
    "Refresh requests that have been worked off",
    {"run_id": "bigint", "execution_date": "date", "finished_at": "timestamp_ntz"},
    ("run_id",),
)


def rebuild_months(
    warehouse: Warehouse,
    months: Sequence[date],
    on_violation: OnViolation = "quarantine",
    raw: DataFrame | None = None,
) -> None:
    """Rebuild and validate staging, then the three metric tables, for ``months``.

    Any date in a month selects that month. Reads the warehouse's raw table unless ``raw`` provides an external one.
    """
    if not months:
        return
    with warehouse.one_release():
        stage_months(
            warehouse,
            warehouse.read(RAW, months) if raw is None else raw,
            months,
            on_violation,
        )
        check_consistency(warehouse, validated=refresh_metrics(warehouse, months))


def stale_months(warehouse: Warehouse) -> list[date]:
    """Return the months in which a layer lags behind its upstream layer, e.g. after a streaming load of raw rows."""
    stale_metric_months = (
        month
        for table in METRIC_TABLES
        for month in warehouse.outdated_months(STAGING, derived=[table])
    )
    return sorted({*unstaged_months(warehouse), *stale_metric_months})


def rebuild_stale_months(
    warehouse: Warehouse, on_violation: OnViolation = "quarantine"
) -> list[date]:
    """Rebuild and publish the :func:`stale_months` one at a time, and return them.

    If the job is interrupted, completed months stay published and the rest remain stale.
    """
    months = stale_months(warehouse)
    for month in months:
        with warehouse.one_release():
            stage_months(warehouse, warehouse.read(RAW, [month]), [month], on_violation)
            refresh_metrics(warehouse, [month])
    check_consistency(warehouse)
    return months


def process_feed(
    warehouse: Warehouse,
    feed: Feed,
    ingested_at: datetime | None = None,
    on_violation: OnViolation = "quarantine",
) -> LoadResult:
    """Load a bulk CSV feed and rebuild staging and the metric tables for the changed months."""
    with warehouse.one_release():
        result = load_feed(warehouse, feed, ingested_at, on_violation)
        rebuild_months(warehouse, result.months, on_violation)
    return result


def process_deliveries(
    warehouse: Warehouse,
    folder: str,
    manifest_df: DataFrame,
    on_violation: OnViolation = "quarantine",
) -> LoadResult:
    """Load a folder of delivered files and rebuild the changed months. Fails if no file loads any rows."""
    with warehouse.one_release():
        result = record_deliveries(warehouse, folder, manifest_df, on_violation)
        rebuild_months(warehouse, result.months, on_violation)
    require_loaded_file(warehouse, manifest_df)
    return result


def process_updates(
    warehouse: Warehouse, updates: DataFrame, on_violation: OnViolation = "quarantine"
) -> LoadResult:
    """Load late-arriving and corrected reports and rebuild the changed months.

    No metric depends on data outside its own month, so the result equals a full rebuild.
    """
    with warehouse.one_release():
        result = load_updates(warehouse, updates, on_violation)
        rebuild_months(warehouse, result.months, on_violation)
    return result


def process_refresh_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    max_runs: int | None = None,
    raw: DataFrame | None = None,
    must_stop: Callable[[int], bool] = lambda run_id: False,
) -> list[date]:
    """Process pending refresh requests in ``run_id`` order, up to ``max_runs``, and return the rebuilt months.

    A request covers the month of its ``execution_date``. A month's tables depend only on its raw rows, so one rebuild
    satisfies all its pending requests. Each month is published in its own release with its completion records, so a
    rerun after a stop or failure skips completed requests and retries pending ones.

    ``must_stop`` is called with the run ID after a month is staged and before its metrics are built, so a scheduler can
    enforce a deadline. If it returns true, that month is aborted with :class:`JobStoppedError`.
    """
    pending_df = requests.join(
        warehouse.read(FINISHED_RUNS).select("run_id"), "run_id", "left_anti"
    )
    runs_df = materialize(
        pending_df if max_runs is None else pending_df.orderBy("run_id").limit(max_runs)
    )
    first_runs_df = (
        drop_null_keys(runs_df, ["execution_date"])
        .groupBy(month_of("execution_date"))
        .agg(F.min("run_id"))
    )
    first_run_by_month = dict(first_runs_df.collect())
    months = sorted(first_run_by_month, key=first_run_by_month.get)
    for month in months:
        with warehouse.one_release():
            stage_months(
                warehouse, warehouse.read(RAW, [month]) if raw is None else raw, [month]
            )
            if must_stop(first_run_by_month[month]):
                raise JobStoppedError(
                    f"stopped in run {first_run_by_month[month]}, which is still open"
                )
            completed_df = filter_months(runs_df, "execution_date", [month]).withColumn(
                "finished_at", audit_timestamp()
            )
            refresh_metrics(warehouse, [month])
            warehouse.append(FINISHED_RUNS, completed_df)
    if months:
        check_consistency(warehouse)
    return months


def replace_months(
    warehouse: Warehouse, table: Table, df: DataFrame, execution_dates: Sequence[date]
) -> None:
    """Overwrite the months of ``execution_dates`` in ``table`` from ``df``. Months with no matching rows are emptied."""
    months = months_of(execution_dates)
    warehouse.replace(table, filter_months(df, table.date_column, months), months)
    for month in sorted(set(months) - set(warehouse.months(table))):
        logger.warning("%s of %s is now empty", f"{month:%Y-%m}", table.name)
