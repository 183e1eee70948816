"""Load a folder of delivered CSV files into the raw table and persist an audit record for each file."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.errors import EmptyLoadError
from panelmill.execution import (
    broadcast_if_small,
    cached,
    materialize,
    run_concurrently,
)
from panelmill.functions.dates import date_literal
from panelmill.jobs.ingest import (
    LoadResult,
    audit_raw,
    check_records,
    store_load,
    validate_and_count_load,
)
from panelmill.operators.constraints import OnViolation, filter_valid, filter_rejected
from panelmill.operators.reshape import running_totals
from panelmill.operators.selection import drop_null_keys
from panelmill.operators.versions import keep_latest_per_key
from panelmill.plans import intake, quality
from panelmill.plans.deliveries import check_files, file_records
from panelmill.schema import PRIMARY_KEY, RAW, SORT_KEY, TEXT_COLUMNS, Table
from panelmill.session import SMALL_FILE_SETTINGS, session_defaults
from panelmill.sources.deliveries import read_deliveries
from panelmill.sources.warehouse import Warehouse

FILE_QUARANTINE = Table(
    "file_quarantine",
    "Records of delivered files that the raw table refused, with their reasons",
    {"file_id": "bigint", "position": "bigint", **TEXT_COLUMNS, "reasons": "string"},
    ("file_id", "position"),
)
REJECTED_FILES = Table(
    "rejected_files",
    "Announced files that never came or lack required columns, and files that are not named after an id",
    {
        "file_id": "bigint",
        "file_name": "string",
        "status": "string",
        "missing_columns": "string",
    },
    ("file_id", "file_name"),
)
DELIVERY_AUDIT = Table(
    "delivery_audit",
    "What each announced file loaded, and the raw table's size and dates after it",
    {
        "file_id": "bigint",
        "status": "string",
        "rows_loaded": "bigint",
        "rows_quarantined": "bigint",
        "table_rows": "bigint",
        "min_date": "date",
        "max_date": "date",
    },
    ("file_id",),
)


def load_deliveries(
    warehouse: Warehouse,
    folder: str,
    register: DataFrame,
    on_violation: OnViolation = "quarantine",
) -> LoadResult:
    """Run :func:`record_deliveries`, then check the published result with :func:`require_loaded_file`."""
    result = record_deliveries(warehouse, folder, register, on_violation)
    require_loaded_file(warehouse, register)
    return result


def record_deliveries(
    warehouse: Warehouse, folder: str, register: DataFrame, on_violation: OnViolation
) -> LoadResult:
    """Upsert the registered files in a folder, as if they were loaded sequentially in ``file_id`` order.

    ``register`` lists the expected files by ``file_id``, ``file_name`` and ``received_at``. Each is audited as
    ``absent``, ``rejected``, ``empty`` or ``loaded``. Absent and rejected files are listed in :data:`REJECTED_FILES`
    and can be retried once fixed. Empty and loaded files are skipped, so a rerun cannot overwrite a later file's data.
    """
    spark = warehouse.spark
    processed = warehouse.read(DELIVERY_AUDIT).filter("status IN ('loaded', 'empty')")
    pending = register.select(
        "file_id", "file_name", F.col("received_at").alias("ingested_at")
    )
    pending = materialize(pending.join(processed, "file_id", "left_anti"))
    ingest_times = broadcast_if_small(pending.drop("file_name"))
    with session_defaults(spark, SMALL_FILE_SETTINGS), cached(
        read_deliveries(spark, folder)
    ) as delivered:
        registered = delivered.drop("file_name").join(
            ingest_times, "file_id", "left_semi"
        )
        statuses = materialize(
            pending.join(check_files(registered), "file_id", "left").fillna(
                {"status": "absent"}
            )
        )
        records = drop_null_keys(file_records(registered), ["report_date"])
        records = keep_latest_per_key(
            records, [*SORT_KEY, "file_id"], "position", lines=F.count("*")
        )
        with cached(
            check_records(records.join(ingest_times, "file_id"))
        ) as deduped, warehouse.one_release():
            result, checked = validate_and_count_load(
                deduped, on_violation
            ), drop_null_keys(deduped, PRIMARY_KEY)
            rejected_records = filter_rejected(checked).select(
                "file_id", "position", "text.*", "reasons"
            )
            quarantine = partial(warehouse.append, FILE_QUARANTINE, rejected_records)
            raw_before = warehouse.read(RAW), warehouse.read(RAW, result.rows_per_month)
            result, *_ = run_concurrently(
                spark,
                partial(
                    store_load,
                    warehouse,
                    result,
                    intake.collapse_loads(filter_valid(checked), "file_id"),
                    quarantine,
                ),
                partial(
                    _record_rejected_files,
                    warehouse,
                    statuses,
                    check_files(delivered.filter("file_id IS NULL")),
                ),
                partial(_audit_files, warehouse, statuses, checked, *raw_before),
            )
    audit_raw(warehouse, result)
    return result


def require_loaded_file(warehouse: Warehouse, register: DataFrame) -> None:
    """Raise :class:`EmptyLoadError` if ``register`` is not empty and none of its files loaded any rows."""
    loaded = (
        warehouse.read(DELIVERY_AUDIT)
        .filter("status = 'loaded'")
        .join(register, "file_id", "left_semi")
    )
    if loaded.isEmpty() and not register.isEmpty():
        raise EmptyLoadError(
            f"none of the announced files loaded a row; {DELIVERY_AUDIT.name} says why"
        )


def _record_rejected_files(
    warehouse: Warehouse, statuses: DataFrame, misnamed: DataFrame
) -> None:
    existing = warehouse.read(REJECTED_FILES).join(statuses, "file_id", "left_anti")
    rejected = statuses.filter("status IN ('absent', 'missing_columns')")
    cols = list(REJECTED_FILES.columns)
    warehouse.replace(
        REJECTED_FILES,
        existing.union(rejected.select(cols)).union(misnamed.select(cols)).distinct(),
    )


def _audit_files(
    warehouse: Warehouse,
    statuses: DataFrame,
    checked: DataFrame,
    raw: DataFrame,
    affected_partitions: DataFrame,
) -> None:
    """Upsert an audit record for each file.

    Table statistics are cumulative: the pre-load raw table plus the new keys from that file and all earlier files.
    """
    loaded_date = F.when(F.col("reasons") == "", F.col("report_date"))
    counts = checked.groupBy("file_id").agg(
        F.count(loaded_date).alias("rows_loaded"),
        F.count_if(loaded_date.isNull()).alias("rows_quarantined"),
        F.min(loaded_date).alias("min_date"),
        F.max(loaded_date).alias("max_date"),
    )
    first_seen = (
        filter_valid(checked).groupBy(*SORT_KEY).agg(F.min("file_id").alias("file_id"))
    )
    new_key_counts = (
        first_seen.join(affected_partitions, list(SORT_KEY), "left_anti")
        .groupBy("file_id")
        .count()
    )
    status = (
        F.when(F.col("status") == "absent", "absent")
        .when(F.col("status") == "missing_columns", "rejected")
        .when(F.col("rows_loaded") == 0, "empty")
        .otherwise("loaded")
    )
    file_stats = (
        statuses.join(counts, "file_id", "left")
        .join(new_key_counts, "file_id", "left")
        .fillna(0)
    )
    file_stats = materialize(file_stats.withColumn("status", status))

    baseline = quality.post_load_check(raw, rows_loaded=0).first()
    audit = running_totals(
        file_stats, "file_id", {"count": F.sum, "min_date": F.min, "max_date": F.max}
    ).withColumns(
        {
            "table_rows": F.col("count") + baseline.table_rows,
            "min_date": F.least("min_date", date_literal(baseline.min_date)),
            "max_date": F.greatest("max_date", date_literal(baseline.max_date)),
        }
    )
    audit_updates = audit.join(
        warehouse.read(DELIVERY_AUDIT), ["file_id", "status"], "left_anti"
    )
    warehouse.upsert(DELIVERY_AUDIT, materialize(audit_updates))
