"""Load the bulk feed and typed updates into the raw table, with helpers shared by all loads.

New keys are inserted. For existing keys, the values and source are overwritten, even with nulls, while the names and
ingestion time are preserved. Only months with changed rows are rewritten, so reloading the same input writes nothing.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import partial, reduce
from operator import xor

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from panelmill.errors import EmptyLoadError
from panelmill.execution import cached, materialize, run_concurrently
from panelmill.functions.dates import audit_timestamp, month_of
from panelmill.operators.constraints import (
    OnViolation,
    filter_valid,
    enforce_constraints,
    filter_rejected,
)
from panelmill.operators.selection import drop_null_keys, filter_months, list_months
from panelmill.operators.versions import (
    keep_latest_per_key,
    split_by_changed_keys,
    upsert_partial,
)
from panelmill.plans import intake, quality
from panelmill.schema import (
    VALUE_COLUMNS,
    PRIMARY_KEY,
    RAW,
    RAW_COLUMNS,
    SORT_KEY,
    TEXT_COLUMNS,
    UPDATE_COLUMNS,
    Table,
)
from panelmill.sources.feed import Feed, read_feed_in_order
from panelmill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# After the upsert's shuffle, each task writes one file per month. Above this limit, repartitioning by month is cheaper.
MAX_MONTHS_PER_TASK = 12

FEED_QUARANTINE = Table(
    "feed_quarantine",
    "Feed lines that the raw table refused, with their reasons. A load is known by a digest of its path and content",
    {
        "load_digest": "bigint",
        "loaded_at": "timestamp_ntz",
        "feed_path": "string",
        "part": "string",
        "line_no": "bigint",
        **TEXT_COLUMNS,
        "reasons": "string",
    },
    ("load_digest", *PRIMARY_KEY),
)
FEED_VIOLATIONS = Table(
    "feed_violations",
    "Every line of the last feed checked that breaks a rule, as written, to send back to its supplier",
    {"line_no": "bigint", **TEXT_COLUMNS, "reasons": "string"},
    ("line_no",),
)
UPDATE_QUARANTINE = Table(
    "update_quarantine",
    "Updates that the raw table refused, with their reasons",
    UPDATE_COLUMNS | {"reasons": "string"},
    ("update_id",),
    "received_at",
)


@dataclass(frozen=True)
class LoadResult:
    """Summary of a load. A key is counted once per load or file that contains it.

    ``unreadable_dates`` counts records skipped because of an unparseable date. ``quality`` is a bulk feed's row from
    :func:`panelmill.plans.quality.ingest_quality`, and ``months`` lists the months that changed in the raw table.
    """

    rows_per_month: dict[date, int]
    rows_quarantined: int
    unreadable_dates: int = 0
    quality: Row | None = None
    months: list[date] = field(default_factory=list)

    @property
    def rows_loaded(self) -> int:
        return sum(self.rows_per_month.values())


def load_feed(
    warehouse: Warehouse,
    feed: Feed,
    ingested_at: datetime | None = None,
    on_violation: OnViolation = "quarantine",
) -> LoadResult:
    """Validate, profile, deduplicate and upsert the bulk feed, then audit the raw table.

    Fails before anything is written if the feed or a required column is missing, or if no line can be loaded.
    """
    normalized_df = intake.normalize_feed(
        read_feed_in_order(warehouse.spark, feed), feed.null_spellings, order="place"
    )
    # The quality report, deduplication and upsert (joined on the date string) share a single shuffle by key.
    deduped_df = keep_latest_per_key(
        normalized_df,
        SORT_KEY,
        "place",
        **quality.key_quality_aggregates(normalized_df),
    )
    deduped_df = deduped_df.withColumns(
        {"null_cells": quality.null_key_cells(), "date_text": F.col("report_date")}
    )
    loaded_at = audit_timestamp(ingested_at)
    with cached(check_records(deduped_df)) as checked_df:
        # Compute the quality report, row counts and load digest in a single pass.
        line_hash = F.when(
            quality.null_key_cells() == 0,
            F.xxhash64(F.lit(feed.path), *PRIMARY_KEY, *VALUE_COLUMNS, "text"),
        )
        extra_aggs = _load_counts(checked_df) | {"digest": F.bit_xor(line_hash)}
        counts = quality.quality_from_key_aggregates(
            checked_df.withColumn("month", _target_month()), ["month"], **extra_aggs
        ).collect()
        report = quality.overall_quality(warehouse.spark, counts)
        _log_quality(report)
        result = replace(
            validate_and_count_load(checked_df, on_violation, counts), quality=report
        )
        require_rows(result)
        keyed_df = drop_null_keys(checked_df, PRIMARY_KEY)

        def write_quarantine() -> None:
            digest = reduce(xor, (group.digest or 0 for group in counts))
            load_metadata = {
                "load_digest": F.lit(digest),
                "loaded_at": loaded_at,
                "feed_path": F.lit(feed.path),
            }
            rejected_df = filter_rejected(keyed_df).select(
                "place.part", "place.line_no", "text.*", "reasons"
            )
            warehouse.insert_new(
                FEED_QUARANTINE, rejected_df.withColumns(load_metadata)
            )

        result = store_load(
            warehouse,
            result,
            filter_valid(keyed_df).withColumn("ingested_at", loaded_at),
            write_quarantine,
        )
    audit_raw(warehouse, result)
    return result


def load_updates(
    warehouse: Warehouse, updates: DataFrame, on_violation: OnViolation = "quarantine"
) -> LoadResult:
    """Upsert any number of loads of typed updates, as if applied in ``load_id`` order.

    An update never overwrites a newer one, whether it was written by a batch load or by the stream.
    """
    with cached(intake.check_loads(updates)) as checked_df:
        valid_df = intake.collapse_loads(
            filter_valid(checked_df).withColumnRenamed("received_at", "ingested_at"),
            "load_id",
        )
        write_quarantine = partial(
            warehouse.insert_new, UPDATE_QUARANTINE, filter_rejected(checked_df)
        )
        return store_load(
            warehouse,
            validate_and_count_load(checked_df, on_violation),
            valid_df,
            write_quarantine,
        )


def import_raw(warehouse: Warehouse, reports: DataFrame, gather: bool = False) -> None:
    """Initialize the raw table from externally loaded reports. Set ``gather`` if each input file spans years."""
    null_columns = {
        name: F.lit(None) for name in RAW.columns if name not in RAW_COLUMNS
    }
    warehouse.replace(RAW, reports.withColumns(null_columns), gather=gather)


def upsert_raw(
    warehouse: Warehouse, rows: DataFrame, rows_per_month: Mapping[date, int]
) -> list[date]:
    """Upsert validated rows, one per key, and return the months that changed.

    ``rows_per_month`` maps each input month to an upper bound on its row count. Rows in new months are written without
    a join. The rest are joined on the key they were grouped by, which uses ``date_text`` if that column is present.
    """
    join_keys = [
        "county_fips",
        "date_text" if "date_text" in rows.columns else "report_date",
    ]
    version_col = "last_update_id" if "last_update_id" in rows.columns else None
    rows = rows.select(
        *(name for name in rows.columns if name in (*RAW.columns, *join_keys))
    )
    existing_months = rows_per_month.keys() & set(warehouse.months(RAW))
    new_months = rows_per_month.keys() - existing_months

    def write_months(months: set[date], merged_df: DataFrame) -> list[date]:
        output_df = merged_df.unionByName(
            filter_months(rows, "report_date", new_months), allowMissingColumns=True
        )
        warehouse.replace(
            RAW, output_df, months, gather=len(months) > MAX_MONTHS_PER_TASK
        )
        return sorted(months)

    existing_df = warehouse.read(RAW, existing_months).withColumn(
        "date_text", F.col("report_date").cast("string")
    )
    if not existing_months:
        return write_months(new_months, existing_df)
    updates_df = filter_months(rows, "report_date", existing_months)
    affected_df, unaffected_df = split_by_changed_keys(
        existing_df,
        updates_df,
        SORT_KEY,
        sum(rows_per_month[month] for month in existing_months),
    )
    with cached(
        upsert_partial(
            affected_df,
            updates_df,
            join_keys,
            VALUE_COLUMNS,
            version_col,
            changed="changed",
        )
    ) as upserted_df:
        changed_months = list_months(upserted_df.filter("changed"), "report_date")
        merged_df = unaffected_df.unionByName(upserted_df.drop("changed"))
        return write_months(
            new_months | set(changed_months),
            filter_months(merged_df, "report_date", changed_months),
        )


def list_violations(warehouse: Warehouse, feed_lines: DataFrame) -> DataFrame:
    """Write and return every feed line that violates a raw table constraint."""
    warehouse.replace(FEED_VIOLATIONS, intake.violating_lines(feed_lines))
    return warehouse.read(FEED_VIOLATIONS)


def require_rows(result: LoadResult) -> None:
    """Raise :class:`EmptyLoadError` if the load has no valid rows."""
    if not result.rows_loaded:
        details = f"{result.rows_quarantined} broke a rule and {result.unreadable_dates} had an unreadable date"
        raise EmptyLoadError(f"no row could be loaded; {details}")


def audit_raw(warehouse: Warehouse, result: LoadResult) -> DataFrame:
    """Log and return the raw table's row count, null key count and date range after a load."""
    audit_df = materialize(
        quality.post_load_check(warehouse.read_for_audit(RAW), result.rows_loaded)
    )
    stats = audit_df.first()
    logger.info(
        "The raw table holds %d rows from %s to %s",
        stats.table_rows,
        stats.min_date,
        stats.max_date,
    )
    if stats.null_key_rows:
        logger.warning("%d rows of the raw table have a null key", stats.null_key_rows)
    if not stats.passed:
        logger.error("The load stored no row")
    return audit_df


def check_records(normalized_df: DataFrame) -> DataFrame:
    """Cast and validate rows. Only rejected rows keep their ``text``, which halves the cache size."""
    return intake.validate_cells(normalized_df).withColumn(
        "text", F.when(F.col("reasons") != "", F.col("text"))
    )


def validate_and_count_load(
    checked_df: DataFrame,
    on_violation: OnViolation,
    counts: Sequence[Row] | None = None,
) -> LoadResult:
    """Apply the violation policy to checked rows and count them, excluding rows with a null date or FIPS code.

    A row parsed from text represents ``lines`` input lines, and an unparseable date is a violation. Callers that
    already scan the rows can pass ``counts``: :func:`_load_counts` grouped by :func:`_target_month` as ``month``.
    """
    enforce_constraints(
        checked_df.filter(
            (quality.null_key_cells() == 0) | (_undated_line_count(checked_df) > 0)
        ),
        on_violation,
    )
    if counts is None:
        aggregates = (
            aggregate.alias(name)
            for name, aggregate in _load_counts(checked_df).items()
        )
        counts = (
            checked_df.groupBy(_target_month().alias("month"))
            .agg(*aggregates)
            .collect()
        )
    rows_per_month = {group.month: group.keyed_rows for group in counts}
    rows_quarantined = rows_per_month.pop(None, 0)
    unreadable_dates = sum(group.undated_lines for group in counts)
    if unreadable_dates:
        logger.warning(
            "%d records are not loaded because their date is not a real yyyy-MM-dd date",
            unreadable_dates,
        )
    return LoadResult(rows_per_month, rows_quarantined, unreadable_dates)


def store_load(
    warehouse: Warehouse,
    result: LoadResult,
    rows: DataFrame,
    quarantine: Callable[[], None],
) -> LoadResult:
    """Upsert ``rows`` and call ``quarantine`` to write any rejected rows, concurrently and in a single release."""
    writes = [partial(upsert_raw, warehouse, rows, result.rows_per_month)]
    if result.rows_quarantined:
        writes.append(quarantine)
        logger.warning(
            "%d rows break a rule and are quarantined", result.rows_quarantined
        )
    with warehouse.one_release():
        months, *_ = run_concurrently(warehouse.spark, *writes)
    logger.info(
        "Loaded %d rows, which changed %d months", result.rows_loaded, len(months)
    )
    return replace(result, months=months)


def _target_month() -> Column:
    """Return the month partition of a checked row, or null if it was rejected."""
    return F.when(F.col("reasons") == "", month_of("report_date"))


def _undated_line_count(checked_df: DataFrame) -> Column:
    return (
        F.when(intake.has_unparseable_date(), F.col("lines")).otherwise(0)
        if "text" in checked_df.columns
        else F.lit(0)
    )


def _load_counts(checked_df: DataFrame) -> dict[str, Column]:
    return {
        "keyed_rows": F.count_if(quality.null_key_cells() == 0),
        "undated_lines": F.sum(_undated_line_count(checked_df)),
    }


def _log_quality(report: Row) -> None:
    logger.info(
        "The feed has %d lines, %d null key cells, %d negative daily counts and %d duplicates",
        report.total_rows,
        report.null_key_cells,
        report.negative_cells,
        report.duplicate_rows,
    )
    if report.null_warning:
        logger.warning("%.2f%% of the feed's key cells are null", report.null_pct)
    if report.negative_warning:
        logger.warning(
            "%.2f%% of the feed's daily counts are negative", report.negative_pct
        )
