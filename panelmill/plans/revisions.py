"""Revision tracking: the version history of each county-day, and point-in-time totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmill.functions.arithmetic import sum_or_zero
from panelmill.functions.cleaning import fill_count
from panelmill.operators.selection import drop_null_keys, filter_months, list_months
from panelmill.schema import PRIMARY_KEY, NUMERIC_COLUMNS, SORT_KEY

HISTORY_BLOCKS = 4096


def revision_history(
    raw: DataFrame, updates: DataFrame, num_blocks: int = HISTORY_BLOCKS
) -> DataFrame:
    """Build the version history of each changed county-day, with ``version_no``, ``valid_from`` and ``valid_to``.

    A key's versions are its raw row followed by its updates in id order, with consecutive duplicate values dropped.
    Updates per key are unbounded, so to avoid skew no window spans all of a key's versions. They are bucketed into
    at most ``num_blocks`` update id ranges, which are windowed separately and combined using per-block summaries.
    """
    block_keys = [*SORT_KEY, "block"]
    block_window = Window.partitionBy(*block_keys).orderBy("update_id")
    changes = (
        _build_versions(raw, drop_null_keys(updates, PRIMARY_KEY), num_blocks)
        .withColumn(
            "repeats", F.col("numbers").eqNullSafe(F.lag("numbers").over(block_window))
        )
        .filter(~F.col("repeats"))
        .withColumns(
            {
                "place": F.row_number().over(block_window),
                "next_from": F.lead("valid_from").over(block_window),
            }
        )
    )
    version_no = F.col("versions_before") + F.col("place") - F.col("skipped")
    return (
        changes.join(_resolve_block_boundaries(changes), block_keys)
        .filter(F.col("place") > F.col("skipped"))
        .select(
            *PRIMARY_KEY,
            version_no.cast("int").alias("version_no"),
            "numbers.*",
            "valid_from",
            F.coalesce("next_from", "next_block_from").alias("valid_to"),
        )
    )


def _filter_updated_months(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Filter ``raw`` to the months that have updates, so joins do not shuffle the rest of the history."""
    return filter_months(raw, "report_date", list_months(updates, "report_date"))


def _build_versions(raw: DataFrame, updates: DataFrame, num_blocks: int) -> DataFrame:
    """Return the distinct versions of each updated key. Block 0 holds only the raw row and precedes all updates."""
    id_bounds = updates.agg(
        F.struct(F.min("update_id").alias("low"), F.max("update_id").alias("high"))
    ).scalar()
    numeric_values = F.struct(*NUMERIC_COLUMNS).alias("numbers")
    block = F.coalesce(
        F.width_bucket("update_id", id_bounds["low"], id_bounds["high"], num_blocks),
        F.lit(1),
    )
    distinct_updates = updates.select(
        *PRIMARY_KEY, *NUMERIC_COLUMNS, "update_id", "received_at"
    ).distinct()
    update_versions = distinct_updates.select(
        *PRIMARY_KEY,
        block.alias("block"),
        "update_id",
        numeric_values,
        F.col("received_at").alias("valid_from"),
    )
    existing = _filter_updated_months(raw, updates).join(
        updates.select(*PRIMARY_KEY).distinct(), list(SORT_KEY), "left_semi"
    )
    initial_versions = existing.select(
        *PRIMARY_KEY,
        F.lit(0).alias("block"),
        numeric_values,
        F.col("ingested_at").alias("valid_from"),
    )
    return update_versions.unionByName(initial_versions, allowMissingColumns=True)


def _resolve_block_boundaries(changes: DataFrame) -> DataFrame:
    """Compute each block's version offset and the next block's start time, for keys with at least two versions.

    ``skipped`` is 1 if the block's first version duplicates the last version of the previous block.
    """

    def value_at(position: int, column: str) -> Column:
        return F.max(F.when(F.col("place") == position, F.col(column)))

    summaries = changes.groupBy(*SORT_KEY, "block").agg(
        F.count("*").alias("size"),
        value_at(1, "numbers").alias("first_numbers"),
        F.max_by("numbers", "place").alias("last_numbers"),
        value_at(1, "valid_from").alias("first_from"),
        value_at(2, "valid_from").alias("second_from"),
    )
    key_window = Window.partitionBy(*SORT_KEY)
    later_blocks_window = key_window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    skipped = (
        F.col("first_numbers")
        .eqNullSafe(F.lag("last_numbers").over(key_window.orderBy("block")))
        .cast("int")
    )
    retained_count = F.col("size") - F.col("skipped")
    block_valid_from = F.when(F.col("skipped") == 0, F.col("first_from")).otherwise(
        F.col("second_from")
    )
    boundaries = summaries.withColumn("skipped", skipped).select(
        *PRIMARY_KEY,
        "block",
        "skipped",
        (
            F.sum(retained_count).over(key_window.orderBy("block")) - retained_count
        ).alias("versions_before"),
        F.last(block_valid_from, ignorenulls=True)
        .over(later_blocks_window)
        .alias("next_block_from"),
    )
    is_only_version = (
        (F.col("versions_before") == 0)
        & F.isnull("next_block_from")
        & (retained_count == 1)
    )
    return boundaries.filter(~is_only_version)


def cases_as_known(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute each report date's national new cases as of each delivery day, and the net change ``still_to_come``.

    Each delivery is reduced to a delta per report date. Running sums of the deltas reconstruct the history
    without replaying the reports for every delivery day.
    """
    dated_updates = drop_null_keys(updates, PRIMARY_KEY).withColumn(
        "known_on", F.to_date("received_at")
    )
    baseline = raw.groupBy("report_date").agg(
        F.count("*").alias("added_counties"),
        sum_or_zero("positive_new_cases").alias("added_cases"),
    )
    # Baseline rows have a null delivery day, so they sort before all deliveries.
    deltas = baseline.unionByName(
        _delivery_changes(raw, dated_updates), allowMissingColumns=True
    )
    running_window = Window.partitionBy("report_date").orderBy("known_on")
    new_cases = F.sum("added_cases").over(running_window)
    snapshots = deltas.select(
        "report_date",
        F.col("known_on").alias("since"),
        F.lead("known_on").over(running_window).alias("until"),
        F.sum("added_counties").over(running_window).alias("counties_known"),
        new_cases.alias("new_cases"),
        (
            F.sum("added_cases").over(Window.partitionBy("report_date")) - new_cases
        ).alias("still_to_come"),
    )

    def is_effective_on(day: Column) -> Column:
        return (F.isnull("since") | (day >= F.col("since"))) & (
            F.isnull("until") | (day < F.col("until"))
        )

    return snapshots.withColumn(
        "delivery_days", dated_updates.agg(F.collect_set("known_on")).scalar()
    ).select(
        F.explode(F.filter("delivery_days", is_effective_on)).alias("known_on"),
        "report_date",
        "counties_known",
        "new_cases",
        "still_to_come",
    )


def _delivery_changes(raw: DataFrame, dated_updates: DataFrame) -> DataFrame:
    """Compute the county count and case deltas per report date and delivery day."""
    daily_updates = dated_updates.groupBy(*PRIMARY_KEY, "known_on").agg(
        F.max("update_id").alias("update_id"),
        F.max_by(fill_count("positive_new_cases"), "update_id").alias("cases"),
    )
    baseline = _filter_updated_months(raw, dated_updates).select(
        *PRIMARY_KEY, fill_count("positive_new_cases").alias("stored_cases")
    )
    running_window = Window.partitionBy(*SORT_KEY).orderBy("known_on")
    # Use the running maximum update id so that a late-arriving update cannot overwrite a newer one.
    effective_cases = F.max_by("cases", "update_id").over(running_window)
    return (
        daily_updates.join(baseline, list(SORT_KEY), "left")
        .withColumn("cases", effective_cases)
        .withColumn(
            "before", F.coalesce(F.lag("cases").over(running_window), "stored_cases")
        )
        .groupBy("report_date", "known_on")
        .agg(
            F.count_if(F.isnull("before")).alias("added_counties"),
            (F.sum("cases") - sum_or_zero("before")).alias("added_cases"),
        )
    )
