"""Deduplication of versioned records, and upserts.

Deduplication uses aggregates instead of window functions. With map-side partial aggregation, even a heavily
skewed key sends only one row per task through the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.execution import (
    MAX_BROADCAST_ROWS,
    split_join_candidates,
    with_join_hint,
)


def keep_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, **extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order`` for each key. Its nulls are not filled from earlier rows.

    ``extra_aggs`` are additional aggregates over all of the key's rows, computed in the same pass.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    aggregated_df = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), order).alias("_last"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    return aggregated_df.select(*keys, "_last.*", *extra_aggs)


def first_and_last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    first_columns: Sequence[str],
    last_columns: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    """Return one row per key, with ``first_columns`` from its earliest version and ``last_columns`` from its latest.

    Each list starts with the column used to order the versions; nulls sort first.
    ``extra_aggs`` are additional aggregates, as in :func:`keep_latest_per_key`.
    """
    first_last_aggs = F.min(F.struct(*first_columns)).alias("_first"), F.max(
        F.struct(*last_columns)
    ).alias("_last")
    aggregated_df = rows.groupBy(*keys).agg(
        *first_last_aggs, *(agg.alias(name) for name, agg in extra_aggs.items())
    )
    return aggregated_df.select(*keys, "_first.*", "_last.*", *extra_aggs)


def semi_join_keys(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], at_most: int
) -> DataFrame:
    """Return the stored rows whose key is in ``changes`` (up to ``at_most`` rows). Few unmatched rows are shuffled."""
    candidates_df = (
        stored
        if at_most <= MAX_BROADCAST_ROWS
        else split_join_candidates(stored, changes, keys)[0]
    )
    return candidates_df.join(
        with_join_hint(changes.select(*keys).distinct(), at_most),
        list(keys),
        "left_semi",
    )


def anti_join_keys(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], at_most: int
) -> DataFrame:
    """Return the stored rows whose key is not in ``changes``: the complement of :func:`semi_join_keys`."""
    changed_keys_df = with_join_hint(changes.select(*keys), at_most)
    if at_most <= MAX_BROADCAST_ROWS:
        return stored.join(changed_keys_df, list(keys), "left_anti")
    candidates_df, unmatched_df = split_join_candidates(stored, changes, keys)
    return unmatched_df.unionByName(
        candidates_df.join(changed_keys_df, list(keys), "left_anti")
    )


def upsert_rows(stored: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys and fully replace existing ones. Nothing is deleted; ``rows`` must be unique on ``keys``."""
    unmatched_df = stored.join(rows.select(*keys), list(keys), "left_anti")
    return unmatched_df.unionByName(rows.select(*stored.columns)).select(
        *stored.columns
    )


def upsert_partial(
    stored: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    version: str | None = None,
    changed: str | None = None,
) -> DataFrame:
    """Insert new keys; for existing keys, overwrite only the ``update`` columns, even with nulls.

    ``rows`` must be unique on ``keys``. Stored columns missing from it are preserved, and are null in inserted rows.
    If given, the ``version`` column is also overwritten, and rows older than the stored version are ignored.
    ``changed`` names an optional output column that flags inserted or modified rows.
    """
    old_df = stored.withColumn("_is_stored", F.lit(True)).alias("old")
    new_df = rows.withColumn("_is_loaded", F.lit(True)).alias("new")
    should_update, update_columns = F.isnotnull("_is_loaded"), (
        [*update, version] if version else update
    )
    if version:
        should_update &= F.expr(f"(new.{version} < old.{version}) IS NOT TRUE")

    def merge_column(name: str) -> Column:
        if name in keys or name not in rows.columns:
            return F.col(name)
        use_new = should_update if name in update_columns else F.isnull("_is_stored")
        return (
            F.when(use_new, F.col(f"new.{name}"))
            .otherwise(F.col(f"old.{name}"))
            .alias(name)
        )

    columns = list(map(merge_column, stored.columns))
    if changed:
        is_unchanged = F.expr(
            " AND ".join(f"new.{name} <=> old.{name}" for name in update_columns)
        )
        columns.append(
            (F.isnull("_is_stored") | should_update & ~is_unchanged).alias(changed)
        )
    return old_df.join(new_df, list(keys), "full").select(*columns)


def split_by_changed_keys(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], at_most: int
) -> tuple[DataFrame, DataFrame]:
    """Split the stored rows into those that may match a key in ``changes`` (up to ``at_most`` rows) and the rest.

    Only possible matches need to be shuffled and merged. The split itself avoids a shuffle by broadcasting the
    hashes of the changed keys. If there are too many to broadcast, every stored row is treated as a possible match.
    """
    if at_most > MAX_BROADCAST_ROWS:
        return stored, stored.limit(0)
    key_hashes_df = F.broadcast(changes.select(F.xxhash64(*keys).alias("_changed")))
    hash_matches = F.xxhash64(*keys) == F.col("_changed")
    return stored.join(key_hashes_df, hash_matches, "left_semi"), stored.join(
        key_hashes_df, hash_matches, "left_anti"
    )
