"""Tests for deduplicating to the latest version per key, and for full-row and partial upserts."""

import pytest
from pyspark.sql import functions as F

from panelmill.execution import MAX_BROADCAST_ROWS
from panelmill.operators.versions import (
    first_and_last_per_key,
    keep_latest_per_key,
    split_by_changed_keys,
    upsert_partial,
    upsert_rows,
    semi_join_keys,
    anti_join_keys,
)
from tests.support import make_df, get_physical_plan, values

SCHEMA = "key string, name string, amount int"


def test_keeps_entire_latest_row_including_nulls(spark):
    df = make_df(
        spark,
        "key string, line int, amount int",
        [("a", 2, None), ("a", 1, 5), ("b", 3, 7), (None, 4, 1)],
    )
    latest_df = keep_latest_per_key(df, ["key"], "line", versions=F.count("*"))
    assert values(latest_df) == [(None, 4, 1, 1), ("a", 2, None, 2), ("b", 3, 7, 1)]


def test_null_version_sorts_first(spark):
    df = make_df(
        spark,
        f"{SCHEMA}, first int, last int",
        [("a", "New", 2, -5, -5), ("a", None, 1, None, None)],
    )
    assert values(
        first_and_last_per_key(df, ["key"], ["first", "name"], ["last", "amount"])
    ) == [("a", None, None, -5, 2)]


def test_upsert_rows_replaces_and_inserts_but_never_deletes(spark):
    target_df = make_df(spark, SCHEMA, [("a", "Old", 1), ("b", "Old", 2)])
    updates_df = make_df(spark, SCHEMA, [("b", "New", None), ("c", "New", 3)])
    assert values(upsert_rows(target_df, updates_df, ["key"])) == [
        ("a", "Old", 1),
        ("b", "New", None),
        ("c", "New", 3),
    ]


@pytest.mark.parametrize("at_most", [3, MAX_BROADCAST_ROWS + 1])
def test_partial_upsert_updates_only_given_columns_with_or_without_broadcast(
    spark, at_most
):
    target_df = make_df(
        spark, SCHEMA, [("a", "Old", 1), ("b", "Old", 2), ("c", None, 3)]
    )
    updates_df = make_df(
        spark, SCHEMA, [("b", "New", None), ("c", "New", 4), ("d", "New", 5)]
    )

    affected_df, unaffected_df = split_by_changed_keys(
        target_df, updates_df, ["key"], at_most
    )
    merged_df = unaffected_df.unionByName(
        upsert_partial(affected_df, updates_df, ["key"], update=["amount"])
    )

    assert values(merged_df) == [
        ("a", "Old", 1),
        ("b", "Old", None),
        ("c", None, 4),
        ("d", "New", 5),
    ]
    assert ("Broadcast" in get_physical_plan(merged_df)) == (
        at_most <= MAX_BROADCAST_ROWS
    )


@pytest.mark.parametrize("sieve_words", [1, 1000])
def test_semi_and_anti_joins_are_exact_even_if_the_bloom_filter_is_saturated(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr("panelmill.execution.SIEVE_WORDS", sieve_words)
    target_df = make_df(spark, "key bigint", [(key,) for key in [None, 0, *range(200)]])
    changes_df = make_df(
        spark, "key int", [(key,) for key in [None, 0, *range(0, 300, 2)]]
    )
    assert values(
        semi_join_keys(target_df, changes_df, ["key"], MAX_BROADCAST_ROWS + 1), "key"
    ) == [0, *range(0, 200, 2)]
    assert values(
        anti_join_keys(target_df, changes_df, ["key"], MAX_BROADCAST_ROWS + 1), "key"
    ) == [None, *range(1, 200, 2)]
