"""Tests for column profiling, candidate key validation and minimal key discovery."""

from unittest.mock import patch

import pytest

from panelmill.operators import profiling
from panelmill.operators.profiling import (
    key_drop_impact,
    find_minimal_keys,
    profile_columns,
    profile_keys,
)
from tests.support import make_df, stage_metrics, values


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (1, "d1", "a"),
        (2, "d1", "a"),
        (3, "d1", None),
        (4, "d1", None),
        (5, None, "b"),
        (6, "d2", "a"),
    ]
    return make_df(spark, "line int, day string, code string", rows)


def test_columns_without_nulls_are_eligible_key_columns(spark):
    schema = "`odd.name` string, tags array<string>, bytes binary, rate double"
    df = make_df(
        spark, schema, [("x", ["a, b"], b"\xfe", None), ("x", ["a", "b"], b"\xff", 0.5)]
    )
    assert values(profile_columns(df)) == [
        ("bytes", 2, 0, 0, 2, True),
        ("odd.name", 2, 0, 0, 1, True),
        ("rate", 2, 1, 50, 1, False),
        ("tags", 2, 0, 0, 2, True),
    ]


def test_profile_keys_classifies_candidates_and_skips_those_with_missing_columns(lines):
    assert values(
        profile_keys(
            lines,
            [["day", "code"], ["line"], ["line", "day", "code"], ["line", "batch"]],
        )
    ) == [
        ("day+code", 3, 50, 4, 1, "not_key"),
        ("line", 0, 0, 6, 0, "key"),
        ("line+day+code", 3, 50, 6, 0, "key_after_filter"),
    ]
    assert profile_keys(lines, [["batch"]]).isEmpty()


def test_dropping_null_keys_ignores_duplicates(lines):
    assert values(key_drop_impact(lines, ["day", "code"])) == [(6, 3, 50)]


def test_duplicate_outside_screening_sample_invalidates_key(spark):
    df = spark.range(100, numPartitions=1).selectExpr(
        "id % 10 AS units",
        "id DIV 10 AS tens",
        "least(id, 98) AS nearly",
        "CAST(NULL AS INT) AS blank",
    )
    assert values(find_minimal_keys(df, screen_rows=20), "candidate") == [
        "units+nearly",
        "units+tens",
    ]


def test_date_ordered_table_requires_few_full_scans(spark):
    df = spark.range(3000, numPartitions=1).selectExpr(
        "id DIV 300 AS day",
        "id % 300 AS shop",
        "id % 10 AS town",
        "id % 4 AS chain",
        "pmod(hash(id), 3) AS sales",
    )
    with patch.object(
        profiling, "profile_keys", wraps=profile_keys
    ) as spy_profile_keys:
        assert values(find_minimal_keys(df, screen_rows=250), "candidate") == [
            "day+shop"
        ]
    assert [
        call.args[1] for call in spy_profile_keys.call_args_list if call.args[0] is df
    ] == [[("shop",)], [("day", "shop")]]


def test_key_search_bounds_rows_per_task_on_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(profiling, "TUPLES_PER_TASK", 1000, raising=False)
    n_files = 5 * spark.sparkContext.defaultParallelism
    path = str(tmp_path / "rows")
    spark.range(1000 * n_files, numPartitions=n_files).write.parquet(path)
    with stage_metrics(spark) as stages:
        assert values(
            find_minimal_keys(spark.read.parquet(path), screen_rows=10), "candidate"
        ) == ["id"]
    [count_stage] = [stage for stage in stages if stage.shuffled_rows == 1000 * n_files]
    assert count_stage.most_rows_read_by_a_task <= 2000
