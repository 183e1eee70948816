"""Count-based ranks match brute-force ranks, whether or not the top-k entities can be broadcast."""

import random

import pytest

from panelmill import execution
from panelmill.functions.series import moving_average, series_window, trend_direction
from panelmill.operators.panel import Panel, top_k_with_trend
from panelmill.operators.ranking import add_daily_rank, top_n_rows, top_k_per_day
from tests.support import day, make_df, get_physical_plan, values

SCHEMA = "on date, shop int, sales int"
SHOPS = Panel(date="on", entity="shop", measure="sales")


@pytest.fixture(scope="module")
def sales():
    """Sales rows with date gaps, negative values and many ties. All shops tie on the last day."""
    rng = random.Random(1)
    rows = (
        (day("2024-01-22", offset), shop, rng.randrange(-3, 9))
        for offset in range(18)
        for shop in range(20)
    )
    return [row for row in rows if rng.random() < 0.8] + [
        (day("2024-02-20"), shop, 0) for shop in range(20)
    ]


def compute_expected_rank(row, rows):
    return 1 + sum(other[0] == row[0] and other[2] > row[2] for other in rows)


def test_ties_share_a_rank_and_are_kept_at_the_cutoff(spark):
    df = make_df(
        spark,
        SCHEMA,
        [
            (day("2024-01-01"), shop, amount)
            for shop, amount in enumerate([9, 7, 7, 7, 1])
        ],
    )
    assert values(add_daily_rank(df, "on", "sales", "rank"), "rank") == [1, 2, 2, 2, 5]
    assert values(top_k_per_day(df, "on", "sales", 2), "sales") == [7, 7, 7, 9]


def test_daily_rank_matches_brute_force(spark, sales):
    ranked_df = add_daily_rank(make_df(spark, SCHEMA, sales), "on", "sales", "rank")
    assert values(ranked_df) == sorted(
        (*row, compute_expected_rank(row, sales)) for row in sales
    )


@pytest.mark.parametrize(
    ("scope", "since", "broadcast_rows"),
    [
        ("month", None, 1000),
        ("month", None, 5),
        ("continuous", None, 1000),
        ("continuous", day("2024-02-03"), 1000),
    ],
)
def test_top_k_with_trend_matches_window_over_all_rows(
    spark, sales, monkeypatch, scope, since, broadcast_rows
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", broadcast_rows)
    df = make_df(spark, SCHEMA, sales)
    window = series_window("on", "shop", scope=scope)
    all_rows = values(
        df.select(
            "*", moving_average("sales", window), trend_direction("sales", window)
        )
    )

    top_k_df = top_k_with_trend(df, SHOPS, 3, scope, since)

    assert values(top_k_df) == [
        row
        for row in all_rows
        if compute_expected_rank(row, sales) <= 3 and row[0] >= (since or row[0])
    ]
    assert ("SortMergeJoin" in get_physical_plan(top_k_df)) == (broadcast_rows == 5)


def test_top_n_rows_breaks_ties_by_sort_order(spark):
    df = make_df(
        spark,
        "team string, name string, score int",
        [("x", "b", 5), ("x", "a", 5), ("y", "c", 1)],
    )
    assert values(top_n_rows(df, ["score", "name"], 2), "place", "name") == [
        (1, "c"),
        (2, "a"),
    ]
    assert values(
        top_n_rows(df, ["score", "name"], 1, by=["team"]), "place", "name"
    ) == [(1, "a"), (1, "c")]
