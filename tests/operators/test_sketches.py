"""Tests for sketches on data whose cardinality far exceeds their capacity."""

import pytest

from panelmill.operators import sketches
from panelmill.operators.sketches import (
    approx_distinct,
    approx_quantiles,
    frequent_values,
)
from tests.support import values

ROWS = 300_000


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data: three ``cell`` values cover a third, 1% and 0.4% of the rows. The rest are null or unique."""
    cell_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 300 IN (1, 2, 4) THEN 'common' WHEN id < 1800 THEN 'rare'
                   WHEN id % 7 > 0 THEN CAST(id AS STRING) END AS cell"""
    return spark.range(ROWS).selectExpr(
        "id", "id % 1000 AS low", "id DIV 2000 AS high", cell_expr
    )


def test_approx_distinct_counts_columns_and_column_pairs(rows):
    estimates = {
        row.subject: row.approx_distinct
        for row in approx_distinct(rows, [["id"], ["low", "high"]]).collect()
    }
    assert estimates == pytest.approx({"id": ROWS, "low+high": ROWS / 2}, rel=0.03)


def test_frequent_values_finds_heavy_hitters_in_high_cardinality_data(rows):
    estimates = {
        row.cell_value: row.approx_count
        for row in frequent_values(rows.select("id", "cell")).collect()
    }
    assert estimates == pytest.approx(
        {"hot": ROWS / 3, "common": ROWS / 100}, abs=ROWS / 1000
    )


def test_approx_quantiles_are_within_tolerance(rows):
    estimates = rows.agg(*approx_quantiles("id", {"median": 0.5, "tail": 0.99})).first()
    assert tuple(estimates) == pytest.approx((0.5 * ROWS, 0.99 * ROWS), abs=ROWS / 1000)


def test_handles_more_partitions_than_merge_lanes_and_an_all_null_column(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "MERGE_LANES", 3)
    df = spark.range(1000, numPartitions=10).selectExpr(
        "id % 2 AS parity", "CAST(NULL AS STRING) AS blank"
    )
    assert values(approx_distinct(df, [["parity"], ["blank"]])) == [
        ("blank", 0, 0),
        ("parity", 1000, 2),
    ]
    assert values(frequent_values(df)) == [
        ("parity", "0", 500, 1000),
        ("parity", "1", 500, 1000),
    ]
