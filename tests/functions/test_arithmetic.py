"""Tests for exact rounding and safe division."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelmill.functions.arithmetic import (
    rounded_ratio,
    percent,
    percent_change,
    rounded_percent,
)
from tests.support import make_df

INT = st.integers(-(2**31), 2**31 - 1)
# Denominators that divide 1000 produce the exact ties on which rounding modes differ.
DENOMINATOR = st.sampled_from([8, 40, 200, 1000]) | st.integers(1, 2**31 - 1)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(INT, DENOMINATOR), min_size=50))
def test_rounded_ratio_matches_decimal_half_up(spark, ratios):
    rounded_df = make_df(spark, "n int, d int", ratios).withColumn(
        "ratio", rounded_ratio(F.col("n"), F.col("d"))
    )
    for n, d, ratio in rounded_df.collect():
        assert ratio == float((Decimal(n) / d).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_percentages_handle_null_and_non_positive_denominators(spark):
    numerator = F.col("part")
    denominator = F.col("whole")
    df = make_df(
        spark,
        "part int, whole int",
        [(23, 160), (-23, 160), (2**31 - 1, 1), (1, 0), (1, -4), (1, None)],
    )
    assert df.select(
        rounded_percent(numerator, denominator),
        percent(numerator, denominator),
        percent_change(numerator, denominator),
    ).collect() == [
        (14.38, 14.375, -85.625),
        (-14.38, -14.375, -114.375),
        (214748364700, 214748364700, 214748364600),
        (0, 0, None),
        (0, 0, None),
        (0, 0, None),
    ]
