"""Check that approximate queries stay within their error bounds, using exact results computed by brute force."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from panelmill.functions.cells import NULL_TOKENS
from panelmill.queries import profiles


@pytest.fixture(scope="module")
def feed_columns(data_dir):
    columns = (
        pq.read_table(f"{data_dir}/case_feed.parquet")
        .drop_columns("line_no")
        .to_pydict()
    )
    return {
        name: [None if cell in NULL_TOKENS else cell for cell in cells]
        for name, cells in columns.items()
    }


@pytest.fixture(scope="module")
def reports(data_dir):
    return pq.read_table(f"{data_dir}/raw_reports.parquet").to_pylist()


def approx_cardinality(distinct_count):
    return pytest.approx(distinct_count, rel=0.05, abs=2)


def test_distinct_counts(spark, data_dir, feed_columns):
    estimates = profiles.approx_feed_profile(spark, data_dir).collect()
    assert {row.subject for row in estimates} == {
        *feed_columns,
        "report_date+county_fips_number",
    }
    for subject, non_null_count, approx_distinct in estimates:
        non_null_rows = [
            cells
            for cells in zip(*(feed_columns[name] for name in subject.split("+")))
            if None not in cells
        ]
        assert 0 <= approx_distinct <= non_null_count == len(non_null_rows)
        assert approx_distinct == approx_cardinality(len(set(non_null_rows)))


def test_frequent_values(spark, data_dir, feed_columns):
    row_count = len(feed_columns["remark"])
    exact_counts = Counter(
        (name, cell)
        for name, cells in feed_columns.items()
        for cell in cells
        if cell is not None
    )
    estimates = profiles.approx_frequent_values(spark, data_dir).collect()
    assert {row[:2] for row in estimates} >= {
        value for value, count in exact_counts.items() if count >= 0.01 * row_count
    }
    for row in estimates:
        assert row.total_rows == row_count
        assert exact_counts[row[:2]] >= 0.005 * row_count
        assert abs(row.approx_count - exact_counts[row[:2]]) <= 0.005 * row_count


def test_coverage_rollup(spark, data_dir, reports):
    counties_by_group = defaultdict(list)
    for row in reports:
        if (row["positive_new_cases"] or 0) > 0:
            state = row["state_name"]
            month = f"{row['report_date']:%Y-%m}"
            groups = (
                ("state_month", state, month),
                ("state", state, "all"),
                ("month", "all", month),
                ("all",) * 3,
            )
            for group in groups:
                counties_by_group[group].append(row["county_fips"])
    rollup = profiles.approx_coverage_rollup(spark, data_dir).collect()
    assert sorted(row[:3] for row in rollup) == sorted(counties_by_group)
    for row in rollup:
        assert row.county_days == len(counties_by_group[row[:3]])
        assert row.approx_counties == approx_cardinality(
            len(set(counties_by_group[row[:3]]))
        )


def test_rate_quantiles(spark, data_dir, reports):
    rates_by_date = defaultdict(list)
    for row in reports:
        if (row["positive_total"] or 0) > 0 and row["death_total"] is not None:
            rates_by_date[row["report_date"]].append(
                100 * row["death_total"] / row["positive_total"]
            )
    daily_quantiles = profiles.approx_rate_quantiles(spark, data_dir).collect()
    assert sorted(row.report_date for row in daily_quantiles) == sorted(rates_by_date)
    for day, county_count, min_rate, *quantiles, max_rate in daily_quantiles:
        exact_rates = sorted(rates_by_date[day])
        assert (county_count, min_rate, max_rate) == (
            len(exact_rates),
            exact_rates[0],
            exact_rates[-1],
        )
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip(
            (0.25, 0.5, 0.75, 0.99), quantiles, strict=True
        ):
            min_rank = math.floor((probability - 0.005) * county_count)
            max_rank = math.ceil((probability + 0.005) * county_count) + 1
            assert (
                exact_rates[max(min_rank, 1) - 1]
                <= estimate
                <= exact_rates[min(max_rank, county_count) - 1]
            )
