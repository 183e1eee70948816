"""Physical plan checks for scalability: pruned scans, few shuffles, no Python UDFs and no Cartesian joins."""

import re

import pytest

from panelmill.operators.ranking import top_k_per_day
from panelmill.operators.selection import filter_months
from panelmill.plans import intake, metrics, monitoring, revisions, rollups, trends
from panelmill.plans.deliveries import file_records
from panelmill.plans.staging import staged_rows, with_lineage
from panelmill.session import session_defaults
from panelmill.sources.inputs import read_input
from tests.support import day, get_physical_plan

# (plan, input tables, maximum number of shuffles)
SHUFFLE_BUDGETS = [
    (intake.typed_feed, ["case_feed"], 0),
    (intake.violating_lines, ["case_feed"], 0),
    (intake.last_lines, ["case_feed"], 1),
    (intake.check_loads, ["report_updates"], 1),
    (intake.line_fates, ["case_feed", "raw_reports"], 3),
    (file_records, ["feed_files"], 1),
    (monitoring.anomalies_with_context, ["raw_reports"], 1),
    (monitoring.count_total_mismatches, ["raw_reports"], 1),
    (monitoring.layer_reconciliation, ["raw_reports"], 2),
    (monitoring.load_delays, ["raw_reports"], 2),
    (monitoring.reporting_gaps, ["raw_reports"], 2),
    (rollups.monthly_rollup, ["raw_reports"], 2),
    (trends.county_trends, ["raw_reports"], 1),
    (trends.state_calendar_averages, ["raw_reports"], 2),
    (revisions.cases_as_known, ["raw_reports", "report_updates"], 7),
]


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins to simulate large tables, and print plans without truncation."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with session_defaults(spark, settings):
        yield


@pytest.fixture
def raw(spark, sample_tables):
    return read_input(spark, sample_tables, "raw_reports")


def find_shuffles(df):
    """Map the plan ID of each distinct shuffle exchange to its child operator."""
    return dict(
        re.findall(r"\bExchange .*plan_id=(\d+).*\n\W*(\w+)", get_physical_plan(df))
    )


@pytest.mark.parametrize(("plan", "tables", "budget"), SHUFFLE_BUDGETS)
def test_plans_stay_in_the_jvm_and_within_shuffle_budget(
    spark, sample_tables, plan, tables, budget
):
    df = plan(*(read_input(spark, sample_tables, name) for name in tables))
    assert len(find_shuffles(df)) <= budget
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop", get_physical_plan(df)
    )


def test_staging_a_month_pushes_down_date_filters_without_shuffling(raw):
    staged_df = with_lineage(
        staged_rows(filter_months(raw, "report_date", [day("2024-02-15")]))
    )
    assert not find_shuffles(staged_df)
    pushed_filters = "GreaterThanOrEqual(report_date,2024-02-01), LessThanOrEqual(report_date,2024-02-29)"
    assert pushed_filters in get_physical_plan(staged_df)


@pytest.mark.parametrize("plan", [metrics.national_metrics, metrics.state_metrics])
def test_metrics_preaggregate_before_the_first_shuffle_and_window_after_the_second(
    raw, plan
):
    df = plan(metrics.daily_totals(staged_rows(raw)))
    assert len(find_shuffles(df)) == 2
    assert list(find_shuffles(df).values())[-1] == "HashAggregate"


def test_top_k_per_day_shuffles_counts_instead_of_rows(raw):
    top_k_df = top_k_per_day(raw, "report_date", "positive_new_cases", 100)
    assert sorted(find_shuffles(top_k_df).values()) == [
        "HashAggregate",
        "WindowGroupLimit",
    ]
    assert (
        "ReadSchema: struct<report_date:date,positive_new_cases:int>"
        in get_physical_plan(top_k_df)
    )


def test_deduplication_preaggregates_hot_keys_and_prunes_the_remark_column(
    spark, sample_tables
):
    latest_df = intake.last_lines(read_input(spark, sample_tables, "case_feed"))
    assert list(find_shuffles(latest_df).values()) == ["SortAggregate"]
    assert "remark" not in get_physical_plan(latest_df)
