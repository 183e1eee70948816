"""Tests for overwriting monthly partitions of the staging and quarantine tables."""

import pytest

from panelmill.errors import ConstraintError
from panelmill.jobs.staging import (
    STAGING_QUARANTINE,
    backfill,
    refresh_month,
    stage_months,
    unstaged_months,
)
from panelmill.schema import STAGING
from tests.support import day, make_raw_df, make_report, values

REPORTS = [
    make_report("2024-01-31", cases=1),
    make_report("2024-01-31", "refused", death_total=101),
    make_report("2024-03-01", cases=3, positive_total=0),
]


def read_staged_rows(warehouse):
    return values(warehouse.read(STAGING).drop("id", "processed_at"))


def test_backfill_matches_month_by_month_refresh(spark, warehouse, caplog):
    raw_df = make_raw_df(spark, *REPORTS)
    for execution_date in ("2024-03-31", "2024-01-01"):
        refresh_month(warehouse, raw_df, day(execution_date))
    incremental_rows = read_staged_rows(warehouse)
    ids = values(warehouse.read(STAGING), "id")

    summary_df = backfill(warehouse, raw_df)

    assert read_staged_rows(warehouse) == incremental_rows
    assert len(set(ids)) == 2
    assert values(
        summary_df,
        "month_start",
        "staged_rows",
        "quarantined_rows",
        "new_cases",
        "warning",
    ) == [
        (day("2024-01-01"), 1, 1, 1, "none"),
        (day("2024-02-01"), 0, 0, 0, "empty"),
        (day("2024-03-01"), 1, 0, 3, "high_anomaly_rate"),
    ]
    for warning in (
        "2024-02 has no staged rows",
        "100.00% of the rows are anomalous",
        "more deaths than cases",
    ):
        assert warning in caplog.text


def test_month_without_raw_rows_is_cleared_from_staging_and_quarantine(
    spark, warehouse
):
    stage_months(warehouse, make_raw_df(spark, *REPORTS))
    stage_months(warehouse, make_raw_df(spark), [day("2024-01-15")])
    assert values(warehouse.read(STAGING), "report_date") == [day("2024-03-01")]
    assert warehouse.read(STAGING_QUARANTINE).isEmpty()


def test_fail_policy_rejects_only_month_with_constraint_violation(spark, warehouse):
    stage_months(
        warehouse,
        make_raw_df(spark, *REPORTS),
        [day("2024-03-01")],
        on_violation="fail",
    )
    with pytest.raises(ConstraintError, match="rate_range"):
        stage_months(
            warehouse,
            make_raw_df(spark, *REPORTS),
            [day("2024-01-01")],
            on_violation="fail",
        )
    assert warehouse.latest().months(STAGING) == [day("2024-03-01")]


def test_months_staged_from_external_raw_table_count_as_staged(spark, warehouse):
    stage_months(warehouse, make_raw_df(spark, *REPORTS))
    assert unstaged_months(warehouse) == []
