"""Test queries with columns SQL cannot reproduce: check invariants on those columns and compare the rest with SQL."""

import math
from collections import defaultdict

import numpy as np
import pytest

from panelmill.queries import metrics, models, models_sql, staging, staging_sql
from panelmill.queries.common_sql import LOADED_UPDATES_CTES, month
from tests.support import assert_same_rows, run_sql

CUTOFF = "(SELECT max(report_date) - 7 FROM raw_reports)"
CLAMPED_CASES_SQL = "greatest(positive_new_cases, 0)"


def test_staged_month(spark, data_dir):
    staged = staging.staging_month_refresh(spark, data_dir).toArrow()
    assert_same_rows(
        staged.drop_columns(["id", "processed_at"]),
        run_sql(data_dir, staging_sql.STAGED_MONTH),
    )
    assert len(staged["id"].drop_null().unique()) == staged.num_rows
    assert staged["processed_at"].null_count == 0


def test_reload_is_atomic_for_readers(spark, data_dir):
    snapshots_df = metrics.refresh_under_readers(spark, data_dir).select(
        "opened", "month_start", "raw_rows", "balanced"
    )
    monthly_columns = (
        f"{month('report_date')} AS month_start, count(*) AS raw_rows, true AS balanced"
    )
    expected_sql = f"""
        WITH {LOADED_UPDATES_CTES}
        SELECT 'before' AS opened, {monthly_columns} FROM raw_reports GROUP BY 2
        UNION ALL SELECT 'during', {monthly_columns} FROM raw_reports GROUP BY 2
        UNION ALL SELECT 'after', {monthly_columns} FROM updated_raw GROUP BY 2"""
    assert_same_rows(snapshots_df.toArrow(), run_sql(data_dir, expected_sql))


def test_forecast_covers_counties_in_week_ending_at_cutoff(spark, data_dir):
    forecast = models.county_case_forecast(spark, data_dir).toArrow()
    expected_sql = f"""
        SELECT county_fips,
               (sum({CLAMPED_CASES_SQL}) FILTER (report_date <= {CUTOFF}))::BIGINT AS last_week_cases,
               coalesce(sum({CLAMPED_CASES_SQL}) FILTER (report_date > {CUTOFF}), 0)::BIGINT AS actual_cases
        FROM raw_reports WHERE report_date > {CUTOFF} - 7 GROUP BY county_fips HAVING last_week_cases IS NOT NULL"""
    assert_same_rows(
        forecast.drop_columns("predicted_cases"), run_sql(data_dir, expected_sql)
    )
    assert all(
        0 <= cases < math.inf for cases in forecast["predicted_cases"].to_pylist()
    )


def test_early_warning_covers_counties_on_cutoff_date(spark, data_dir):
    risks = models.hotspot_early_warning(spark, data_dir).toArrow()
    expected_sql = f"""
        SELECT county_fips, bool_or(is_hotspot) FILTER (report_date = {CUTOFF}) AS hotspot_now,
               bool_or(is_hotspot AND report_date > {CUTOFF}) AS hotspot_soon
        FROM (SELECT *, rank() OVER (PARTITION BY report_date ORDER BY coalesce(positive_new_cases, 0) DESC) <= 100
                            AS is_hotspot
              FROM raw_reports)
        GROUP BY county_fips HAVING hotspot_now IS NOT NULL"""
    assert_same_rows(risks.drop_columns("risk"), run_sql(data_dir, expected_sql))
    assert all(0 <= risk <= 1 for risk in risks["risk"].to_pylist())


def test_counties_are_assigned_to_nearest_centroid(spark, data_dir):
    weekly_sql = f"SELECT county_fips, date_trunc('week', report_date), sum({CLAMPED_CASES_SQL})::BIGINT FROM raw_reports GROUP BY ALL"
    cases = defaultdict(dict)
    for county, week, count in zip(*run_sql(data_dir, weekly_sql).to_pydict().values()):
        cases[county][week] = count
    weeks = sorted({week for by_week in cases.values() for week in by_week})
    totals = {
        county: sum(by_week.values())
        for county, by_week in cases.items()
        if sum(by_week.values()) >= 100
    }
    curves = {
        county: np.array([cases[county].get(week, 0) for week in weeks])
        / totals[county]
        for county in totals
    }

    assignments = models.county_curve_clusters(spark, data_dir).collect()
    assert sorted(row[:2] for row in assignments) == sorted(totals.items())
    assert {row.cluster_no for row in assignments} <= set(range(5))
    centroids = {
        cluster_no: np.mean(
            [
                curves[row.county_fips]
                for row in assignments
                if row.cluster_no == cluster_no
            ],
            axis=0,
        )
        for cluster_no in {row.cluster_no for row in assignments}
    }
    misassigned_count = 0
    for row in assignments:
        distances = {
            cluster_no: ((curves[row.county_fips] - centroid) ** 2).sum()
            for cluster_no, centroid in centroids.items()
        }
        assert row.distance == pytest.approx(distances[row.cluster_no], abs=1e-9)
        misassigned_count += distances[row.cluster_no] > min(distances.values())
    assert misassigned_count <= 0.05 * len(assignments)


def test_every_report_gets_finite_anomaly_score(spark, data_dir):
    scores = models.unusual_report_scores(spark, data_dir).toArrow()
    key_columns = ["report_date", "county_fips"]
    assert_same_rows(
        scores.select(key_columns),
        run_sql(data_dir, f"SELECT {', '.join(key_columns)} FROM raw_reports"),
    )
    assert all(0 <= score < math.inf for score in scores["score"].to_pylist())


def test_nowcast_covers_every_state_day_and_is_at_least_known_count(spark, data_dir):
    nowcast = models.late_report_nowcast(spark, data_dir).toArrow()
    assert_same_rows(
        nowcast.drop_columns("nowcast"),
        run_sql(data_dir, models_sql.KNOWN_AND_FINAL_COUNTS),
    )
    assert all(
        row["known_count"] <= row["nowcast"] < math.inf for row in nowcast.to_pylist()
    )
