"""Boundary tests for data quality checks and metrics, with hand-computed expected values."""

from panelmill.operators.selection import create_months_df
from panelmill.plans.metrics import daily_totals, national_metrics, state_metrics
from panelmill.plans.quality import ingest_quality, validate_staging
from panelmill.plans.staging import staged_rows
from tests.support import day, make_raw_df, make_report, values


def compute_daily_totals(spark, *reports, exclude_anomalies=False):
    return daily_totals(staged_rows(make_raw_df(spark, *reports)), exclude_anomalies)


def test_ingest_quality_counts_cells_and_treats_null_keys_as_equal(spark):
    raw_df = make_raw_df(
        spark,
        make_report("2020-03-01", "01001", 5),
        make_report("2020-03-01", "01001", 7),
        make_report("2020-03-01", None, 1),
        make_report("2020-03-01", None, -2),
        make_report(None, "01003", 3),
        make_report("2020-03-02", "01001", -1, death_new_count=-1),
    )
    assert values(ingest_quality(raw_df)) == [(6, 3, 3, 2, 25, 25, True, True)]


def test_no_warning_at_exact_threshold(spark):
    valid_reports = (make_report("2024-03-01", str(i)) for i in range(9))
    raw_df = make_raw_df(spark, make_report(None, None, -1), *valid_reports)
    assert values(ingest_quality(raw_df)) == [(10, 2, 1, 0, 10, 5, False, False)]


def test_validation_checks_each_month_but_counts_inconsistent_rows_globally(spark):
    raw_df = make_raw_df(
        spark,
        make_report("2023-12-01", positive_total=None, death_total=3),
        *(
            make_report("2024-01-01", str(i), death_total=60 if i == 0 else 1)
            for i in range(10)
        ),
        make_report("2024-02-01", death_total=60),
    )
    months_df = create_months_df(
        spark, [day("2024-01-01"), day("2024-02-01"), day("2024-03-01")]
    )
    assert [
        row[1:] for row in values(validate_staging(staged_rows(raw_df), months_df))
    ] == [
        (10, 1, 10, "none", 1),
        (1, 1, 100, "high_anomaly_rate", 1),
        (0, 0, 0, "empty", 1),
    ]


def test_state_fatality_rate_is_unweighted_mean_of_county_rates(spark):
    small_county = make_report("2024-03-01", "small", positive_total=10, death_total=1)
    large_county = make_report(
        "2024-03-01", "large", positive_total=1000, death_total=10
    )
    assert values(
        state_metrics(compute_daily_totals(spark, small_county, large_county)),
        "case_fatality_rate",
    ) == [5.5]


def test_anomalies_lower_quality_score_even_when_excluded_from_totals(spark):
    reports = (
        make_report("2024-03-01", "a", 1),
        make_report("2024-03-01", "b", 2),
        make_report("2024-03-01", "c", 4, death_total=61),
    )
    metric_columns = "new_cases_total", "avg_case_fatality_rate", "data_quality_score"
    assert values(
        national_metrics(compute_daily_totals(spark, *reports)), *metric_columns
    ) == [(7, 21, 0.67)]
    assert values(
        national_metrics(compute_daily_totals(spark, *reports, exclude_anomalies=True)),
        *metric_columns,
    ) == [(3, 1, 0.67)]


def test_continuous_metrics_look_back_across_month_boundaries(spark):
    totals_df = compute_daily_totals(
        spark, make_report("2024-02-29", cases=10), make_report("2024-03-01", cases=20)
    )
    assert values(
        national_metrics(totals_df), "cases_7day_avg", "cases_growth_rate"
    ) == [(10, 0), (20, 0)]
    assert values(
        national_metrics(totals_df, "continuous"), "cases_7day_avg", "cases_growth_rate"
    ) == [(10, 0), (15, 100)]
    assert values(state_metrics(totals_df, "continuous"), "cases_7day_avg") == [10, 15]
