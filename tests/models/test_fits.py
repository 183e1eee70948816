"""Tests that fitted models recover known patterns in synthetic time series."""

import random

import pytest

from panelmill.models.growth import fit_county_growth, fit_death_lag
from panelmill.models.imputation import impute_missing_days
from panelmill.models.outliers import score_reports
from panelmill.models.policy import estimate_policy_impact
from panelmill.models.reproduction import estimate_reproduction_numbers
from tests.support import day, make_raw_df, make_report, values

START = "2024-01-01"


def test_doubling_cases_give_daily_growth_factor_of_two(spark):
    doubling_reports = [
        make_report(day(START, n), "doubling", {3: None, 5: -9}.get(n, 2**n - 1))
        for n in range(10)
    ]
    short_history_reports = [make_report(day(START, n), "brief") for n in range(6)]
    [(county, *fit)] = fit_county_growth(
        make_raw_df(spark, *doubling_reports, *short_history_reports)
    ).collect()
    assert (county, fit) == ("doubling", pytest.approx([8, 2, 2**9, 2**16]))


def test_recovers_lag_between_cases_and_deaths(spark):
    deaths = random.Random(5).choices(range(50), k=70)
    lagged_reports = [
        make_report(day(START, n), cases=50 * deaths[n + 9], death_new_count=deaths[n])
        for n in range(60)
    ]
    no_death_reports = [
        make_report(day(START, n), "other", n, state_name="No deaths")
        for n in range(60)
    ]
    [(state, *fit)] = fit_death_lag(
        make_raw_df(spark, *lagged_reports, *no_death_reports)
    ).collect()
    assert (state, fit) == ("Norland", pytest.approx([9, 51, 1, 0.02]))


def test_cases_tripling_each_generation_give_reproduction_number_of_three(spark):
    tripling_reports = [
        make_report(day(START, n), cases=1000 * 3 ** (n // 2)) for n in range(12)
    ]
    sparse_reports = [
        make_report(day(START, n), "other", 1, state_name="Sparse") for n in (0, 8)
    ]
    estimates_df = estimate_reproduction_numbers(
        make_raw_df(spark, *tripling_reports, *sparse_reports), shares=[0, 1]
    )
    assert values(estimates_df, "status", "reproduction_number") == [
        ("few_cases", pytest.approx(2 / 1.2)),
        *[("short_history", None)] * 16,
        *[("sound", pytest.approx(3, rel=1e-4))] * 4,
    ]


def test_policy_that_halves_cases_gives_ratio_of_one_half_from_start_date(spark):
    weekly_cases = {
        "Treated": (15, 15, 15),
        "Also treated": (63, 63, 63),
        "Control": (3, 3, 7),
        "Other control": (7, 7, 15),
    }
    reports = [
        make_report(day(START, 7 * n), state, weekly_cases[state][n], state_name=state)
        for state in weekly_cases
        for n in range(3)
    ]
    impact_df = estimate_policy_impact(
        make_raw_df(spark, *reports), ["Treated", "Also treated"], day(START, 14)
    )
    assert values(impact_df) == [
        pytest.approx((-2, 2, 2, 1, 0)),
        pytest.approx((0, 2, 2, 0.5, 0)),
    ]


def test_missing_day_is_imputed_as_county_level_times_state_pattern(spark):
    complete_reports = [
        make_report(day(START, n), "complete", cases)
        for n, cases in enumerate([10, 40, 20, 30, 50])
    ]
    incomplete_reports = [
        make_report(day(START, n), "gappy", cases)
        for n, cases in enumerate([30, None, 60, 90])
    ]
    [(_, county, missing_date, estimate)] = impute_missing_days(
        make_raw_df(spark, *complete_reports, *incomplete_reports)
    ).collect()
    assert (county, missing_date, estimate) == (
        "gappy",
        day(START, 1),
        pytest.approx(120, rel=1e-3),
    )


def test_flags_injected_anomalies_but_not_weekly_seasonality(spark):
    rng = random.Random(2)
    anomalies = {
        15: {"cases": 2000},
        30: {"positive_total": 2**31 - 1},
        44: {"cases": -300},
        52: {"cases": 0},
    }
    daily_cases = (
        rng.randrange(90, 110) // (10 if n % 7 == 6 else 1) for n in range(70)
    )
    baseline = (
        {"cases": cases, "positive_total": 90 * n}
        for n, cases in enumerate(daily_cases)
    )
    reports = [
        make_report(day(START, n), **fields | anomalies.get(n, {}))
        for n, fields in enumerate(baseline)
    ]
    assert values(
        score_reports(make_raw_df(spark, *reports)).filter("signal <> 'none'"),
        "report_date",
        "signal",
    ) == [
        (day(START, 15), "backlog_dump"),
        (day(START, 30), "filler_total"),
        (day(START, 44), "large_correction"),
        (day(START, 52), "sudden_drop"),
    ]
