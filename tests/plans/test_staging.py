"""Tests for staging raw rows: cleaning, case fatality rate, anomaly flag and validation rules."""

from panelmill.plans.staging import clean_reports, rejected_rows, staged_rows
from panelmill.schema import DAILY_COUNT_COLUMNS, NAME_COLUMNS, TOTAL_COLUMNS
from tests.support import make_raw_df, make_report, values

# Pairs of raw (case total, death total) and cleaned (case total, death total, fatality rate, anomaly flag).
CLEANED_TOTALS = [
    ((160, 23), (160, 23, 14.38, False)),
    ((100, 50), (100, 50, 50.00, False)),
    ((100_000, 50_001), (100_000, 50_001, 50.00, True)),
    ((0, 0), (0, 0, 0.00, False)),
    ((0, 3), (0, 3, 0.00, True)),
    ((None, 3), (0, 3, 0.00, False)),
    ((10, None), (10, 0, 0.00, False)),
    ((10, 12), (10, 12, 120.00, True)),
    ((-1, None), (0, 0, 0.00, True)),
    ((10, -1), (10, 0, -10.00, True)),
    ((2**31 - 1, 2**30), (2**31 - 1, 2**30, 50.00, True)),
]


def test_fatality_rate_and_anomaly_flag_use_raw_totals(spark):
    raw_df = make_raw_df(
        spark,
        *(
            make_report("2024-03-01", **dict(zip(TOTAL_COLUMNS, totals)))
            for totals, _ in CLEANED_TOTALS
        ),
    )
    cleaned_df = clean_reports(raw_df).select(
        *TOTAL_COLUMNS, "case_fatality_rate", "is_anomaly"
    )
    assert cleaned_df.collect() == [expected for _, expected in CLEANED_TOTALS]


def test_clean_reports_fills_nulls_keeps_corrections_and_drops_null_keys(spark):
    null_fields = dict.fromkeys([*NAME_COLUMNS, "death_new_count", "data_source"])
    raw_df = make_raw_df(
        spark,
        make_report("2024-03-01", cases=-4, **null_fields),
        make_report(None),
        make_report("2024-03-01", None),
    )
    assert values(
        clean_reports(raw_df), *NAME_COLUMNS, *DAILY_COUNT_COLUMNS, "data_source"
    ) == [("Unknown", "Unknown", -4, 0, None)]


def test_every_raw_row_is_staged_or_rejected_with_all_reasons(spark):
    raw_df = make_raw_df(
        spark,
        make_report(
            "2024-03-01", "rounds to 100", positive_total=100_000, death_total=100_004
        ),
        make_report(
            "2024-03-01", "rounds above", positive_total=100_000, death_total=100_005
        ),
        make_report(
            "2024-03-01", "wide letters", county_name="🌍" * 64, data_source=None
        ),
        make_report(
            "2024-03-01",
            "c" * 17,
            county_name="n" * 65,
            state_name="s" * 32 + " ",
            data_source="d" * 33,
        ),
    )
    assert values(staged_rows(raw_df), "county_fips") == [
        "rounds to 100",
        "wide letters",
    ]
    assert values(rejected_rows(raw_df), "county_fips", "reasons") == [
        ("c" * 17, "code_length,county_length,state_length,source_length"),
        ("rounds above", "rate_range"),
    ]
