"""Tests for histories, rollups and audits on small inputs, with hand-computed expected values."""

from datetime import datetime

from panelmill.jobs.hotspot_record import upsert_hotspots
from panelmill.jobs.ingest import audit_raw, import_raw, load_updates
from panelmill.plans import identity, intake, monitoring, quality, rollups, trends
from panelmill.reports.layers import diff_state_metrics
from tests.support import (
    HEADER,
    day,
    make_df,
    make_feed_line,
    make_raw_df,
    make_report,
    update,
    make_updates_df,
    values,
)

FEBRUARY = day("2024-02-01")
MARCH = day("2024-03-01")
# Consecutive days starting on Thursday 29 February 2024.
D0, D1, D2, D3, D4, D5 = (day("2024-02-29", n) for n in range(6))


def feed(spark, *lines):
    schema = ", ".join(
        ["line_no bigint", *(f"{name.lower()} string" for name in HEADER)]
    )
    return make_df(
        spark,
        schema,
        [(line_no, *fields) for line_no, fields in enumerate(lines, start=1)],
    )


def test_streak_breaks_on_missing_day_but_not_on_month_boundary(spark):
    raw_df = make_raw_df(
        spark,
        make_report(D0, "a", 5),
        make_report(D1, "a", 5),
        make_report(D3, "a", None),
    )
    assert values(trends.hotspot_streaks(raw_df)) == [
        ("a", D0, D1, 2, 10, 5, D0, False),
        ("a", D3, D3, 1, 0, 0, D3, True),
    ]


def test_calendar_averages_treat_missing_days_as_zero(spark):
    raw_df = make_raw_df(
        spark, make_report(D0, cases=14), make_report("2024-03-07", cases=21)
    )
    rows = values(trends.state_calendar_averages(raw_df))
    assert len(rows) == 8
    assert rows[6:] == [
        ("Norland", day("2024-03-06"), False, 0, 14, 1, 2, None),
        ("Norland", day("2024-03-07"), True, 21, 21, 1, 3, 50),
    ]


def test_weekly_summary_uses_last_non_null_total_and_compares_with_previous_calendar_week(
    spark,
):
    first_week = make_report(D0, cases=4, positive_total=40), make_report(
        D1, cases=6, positive_total=None
    )
    raw_df = make_raw_df(
        spark,
        *first_week,
        make_report(D4, cases=15, positive_total=None),
        make_report("2024-03-18", cases=1),
    )
    assert values(rollups.weekly_summary(raw_df)) == [
        (day("2024-02-26"), "Norland", 2, 10, 0, 40, 1, None, None),
        (D4, "Norland", 1, 15, 0, 0, 1, 50, 0),
        (day("2024-03-18"), "Norland", 1, 1, 0, 100, 1, None, None),
    ]


def test_monthly_rollup_uses_latest_state_and_does_not_sum_cumulative_totals_across_days(
    spark,
):
    old_state_report = make_report(D1, "a", 2, state_name="Old", positive_total=50)
    new_state_report = make_report(D2, "a", 3, positive_total=None, death_total=5)
    assert values(
        rollups.monthly_rollup(
            make_raw_df(
                spark, old_state_report, new_state_report, make_report(D1, "b", None)
            )
        )
    ) == [
        ("county", MARCH, "a", "Norland", 1, 5, 0, 50, 5, 10),
        ("county", MARCH, "b", "Norland", 1, 0, 0, 100, 1, 1),
        ("nation", MARCH, "all", None, 2, 5, 0, 150, 6, 4),
        ("state", MARCH, "Norland", "Norland", 2, 5, 0, 150, 6, 4),
    ]


def test_reporting_gap_is_open_if_it_reaches_the_global_latest_date(spark):
    raw_df = make_raw_df(
        spark,
        make_report(D0, "a", state_name="Old"),
        make_report(D3, "a", None),
        make_report(D5, "b"),
    )
    assert values(monitoring.reporting_gaps(raw_df)) == [
        ("a", D1, D2, 2, "Old", False),
        ("a", D4, D5, 2, "Norland", True),
    ]


def test_completeness_expects_county_from_first_report_and_forward_fills_totals(spark):
    later_reports = make_report(
        D2, "a", positive_total=None, state_name="Other"
    ), make_report(D2, "b", positive_total=7)
    assert values(
        monitoring.daily_completeness(
            make_raw_df(spark, make_report(D0, "a"), *later_reports)
        )
    ) == [
        ("Norland", D0, 1, 1, 1, 100, 100),
        ("Norland", D1, 1, 0, 0, 0, 100),
        ("Norland", D2, 2, 2, 1, 7, 107),
    ]


def test_mismatch_check_ignores_consistent_corrections_and_days_after_gaps(spark):
    counts_by_date = {D0: (1, 100), D1: (-10, 90), D2: (4, 85), D4: (1, 500)}
    raw_df = make_raw_df(
        spark,
        *(
            make_report(report_date, "a", cases, positive_total=total)
            for report_date, (cases, total) in counts_by_date.items()
        ),
    )
    assert values(monitoring.count_total_mismatches(raw_df)) == [
        (D2, "a", "cases", 4, -5, 9, True)
    ]


def test_anomaly_context_is_last_non_anomalous_row_with_both_totals(spark):
    deaths_by_date = {D0: 101, D1: 50, D2: None, D3: 51}
    raw_df = make_raw_df(
        spark,
        *(
            make_report(report_date, "a", death_total=total)
            for report_date, total in deaths_by_date.items()
        ),
    )
    assert values(monitoring.anomalies_with_context(raw_df)) == [
        (D0, "a", "Norland", 100, 101, "deaths_exceed_cases", None, None, None),
        (D3, "a", "Norland", 100, 51, "rate_over_half", D1, 100, 50),
    ]


def test_source_quality_trend_compares_only_with_previous_calendar_month(spark):
    rows = (
        make_report(D0, "a", None, death_total=51),
        make_report(D0, "b", -1),
        make_report(D1, "a"),
        make_report("2024-05-01", "a"),
    )
    raw_df = make_raw_df(spark, *(row | {"data_source": None} for row in rows))
    assert values(monitoring.source_quality_trend(raw_df)) == [
        (FEBRUARY, "Unknown", 2, 2, 1, 1, 50, True, None, None),
        (MARCH, "Unknown", 1, 1, 0, 0, 0, False, 50, 2),
        (day("2024-05-01"), "Unknown", 1, 1, 0, 0, 0, False, None, None),
    ]


def test_load_delay_percentiles_are_not_interpolated(spark):
    ingest_times = [
        datetime(2024, 2, 28),
        datetime(2024, 2, 29, 23),
        datetime(2024, 3, 2),
        datetime(2024, 3, 11),
    ]
    raw_df = make_raw_df(
        spark, *(make_report(D0, str(ts), ingested_at=ts) for ts in ingest_times)
    )
    assert values(monitoring.load_delays(raw_df)) == [
        ("Norland", FEBRUARY, 4, 3, 0, 11, 11, 11, 2)
    ]


def test_reconciliation_reflects_rows_dropped_at_each_layer(spark):
    rejected_report = make_report(D0, "refused", 1000, death_total=101)
    raw_df = make_raw_df(
        spark, *(make_report(D0, str(n), n) for n in range(1, 102)), rejected_report
    )
    assert values(monitoring.layer_reconciliation(raw_df)) == [
        (D0, 102, 101, 100, 6151, 5151, 5150, 5150 / 5151)
    ]


def test_reverting_to_previous_name_starts_new_validity_period(spark):
    names_by_date = {D0: "Alder", D1: "Alder", D2: None, D3: None, D5: "Alder"}
    raw_df = make_raw_df(
        spark,
        *(
            make_report(report_date, "a", county_name=name)
            for report_date, name in names_by_date.items()
        ),
    )
    periods = values(
        identity.name_history(raw_df), "valid_from", "valid_to", "county_name"
    )
    assert periods == [(D0, D2, "Alder"), (D2, D5, None), (D5, None, "Alder")]


def test_fips_codes_are_grouped_transitively_by_name_within_a_state(spark):
    fips_name_pairs = [
        ("c", "Alder"),
        ("b", "Alder"),
        ("b", "Birch"),
        ("a", "Birch"),
        ("x", None),
        ("y", None),
    ]
    rows = [
        *(make_report(D0, fips, county_name=name) for fips, name in fips_name_pairs),
        make_report(D0, "z", state_name="Other"),
    ]
    expected = [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("x", "x", 1),
        ("y", "y", 1),
        ("z", "z", 1),
    ]
    assert values(identity.identity_groups(make_raw_df(spark, *rows))) == expected


def test_each_feed_line_gets_the_first_matching_outcome(spark):
    lines = {
        ("2024-03", "null_key"): make_feed_line("2024-03-01", "NA"),
        ("none", "bad_date"): make_feed_line("2024-02-30"),
        ("2024-03", "superseded"): make_feed_line("2024-03-01", "twice"),
        ("2024-03", "quarantined"): make_feed_line("2024-03-01", "twice", "1.5"),
        ("2024-03", "inserted"): make_feed_line("2024-03-01", "new"),
        ("2024-03", "unchanged"): make_feed_line(
            "2024-03-01", "same", "NULL", county_name="Renamed"
        ),
        ("2024-03", "updated"): make_feed_line("2024-03-01", "other", "0"),
    }
    raw_df = make_raw_df(
        spark, make_report(D1, "same", None), make_report(D1, "other", None)
    )
    assert values(intake.line_fates(feed(spark, *lines.values()), raw_df)) == sorted(
        (*outcome, 1) for outcome in lines
    )


def test_deduplication_keeps_last_line_including_nulls_and_flags_conflicting_versions(
    spark,
):
    versions = [
        ("recount", "3"),
        ("copy", "NA"),
        ("recount", ""),
        ("copy", "N/A"),
        ("NaN", "1"),
    ]
    latest_df = intake.last_lines(
        feed(spark, *(make_feed_line("soon", fips, cases) for fips, cases in versions))
    )
    actual = values(
        latest_df,
        "county_fips",
        "line_no",
        "positive_new_cases",
        "versions",
        "conflicting",
    )
    assert actual == [("copy", 4, None, 2, False), ("recount", 3, None, 2, True)]


def test_constraint_report_deduplicates_updates_and_counts_duplicate_keys_after_the_first(
    spark,
):
    invalid_update = update(1, D0, "c" * 17, state_name=None, death_total=-1)
    boundary_update = update(
        2, None, "c" * 16, positive_total=20_001, death_total=20_002
    )
    report_df = quality.constraint_report(
        make_updates_df(
            spark,
            invalid_update,
            invalid_update,
            boundary_update,
            update(3, D0, "c" * 17),
        )
    )
    violations = {
        "date_not_null": 1,
        "state_not_null": 1,
        "unique_key": 1,
        "deaths_not_negative": 1,
        "rate_range": 1,
    }
    assert dict(
        values(report_df.filter("NOT passed"), "rule", "violations")
    ) == violations | {"code_length": 2}
    assert values(report_df, "checked_rows") == [3] * 11


def test_stale_hotspot_keeps_its_metrics_and_last_publish_time(spark, warehouse):
    def publish(**cases_by_county):
        hotspots_df = upsert_hotspots(
            warehouse,
            make_raw_df(
                spark, *(make_report(D0, *county) for county in cases_by_county.items())
            ),
            k=2,
        )
        return values(hotspots_df, "county_fips", "new_cases", "outcome", "created_at")

    [(*_, first_published_at), _] = publish(a=9, b=8, c=1)
    a, b, c = publish(a=9, b=0, c=1)
    assert (a[:3], b, c[:3]) == (
        ("a", 9, "replaced"),
        ("b", 8, "stale", first_published_at),
        ("c", 1, "inserted"),
    )
    assert a[3] == c[3] > first_published_at


def test_audit_counts_each_key_once_per_load_and_once_in_the_table(spark, warehouse):
    import_raw(warehouse, make_raw_df(spark, make_report(D0)))
    updates_df = make_updates_df(
        spark,
        update(1, D5),
        update(2, D5),
        update(3, D1, state_name=None),
        update(4, None),
    )
    assert values(audit_raw(warehouse, load_updates(warehouse, updates_df))) == [
        (2, 2, 0, D0, D5, True)
    ]


def test_month_partition_upper_bound_is_exclusive(spark):
    assert values(
        rollups.partition_report(
            make_raw_df(spark, make_report(D0), make_report(D1), make_report(D2))
        )
    ) == [
        ("2024_02", FEBRUARY, MARCH, 1, 1, D0, D0),
        ("2024_03", MARCH, day("2024-04-01"), 2, 1, D1, D2),
    ]


def test_state_metrics_diff_includes_rank_only_changes_and_added_or_removed_states(
    spark,
):
    schema = "metric_date date, state_name string, new_cases bigint, cases_rank int"
    before_df = make_df(
        spark,
        schema,
        [(D0, "Overtaken", 5, 1), (D0, "Gone", 4, 2), (D1, "Steady", 1, 1)],
    )
    after_df = make_df(
        spark,
        schema,
        [(D0, "Overtaken", 5, 2), (D0, "New", 9, 1), (D1, "Steady", 1, 1)],
    )
    assert values(diff_state_metrics(before_df, after_df)) == [
        (D0, "Gone", 4, None, 2, None),
        (D0, "New", None, 9, None, 1),
        (D0, "Overtaken", 5, 5, 1, 2),
    ]
