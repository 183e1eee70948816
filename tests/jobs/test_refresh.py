"""Tests for multi-layer refresh jobs under corrections, concurrent reads and interruptions."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from panelmill.errors import JobStoppedError, NotStagedError
from panelmill.jobs import refresh
from panelmill.jobs.ingest import import_raw, load_updates
from panelmill.jobs.metrics import refresh_metrics
from panelmill.reports.layers import reconcile_layers_by_month
from panelmill.schema import (
    COUNTY_METRICS,
    LAYER_TABLES,
    NATIONAL_METRICS,
    RAW,
    STAGING,
)
from panelmill.sources.feed import Feed
from tests.support import (
    HEADER,
    to_csv_text,
    day,
    make_df,
    make_feed_line,
    make_raw_df,
    make_report,
    stage_metrics,
    stopped_at,
    update,
    make_updates_df,
    values,
)

JANUARY = day("2024-01-01")
FEBRUARY = day("2024-02-01")
# In February, county n has n cases, so county 1 is the only one of the 101 that is not a hotspot.
REPORTS = [
    make_report("2024-01-31", "1", 7),
    *(make_report("2024-02-01", str(n), n) for n in range(1, 102)),
]
CORRECTION = update(1, "2024-02-01", "101", 0)


@pytest.fixture
def loaded(spark, warehouse):
    import_raw(warehouse, make_raw_df(spark, *REPORTS))
    return warehouse


@pytest.fixture
def built(loaded):
    refresh.rebuild_months(loaded, [JANUARY, FEBRUARY])
    return loaded


def contents(warehouse):
    return [
        values(warehouse.read(table).drop("id", "processed_at", "created_at"))
        for table in LAYER_TABLES
    ]


def list_january_files(warehouse):
    return [
        sorted(warehouse.read(table, [JANUARY]).inputFiles()) for table in LAYER_TABLES
    ]


def test_correction_rebuilds_only_affected_month_and_matches_full_rebuild(spark, built):
    january_files = list_january_files(built)

    refresh.process_updates(built, make_updates_df(spark, CORRECTION))

    assert list_january_files(built) == january_files
    assert values(built.read(COUNTY_METRICS, [FEBRUARY]), "new_cases") == list(
        range(1, 101)
    )
    incremental_result = contents(built)
    refresh.rebuild_months(built, built.months(RAW))
    assert contents(built) == incremental_result


def test_reprocessing_same_corrections_publishes_no_release(spark, built):
    updates_df = make_updates_df(
        spark, CORRECTION, update(2, "2024-01-31", "1", state_name=None)
    )
    refresh.process_updates(built, updates_df)
    release = built.release
    assert refresh.process_updates(built, updates_df).months == []
    assert built.latest().release == release


def test_monthly_rebuild_logs_inconsistent_rows_across_all_months(
    spark, warehouse, caplog
):
    import_raw(
        warehouse,
        make_raw_df(
            spark,
            make_report(JANUARY, positive_total=None, death_total=3),
            make_report(FEBRUARY),
        ),
    )
    refresh.rebuild_months(warehouse, [JANUARY])
    caplog.clear()
    refresh.rebuild_months(warehouse, [FEBRUARY])
    assert "whole staging table has 1 rows" in caplog.text


def test_inconsistent_rows_are_counted_once_in_rebuilt_and_unchanged_months(
    spark, warehouse, caplog
):
    inconsistent = {"positive_total": None, "death_total": 3}
    reports = [
        make_report(JANUARY, **inconsistent),
        *[make_report(FEBRUARY, **inconsistent)] * 2,
        make_report(FEBRUARY, None, **inconsistent),
    ]
    import_raw(
        warehouse,
        make_raw_df(spark, *reports, make_report(FEBRUARY, "refused", death_total=101)),
    )
    refresh.rebuild_months(warehouse, [JANUARY])
    caplog.clear()
    refresh.rebuild_months(warehouse, [day("2024-02-15"), FEBRUARY, day("2024-03-01")])
    assert "whole staging table has 3 rows" in caplog.text


def test_consistency_check_does_not_rescan_rebuilt_months(spark, warehouse):
    import_raw(
        warehouse,
        make_raw_df(spark, *(make_report(JANUARY, str(n), n) for n in range(1000))),
    )
    with stage_metrics(spark) as stages:
        refresh.rebuild_months(warehouse, [JANUARY])
    # Two scans of raw (staging, quarantine) and four of staging (totals, cutoffs, top counties and their time series).
    assert sum(stage.scanned_rows for stage in stages) // 1000 == 6


def test_refresh_is_atomic_for_concurrent_readers(spark, built):
    def sum_february_cases(snapshot):
        columns = {
            RAW: "positive_new_cases",
            STAGING: "positive_new_cases",
            NATIONAL_METRICS: "new_cases_total",
        }
        return tuple(
            sum(values(snapshot.read(table, [FEBRUARY]), column))
            for table, column in columns.items()
        )

    observed_totals = [sum_february_cases(built.latest())]
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            refresh.process_updates, built, make_updates_df(spark, CORRECTION)
        )
        while not future.done():
            observed_totals.append(sum_february_cases(built.latest()))
    future.result()

    assert list(
        dict.fromkeys([*observed_totals, sum_february_cases(built.latest())])
    ) == [(5151,) * 3, (5050,) * 3]


def test_months_changed_since_rebuild_are_stale_and_fail_reconciliation(spark, built):
    load_updates(built, make_updates_df(spark, CORRECTION))
    assert values(reconcile_layers_by_month(built), "month_start", "balanced") == [
        (JANUARY, True),
        (FEBRUARY, False),
    ]
    assert refresh.stale_months(built) == [FEBRUARY]
    with pytest.raises(NotStagedError, match="2024-02"):
        refresh_metrics(built, [day("2024-02-15")])

    load_updates(
        built,
        make_updates_df(spark, update(2, "2024-03-01", "a code too long to be staged")),
    )
    built.replace(RAW, built.read(RAW, []), [JANUARY])
    assert refresh.stale_months(built) == [JANUARY, FEBRUARY, day("2024-03-01")]

    assert len(refresh.rebuild_stale_months(built)) == 3
    release = built.release
    assert (refresh.rebuild_stale_months(built), built.latest().release) == (
        [],
        release,
    )


def test_month_with_reverted_change_is_not_stale(spark, built):
    for correction in (CORRECTION, update(2, "2024-02-01", "101", 101)):
        assert load_updates(built, make_updates_df(spark, correction)).months == [
            FEBRUARY
        ]
    assert refresh.stale_months(built) == []


def test_feed_rerun_recovers_from_interruption_in_any_layer(warehouse, tmp_path):
    (tmp_path / "feed.csv").write_text(
        to_csv_text(
            [
                HEADER,
                make_feed_line("2024-02-01", "a", "3"),
                make_feed_line("2024-02-01", "b", "4"),
            ]
        )
    )
    feed = Feed(str(tmp_path / "feed.csv"))
    for table in (RAW, STAGING, COUNTY_METRICS):
        with stopped_at(table):
            refresh.process_feed(warehouse, feed)
        assert warehouse.latest().release == 0

    refresh.process_feed(warehouse, feed)

    assert values(
        reconcile_layers_by_month(warehouse.latest()),
        "raw_rows",
        "national_cases",
        "balanced",
    ) == [(2, 7, True)]


def test_catchup_skips_finished_runs_and_retries_interrupted_run(spark, loaded):
    requests_df = make_df(
        spark,
        "run_id bigint, execution_date date",
        [(3, FEBRUARY), (1, JANUARY), (2, day("2024-02-29"))],
    )
    assert refresh.process_refresh_requests(loaded, requests_df, max_runs=1) == [
        JANUARY
    ]
    january_files = list_january_files(loaded)
    with stopped_at(refresh.FINISHED_RUNS):
        refresh.process_refresh_requests(loaded, requests_df)

    restarted = loaded.latest()

    assert refresh.process_refresh_requests(restarted, requests_df) == [FEBRUARY]
    assert refresh.process_refresh_requests(restarted, requests_df) == []
    assert list_january_files(restarted) == january_files
    assert values(restarted.read(refresh.FINISHED_RUNS), "run_id") == [1, 2, 3]
    assert restarted.read(STAGING).count() == len(REPORTS)


def test_interrupted_run_leaves_earlier_runs_committed(spark, loaded):
    march = day("2024-03-01")
    requests_df = make_df(
        spark,
        "run_id bigint, execution_date date",
        [(1, FEBRUARY), (2, JANUARY), (3, march)],
    )
    with pytest.raises(JobStoppedError, match="run 3"):
        refresh.process_refresh_requests(
            loaded, requests_df, must_stop=lambda run_id: run_id == 3
        )
    restarted = loaded.latest()
    committed_files = sorted(restarted.read(STAGING).inputFiles())

    assert values(
        restarted.read(refresh.FINISHED_RUNS).orderBy("finished_at").limit(1), "run_id"
    ) == [1]
    assert refresh.process_refresh_requests(restarted, requests_df) == [march]
    assert sorted(restarted.read(STAGING).inputFiles()) == committed_files


def test_replacing_month_with_empty_data_logs_warning(loaded, caplog):
    refresh.replace_months(
        loaded, RAW, loaded.read(RAW, [FEBRUARY]), [day("2024-01-20")]
    )
    assert loaded.months(RAW) == [FEBRUARY]
    assert "2024-01 of raw is now empty" in caplog.text
