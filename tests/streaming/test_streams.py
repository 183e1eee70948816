"""Test streaming jobs with late, duplicate and out-of-order updates, and with failures around batch commits."""

import os
from datetime import timedelta

import pytest

from panelmill.errors import PanelmillError
from panelmill.jobs.ingest import UPDATE_QUARANTINE, import_raw, load_updates
from panelmill.jobs.refresh import rebuild_months, stale_months
from panelmill.jobs.strict_ingest import load_all_or_nothing
from panelmill.schema import RAW, STAGING
from panelmill.sources.deliveries import watch_deliveries
from panelmill.sources.inputs import watch_updates
from panelmill.sources.warehouse import Warehouse
from panelmill.streaming import boards, landing, monitors, raw, spells, trends
from tests.support import (
    HEADER,
    LOADED_AT,
    to_csv_text,
    day,
    make_feed_line,
    make_raw_df,
    make_report,
    stage_metrics,
    stopped_at,
    update,
    make_updates_df,
    values,
)

DAY = "2024-03-01"


@pytest.fixture
def send(spark, warehouse, tmp_path):
    """Provide a helper that writes updates, runs a stream on all available input, and returns the latest snapshot."""

    def run_stream(start_stream, *updates):
        inbox = str(tmp_path / "inbox")
        if updates:
            make_updates_df(spark, *updates).coalesce(1).write.mode("append").parquet(
                inbox
            )
        start_stream(watch_updates(spark, inbox), warehouse).awaitTermination()
        return warehouse.latest()

    return run_stream


def test_raw_upsert_orders_by_update_id_not_arrival(spark, warehouse, send):
    import_raw(
        warehouse,
        make_raw_df(spark, make_report(DAY, "stored", 1, county_name="Stored")),
    )
    invalid_update = update(9, DAY, "new", 9, death_total=-1)

    send(
        raw.start_raw_upsert,
        update(5, DAY, "new", 5),
        update(6, DAY, "stored", None),
        invalid_update,
        invalid_update,
    )
    snapshot = send(
        raw.start_raw_upsert,
        update(2, DAY, "new", 2, county_name="First"),
        update(3, DAY, "stored", 3),
        invalid_update,
    )

    assert values(
        snapshot.read(RAW), "county_name", "positive_new_cases", "ingested_at"
    ) == [
        ("First", 5, LOADED_AT + timedelta(hours=2)),
        ("Stored", None, LOADED_AT),
    ]
    assert values(snapshot.read(UPDATE_QUARANTINE), "update_id", "reasons") == [
        (9, "negative_total")
    ]


@pytest.mark.parametrize("load", [load_updates, load_all_or_nothing])
def test_older_update_never_overwrites_newer_across_batch_and_stream(
    spark, warehouse, send, load
):
    load(warehouse, make_updates_df(spark, update(10, DAY, "batch first", 10)))
    snapshot = send(
        raw.start_raw_upsert,
        update(5, DAY, "batch first", 500),
        update(20, DAY, "stream first", 20),
    )
    load(snapshot, make_updates_df(spark, update(15, DAY, "stream first", 500)))
    assert values(snapshot.read(RAW), "positive_new_cases") == [10, 20]


def test_batch_is_retried_after_conflict_with_concurrent_rebuild(
    spark, warehouse, send, monkeypatch
):
    import_raw(warehouse, make_raw_df(spark, make_report(DAY, cases=1)))
    original_upsert = raw._upsert_batch

    def upsert_with_one_conflict(batch_warehouse, updates_df):
        original_upsert(batch_warehouse, updates_df)
        if not warehouse.latest().months(STAGING):
            rebuild_months(warehouse.latest(), [day(DAY)])

    monkeypatch.setattr(raw, "_upsert_batch", upsert_with_one_conflict)
    snapshot = send(raw.start_raw_upsert, update(1, DAY, cases=2))

    assert [
        values(snapshot.read(table), "positive_new_cases") for table in (RAW, STAGING)
    ] == [[2], [1]]
    assert stale_months(snapshot) == [day(DAY)]


@pytest.mark.parametrize(
    ("start", "rows_rewritten"),
    [
        (raw.start_raw_upsert, {RAW: 50}),
        (trends.start_county_trends, {trends.LIVE_COUNTY_TRENDS: 50}),
        (spells.start_delivery_spells, {spells.DELIVERY_SESSIONS: 50}),
        (boards.start_boards, {boards.CURRENT_REPORTS: 50, boards.LIVE_HOTSPOTS: 0}),
        (monitors.start_anomaly_alerts, {monitors.ANOMALY_ALERTS: 1}),
    ],
)
def test_one_new_update_among_duplicates_rewrites_at_most_one_file(
    spark, send, monkeypatch, start, rows_rewritten
):
    monkeypatch.setattr("panelmill.sources.warehouse.ROWS_PER_FILE", 50)
    history = [
        update(n, DAY, str(n), n, received_at=LOADED_AT, death_total=99)
        for n in range(1000)
    ]
    before = send(start, *history)
    after = send(
        start,
        *history,
        update(1000, DAY, "7", 8, received_at=LOADED_AT, death_total=99),
    )
    for table, expected in rows_rewritten.items():
        new_files = set(after.read(table).inputFiles()) - set(
            before.read(table).inputFiles()
        )
        assert sum(spark.read.parquet(path).count() for path in new_files) == expected


def test_merge_detects_no_op_batch_in_single_shuffle(spark, send):
    history = [update(n, DAY, str(n), n) for n in range(1000)]
    warehouse = send(raw.start_raw_upsert, *history)
    release = warehouse.release
    with stage_metrics(spark) as stages:
        raw._merge_into_raw(warehouse, make_updates_df(spark, *history))
    assert warehouse.release == release
    assert [stage.shuffled_rows for stage in stages if stage.shuffled_rows > 1000] == [
        2000
    ]


def test_landing_rejects_only_files_not_named_by_id(spark, warehouse, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    for name in ("daily.csv", "7.csv"):
        (inbox / name).write_text(to_csv_text([HEADER, make_feed_line(DAY)]))
    landing.start_file_landing(
        watch_deliveries(spark, str(inbox)), warehouse
    ).awaitTermination()
    snapshot = warehouse.latest()
    statuses = values(snapshot.read(landing.LANDED_FILES), "file_name", "status")
    assert statuses == [("7.csv", "ok"), ("daily.csv", "bad_name")]
    assert values(snapshot.read(landing.LANDED_RECORDS), "file_id") == [7]


def test_correction_reassigns_county_state_and_restores_displaced_hotspot(send):
    county_updates = [
        update(n, DAY, str(n), n, state_name="Lone" if n == 101 else "Norland")
        for n in range(1, 102)
    ]
    before = send(boards.start_boards, *county_updates)
    assert values(before.read(boards.LIVE_HOTSPOTS), "new_cases") == list(range(2, 102))
    assert values(before.read(boards.LIVE_STATE_TOTALS), "state_name", "new_cases") == [
        ("Lone", 101),
        ("Norland", 5050),
    ]

    after = send(
        boards.start_boards,
        update(200, DAY, "101", -1),
        county_updates[0],
        update(0, DAY, "2", 999),
    )

    assert values(after.read(boards.LIVE_HOTSPOTS), "new_cases", "cases_rank") == [
        (n, 101 - n) for n in range(1, 101)
    ]
    assert values(after.read(boards.LIVE_STATE_TOTALS)) == [
        (day(DAY), "Norland", 5049, 0, 101)
    ]


def test_trend_includes_late_data_only_within_window(send):
    send(
        trends.start_county_trends,
        *(update(n, day("2024-02-26", n), cases=10) for n in (1, 2, 3, 4, 5, 6, 8)),
    )
    late_update = update(20, day("2024-02-26", 7), cases=17)
    expired_update = update(21, day("2024-02-26", 1), cases=5000)

    snapshot = send(trends.start_county_trends, late_update, expired_update)

    trends_df = snapshot.read(trends.LIVE_COUNTY_TRENDS).drop("frame")
    assert values(trends_df) == [
        ("01001", day("2024-03-05"), 10, 7, 11.0, "increasing")
    ]


def test_late_update_merges_sessions_across_month_boundary(send):
    def read_sessions_with_hour_offsets(warehouse):
        sessions = values(
            spells.read_delivery_sessions(warehouse),
            "first_received",
            "last_received",
            "updates",
            "fell_silent",
        )
        return [
            (
                *(
                    (timestamp - LOADED_AT) / timedelta(hours=1)
                    for timestamp in row[:2]
                ),
                *row[2:],
            )
            for row in sessions
        ]

    before = send(
        spells.start_delivery_spells,
        update(-2000, DAY),
        update(-24, DAY),
        update(12, None),
    )
    assert read_sessions_with_hour_offsets(before) == [
        (-2000, -2000, 1, True),
        (-24, -24, 1, True),
        (12, 12, 1, False),
    ]

    after = send(spells.start_delivery_spells, update(11, DAY), update(12, None))

    assert read_sessions_with_hour_offsets(after) == [
        (-2000, -2000, 1, True),
        (-24, 12, 3, False),
    ]
    files_before, files_after = (
        snapshot.read(spells.DELIVERY_SESSIONS, [day("2024-01-01")]).inputFiles()
        for snapshot in (before, after)
    )
    assert files_before == files_after != []


def test_late_file_with_old_modification_time_is_processed(spark, send, tmp_path):
    send(trends.start_county_trends, update(2, DAY, "punctual"))
    make_updates_df(spark, update(1, DAY, "held up")).coalesce(1).write.parquet(
        str(tmp_path / "outbox")
    )
    [late_file] = (tmp_path / "outbox").glob("*.parquet")
    os.utime(late_file, (LOADED_AT.timestamp(),) * 2)
    late_file.rename(tmp_path / "inbox" / late_file.name)

    snapshot = send(trends.start_county_trends)

    assert values(snapshot.read(trends.LIVE_COUNTY_TRENDS), "county_fips") == [
        "held up",
        "punctual",
    ]


def test_batch_that_fails_before_publish_is_replayed(send):
    send(monitors.start_quality_windows, update(1, DAY))
    with stopped_at(monitors.QUALITY_WINDOWS):
        send(monitors.start_quality_windows, update(1, DAY), update(2, None))

    windows_df = send(monitors.start_quality_windows).read(monitors.QUALITY_WINDOWS)

    assert (
        values(windows_df, "total_rows", "null_key_cells", "null_warning")
        == [(2, 1, True)] * 4
    )


def test_batch_that_fails_after_publish_is_not_reapplied(send, monkeypatch):
    original_publish = Warehouse._publish

    def publish_then_fail(warehouse):
        original_publish(warehouse)
        raise RuntimeError("stopped before Spark could commit the batch")

    anomalous_updates = [update(n, DAY, death_total=101) for n in (1, 2)]
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(Warehouse, "_publish", publish_then_fail)
        send(monitors.start_anomaly_alerts, anomalous_updates[0])

    snapshot = send(monitors.start_anomaly_alerts, *anomalous_updates, update(3, DAY))

    assert values(snapshot.read(monitors.ANOMALY_ALERTS), "update_id") == [1, 2]


def test_missing_checkpoint_fails_on_start_instead_of_skipping_rows(warehouse, send):
    warehouse.record_batch("anomaly_alerts", 7)
    with pytest.raises(PanelmillError, match="is gone"):
        send(monitors.start_anomaly_alerts, update(1, DAY))
