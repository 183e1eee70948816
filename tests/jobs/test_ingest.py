"""Tests for ingesting feeds, delivered files and updates. The invalid records are synthetic."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from panelmill.errors import ConstraintError, EmptyLoadError
from panelmill.jobs import deliveries, ingest
from panelmill.jobs.strict_ingest import LOAD_LEDGER, load_all_or_nothing
from panelmill.plans import intake
from panelmill.schema import VALUE_COLUMNS, PRIMARY_KEY, RAW
from panelmill.session import CACHE_SETTINGS, session_defaults
from panelmill.sources.feed import Feed, read_feed
from panelmill.sources.warehouse import Warehouse
from tests.support import (
    HEADER,
    LOADED_AT,
    to_csv_text,
    day,
    make_df,
    make_feed_line,
    get_physical_plan,
    make_raw_df,
    make_report,
    stage_metrics,
    update,
    make_updates_df,
    values,
)

NOW = datetime(2024, 7, 1)
FEED_LINES = [
    make_feed_line("2024-03-01", "stored", "6"),
    make_feed_line("2024-03-01", "stored", "NA", county_name="Renamed"),
    make_feed_line("2024-03-01", "recounted", "7"),
    make_feed_line("2024-03-01", "recounted", "<5", state_name=""),
    make_feed_line("2024-04-01", "01001", "-8.0"),
    make_feed_line("2024-02-30", "01001"),
    make_feed_line("", ""),
]


def write_test_feed(folder, *lines):
    (folder / "feed.csv").write_text(to_csv_text([HEADER, *lines]))
    return Feed(str(folder / "feed.csv"))


def raw_rows(warehouse):
    return values(
        warehouse.latest().read(RAW),
        "county_fips",
        "county_name",
        "positive_new_cases",
        "ingested_at",
    )


@pytest.fixture
def stored(spark, warehouse):
    ingest.import_raw(
        warehouse,
        make_raw_df(
            spark,
            make_report("2024-01-31", "old", 4),
            make_report("2024-03-01", "stored", 5),
        ),
    )
    return warehouse


def test_load_feed_upserts_and_is_idempotent(stored, tmp_path, caplog):
    feed = write_test_feed(tmp_path, *FEED_LINES)
    january_files = stored.read(RAW, [day("2024-01-01")]).inputFiles()

    result = ingest.load_feed(stored, feed, NOW)
    ingest.load_feed(stored, feed)

    assert raw_rows(stored) == [
        ("01001", "Alder", -8, NOW),
        ("old", "Alder", 4, LOADED_AT),
        ("stored", "Alder", None, LOADED_AT),
    ]
    assert stored.read(RAW, [day("2024-01-01")]).inputFiles() == january_files
    quarantined = values(
        stored.read(ingest.FEED_QUARANTINE), "line_no", "positive_new_cases", "reasons"
    )
    assert quarantined == [(4, "<5", "null_state,bad_number")]
    assert (
        result.rows_loaded,
        result.rows_quarantined,
        result.unreadable_dates,
        stored.release,
    ) == (2, 1, 1, 2)
    assert result.months == [day("2024-03-01"), day("2024-04-01")]
    assert result.quality[:4] == (7, 2, 1, 2)
    assert (
        "key cells are null" in caplog.text
        and "daily counts are negative" in caplog.text
    )


def test_rejected_feed_leaves_tables_unchanged(stored, tmp_path):
    with pytest.raises(ConstraintError, match="'bad_number': 1, 'null_state': 1"):
        ingest.load_feed(
            stored, write_test_feed(tmp_path, *FEED_LINES), on_violation="fail"
        )
    with pytest.raises(EmptyLoadError):
        ingest.load_feed(
            stored,
            write_test_feed(
                tmp_path,
                make_feed_line("2024-03-01", positive_total="-1"),
                make_feed_line("2024-03-01", "NA"),
            ),
        )
    assert stored.latest().release == 1


def test_unparseable_dates_are_counted_and_fail_strict_load(
    warehouse, tmp_path, caplog
):
    feed = write_test_feed(
        tmp_path,
        make_feed_line("2024-03-01"),
        *(make_feed_line("03/02/2024", fips) for fips in ("a", "a", "b", "")),
    )
    with pytest.raises(ConstraintError, match="bad_date"):
        ingest.load_feed(warehouse, feed, on_violation="fail")
    assert ingest.load_feed(warehouse, feed).unreadable_dates == 4
    assert "4 records are not loaded" in caplog.text


def test_quarantine_keeps_rows_from_different_feeds_at_same_path(warehouse, tmp_path):
    for cases in ("<5", "n/k"):
        ingest.load_feed(
            warehouse,
            write_test_feed(
                tmp_path,
                make_feed_line("2024-03-01", "good"),
                make_feed_line("2024-03-01", "bad", cases),
            ),
        )
    assert values(
        warehouse.read(ingest.FEED_QUARANTINE), "line_no", "positive_new_cases"
    ) == [(2, "<5"), (2, "n/k")]


@pytest.mark.parametrize("multiline", [True, False])
def test_deduplication_keeps_last_record_across_files_and_splits(
    spark, warehouse, tmp_path, multiline
):
    (folder := tmp_path / "parts").mkdir()
    for part, row_numbers in enumerate(
        [range(100), range(100, 3000), range(3000, 3050)]
    ):
        records = (
            make_feed_line("2024-03-01", str(n % 100), str(n)) for n in row_numbers
        )
        (folder / f"part-{part}.csv").write_text(to_csv_text([HEADER, *records]))
    with session_defaults(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        ingest.load_feed(warehouse, Feed(str(folder), multiline=multiline))
    assert values(warehouse.read(RAW), "positive_new_cases") == list(range(2950, 3050))


def test_large_feed_is_shuffled_once_and_not_checkpointed(
    spark, stored, tmp_path, monkeypatch
):
    plans, original_upsert = [], ingest.upsert_partial

    def upsert_and_capture_plan(*args, **kwargs):
        plans.append(get_physical_plan(merged_df := original_upsert(*args, **kwargs)))
        return merged_df

    monkeypatch.setattr(ingest, "upsert_partial", upsert_and_capture_plan)
    # Disable AQE to get the plan of a large feed; it would otherwise coalesce this small feed's partitions.
    with session_defaults(spark, {"spark.sql.adaptive.enabled": "false"}):
        ingest.load_feed(stored, write_test_feed(tmp_path, *FEED_LINES))
    table_shuffle, *feed_shuffles = dict.fromkeys(
        re.findall(r"Exchange hashpartitioning\(.*?\)", plans[0])
    )
    assert (
        "date_text" in table_shuffle
        and len(feed_shuffles) == 1
        and "ExistingRDD" not in plans[0]
    )


def test_audit_reads_only_parquet_footers_when_no_keys_are_null(spark, warehouse):
    ingest.import_raw(
        warehouse,
        make_raw_df(
            spark, *(make_report("2024-03-01", str(fips)) for fips in range(1000))
        ),
    )
    original_settings = spark.conf.getAll
    with stage_metrics(spark) as stages:
        audit_df = ingest.audit_raw(warehouse, ingest.LoadResult({}, 0))
    assert values(audit_df, "table_rows") == [1000]
    assert sum(stage.scanned_rows for stage in stages) < 10
    assert spark.conf.getAll == original_settings


def test_audit_counts_null_keys_duplicates_and_outliers(spark, warehouse):
    empty_result = ingest.LoadResult({}, 0)
    assert values(ingest.audit_raw(warehouse, empty_result)) == [
        (0, 0, 0, None, None, False)
    ]
    # Parquet omits column statistics for strings as long as this synthetic FIPS code.
    reports = [
        make_report("0224-03-01"),
        *[make_report("2024-03-01", None)] * 2,
        make_report("2024-04-30", "9" * 5000),
    ]
    ingest.import_raw(warehouse, make_raw_df(spark, *reports))
    assert values(ingest.audit_raw(warehouse, empty_result)) == [
        (0, 4, 2, day("0224-03-01"), day("2024-04-30"), False)
    ]


def test_feed_quality_counts_and_digest_are_computed_in_one_pass(
    spark, warehouse, tmp_path, monkeypatch
):
    lines = [
        make_feed_line("2024-03-01", "a"),
        make_feed_line("2024-04-01", "b", "-2"),
        make_feed_line("2024-04-01", "c", "<5"),
    ]
    normalized_df = intake.normalize_feed(
        read_feed(spark, feed := write_test_feed(tmp_path, *lines))
    )
    digest = (
        ingest.check_records(normalized_df)
        .agg(
            F.bit_xor(
                F.xxhash64(F.lit(feed.path), *PRIMARY_KEY, *VALUE_COLUMNS, "text")
            )
        )
        .first()[0]
    )
    feed = write_test_feed(
        tmp_path,
        *lines,
        *lines,
        make_feed_line("2024-03-01", ""),
        make_feed_line("", "d"),
        make_feed_line("1 March", "e"),
    )
    plans = []
    original_collect = type(normalized_df).collect
    monkeypatch.setattr(
        type(normalized_df),
        "collect",
        lambda df: plans.append(get_physical_plan(df)) or original_collect(df),
    )

    result = ingest.load_feed(warehouse, feed)

    assert sum("InMemoryTableScan" in plan for plan in plans) == 1
    assert result.rows_per_month == {day("2024-03-01"): 1, day("2024-04-01"): 1}
    assert (result.rows_quarantined, result.unreadable_dates, result.quality[:4]) == (
        1,
        1,
        (9, 2, 2, 3),
    )
    assert values(warehouse.read(ingest.FEED_QUARANTINE), "load_digest") == [digest]


def test_header_only_feed_raises_empty_load_error(warehouse, tmp_path):
    with pytest.raises(EmptyLoadError):
        ingest.load_feed(warehouse, write_test_feed(tmp_path))


def test_violations_preserve_original_values(spark, warehouse, tmp_path):
    feed_df = read_feed(
        spark,
        write_test_feed(
            tmp_path,
            make_feed_line("N/A", "NULL", "12.0", death_total="-1"),
            make_feed_line("2024-03-01"),
        ),
    )
    violations = values(
        ingest.list_violations(warehouse, feed_df),
        "report_date",
        "positive_new_cases",
        "reasons",
    )
    assert violations == [("N/A", "12.0", "null_date,null_code,negative_total")]


def write_and_load_deliveries(warehouse, folder, files, announced):
    folder.mkdir(exist_ok=True)
    for name, records in files.items():
        (folder / f"{name}.csv").write_text(to_csv_text(records))
    rows = [(file_id, "daily.csv", NOW.replace(day=file_id)) for file_id in announced]
    manifest_df = make_df(
        warehouse.spark,
        "file_id bigint, file_name string, received_at timestamp_ntz",
        rows,
    )
    return deliveries.load_deliveries(warehouse, str(folder), manifest_df)


def test_invalid_files_are_rejected_and_valid_files_are_loaded(warehouse, tmp_path):
    files = {
        1: [
            HEADER[::-1],
            make_feed_line("2024-03-01", cases="1", county_name="First")[::-1],
        ],
        2: [HEADER[1:], make_feed_line("2024-03-01", cases="2")[1:]],
        10: [
            HEADER,
            make_feed_line("2024-03-01", cases="10"),
            make_feed_line("2024-03-02", cases="ten"),
            make_feed_line("1 March"),
        ],
        99: [HEADER, make_feed_line("2024-03-01", "unannounced")],
        "daily": [HEADER, make_feed_line("2024-03-01", "stray")],
    }

    first_result, rerun_result = (
        write_and_load_deliveries(
            warehouse, tmp_path / "deliveries", files, announced=(1, 2, 3, 10)
        )
        for _ in range(2)
    )

    assert raw_rows(warehouse) == [("01001", "First", 10, NOW)]
    assert (first_result.unreadable_dates, rerun_result.months) == (1, [])
    quarantined = values(
        warehouse.read(deliveries.FILE_QUARANTINE), "file_id", "position", "reasons"
    )
    assert quarantined == [(10, 2, "bad_number")]
    assert values(
        warehouse.read(deliveries.REJECTED_FILES),
        "file_id",
        "status",
        "missing_columns",
    ) == [
        (None, "bad_name", ""),
        (2, "missing_columns", "REPORT_DATE"),
        (3, "absent", None),
    ]


def test_empty_load_fails_but_is_audited_and_missing_file_loads_later(
    warehouse, tmp_path
):
    with pytest.raises(EmptyLoadError):
        write_and_load_deliveries(
            warehouse,
            tmp_path / "monday",
            {1: [HEADER[1:]], 2: [HEADER]},
            announced=(1, 2, 3),
        )
    write_and_load_deliveries(
        warehouse,
        tmp_path / "tuesday",
        {3: [HEADER, make_feed_line("2024-03-01")]},
        announced=(3, 4),
    )

    assert values(warehouse.latest().read(deliveries.REJECTED_FILES), "file_id") == [
        1,
        4,
    ]
    assert values(
        warehouse.latest().read(deliveries.DELIVERY_AUDIT),
        "file_id",
        "status",
        "table_rows",
    ) == [
        (1, "rejected", 0),
        (2, "empty", 0),
        (3, "loaded", 1),
        (4, "absent", 1),
    ]


@pytest.mark.parametrize("runs", [[(1, 2, 3)], [(1,), (2, 3), (1, 2, 3)]])
def test_combined_incremental_and_repeated_loads_give_same_result(spark, stored, runs):
    updates = [
        update(1, "2024-03-01", "new", 1, county_name=None, received_at=NOW),
        update(2, "2024-03-01", "new", 2),
        update(3, "2024-03-01", "new", 3),
        update(4, "2024-03-01", "new", 4, load_id=3, death_total=-1),
        update(5, "2024-03-01", "stored", 6, load_id=3, county_name="Renamed"),
    ]
    for load_ids in runs:
        ingest.load_updates(
            stored,
            make_updates_df(
                spark, *(row for row in updates if row["load_id"] in load_ids)
            ),
        )
    assert raw_rows(stored) == [
        ("new", None, 2, NOW),
        ("old", "Alder", 4, LOADED_AT),
        ("stored", "Alder", 6, LOADED_AT),
    ]
    assert values(stored.read(ingest.UPDATE_QUARANTINE), "update_id", "reasons") == [
        (4, "negative_total")
    ]


def test_small_load_writes_one_file_despite_many_shuffle_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "500")
    for setting in CACHE_SETTINGS:
        session.conf.unset(setting)
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    ingest.load_feed(
        warehouse,
        write_test_feed(
            tmp_path, *(make_feed_line("2024-03-01", str(fips)) for fips in range(200))
        ),
    )
    assert len(warehouse.read(RAW).inputFiles()) == 1


def test_invalid_row_rolls_back_only_its_own_load(spark, stored):
    updates = make_updates_df(
        spark,
        update(1, "2024-03-01", "lost", 1, load_id=1),
        update(2, "2024-03-01", "bad", 2, load_id=1, state_name=None),
        update(3, "2024-03-01", "stored", 3, load_id=2, state_name=None),
        update(4, "2024-03-01", "stored", 7, load_id=2),
        update(5, "2024-04-01", "new", 8, load_id=2),
        update(6, None, "new", 9, load_id=3),
    )
    assert load_all_or_nothing(stored, updates) == [
        day("2024-03-01"),
        day("2024-04-01"),
    ]
    assert load_all_or_nothing(stored, updates) == []
    assert values(stored.read(RAW), "county_fips", "positive_new_cases") == [
        ("new", 8),
        ("old", 4),
        ("stored", 7),
    ]
    assert values(stored.read(LOAD_LEDGER)) == [
        (1, "rolled_back", 2, 1, 0, 0),
        (2, "committed", 2, 0, 1, 1),
        (3, "empty", 0, 0, 0, 0),
    ]
