"""Test month partitioning and snapshot isolation under successful, failed and conflicting writes."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from panelmill.errors import PublishConflictError
from panelmill.schema import Table
from panelmill.sources import warehouse as warehouse_module
from panelmill.sources.warehouse import Warehouse
from tests.support import make_df, get_physical_plan, stage_metrics, values

NOTES = Table(
    "notes", "A note per day", {"day": "date", "note": "string"}, ("day",), "day"
)
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def make_notes_df(spark, *rows):
    return make_df(spark, "day date, note string", rows)


def read_notes(warehouse):
    return values(warehouse.read(NOTES), "note")


@pytest.fixture
def filled(spark, warehouse):
    warehouse.replace(
        NOTES, make_notes_df(spark, (JANUARY, "january"), (FEBRUARY, "february"))
    )
    return warehouse


def test_unwritten_table_is_empty(warehouse):
    assert warehouse.read(NOTES).dtypes == list(NOTES.columns.items())
    assert read_notes(warehouse) == warehouse.months(NOTES) == []


def test_month_partitions_are_derived_from_data_for_any_year(spark, warehouse):
    days = [date.min, date(1582, 10, 10), date(2024, 2, 29), date.max]
    warehouse.replace(NOTES, make_notes_df(spark, *((day, "") for day in days)))
    assert warehouse.months(NOTES) == [day.replace(day=1) for day in days]
    assert values(warehouse.read(NOTES), "day") == days


def test_reading_one_month_prunes_other_partitions(filled):
    assert all(
        "month=2024-02-01" in path
        for path in filled.read(NOTES, [date(2024, 2, 15)]).inputFiles()
    )
    pruned_df = filled.read_partitioned(NOTES).filter("month = DATE '2024-02-01'")
    assert "PartitionFilters: [isnotnull(month" in get_physical_plan(pruned_df)


def test_empty_replace_clears_partition_without_rewriting_others(spark, filled):
    january_files = filled.read(NOTES, [JANUARY]).inputFiles()
    filled.replace(NOTES, make_notes_df(spark), [FEBRUARY])
    assert filled.latest().read(NOTES).inputFiles() == january_files


def test_upsert_rewrites_only_affected_partitions(spark, filled):
    january_files = filled.read(NOTES, [JANUARY]).inputFiles()
    filled.upsert(NOTES, make_notes_df(spark, (FEBRUARY, "revised"), (MARCH, "march")))
    assert read_notes(filled) == ["january", "march", "revised"]
    assert filled.read(NOTES, [JANUARY]).inputFiles() == january_files


@pytest.mark.parametrize(
    ("day", "complaint"), [(MARCH, "outside the months"), (None, "null day")]
)
def test_replace_rejects_rows_outside_target_partitions(spark, filled, day, complaint):
    with pytest.raises(ValueError, match=complaint):
        filled.replace(NOTES, make_notes_df(spark, (day, "stray")), [FEBRUARY])
    assert read_notes(filled.latest()) == ["february", "january"]


def test_reader_keeps_snapshot_and_does_not_see_uncommitted_writes(spark, filled):
    reader_before = filled.latest()
    with filled.one_release():
        filled.replace(NOTES, make_notes_df(spark, (JANUARY, "new")), [JANUARY])
        reader_during = filled.latest()
        filled.replace(NOTES, make_notes_df(spark, (FEBRUARY, "new")), [FEBRUARY])
    time_travel_reader = Warehouse(spark, filled.root, release=1)
    assert (
        read_notes(reader_before)
        == read_notes(reader_during)
        == read_notes(time_travel_reader)
        == ["february", "january"]
    )
    assert read_notes(filled.latest()) == ["new", "new"]


def test_failed_write_rolls_back_entire_release(spark, filled):
    failing_df = spark.range(1).select(
        F.lit(MARCH).alias("day"), F.raise_error("disk full").alias("note")
    )
    with pytest.raises(Exception, match="disk full"), filled.one_release():
        filled.replace(NOTES, make_notes_df(spark), [JANUARY])
        filled.append(NOTES, failing_df)
    assert read_notes(filled) == read_notes(filled.latest()) == ["february", "january"]


def test_stale_writer_raises_conflict_and_leaves_table_unchanged(spark, filled):
    stale_writer = filled.latest()
    filled.append(NOTES, make_notes_df(spark, (MARCH, "march")))
    with pytest.raises(PublishConflictError):
        stale_writer.replace(NOTES, make_notes_df(spark))
    assert read_notes(filled.latest()) == ["february", "january", "march"]


def test_small_appends_are_compacted_once_and_old_folders_are_superseded(
    spark, filled, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_APPENDED_FOLDERS", 1)
    files_after = {}
    for note in "abcd":
        filled.append(NOTES, make_notes_df(spark, (FEBRUARY, note)))
        files_after[note] = set(filled.read(NOTES).inputFiles())

    active_files = files_after["d"]
    superseded_folders = filled.superseded_folders(keep_releases=1)

    assert read_notes(filled) == [*"abcd", "february", "january"]
    assert files_after["b"] < active_files
    assert (len(active_files), len(superseded_folders)) == (4, 2)
    assert not any(
        folder in path for folder in superseded_folders for path in active_files
    )
    assert filled.superseded_folders(keep_releases=4) == []


def test_exchange_rewrites_only_affected_file_and_keeps_folder_active(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "ROWS_PER_FILE", 2)
    warehouse.replace(
        NOTES,
        make_notes_df(
            spark, *((JANUARY.replace(day=n), f"note {n}") for n in range(1, 7))
        ),
    )
    files_before = set(warehouse.read(NOTES).inputFiles())

    warehouse.exchange(
        NOTES,
        warehouse.read_located(NOTES).filter("note = 'note 3'"),
        make_notes_df(spark, (MARCH, "new")),
    )

    assert read_notes(warehouse.latest()) == [
        "new",
        *(f"note {n}" for n in (1, 2, 4, 5, 6)),
    ]
    assert len(files_before - set(warehouse.read(NOTES).inputFiles())) == 1
    assert (
        warehouse.months(NOTES) == [JANUARY, MARCH]
        and warehouse.superseded_folders(keep_releases=1) == []
    )


@pytest.mark.parametrize("max_broadcast_rows", [1000, 0])
def test_exchange_does_not_shuffle_unchanged_rows(
    spark, warehouse, monkeypatch, max_broadcast_rows
):
    for module in ("execution", "operators.versions"):
        monkeypatch.setattr(
            f"panelmill.{module}.MAX_BROADCAST_ROWS", max_broadcast_rows
        )
    table = Table(
        "counts",
        "A count per day and place",
        {"day": "date", "id": "bigint", "n": "int"},
        ("id",),
        "day",
    )
    warehouse.replace(
        table, spark.range(5000).withColumns({"day": F.lit(MARCH), "n": F.lit(0)})
    )
    old_rows_df = warehouse.read_located(table).filter("id < 10")
    with stage_metrics(spark) as stages:
        warehouse.exchange(table, old_rows_df, old_rows_df.withColumn("n", F.lit(1)))
    assert values(warehouse.read(table), "id", "n") == [
        (row_id, int(row_id < 10)) for row_id in range(5000)
    ]
    assert sum(stage.shuffled_rows for stage in stages) < 100


def test_large_single_file_partition_is_split_across_tasks(spark, warehouse):
    notes_df = spark.range(1_000_000, numPartitions=1).select(
        F.lit(JANUARY).alias("day"), F.col("id").alias("note")
    )
    warehouse.replace(NOTES, notes_df, gather=False)
    reader_session = spark.newSession()
    reader_session.conf.set("spark.sql.files.maxPartitionBytes", "512k")
    with stage_metrics(spark) as stages:
        assert (
            Warehouse(reader_session, warehouse.root).read(NOTES).count() == 1_000_000
        )
    assert max(stage.most_rows_read_by_a_task for stage in stages) <= 250_000
