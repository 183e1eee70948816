"""Helpers for building test inputs and comparing results. All places, sources and figures are synthetic."""

import csv
import io
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelmill.schema import FEED_HEADER, RAW_COLUMNS, UPDATE_COLUMNS, Table, to_ddl
from panelmill.sources.warehouse import Warehouse

LOADED_AT = datetime(2024, 4, 1, 6)
HEADER = list(FEED_HEADER)


def day(text: str, offset_days: int = 0) -> date:
    return date.fromisoformat(text) + timedelta(days=offset_days)


def make_report(
    reported_on: str | date | None,
    fips: str | None = "01001",
    cases: int | None = 1,
    **overrides,
) -> dict:
    """Build a valid raw report, then apply the column ``overrides``."""
    return {
        "report_date": (
            day(reported_on) if isinstance(reported_on, str) else reported_on
        ),
        "county_fips": fips,
        "county_name": "Alder",
        "state_name": "Norland",
        "positive_new_cases": cases,
        "positive_total": 100,
        "death_new_count": 0,
        "death_total": 1,
        "data_source": "Registry",
        "ingested_at": LOADED_AT,
    } | overrides


def update(
    update_id: int,
    reported_on: str | date | None,
    fips: str | None = "01001",
    cases: int | None = 1,
    **overrides,
) -> dict:
    """Build a valid update, by default in its own load and received ``update_id`` hours after the raw reports."""
    metadata = {
        "update_id": update_id,
        "load_id": update_id,
        "received_at": LOADED_AT + timedelta(hours=update_id),
    }
    return metadata | make_report(reported_on, fips, cases, **overrides)


def make_feed_line(
    reported_on: str, fips: str = "01001", cases: str = "1", **overrides: str
) -> list[str]:
    """Build the string fields of a valid feed line in :data:`HEADER` order, with ``overrides`` applied."""
    report = make_report(None, fips, cases, report_date=reported_on, **overrides)
    return [str(report[column]) for column in FEED_HEADER.values()]


def to_csv_text(
    records: Iterable[Sequence[str | None]], line_terminator: str = "\n"
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue()


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, using Arrow to avoid starting Python workers in each test."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_raw_df(spark: SparkSession, *reports: Mapping) -> DataFrame:
    return make_df(spark, to_ddl(RAW_COLUMNS), reports)


def make_updates_df(spark: SparkSession, *updates: Mapping) -> DataFrame:
    return make_df(spark, to_ddl(UPDATE_COLUMNS), updates)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect ``columns`` (all by default) as sorted tuples, or as scalars if exactly one column is given."""
    sorted_rows = sorted(
        map(tuple, (rows.select(*columns) if columns else rows).collect()),
        key=_nulls_first_sort_key,
    )
    return [value for (value,) in sorted_rows] if len(columns) == 1 else sorted_rows


def _nulls_first_sort_key(row: Iterable) -> list:
    return [(value is not None, value) for value in row]


@contextmanager
def stopped_at(table: Table) -> Iterator[None]:
    """Inject a failure right after the files of ``table`` are written, and assert that the block raises it."""
    original_write = Warehouse._write

    def write_then_fail(
        warehouse: Warehouse, target_table: Table, *args, **kwargs
    ) -> list[str]:
        folders = original_write(warehouse, target_table, *args, **kwargs)
        if target_table is table:
            raise RuntimeError("the job was stopped")
        return folders

    with patch.object(Warehouse, "_write", write_then_fail), pytest.raises(
        Exception, match="the job was stopped"
    ):
        yield


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


class StageMetrics(NamedTuple):
    shuffled_rows: int
    shuffled_bytes: int
    written_rows: int
    most_rows_read_by_a_task: int
    most_memory_of_a_task: int
    scanned_rows: int


@contextmanager
def stage_metrics(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with the metrics of each stage that ran in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = []
    tracker = spark.sparkContext.statusTracker()
    status_store = jvm_context.statusStore()
    job_group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group, "measured")
    try:
        yield metrics
    finally:
        jvm_context.clearJobGroup()
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = status_store.taskList(stage_id, 0, 2**20)
        optional_metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
        if task_metrics := [
            option.get() for option in optional_metrics if option.isDefined()
        ]:
            shuffled_rows = sum(
                task.shuffleWriteMetrics().recordsWritten() for task in task_metrics
            )
            shuffled_bytes = sum(
                task.shuffleWriteMetrics().bytesWritten() for task in task_metrics
            )
            written_rows = sum(
                task.outputMetrics().recordsWritten() for task in task_metrics
            )
            max_rows_read = max(
                task.inputMetrics().recordsRead()
                + task.shuffleReadMetrics().recordsRead()
                for task in task_metrics
            )
            scanned_rows = sum(
                task.inputMetrics().recordsRead() for task in task_metrics
            )
            metrics.append(
                StageMetrics(
                    shuffled_rows,
                    shuffled_bytes,
                    written_rows,
                    max_rows_read,
                    max(task.peakExecutionMemory() for task in task_metrics),
                    scanned_rows,
                )
            )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB, with each Parquet table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table | Sequence[Mapping]) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats with a 1e-9 tolerance."""
    if isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
        expected = expected.to_pylist()
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_columns = [
        name for name in actual.column_names if name not in float_columns
    ] + float_columns

    def sort_rows(rows: Iterable[Mapping]) -> list[Mapping]:
        return sorted(
            rows,
            key=lambda row: _nulls_first_sort_key(row[name] for name in sort_columns),
        )

    assert actual.num_rows == len(expected)
    for actual_row, expected_row in zip(
        sort_rows(actual.to_pylist()), sort_rows(expected)
    ):
        within_tolerance = {
            name: expected_row[name]
            for name in float_columns
            if _is_close(actual_row[name], expected_row[name])
        }
        assert actual_row | within_tolerance == expected_row


def _is_close(actual: float | None, expected: float | None) -> bool:
    return None not in (actual, expected) and math.isclose(
        actual, expected, rel_tol=1e-9, abs_tol=1e-9
    )
