"""Check the delivered CSV file queries against a file-by-file reference implementation using Python's ``csv``."""

import csv
import io
import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from panelmill.queries.ingest import (
    delivery_audit_trail,
    feed_file_check,
    ingest_csv_files,
)
from panelmill.queries.streams import stream_file_landing
from panelmill.schema import FEED_HEADER, VALUE_COLUMNS, NUMERIC_COLUMNS, TOTAL_COLUMNS
from tests.support import HEADER, assert_same_rows


@pytest.fixture(scope="module")
def deliveries(data_dir):
    return (
        pq.read_table(f"{data_dir}/feed_files.parquet").sort_by("file_id").to_pylist()
    )


def split(content):
    """Split CSV content into its header and data records."""
    records = [
        record
        for record in csv.reader(
            io.StringIO(content.removeprefix("\ufeff"), newline="")
        )
        if record
    ]
    return (records[0], records[1:]) if records else ([], [])


def parse_csv_rows(content):
    """Map CSV fields to columns by header name, or return ``None`` if a required column is missing."""
    header, records = split(content)
    if not set(HEADER) <= set(header):
        return None
    column_indices = {
        column: header.index(name) for name, column in FEED_HEADER.items()
    }
    return [
        {
            column: get_normalized_field(record, index)
            for column, index in column_indices.items()
        }
        for record in records
    ]


def get_normalized_field(record, index):
    return (
        record[index]
        if index < len(record) and record[index] not in ("", "NA", "N/A", "NULL", "NaN")
        else None
    )


def parse_date_or_none(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "")
            else None
        )
    except ValueError:
        return None


def parse_int_or_none(text):
    match = re.fullmatch(r"(-?[0-9]+)(\.0)?", text or "")
    return int(match[1]) if match and -(2**31) <= int(match[1]) < 2**31 else None


def filter_valid_keys(rows):
    parsed_rows = (
        row | {"report_date": parse_date_or_none(row["report_date"])}
        for row in rows or []
    )
    return [
        row
        for row in parsed_rows
        if row["report_date"] and row["county_fips"] is not None
    ]


def test_file_check_matches_reference(spark, data_dir, deliveries):
    def validate_file(content):
        if content is None:
            return {
                "status": "absent",
                "size_mib": None,
                "missing_columns": None,
                "extra_columns": None,
            }
        header, records = split(content)
        missing = [name for name in HEADER if name not in header]
        return {
            "status": "missing_columns" if missing else "ok" if records else "no_rows",
            "size_mib": len(content.encode()) / 2**20,
            "missing_columns": ",".join(missing),
            "extra_columns": sum(name not in HEADER for name in header),
        }

    expected = [
        {"file_id": file["file_id"], "file_name": file["file_name"]}
        | validate_file(file["content"])
        for file in deliveries
    ]
    assert_same_rows(feed_file_check(spark, data_dir).toArrow(), expected)


def load_sequentially(deliveries):
    """Upsert the files one at a time and return the resulting raw rows and per-file audit records."""
    table, audit = {}, []
    for file in deliveries:
        rows, loaded_count = parse_csv_rows(file["content"] or ""), 0
        latest_by_key = {
            (row["report_date"], row["county_fips"]): row
            for row in filter_valid_keys(rows)
        }
        for key, raw_row in latest_by_key.items():
            row = (
                raw_row
                | {name: parse_int_or_none(raw_row[name]) for name in NUMERIC_COLUMNS}
                | {"ingested_at": file["received_at"]}
            )
            has_parse_error = any(
                raw_row[name] is not None and row[name] is None
                for name in NUMERIC_COLUMNS
            )
            if (
                not has_parse_error
                and row["state_name"] is not None
                and all((row[name] or 0) >= 0 for name in TOTAL_COLUMNS)
            ):
                table[key] = table.get(key, row) | {
                    name: row[name] for name in VALUE_COLUMNS
                }
                loaded_count += 1
        failure_status = "absent" if file["content"] is None else "rejected"
        audit.append(
            {
                "file_id": file["file_id"],
                "status": (
                    failure_status
                    if rows is None
                    else "loaded" if loaded_count else "empty"
                ),
                "rows_loaded": loaded_count,
                "rows_quarantined": len(latest_by_key) - loaded_count,
                "table_rows": len(table),
                "min_date": min((day for day, _ in table), default=None),
                "max_date": max((day for day, _ in table), default=None),
            }
        )
    return list(table.values()), audit


def test_bulk_load_matches_sequential_load(spark, data_dir, deliveries):
    assert_same_rows(
        ingest_csv_files(spark, data_dir).toArrow(), load_sequentially(deliveries)[0]
    )


def test_audit_trail_of_two_loads_matches_sequential_load(spark, data_dir, deliveries):
    assert_same_rows(
        delivery_audit_trail(spark, data_dir).toArrow(),
        load_sequentially(deliveries)[1],
    )


def test_each_file_lands_exactly_once(spark, data_dir, deliveries):
    def summarize_file(content):
        rows = parse_csv_rows(content)
        dates = [row["report_date"] for row in filter_valid_keys(rows)]
        return {
            "accepted": rows is not None,
            "records": len(rows or []),
            "keyed_records": len(dates),
            "first_date": min(dates, default=None),
            "last_date": max(dates, default=None),
        }

    received_files = (file for file in deliveries if file["content"] is not None)
    expected = [
        {"file_id": file["file_id"]} | summarize_file(file["content"])
        for file in received_files
    ]
    assert_same_rows(stream_file_landing(spark, data_dir).toArrow(), expected)
