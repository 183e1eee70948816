"""Check the output column types of queries that have no reference SQL. The types must hold even for empty input."""

import pytest

from panelmill.queries import ingest, metrics, models, profiles, staging, streams

EXPECTED_COLUMN_TYPES = {
    ingest.ingest_csv_files: "date string string string int int int int string timestamp_ntz",
    ingest.delivery_audit_trail: "bigint string bigint bigint bigint date date",
    ingest.feed_file_check: "bigint string string double string int",
    staging.staging_month_refresh: (
        "bigint date string string string int int int int double boolean string timestamp_ntz timestamp_ntz"
    ),
    metrics.refresh_under_readers: f"string int date {'bigint ' * 12}boolean",
    profiles.approx_feed_profile: "string bigint bigint",
    profiles.approx_frequent_values: "string string bigint bigint",
    profiles.approx_coverage_rollup: "string string string bigint bigint",
    profiles.approx_rate_quantiles: "date bigint double double double double double double",
    models.county_case_forecast: "string bigint bigint double",
    models.hotspot_early_warning: "string boolean boolean double",
    models.county_curve_clusters: "string bigint int double",
    models.late_report_nowcast: "date string date string bigint bigint double",
    streams.stream_file_landing: "bigint boolean bigint bigint date date",
}


@pytest.mark.parametrize("query", EXPECTED_COLUMN_TYPES)
def test_column_types(spark, empty_tables, query):
    assert [
        dtype for _, dtype in query(spark, empty_tables).dtypes
    ] == EXPECTED_COLUMN_TYPES[query].split()
