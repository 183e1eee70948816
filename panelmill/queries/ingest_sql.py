"""DuckDB SQL equivalents of the queries in :mod:`panelmill.queries.ingest`."""

from panelmill.queries.common_sql import (
    FEED_CTES,
    HAS_KEY,
    LOADED_UPDATES_CTES,
    NEGATIVE_TOTAL,
    NUMERIC_COLUMNS,
    REPORT_COLUMNS_SQL,
    rate_and_anomaly_sql,
    upsert_sql,
)
from panelmill.schema import VALUE_COLUMNS

INGEST_FEED = f"""
WITH {FEED_CTES},
versions AS (
    SELECT *, 0 AS version FROM raw_reports
    UNION ALL SELECT {REPORT_COLUMNS_SQL}, TIMESTAMP '2024-07-19 06:00:00', 1 FROM feed_loaded)
{upsert_sql("versions")}
"""

INGEST_ALL_OR_NOTHING = f"""
WITH survivors AS (
    SELECT *, state_name IS NULL OR {NEGATIVE_TOTAL} AS is_bad FROM report_updates WHERE {HAS_KEY}
    QUALIFY row_number() OVER (PARTITION BY load_id, report_date, county_fips ORDER BY update_id DESC) = 1),
committed AS (SELECT * FROM survivors WHERE load_id NOT IN (SELECT load_id FROM survivors WHERE is_bad)),
inserted AS (
    SELECT min(load_id) AS load_id FROM committed ANTI JOIN raw_reports USING (report_date, county_fips)
    GROUP BY report_date, county_fips),
loads AS (
    SELECT load_id,
           (SELECT count(*) FROM survivors s WHERE s.load_id = l.load_id) AS rows_submitted,
           (SELECT count(*) FROM survivors s WHERE s.load_id = l.load_id AND is_bad) AS violations,
           (SELECT count(*) FROM inserted i WHERE i.load_id = l.load_id) AS rows_inserted
    FROM (SELECT DISTINCT load_id FROM report_updates) l)
SELECT load_id,
       CASE WHEN rows_submitted = 0 THEN 'empty' WHEN violations > 0 THEN 'rolled_back' ELSE 'committed' END AS status,
       rows_submitted, violations, rows_inserted,
       CASE WHEN violations = 0 THEN rows_submitted - rows_inserted ELSE 0 END AS rows_updated
FROM loads
"""

RAW_UPSERT_LOADS = f"WITH {LOADED_UPDATES_CTES} SELECT * FROM updated_raw"

POST_LOAD_CHECK = f"""
WITH {LOADED_UPDATES_CTES}
SELECT (SELECT count(*) FROM loaded) AS rows_loaded, count(*) AS table_rows,
       count(*) FILTER (NOT ({HAS_KEY})) AS null_key_rows, min(report_date) AS min_date, max(report_date) AS max_date,
       EXISTS (SELECT * FROM loaded) AS passed
FROM updated_raw
"""

READ_FEED_TYPED = f"""
WITH {FEED_CTES}
SELECT line_no, {REPORT_COLUMNS_SQL}, bad_numbers + (date_text IS NOT NULL AND report_date IS NULL)::INT AS unreadable_cells
FROM feed
"""


def _quality_report_sql(relation: str, date_col: str, group_cols_sql: str = "") -> str:
    return f"""
    SELECT *, coalesce(50 * null_key_cells / nullif(total_rows, 0), 0) AS null_pct,
           coalesce(50 * negative_cells / nullif(total_rows, 0), 0) AS negative_pct,
           null_key_cells * 5 > total_rows AS null_warning, negative_cells * 10 > total_rows AS negative_warning
    FROM (
        SELECT {group_cols_sql} count(*) AS total_rows,
               2 * count(*) - count({date_col}) - count(county_fips) AS null_key_cells,
               count(*) FILTER (positive_new_cases < 0) + count(*) FILTER (death_new_count < 0) AS negative_cells,
               count(*) - count(DISTINCT ({date_col}, county_fips)) AS duplicate_rows
        FROM {relation} GROUP BY ALL)"""


FEED_QUALITY_REPORT = f"WITH {FEED_CTES} {_quality_report_sql('feed', 'date_text')}"

LOAD_QUALITY_REPORT = _quality_report_sql("report_updates", "report_date", "load_id,")

DEDUP_KEEP_LAST = f"""
WITH {FEED_CTES}
SELECT report_date, county_fips AS county_fips_number, max(line_no) AS line_no,
       last(positive_new_cases ORDER BY line_no) AS new_cases_text,
       count(*) AS versions, count(DISTINCT ({NUMERIC_COLUMNS})) > 1 AS conflicting
FROM feed_text WHERE {HAS_KEY} GROUP BY report_date, county_fips
"""

FEED_VIOLATIONS = f"""
WITH {FEED_CTES}
SELECT line_no, data_source,
       concat_ws(',', CASE WHEN date_text IS NULL THEN 'null_date' WHEN report_date IS NULL THEN 'bad_date' END,
                 CASE WHEN county_fips IS NULL THEN 'null_code' END, CASE WHEN state_name IS NULL THEN 'null_state' END,
                 CASE WHEN bad_numbers > 0 THEN 'bad_number' END,
                 CASE WHEN {NEGATIVE_TOTAL} THEN 'negative_total' END) AS reasons
FROM feed WHERE reasons <> ''
"""

_MEASURES_MATCH = " AND ".join(
    f"f.{col_name} IS NOT DISTINCT FROM r.{col_name}" for col_name in VALUE_COLUMNS
)

FEED_ROW_ACCOUNTING = f"""
WITH {FEED_CTES},
fates AS (
    SELECT coalesce(strftime(f.report_date, '%Y-%m'), 'none') AS report_month,
           CASE WHEN date_text IS NULL OR f.county_fips IS NULL THEN 'null_key'
                WHEN f.report_date IS NULL THEN 'bad_date'
                WHEN line_no < max(line_no) OVER (PARTITION BY f.report_date, f.county_fips) THEN 'superseded'
                WHEN refused THEN 'quarantined'
                WHEN r.county_fips IS NULL THEN 'inserted'
                WHEN {_MEASURES_MATCH} THEN 'unchanged'
                ELSE 'updated' END AS fate
    FROM feed f LEFT JOIN raw_reports r ON r.report_date = f.report_date AND r.county_fips = f.county_fips)
SELECT report_month, fate, count(*) AS row_count FROM fates GROUP BY ALL
"""

CONSTRAINT_REPORT = f"""
WITH updates AS ({rate_and_anomaly_sql("(SELECT DISTINCT * FROM report_updates)")}),
counts AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (report_date IS NULL) AS date_not_null,
           count(*) FILTER (county_fips IS NULL) AS code_not_null,
           count(*) FILTER (state_name IS NULL) AS state_not_null,
           count(*) FILTER ({HAS_KEY}) - count(DISTINCT (report_date, county_fips)) FILTER ({HAS_KEY}) AS unique_key,
           count(*) FILTER (positive_total < 0) AS cases_not_negative,
           count(*) FILTER (death_total < 0) AS deaths_not_negative,
           count(*) FILTER (case_fatality_rate NOT BETWEEN 0 AND 100) AS rate_range,
           count(*) FILTER (length(county_fips) > 16) AS code_length,
           count(*) FILTER (length(county_name) > 64) AS county_length,
           count(*) FILTER (length(state_name) > 32) AS state_length,
           count(*) FILTER (length(data_source) > 32) AS source_length
    FROM updates)
SELECT rule, checked_rows, violations, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule VALUE violations)
"""
