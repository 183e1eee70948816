"""DuckDB SQL equivalents of the queries in :mod:`panelmill.queries.staging`."""

from panelmill.queries.common_sql import (
    HAS_KEY,
    METRIC_LAYER_CTES,
    month,
    rate_and_anomaly_sql,
)

# The month's staged rows, excluding the non-deterministic ``id`` and ``processed_at`` columns.
STAGED_MONTH = f"""
WITH {METRIC_LAYER_CTES}
SELECT report_date, s.county_fips, s.county_name, s.state_name, new_cases::INT AS positive_new_cases,
       cumulative_cases::INT AS positive_total, new_deaths::INT AS death_new_count,
       cumulative_deaths::INT AS death_total, case_fatality_rate, is_anomaly, data_source,
       ingested_at AS raw_ingested_at
FROM staged s JOIN raw_reports r ON r.report_date = s.metric_date AND r.county_fips = s.county_fips
WHERE {month("report_date")} = DATE '2024-02-01'
"""

STAGING_BACKFILL = f"""
WITH {METRIC_LAYER_CTES},
months AS (
    SELECT unnest(generate_series({month("min(report_date)")}, max(report_date), INTERVAL 1 MONTH))::DATE AS month_start
    FROM raw_reports),
sizes AS (
    SELECT month_start, count(report_date) AS raw_rows
    FROM months LEFT JOIN raw_reports ON {month("report_date")} = month_start GROUP BY month_start)
SELECT month_start, raw_rows, count(metric_date) AS staged_rows, raw_rows - count(metric_date) AS quarantined_rows,
       count(*) FILTER (is_anomaly) AS anomalies, coalesce(avg(case_fatality_rate), 0) AS avg_rate,
       coalesce(sum(new_cases), 0)::BIGINT AS new_cases, coalesce(sum(new_deaths), 0)::BIGINT AS new_deaths
FROM sizes LEFT JOIN staged ON {month("metric_date")} = month_start
GROUP BY month_start, raw_rows
"""

STAGING_QUARANTINE = f"""
SELECT report_date, county_fips, case_fatality_rate,
       concat_ws(',', CASE WHEN case_fatality_rate NOT BETWEEN 0 AND 100 THEN 'rate_range' END,
                 CASE WHEN length(county_fips) > 16 THEN 'code_length' END,
                 CASE WHEN length(county_name) > 64 THEN 'county_length' END,
                 CASE WHEN length(state_name) > 32 THEN 'state_length' END,
                 CASE WHEN length(data_source) > 32 THEN 'source_length' END) AS reasons
FROM ({rate_and_anomaly_sql("raw_reports")}) WHERE reasons <> ''
"""

STAGING_VALIDATION = f"""
WITH {METRIC_LAYER_CTES},
months AS (
    SELECT month_start, count(metric_date) AS total_rows, count(*) FILTER (is_anomaly) AS anomalies
    FROM (SELECT DISTINCT {month("execution_date")} AS month_start FROM refresh_runs)
    LEFT JOIN staged ON {month("metric_date")} = month_start GROUP BY month_start)
SELECT *, coalesce(100 * anomalies / nullif(total_rows, 0), 0) AS anomaly_pct,
       CASE WHEN total_rows = 0 THEN 'empty' WHEN anomalies * 10 > total_rows THEN 'high_anomaly_rate'
            ELSE 'none' END AS warning,
       (SELECT count(*) FROM staged WHERE cumulative_deaths > cumulative_cases) AS inconsistent_rows
FROM months
"""

REPAIR_UNCHECKED_ROWS = f"""
SELECT DISTINCT update_id, report_date, county_fips,
       coalesce(county_name, 'Unknown') AS county_name, coalesce(state_name, 'Unknown') AS state_name,
       coalesce(positive_new_cases, 0) AS positive_new_cases, greatest(positive_total, 0) AS positive_total,
       coalesce(death_new_count, 0) AS death_new_count, greatest(death_total, 0) AS death_total,
       data_source, case_fatality_rate, is_anomaly
FROM ({rate_and_anomaly_sql("report_updates")}) WHERE {HAS_KEY}
"""
