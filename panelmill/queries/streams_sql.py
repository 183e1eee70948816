"""DuckDB SQL that computes the final results of :mod:`panelmill.queries.streams` in one batch over all updates."""

from panelmill.queries.common_sql import (
    ANOMALY_REASON,
    HAS_KEY,
    LATEST_UPDATES_CTE,
    NEGATIVE_TOTAL,
    REPORT_COLUMNS_SQL,
    metric_layer_ctes,
    month,
    moving_average,
    staged_rows_sql,
    trend,
    upsert_sql,
)

_CURRENT_REPORTS = f"""
WITH {LATEST_UPDATES_CTE},
reports AS (
    SELECT report_date AS metric_date, county_fips, coalesce(state_name, 'Unknown') AS state_name,
           coalesce(positive_new_cases, 0)::BIGINT AS new_cases, coalesce(death_new_count, 0)::BIGINT AS new_deaths
    FROM latest_updates)"""

STREAM_RAW_UPSERT = f"""
WITH versions AS (
    SELECT *, NULL::BIGINT AS version FROM raw_reports
    UNION ALL SELECT {REPORT_COLUMNS_SQL}, received_at, update_id FROM report_updates
    WHERE {HAS_KEY} AND state_name IS NOT NULL AND NOT {NEGATIVE_TOTAL})
{upsert_sql("versions")}
"""


def _build_monthly_aggregate_sql(agg_expr: str, relation: str) -> str:
    return f"(SELECT coalesce({agg_expr}, 0)::BIGINT FROM {relation} WHERE {month('metric_date')} = month_start)"


STALE_MONTH_REFRESH = f"""
WITH streamed AS ({STREAM_RAW_UPSERT}),
staged_before AS ({staged_rows_sql("raw_reports")}),
{metric_layer_ctes("streamed")},
changed AS (SELECT * FROM streamed EXCEPT SELECT * FROM raw_reports)
SELECT month_start, month_start IN (SELECT {month("report_date")} FROM changed) AS rebuilt,
       {_build_monthly_aggregate_sql("sum(new_cases)", "staged_before")} AS cases_before,
       {_build_monthly_aggregate_sql("sum(new_cases)", "staged")} AS cases_after,
       {_build_monthly_aggregate_sql("count(*)", "states")} AS state_rows, {_build_monthly_aggregate_sql("count(*)", "counties")} AS county_rows,
       {_build_monthly_aggregate_sql("count(*) FILTER (cumulative_deaths > cumulative_cases)", "staged")} AS inconsistent_rows
FROM (SELECT DISTINCT {month("report_date")} AS month_start FROM streamed)
"""

STREAM_ANOMALY_ALERTS = f"""
SELECT DISTINCT update_id, received_at, report_date, county_fips, coalesce(state_name, 'Unknown') AS state_name,
       positive_total, death_total, {ANOMALY_REASON} AS reason
FROM report_updates WHERE {HAS_KEY} AND reason IS NOT NULL
"""

STREAM_QUALITY_WINDOWS = """
SELECT *, null_key_cells * 5 > total_rows AS null_warning, negative_cells * 10 > total_rows AS negative_warning
FROM (
    SELECT time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(hours_back) AS window_start,
           coalesce(data_source, 'Unknown') AS data_source, count(*) AS total_rows,
           2 * count(*) - count(report_date) - count(county_fips) AS null_key_cells,
           count(*) FILTER (positive_new_cases < 0) + count(*) FILTER (death_new_count < 0) AS negative_cells
    FROM (SELECT DISTINCT *, unnest([0, 6, 12, 18]) AS hours_back FROM report_updates)
    GROUP BY 1, 2)
"""

STREAM_STATE_TOTALS = f"""{_CURRENT_REPORTS}
SELECT metric_date, state_name, sum(new_cases)::BIGINT AS new_cases, sum(new_deaths)::BIGINT AS new_deaths,
       count(*) AS counties_count
FROM reports GROUP BY ALL
"""

STREAM_HOTSPOT_BOARD = f"""{_CURRENT_REPORTS}
SELECT * EXCLUDE (new_deaths), (rank() OVER (PARTITION BY metric_date ORDER BY new_cases DESC))::INT AS cases_rank
FROM reports QUALIFY cases_rank <= 100
"""

STREAM_COUNTY_TRENDS = f"""{_CURRENT_REPORTS}
SELECT county_fips, metric_date AS latest_date, new_cases, least(row_number() OVER series, 7)::INT AS frame_rows,
       {moving_average("new_cases")} AS cases_7day_avg, {trend("new_cases")} AS trend_direction
FROM reports WINDOW series AS (PARTITION BY county_fips ORDER BY metric_date)
QUALIFY lead(metric_date) OVER series IS NULL
"""

STREAM_DELIVERY_SPELLS = """
WITH arrivals AS (
    SELECT *, received_at >= lag(received_at) OVER (PARTITION BY county_fips ORDER BY received_at) + INTERVAL 36 HOUR
                  AS after_silence
    FROM (SELECT DISTINCT * FROM report_updates WHERE county_fips IS NOT NULL))
SELECT county_fips, min(received_at) AS first_received, max(received_at) AS last_received, count(*) AS updates,
       max(report_date) AS latest_report_date,
       max(received_at) + INTERVAL 36 HOUR <= (SELECT max(received_at) FROM arrivals) AS fell_silent
FROM (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY county_fips ORDER BY received_at) AS spell
      FROM arrivals)
GROUP BY county_fips, spell
"""
