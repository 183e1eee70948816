"""DuckDB SQL equivalents of the queries in :mod:`panelmill.queries.metrics`."""

from panelmill.queries.common_sql import (
    FEED_CTES,
    LOADED_UPDATES_CTES,
    METRIC_LAYER_CTES,
    QUALITY_SCORE,
    metric_layer_ctes,
    month,
    moving_average,
    rounded_ratio,
    trend,
)
from panelmill.schema import LAYER_TABLES

NATIONAL_METRICS = f"WITH {METRIC_LAYER_CTES} SELECT * FROM nation"

STATE_METRICS = f"WITH {METRIC_LAYER_CTES} SELECT * FROM states"

COUNTY_METRICS = f"WITH {METRIC_LAYER_CTES} SELECT * FROM counties"

METRICS_MONTH_REFRESH = f"""
WITH {METRIC_LAYER_CTES}
SELECT * FROM (
    SELECT 'state' AS scope, metric_date, state_name AS entity,
           new_cases, new_deaths, case_fatality_rate, cases_7day_avg
    FROM states
    UNION ALL
    SELECT 'county', metric_date, county_fips, new_cases, new_deaths, case_fatality_rate, cases_7day_avg FROM counties
    UNION ALL
    SELECT 'nation', metric_date, 'all', new_cases_total, new_deaths_total, avg_case_fatality_rate, cases_7day_avg
    FROM nation)
WHERE {month("metric_date")} = DATE '2024-02-01'
"""

_IN_MONTH = f"WHERE {month('metric_date')} = month_start"

MONTHLY_CATCHUP_RESTART = f"""
WITH {METRIC_LAYER_CTES}
SELECT *, (SELECT count(*) FROM staged {_IN_MONTH}) AS staged_rows,
       (SELECT count(*) FROM nation {_IN_MONTH}) AS national_rows,
       (SELECT count(*) FROM states {_IN_MONTH}) AS state_rows,
       (SELECT count(*) FROM counties {_IN_MONTH}) AS county_rows,
       (SELECT coalesce(sum(new_cases), 0)::BIGINT FROM staged {_IN_MONTH}) AS new_cases
FROM (SELECT {month("execution_date")} AS month_start, count(*) AS runs, max(run_id) AS last_run_id
      FROM refresh_runs GROUP BY ALL)
"""

FEED_TO_DASHBOARD = f"""
WITH {FEED_CTES}, {metric_layer_ctes("feed_loaded")}
SELECT metric_date, state_name, new_cases, new_deaths, cases_7day_avg, cases_rank FROM states
WHERE state_name IN (
    SELECT state_name FROM states WHERE metric_date = (SELECT max(metric_date) FROM states)
    ORDER BY cases_rank, state_name LIMIT 10)
"""

CORRECTIONS_REFRESH = f"""
WITH {LOADED_UPDATES_CTES}
SELECT metric_date, state_name, b.new_cases AS cases_before, a.new_cases AS cases_after,
       b.cases_rank AS rank_before, a.cases_rank AS rank_after
FROM (WITH {METRIC_LAYER_CTES} SELECT * FROM states) b
FULL JOIN (WITH {metric_layer_ctes("updated_raw")} SELECT * FROM states) a USING (metric_date, state_name)
WHERE b.new_cases IS DISTINCT FROM a.new_cases OR b.cases_rank IS DISTINCT FROM a.cases_rank
"""

_LAYER_ROWS = [
    "(SELECT report_date AS metric_date FROM raw_reports)",
    "staged",
    "nation",
    "states",
    "counties",
]
_TABLE_SUMMARIES = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, $${table.description}$$ AS description,
               max(metric_date) AS latest_date, count(*) AS row_count FROM {relation}"""
    for table, relation in zip(LAYER_TABLES, _LAYER_ROWS, strict=True)
)

TABLE_INVENTORY = f"""
WITH {METRIC_LAYER_CTES}
SELECT *, ((SELECT max(report_date) FROM raw_reports) - latest_date)::INT AS days_behind_raw FROM ({_TABLE_SUMMARIES})
"""

_NON_ANOMALY_FILTER = "FILTER (NOT is_anomaly)"
_NON_ANOMALY_RATE = rounded_ratio(
    f"sum(round(100 * case_fatality_rate)::BIGINT) {_NON_ANOMALY_FILTER}",
    f"100 * nullif(count(*) {_NON_ANOMALY_FILTER}, 0)",
)

NATIONAL_WITHOUT_ANOMALIES = f"""
WITH {METRIC_LAYER_CTES}
SELECT *, {moving_average("new_cases_total")} AS cases_7day_avg
FROM (
    SELECT metric_date, count(*) FILTER (is_anomaly) AS excluded_rows, {QUALITY_SCORE} AS data_quality_score,
           coalesce(sum(new_cases) {_NON_ANOMALY_FILTER}, 0)::BIGINT AS new_cases_total,
           coalesce(sum(new_deaths) {_NON_ANOMALY_FILTER}, 0)::BIGINT AS new_deaths_total,
           coalesce(sum(cumulative_cases) {_NON_ANOMALY_FILTER}, 0)::BIGINT AS cumulative_cases,
           coalesce(sum(cumulative_deaths) {_NON_ANOMALY_FILTER}, 0)::BIGINT AS cumulative_deaths,
           {_NON_ANOMALY_RATE} AS avg_case_fatality_rate
    FROM staged GROUP BY metric_date)
WINDOW series AS (PARTITION BY {month("metric_date")} ORDER BY metric_date)
"""

EVENTS_PANEL_METRICS = f"""
SELECT *, {moving_average("event_count")} AS moving_avg, {trend("event_count")} AS trend_direction
FROM (SELECT ts::DATE AS metric_date, user_id, count(DISTINCT event_id) AS event_count
      FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL)
WINDOW series AS (PARTITION BY user_id, {month("metric_date")} ORDER BY metric_date)
QUALIFY rank() OVER (PARTITION BY metric_date ORDER BY event_count DESC) <= 100
"""
