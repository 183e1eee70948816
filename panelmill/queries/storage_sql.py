"""DuckDB SQL equivalents of the queries in :mod:`panelmill.queries.storage`."""

from panelmill.queries.common_sql import (
    LATEST_UPDATES_CTE,
    REPORT_COLUMNS_SQL,
    month,
    staged_rows_sql,
)

WRITE_MONTH_PARTITIONS = f"""
SELECT strftime(report_date, '%Y_%m') AS partition_label, {month("report_date")} AS month_start,
       last_day(report_date) + 1 AS next_month_start, count(*) AS row_count, count(DISTINCT county_fips) AS counties,
       min(report_date) AS first_date, max(report_date) AS last_date
FROM raw_reports GROUP BY ALL
"""

_IS_REPLACED = f"{month('report_date')} IN (DATE '2023-11-01', DATE '2024-03-01')"

REPLACE_MONTH = f"""
WITH {LATEST_UPDATES_CTE}
SELECT {REPORT_COLUMNS_SQL} FROM raw_reports WHERE NOT {_IS_REPLACED}
UNION ALL SELECT {REPORT_COLUMNS_SQL} FROM latest_updates WHERE {_IS_REPLACED}
"""


def _build_hotspots_sql(relation: str) -> str:
    return f"""
    SELECT report_date AS metric_date, county_fips, coalesce(state_name, 'Unknown') AS state_name,
           coalesce(positive_new_cases, 0)::BIGINT AS new_cases, coalesce(death_new_count, 0)::BIGINT AS new_deaths
    FROM {relation}
    QUALIFY rank() OVER (PARTITION BY report_date ORDER BY coalesce(positive_new_cases, 0) DESC) <= 100"""


_CORRECTED = f"""{LATEST_UPDATES_CTE},
corrected AS (
    SELECT {REPORT_COLUMNS_SQL} FROM raw_reports ANTI JOIN latest_updates USING (report_date, county_fips)
    UNION ALL SELECT {REPORT_COLUMNS_SQL} FROM latest_updates)"""

METRICS_UPSERT = f"""
WITH {_CORRECTED},
earlier AS ({_build_hotspots_sql("raw_reports")}),
later AS ({_build_hotspots_sql("corrected")})
SELECT *, 'stale' AS outcome FROM earlier ANTI JOIN later USING (metric_date, county_fips)
UNION ALL SELECT *, 'replaced' FROM later SEMI JOIN earlier USING (metric_date, county_fips)
UNION ALL SELECT *, 'inserted' FROM later ANTI JOIN earlier USING (metric_date, county_fips)
"""

_SUMMED_COUNTS = """
    coalesce(sum(positive_new_cases), 0)::BIGINT AS new_cases,
    coalesce(sum(death_new_count), 0)::BIGINT AS new_deaths"""

DATABASE_EXPORT = f"""
SELECT report_date AS metric_date, state_name, {_SUMMED_COUNTS}, count(*) AS counties_count
FROM raw_reports GROUP BY ALL
"""

DATABASE_MONTH_UPSERT = f"""
WITH {_CORRECTED},
sent AS (
    SELECT report_date AS metric_date, coalesce(state_name, 'Unknown') AS state_name, {_SUMMED_COUNTS},
           count(*) AS counties_count
    FROM corrected WHERE {month("report_date")} = DATE '2024-03-01' GROUP BY ALL)
SELECT *, TIMESTAMP '2024-04-20 06:00:00' AS created_at FROM sent
UNION ALL
SELECT *, TIMESTAMP '2024-03-22 06:00:00' FROM ({DATABASE_EXPORT}) ANTI JOIN sent USING (metric_date, state_name)
"""

COUNTY_CHANGE_DRIVERS = f"""
SELECT *, week_cases - prior_cases AS county_change, (sum(county_change) OVER state)::BIGINT AS state_change,
       county_change / nullif(state_change, 0) AS change_share,
       (rank() OVER (state ORDER BY abs(county_change) DESC))::INT AS driver_rank
FROM (SELECT state_name, county_fips,
             coalesce(sum(new_cases) FILTER (metric_date >= DATE '2024-02-29'), 0)::BIGINT AS week_cases,
             coalesce(sum(new_cases) FILTER (metric_date < DATE '2024-02-29'), 0)::BIGINT AS prior_cases
      FROM ({staged_rows_sql("raw_reports")}) WHERE metric_date BETWEEN DATE '2024-02-22' AND DATE '2024-03-06' GROUP BY ALL)
WINDOW state AS (PARTITION BY state_name)
"""

PARAMETERISED_QUERY = f"""
SELECT state_name, county_fips, count(*) AS days_reported, {_SUMMED_COUNTS}, max(report_date) AS last_date
FROM raw_reports
WHERE report_date BETWEEN DATE '2023-12-15' AND DATE '2024-03-10' AND state_name IN ($$Brae'Lunor$$, $$x' OR '1'='1$$)
GROUP BY ALL
"""
