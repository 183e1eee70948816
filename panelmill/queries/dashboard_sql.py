"""DuckDB reference SQL for :mod:`panelmill.queries.dashboard`."""

from datetime import date

from panelmill.functions.dates import days_between
from panelmill.queries.common_sql import METRIC_LAYER_CTES

_IN_RANGE = "metric_date BETWEEN DATE '2023-12-15' AND DATE '2024-03-10'"
_STATE_COLUMNS = """metric_date, state_name, new_cases, new_deaths, cumulative_cases, cumulative_deaths,
    case_fatality_rate, cases_7day_avg, cases_rank"""

_DASHBOARD_CTES = f"""
WITH {METRIC_LAYER_CTES},
leaders AS (
    SELECT (row_number() OVER (ORDER BY cases_rank, state_name))::INT AS place, *
    FROM states WHERE metric_date = (SELECT max(metric_date) FROM staged) QUALIFY place <= 10),
selection AS (
    SELECT * FROM states
    WHERE {_IN_RANGE} AND state_name IN ('Orvanth', 'Kelmarra', 'Dunvessa', 'Tessomar', 'Brae''Lunor', 'Évrasca')),
snapshot AS (SELECT * FROM selection WHERE metric_date = (SELECT max(metric_date) FROM selection)),
hotspots AS (
    SELECT (row_number() OVER (ORDER BY new_cases DESC, county_fips))::INT AS place, *,
           chr(CASE trend_direction WHEN 'increasing' THEN 11014 WHEN 'decreasing' THEN 11015 ELSE 10145 END)
               || chr(65039) AS trend_symbol
    FROM counties WHERE metric_date = (SELECT max(metric_date) FROM staged))"""

DASHBOARD_OVERVIEW = f"""{_DASHBOARD_CTES}
SELECT min(metric_date) AS min_date, max(metric_date) AS max_date,
       max(metric_date) FILTER ({_IN_RANGE}) AS latest_date,
       arg_max(new_cases_total, metric_date) FILTER ({_IN_RANGE}) AS latest_cases,
       arg_max(new_deaths_total, metric_date) FILTER ({_IN_RANGE}) AS latest_deaths,
       arg_max(data_quality_score, metric_date) FILTER ({_IN_RANGE}) AS quality_score,
       (SELECT count(DISTINCT state_name) FROM states WHERE {_IN_RANGE}) AS states_reporting,
       (SELECT count(DISTINCT county_name) FROM counties WHERE {_IN_RANGE}) AS counties_tracked
FROM nation
"""

DASHBOARD_NATIONAL = f"""{_DASHBOARD_CTES}
SELECT metric_date, new_cases_total, new_deaths_total, cumulative_cases, cumulative_deaths, cases_7day_avg,
       deaths_7day_avg, cases_growth_rate, avg_case_fatality_rate, data_quality_score, counties_reporting,
       states_reporting,
       CASE WHEN cases_growth_rate > 10 THEN 'red' WHEN cases_growth_rate > 0 THEN 'orange' ELSE 'green' END
           AS growth_band
FROM nation WHERE {_IN_RANGE}
"""

DASHBOARD_STATES = f"""{_DASHBOARD_CTES}
SELECT {_STATE_COLUMNS} FROM states WHERE {_IN_RANGE} AND state_name IN (SELECT state_name FROM leaders)
"""

DASHBOARD_HOTSPOTS = f"""{_DASHBOARD_CTES}
SELECT place, county_fips, county_name, state_name, new_cases, cases_7day_avg, trend_direction, trend_symbol,
       case_fatality_rate, cumulative_cases, cumulative_deaths
FROM hotspots WHERE place <= 20
"""

NATIONAL_KPI_CARDS = f"""{_DASHBOARD_CTES}
SELECT metric_date, format('{{:,}}', new_cases_total) AS cases_text, format('{{:,}}', new_deaths_total) AS deaths_text,
       round(cases_growth_rate::DECIMAL(30, 2), 1) || '%' AS growth_text,
       printf('%.2f%%', avg_case_fatality_rate) AS rate_text, printf('%.1f%%', 100 * data_quality_score) AS quality_text
FROM nation WHERE {_IN_RANGE} ORDER BY metric_date DESC LIMIT 1
"""

NATIONAL_RECENT_TREND = f"""{_DASHBOARD_CTES}
SELECT metric_date, new_cases_total, cases_7day_avg FROM nation
WHERE metric_date >= (SELECT max(metric_date) - 30 FROM staged)
"""

TOP_STATES_LATEST = f"{_DASHBOARD_CTES} SELECT place, metric_date, state_name, new_cases, cases_rank FROM leaders"

STATE_CHOICES = f"""{_DASHBOARD_CTES}
SELECT state_name, (row_number() OVER (ORDER BY state_name))::INT AS place FROM staged GROUP BY state_name
"""

STATE_COMPARISON = f"{_DASHBOARD_CTES} SELECT {_STATE_COLUMNS} FROM selection"

LATEST_STATE_RANKINGS = f"""{_DASHBOARD_CTES}
SELECT (row_number() OVER (ORDER BY cases_rank, state_name))::INT AS place, metric_date, state_name, new_cases,
       cases_rank
FROM snapshot
"""

STATE_RATE_DISTRIBUTION = f"""{_DASHBOARD_CTES}
SELECT max(metric_date) AS metric_date, count(*) AS states, min(case_fatality_rate) AS min_rate,
       quantile_cont(case_fatality_rate, 0.25) AS q1, quantile_cont(case_fatality_rate, 0.5) AS median_rate,
       quantile_cont(case_fatality_rate, 0.75) AS q3, max(case_fatality_rate) AS max_rate
FROM snapshot
"""

STATE_SERIES_PIVOT = f"""{_DASHBOARD_CTES}
SELECT metric_date, measure,
       coalesce(max(figure) FILTER (state_name = 'Orvanth'), 0) AS orvanth,
       coalesce(max(figure) FILTER (state_name = 'Kelmarra'), 0) AS kelmarra,
       coalesce(max(figure) FILTER (state_name = 'Dunvessa'), 0) AS dunvessa,
       coalesce(max(figure) FILTER (state_name = 'Tessomar'), 0) AS tessomar
FROM (SELECT metric_date, state_name, 'new_cases' AS measure, new_cases::DOUBLE AS figure FROM states
      UNION ALL SELECT metric_date, state_name, 'cases_7day_avg', cases_7day_avg FROM states)
WHERE {_IN_RANGE} AND state_name IN ('Orvanth', 'Kelmarra', 'Dunvessa', 'Tessomar')
GROUP BY metric_date, measure
"""

_DAY_COLUMNS = ", ".join(
    f"max(new_cases) FILTER (metric_date = DATE '{day}') AS d_{day:%Y_%m_%d}"
    for day in days_between(date(2024, 2, 22), date(2024, 3, 6))
)

STATE_HEATMAP = f"""{_DASHBOARD_CTES}
SELECT state_name, {_DAY_COLUMNS} FROM states
WHERE metric_date BETWEEN DATE '2024-02-22' AND DATE '2024-03-06' GROUP BY state_name
"""

TOP_COUNTIES_LATEST = f"""{_DASHBOARD_CTES}
SELECT (row_number() OVER (ORDER BY cases_7day_avg DESC, county_fips))::INT AS place,
       county_fips, county_name, new_cases, cases_7day_avg
FROM hotspots ORDER BY 1 LIMIT 10
"""

HOTSPOTS_BY_TREND = f"""{_DASHBOARD_CTES}
SELECT * FROM (
    SELECT trend_direction, (row_number() OVER (PARTITION BY trend_direction ORDER BY place))::INT AS place,
           county_fips, state_name, new_cases, cases_7day_avg
    FROM hotspots)
WHERE place <= 20
"""

HOTSPOT_DETAIL_TABLE = f"""{_DASHBOARD_CTES}
SELECT county_name AS "County", state_name AS "State", new_cases AS "New Cases", cases_7day_avg AS "7-Day Avg",
       trend_symbol AS "Trend", case_fatality_rate AS "CFR %", cumulative_cases AS "Total Cases",
       cumulative_deaths AS "Total Deaths"
FROM hotspots WHERE place <= 20
"""

HOTSPOT_SUMMARY = f"""{_DASHBOARD_CTES}
SELECT count(*) AS counties, count(*) FILTER (trend_direction = 'increasing') AS increasing,
       count(*) FILTER (trend_direction = 'decreasing') AS decreasing, avg(case_fatality_rate) AS avg_rate
FROM hotspots WHERE place <= 20
"""

HOTSPOTS_BY_STATE = f"""{_DASHBOARD_CTES},
spread AS (SELECT state_name, count(*) AS hotspots FROM hotspots WHERE place <= 100 GROUP BY state_name)
SELECT *, hotspots / sum(hotspots) OVER (PARTITION BY ordering) AS share
FROM (SELECT 'name' AS ordering, (row_number() OVER (ORDER BY state_name))::INT AS place, * FROM spread
      UNION ALL SELECT 'count', (row_number() OVER (ORDER BY hotspots DESC, state_name))::INT, * FROM spread)
WHERE place <= 10
"""

HOTSPOT_TREND_SHARES = f"""{_DASHBOARD_CTES}
SELECT trend_direction, count(*) AS counties, count(*) / sum(count(*)) OVER () AS share,
       (row_number() OVER (ORDER BY count(*) DESC, trend_direction))::INT AS place
FROM hotspots WHERE hotspots.place <= 100 GROUP BY trend_direction
"""
