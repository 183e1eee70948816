"""DuckDB SQL equivalents of the queries in :mod:`panelmill.queries.history`."""

from panelmill.queries.common_sql import (
    ANOMALY_REASON,
    HAS_KEY,
    IS_ANOMALY,
    METRIC_LAYER_CTES,
    NUMERIC_COLUMNS,
    growth_pct,
    month,
    moving_average,
    trend,
)

_LAST_DAY = "(SELECT max(report_date) FROM raw_reports)"
_RANKED_CASES = """
    SELECT *, (rank() OVER (PARTITION BY metric_date ORDER BY new_cases DESC))::INT AS cases_rank
    FROM (SELECT report_date AS metric_date, county_fips, coalesce(positive_new_cases, 0)::BIGINT AS new_cases
          FROM raw_reports)"""


def _date_series(start_date: str, end_date: str) -> str:
    return f"unnest(generate_series({start_date}, {end_date}, INTERVAL 1 DAY))::DATE"


def _closing_total(total_col: str) -> str:
    return f"greatest(last({total_col} ORDER BY report_date) FILTER ({total_col} IS NOT NULL), 0)"


COUNTY_TRENDS_CONTINUOUS = f"""
SELECT metric_date, county_fips, new_cases, {moving_average("new_cases")} AS cases_7day_avg,
       {growth_pct("new_cases")} AS growth_rate, {trend("new_cases")} AS trend_direction, cases_rank
FROM ({_RANKED_CASES}) WINDOW series AS (PARTITION BY county_fips ORDER BY metric_date)
"""

HOTSPOT_STREAKS = f"""
SELECT county_fips, min(metric_date) AS start_date, max(metric_date) AS end_date, count(*)::INT AS day_count,
       sum(new_cases)::BIGINT AS total_cases, max(new_cases) AS peak_cases,
       first(metric_date ORDER BY new_cases DESC, metric_date) AS peak_date, max(metric_date) = {_LAST_DAY} AS ongoing
FROM (SELECT *, metric_date - (row_number() OVER (PARTITION BY county_fips ORDER BY metric_date))::INT AS streak
      FROM ({_RANKED_CASES}) WHERE cases_rank <= 100)
GROUP BY county_fips, streak
"""

STATE_CALENDAR_AVERAGES = f"""
WITH calendar AS (
    SELECT state_name, {_date_series("min(report_date)", "max(report_date)")} AS report_date
    FROM raw_reports GROUP BY state_name),
days AS (
    SELECT state_name, report_date AS metric_date, count(county_fips) > 0 AS reported,
           coalesce(sum(positive_new_cases), 0)::BIGINT AS new_cases
    FROM calendar LEFT JOIN raw_reports USING (state_name, report_date) GROUP BY ALL),
weeks AS (
    SELECT *, (sum(new_cases) OVER seven)::BIGINT AS week_cases, (sum(reported::INT) OVER seven)::INT AS days_reported
    FROM days WINDOW seven AS (PARTITION BY state_name ORDER BY metric_date ROWS 6 PRECEDING))
SELECT w.*, w.week_cases / 7 AS daily_avg,
       CASE WHEN e.week_cases > 0 THEN 100 * (w.week_cases - e.week_cases) / e.week_cases END AS weekly_growth
FROM weeks w LEFT JOIN weeks e ON e.state_name = w.state_name AND e.metric_date = w.metric_date - 7
"""

WEEKLY_SUMMARY = f"""
WITH reports AS (SELECT *, date_trunc('week', report_date)::DATE AS week_start_date FROM raw_reports),
closings AS (
    SELECT week_start_date, state_name, sum(closing)::BIGINT AS closing_cases
    FROM (SELECT week_start_date, state_name, county_fips, {_closing_total("positive_total")} AS closing
          FROM reports GROUP BY ALL)
    GROUP BY ALL),
weeks AS (
    SELECT *, (rank() OVER (PARTITION BY week_start_date ORDER BY new_cases DESC))::INT AS cases_rank
    FROM (SELECT week_start_date, state_name, count(DISTINCT report_date)::INT AS days_reported,
                 coalesce(sum(positive_new_cases), 0)::BIGINT AS new_cases,
                 coalesce(sum(death_new_count), 0)::BIGINT AS new_deaths
          FROM reports GROUP BY ALL)
    JOIN closings USING (week_start_date, state_name))
SELECT w.*, CASE WHEN e.new_cases > 0 THEN 100 * (w.new_cases - e.new_cases) / e.new_cases END AS growth_rate,
       e.cases_rank - w.cases_rank AS rank_gain
FROM weeks w LEFT JOIN weeks e ON e.state_name = w.state_name AND e.week_start_date = w.week_start_date - 7
"""

_ROLLUP_AGGREGATES = """count(*) AS counties, sum(cases)::BIGINT AS new_cases, sum(deaths)::BIGINT AS new_deaths,
    sum(case_total)::BIGINT AS closing_cases, sum(death_total)::BIGINT AS closing_deaths FROM counties GROUP BY ALL"""

MONTHLY_HIERARCHY_ROLLUP = f"""
WITH counties AS (
    SELECT {month("report_date")} AS month_start, county_fips, last(state_name ORDER BY report_date) AS state_name,
           coalesce(sum(positive_new_cases), 0) AS cases, coalesce(sum(death_new_count), 0) AS deaths,
           {_closing_total("positive_total")} AS case_total, {_closing_total("death_total")} AS death_total
    FROM raw_reports GROUP BY 1, 2)
SELECT *, coalesce(100 * closing_deaths / nullif(closing_cases, 0), 0) AS pooled_rate
FROM (SELECT 'county' AS scope, month_start, county_fips AS entity, state_name, {_ROLLUP_AGGREGATES}
      UNION ALL SELECT 'state', month_start, state_name, state_name, {_ROLLUP_AGGREGATES}
      UNION ALL SELECT 'nation', month_start, 'all', NULL, {_ROLLUP_AGGREGATES})
"""

REPORTING_GAPS = f"""
WITH expected AS (
    SELECT county_fips, {_date_series("first_day", _LAST_DAY)} AS day
    FROM (SELECT county_fips, min(report_date) AS first_day FROM raw_reports GROUP BY ALL))
SELECT e.county_fips, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days, state_name,
       max(day) = {_LAST_DAY} AS still_open
FROM expected e ASOF JOIN raw_reports r ON r.county_fips = e.county_fips AND r.report_date <= e.day
WHERE report_date <> day GROUP BY e.county_fips, report_date, state_name
"""

DAILY_COMPLETENESS = f"""
WITH expected AS (
    SELECT county_fips, home, {_date_series("first_day", _LAST_DAY)} AS report_date
    FROM (SELECT county_fips, min(report_date) AS first_day, arg_min(state_name, report_date) AS home
          FROM raw_reports GROUP BY ALL)),
grid AS (
    SELECT home, report_date, ingested_at, positive_total,
           last_value(positive_total IGNORE NULLS) OVER (PARTITION BY county_fips ORDER BY report_date) AS carried
    FROM expected LEFT JOIN raw_reports USING (county_fips, report_date))
SELECT home AS state_name, report_date AS metric_date, count(*) AS expected_counties,
       count(ingested_at) AS reporting_counties, count(ingested_at) / count(*) AS completeness,
       coalesce(sum(positive_total), 0)::BIGINT AS reported_total, coalesce(sum(carried), 0)::BIGINT AS carried_total
FROM grid GROUP BY ALL
"""

COUNT_TOTAL_MISMATCHES = """
WITH measures AS (
    SELECT report_date, county_fips, 'cases' AS measure, positive_new_cases::BIGINT AS daily_count,
           positive_total::BIGINT AS total
    FROM raw_reports
    UNION ALL SELECT report_date, county_fips, 'deaths', death_new_count, death_total FROM raw_reports)
SELECT m.report_date, m.county_fips, m.measure, m.daily_count, m.total - p.total AS total_change,
       m.daily_count - (m.total - p.total) AS difference, m.total < p.total AS total_fell
FROM measures m
JOIN measures p ON p.county_fips = m.county_fips AND p.measure = m.measure AND p.report_date = m.report_date - 1
WHERE m.daily_count <> m.total - p.total
"""

ANOMALY_REVIEW_LIST = f"""
WITH judged AS (
    SELECT report_date, county_fips, state_name, positive_total, death_total, {ANOMALY_REASON} AS reason
    FROM raw_reports),
sound AS (SELECT * FROM judged WHERE reason IS NULL AND positive_total IS NOT NULL AND death_total IS NOT NULL)
SELECT a.*, s.report_date AS sound_date, s.positive_total AS sound_cases, s.death_total AS sound_deaths
FROM judged a ASOF LEFT JOIN sound s ON s.county_fips = a.county_fips AND s.report_date < a.report_date
WHERE a.reason IS NOT NULL
"""

SOURCE_QUALITY_TREND = f"""
WITH months AS (
    SELECT {month("report_date")} AS month_start, coalesce(data_source, 'Unknown') AS data_source,
           count(*) AS row_count, count(DISTINCT county_fips) AS counties,
           count(*) FILTER (list_count([{NUMERIC_COLUMNS}]) < 4) AS incomplete_rows,
           count(*) FILTER (positive_new_cases < 0 OR death_new_count < 0) AS corrections,
           100 * count(*) FILTER ({IS_ANOMALY}) / count(*) AS anomaly_pct
    FROM raw_reports GROUP BY 1, 2)
SELECT m.*, m.anomaly_pct > 10 AS high_anomaly_rate, p.anomaly_pct AS previous_anomaly_pct,
       p.counties AS previous_counties
FROM months m LEFT JOIN months p ON p.data_source = m.data_source AND p.month_start = m.month_start - INTERVAL 1 MONTH
"""

LOAD_DELAY_REPORT = f"""
SELECT state_name, month_start, n AS row_count, list_avg(delays) AS mean_delay,
       delays[(50 * n + 99) // 100] AS median_delay, delays[(90 * n + 99) // 100] AS p90_delay,
       delays[(99 * n + 99) // 100] AS p99_delay, delays[n] AS max_delay, after_month_end
FROM (SELECT state_name, {month("report_date")} AS month_start, count(*) AS n,
             list_sort(list((ingested_at::DATE - report_date)::INT)) AS delays,
             count(*) FILTER ({month("ingested_at")} > {month("report_date")}) AS after_month_end
      FROM raw_reports GROUP BY 1, 2)
"""


def _layer_totals_sql(relation: str, prefix: str) -> str:
    return f"(SELECT metric_date, count(*) AS {prefix}_n, sum(new_cases)::BIGINT AS {prefix}_sum FROM {relation} GROUP BY ALL)"


LAYER_RECONCILIATION = f"""
WITH {METRIC_LAYER_CTES}
SELECT metric_date AS report_date, raw_n AS raw_rows, coalesce(staged_n, 0) AS staged_rows,
       coalesce(hot_n, 0) AS hotspot_rows, raw_sum AS raw_cases, coalesce(staged_sum, 0) AS staged_cases,
       coalesce(hot_sum, 0) AS hotspot_cases, CASE WHEN staged_sum > 0 THEN hot_sum / staged_sum END AS hotspot_share
FROM {_layer_totals_sql(f"({_RANKED_CASES})", "raw")}
LEFT JOIN {_layer_totals_sql("staged", "staged")} USING (metric_date)
LEFT JOIN {_layer_totals_sql("counties", "hot")} USING (metric_date)
"""

REVISION_HISTORY = f"""
WITH versions AS (
    SELECT report_date, county_fips, NULL::BIGINT AS update_id, {NUMERIC_COLUMNS}, ingested_at AS valid_from FROM raw_reports
    UNION SELECT report_date, county_fips, update_id, {NUMERIC_COLUMNS}, received_at FROM report_updates WHERE {HAS_KEY}),
changes AS (
    SELECT * FROM versions WINDOW history AS (PARTITION BY report_date, county_fips ORDER BY update_id NULLS FIRST)
    QUALIFY [{NUMERIC_COLUMNS}] IS DISTINCT FROM lag([{NUMERIC_COLUMNS}]) OVER history)
SELECT report_date, county_fips, (row_number() OVER history)::INT AS version_no, {NUMERIC_COLUMNS}, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY report_date, county_fips ORDER BY update_id NULLS FIRST)
QUALIFY count(*) OVER (PARTITION BY report_date, county_fips) > 1
"""

NATIONAL_CASES_AS_KNOWN = f"""
WITH updates AS (SELECT *, received_at::DATE AS received_on FROM report_updates WHERE {HAS_KEY}),
versions AS (
    SELECT report_date, county_fips, positive_new_cases, update_id, received_on FROM updates
    UNION ALL SELECT report_date, county_fips, positive_new_cases, NULL, NULL FROM raw_reports),
known AS (
    SELECT * FROM (SELECT *, unnest((SELECT list(DISTINCT received_on) FROM updates)) AS known_on FROM versions)
    WHERE received_on IS NULL OR received_on <= known_on
    QUALIFY row_number() OVER (PARTITION BY known_on, report_date, county_fips ORDER BY update_id DESC NULLS LAST) = 1)
SELECT *, first_value(new_cases) OVER (PARTITION BY report_date ORDER BY known_on DESC) - new_cases AS still_to_come
FROM (SELECT known_on, report_date, count(*) AS counties_known,
             coalesce(sum(positive_new_cases), 0)::BIGINT AS new_cases
      FROM known GROUP BY ALL)
"""

BACKDATED_CORRECTIONS = f"""
WITH running AS (
    SELECT *, sum(new_cases) OVER (PARTITION BY county_fips ORDER BY metric_date) AS so_far FROM ({_RANKED_CASES})),
kept AS (
    SELECT *, greatest(min(so_far) OVER (PARTITION BY county_fips ORDER BY metric_date
                                         ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0) AS total
    FROM running)
SELECT metric_date, county_fips, new_cases,
       (total - lag(total, 1, 0) OVER (PARTITION BY county_fips ORDER BY metric_date))::BIGINT AS adjusted_cases
FROM kept
"""

COUNTY_NAME_HISTORY = """
SELECT county_fips, county_name, state_name, min(report_date) AS valid_from,
       lead(min(report_date)) OVER (PARTITION BY county_fips ORDER BY min(report_date)) AS valid_to
FROM (SELECT *, row_number() OVER (PARTITION BY county_fips ORDER BY report_date)
                - row_number() OVER (PARTITION BY county_fips, county_name, state_name ORDER BY report_date) AS period
      FROM raw_reports)
GROUP BY county_fips, county_name, state_name, period
"""
