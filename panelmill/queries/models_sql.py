"""DuckDB SQL equivalents of the closed-form fits in :mod:`panelmill.queries.models`."""

from panelmill.models.reproduction import SERIAL_INTERVAL

COUNTY_GROWTH_FIT = """
SELECT county_fips, count(*)::INT AS points, exp(regr_slope(y, x)) AS daily_factor,
       exp(regr_intercept(y, x)) AS fitted_level, exp(regr_intercept(y, x) + 7 * regr_slope(y, x)) AS projected_level
FROM (SELECT county_fips, report_date - (SELECT max(report_date) FROM raw_reports) AS x,
             ln(1 + positive_new_cases::DOUBLE) AS y
      FROM raw_reports WHERE positive_new_cases >= 0)
WHERE x >= -27 GROUP BY county_fips HAVING count(*) >= 7
"""

DEATH_LAG_FIT = """
WITH days AS (
    SELECT state_name, report_date, coalesce(sum(positive_new_cases), 0) AS cases,
           coalesce(sum(death_new_count), 0) AS deaths
    FROM raw_reports GROUP BY ALL),
lags AS (
    SELECT d.state_name, (d.report_date - c.report_date)::INT AS lag_days, count(*)::INT AS pairs,
           corr(d.deaths, c.cases) AS correlation, regr_slope(d.deaths, c.cases) AS deaths_per_case
    FROM days d JOIN days c ON c.state_name = d.state_name AND d.report_date - c.report_date BETWEEN 0 AND 28
    GROUP BY 1, 2 HAVING count(*) >= 30 AND count(DISTINCT d.deaths) > 1 AND count(DISTINCT c.cases) > 1)
SELECT * FROM (SELECT * FROM lags QUALIFY correlation >= max(correlation) OVER (PARTITION BY state_name) - 1e-9)
QUALIFY row_number() OVER (PARTITION BY state_name ORDER BY lag_days) = 1
"""

_ITERATION_CTES = ", ".join(
    f"""levels_{iteration} AS MATERIALIZED (
            SELECT state_name, county_fips, coalesce(sum(cases) / nullif(sum(factor), 0), 0) AS level,
                   min(report_date) AS first_day, max(report_date) AS last_day
            FROM observations JOIN factors_{iteration - 1} USING (state_name, report_date) GROUP BY ALL),
        factors_{iteration} AS MATERIALIZED (
            SELECT state_name, report_date, coalesce(sum(cases) / nullif(sum(level), 0), 0) AS factor
            FROM observations JOIN levels_{iteration} USING (state_name, county_fips) GROUP BY ALL)"""
    for iteration in range(1, 11)
)

IMPUTE_MISSING_DAYS = f"""
WITH observations AS (
    SELECT state_name, county_fips, report_date, positive_new_cases AS cases
    FROM raw_reports WHERE positive_new_cases >= 0),
factors_0 AS (SELECT DISTINCT state_name, report_date, 1::DOUBLE AS factor FROM observations),
{_ITERATION_CTES}
SELECT state_name, county_fips, report_date, level * factor AS estimated_cases
FROM levels_10 JOIN factors_10 USING (state_name) ANTI JOIN observations USING (state_name, county_fips, report_date)
WHERE report_date BETWEEN first_day AND last_day
"""

STATE_REPRODUCTION_NUMBER = f"""
WITH reported AS (
    SELECT state_name, report_date, sum(greatest(positive_new_cases, 0)) AS cases FROM raw_reports GROUP BY ALL),
effects AS (
    SELECT state_name, report_date AS day, cases, 0 AS infectious FROM reported
    UNION ALL
    SELECT state_name, report_date + unnest(range(1, 15))::INT, 0, cases * unnest({list(SERIAL_INTERVAL)}::DOUBLE[])
    FROM reported),
calendar AS (
    SELECT state_name, min(report_date) + 20 AS first_estimate,
           unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS last_day
    FROM reported GROUP BY state_name),
windows AS (
    SELECT c.state_name, last_day AS metric_date, last_day >= first_estimate AS has_history,
           coalesce(sum(cases), 0)::BIGINT AS window_cases, 0.2 + coalesce(sum(infectious), 0) AS rate
    FROM calendar c LEFT JOIN effects e ON e.state_name = c.state_name AND day BETWEEN last_day - 6 AND last_day
    GROUP BY 1, 2, 3)
SELECT state_name, metric_date, window_cases,
       CASE WHEN has_history THEN (1 + window_cases) / rate END AS reproduction_number,
       CASE WHEN has_history THEN sqrt(1 + window_cases) / rate END AS standard_error,
       CASE WHEN NOT has_history THEN 'short_history' WHEN window_cases < 12 THEN 'few_cases' ELSE 'sound' END AS status
FROM windows
"""

POLICY_IMPACT_STUDY = """
WITH observed AS (
    SELECT county_fips, first(state_name) OVER (PARTITION BY county_fips ORDER BY report_date) AS state_name,
           floor((report_date - DATE '2024-01-15') / 7)::INT AS week_no, ln(1 + positive_new_cases::DOUBLE) AS y
    FROM raw_reports WHERE positive_new_cases >= 0),
levels AS (SELECT county_fips, state_name, week_no, avg(y) AS level FROM observed GROUP BY ALL),
states AS (
    SELECT l.week_no, l.state_name, avg(l.level - base.level) AS change
    FROM levels l JOIN levels base ON base.county_fips = l.county_fips AND base.week_no = -1 AND l.week_no <> -1
    GROUP BY ALL),
sides AS (
    SELECT week_no, state_name IN ('Kelmarra', 'Dunvessa', 'Tessomar', 'Évrasca') AS treated, count(*) AS n,
           avg(change) AS change, var_samp(change) AS variance
    FROM states GROUP BY ALL)
SELECT t.week_no, t.n AS treated_states, c.n AS control_states, exp(t.change - c.change) AS case_ratio,
       sqrt(t.variance / t.n + c.variance / c.n) AS log_std_error
FROM sides t JOIN sides c ON t.week_no = c.week_no AND t.treated AND NOT c.treated
"""

# Reproduces the nowcast output, except for the estimate itself.
KNOWN_AND_FINAL_COUNTS = """
WITH usable AS (
    SELECT *, received_at::DATE AS received_on FROM daily_loads
    WHERE report_date IS NOT NULL AND county_fips IS NOT NULL AND state_name IS NOT NULL),
days AS (SELECT max(received_on) - unnest([0, 20, 30, 40]) AS as_of FROM usable),
received AS (SELECT * FROM days JOIN usable ON received_on <= as_of),
sums AS (
    SELECT as_of, state_name, report_date, measure,
           sum(greatest(CASE measure WHEN 'cases' THEN positive_new_cases ELSE death_new_count END, 0))::BIGINT AS total
    FROM (SELECT * FROM received
          QUALIFY row_number() OVER (PARTITION BY as_of, report_date, county_fips ORDER BY update_id DESC) = 1),
         (VALUES ('cases'), ('deaths')) measures(measure)
    GROUP BY ALL),
cells AS (
    SELECT as_of, state_name, as_of - age::INT AS report_date, measure
    FROM (SELECT DISTINCT as_of, state_name FROM received), range(1, 8) ages(age),
         (VALUES ('cases'), ('deaths')) measures(measure)),
finals AS (SELECT * EXCLUDE (as_of) FROM sums WHERE as_of = (SELECT max(as_of) FROM days))
SELECT as_of, state_name, report_date, measure, coalesce(sums.total, 0) AS known_count,
       coalesce(finals.total, 0) AS final_count
FROM cells LEFT JOIN sums USING (as_of, state_name, report_date, measure)
LEFT JOIN finals USING (state_name, report_date, measure)
"""
