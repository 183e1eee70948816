"""DuckDB SQL fragments shared by the reference queries.

The SQL is deliberately simple and omits the Spark jobs' scalability optimizations, so that it serves as an
independent check on their results.
"""

from panelmill.schema import FEED_HEADER


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio of integers, rounded half away from zero to two decimal places."""
    n = f"({numerator})::HUGEINT"
    d = f"({denominator})::HUGEINT"
    return f"((sign({n}) * ((200 * abs({n}) + {d}) // (2 * {d})))::DOUBLE / 100)"


def null_if_missing(column: str) -> str:
    return f"(CASE WHEN {column} NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN {column} END)"


def parse_integer(column: str) -> str:
    integer_part = f"try_cast(split_part({column}, '.', 1) AS INTEGER)"
    return f"(CASE WHEN regexp_full_match({column}, '-?[0-9]+([.]0)?') THEN {integer_part} END)"


def month(date_column: str) -> str:
    return f"date_trunc('month', {date_column})::DATE"


def moving_average(column: str) -> str:
    """Build SQL for a rounded 7-row moving average over the named window ``series``."""
    frame = "OVER (series ROWS 6 PRECEDING)"
    return rounded_ratio(f"sum({column}) {frame}", f"count(*) {frame}")


def growth_pct(column: str) -> str:
    previous = f"lag({column}) OVER series"
    return f"CASE WHEN {previous} > 0 THEN {rounded_ratio(f'100 * ({column} - {previous})', previous)} ELSE 0 END"


def trend(column: str) -> str:
    recent = f"avg({column}) OVER (series ROWS 2 PRECEDING)"
    prior = f"avg({column}) OVER (series ROWS BETWEEN 6 PRECEDING AND 3 PRECEDING)"
    return f"CASE WHEN {recent} > {prior} THEN 'increasing' WHEN {recent} < {prior} THEN 'decreasing' ELSE 'stable' END"


def typed_rows_sql(source_table: str) -> str:
    """Build SQL that casts string input to typed columns and adds ``date_text``, ``bad_numbers`` and ``refused``."""
    columns = NUMERIC_COLUMNS.split(", ")
    return f"""
        SELECT *, bad_numbers > 0 OR state_name IS NULL OR {NEGATIVE_TOTAL} AS refused
        FROM (
            SELECT * REPLACE (
                       CASE WHEN regexp_full_match(report_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                            AND report_date >= '0001' THEN try_cast(report_date AS DATE) END AS report_date,
                       {", ".join(f"{parse_integer(name)} AS {name}" for name in columns)}),
                   report_date AS date_text,
                   {" + ".join(f"({name} IS NOT NULL AND {parse_integer(name)} IS NULL)::INT" for name in columns)}
                       AS bad_numbers
            FROM {source_table})"""


def rate_and_anomaly_sql(raw_table: str) -> str:
    """Build SQL that adds the fatality rate and anomaly flag to the rows of ``raw_table``."""
    rate = rounded_ratio("100 * coalesce(death_total, 0)::BIGINT", "positive_total")
    return f"""
        SELECT *, CASE WHEN positive_total > 0 THEN {rate} ELSE 0 END AS case_fatality_rate, {IS_ANOMALY} AS is_anomaly
        FROM {raw_table}"""


def staged_rows_sql(raw_table: str) -> str:
    """Build SQL for the cleaned rows that pass the staging rules, using the metric tables' column names."""
    return f"""
        SELECT report_date AS metric_date, county_fips, coalesce(county_name, 'Unknown') AS county_name, state_name,
               coalesce(positive_new_cases, 0)::BIGINT AS new_cases, coalesce(death_new_count, 0)::BIGINT AS new_deaths,
               greatest(positive_total, 0)::BIGINT AS cumulative_cases,
               greatest(death_total, 0)::BIGINT AS cumulative_deaths,
               case_fatality_rate, is_anomaly
        FROM ({rate_and_anomaly_sql(raw_table)})
        WHERE case_fatality_rate BETWEEN 0 AND 100 AND length(county_fips) <= 16 AND length(state_name) <= 32
          AND coalesce(length(county_name), 0) <= 64 AND coalesce(length(data_source), 0) <= 32"""


def metric_layer_ctes(raw_table: str) -> str:
    """Build the ``staged``, ``nation``, ``states`` and ``counties`` CTEs from ``raw_table``."""
    return f"""
    staged AS ({staged_rows_sql(raw_table)}),
    nation AS (
        SELECT metric_date, new_cases AS new_cases_total, new_deaths AS new_deaths_total,
               cumulative_cases, cumulative_deaths, case_fatality_rate AS avg_case_fatality_rate,
               {moving_average("new_cases")} AS cases_7day_avg, {moving_average("new_deaths")} AS deaths_7day_avg,
               {growth_pct("new_cases")} AS cases_growth_rate, {growth_pct("new_deaths")} AS deaths_growth_rate,
               counties_reporting, states_reporting, data_quality_score
        FROM (SELECT metric_date, {_SUMS}, count(DISTINCT county_fips) AS counties_reporting,
                     count(DISTINCT state_name) AS states_reporting, {QUALITY_SCORE} AS data_quality_score
              FROM staged GROUP BY metric_date)
        WINDOW series AS (PARTITION BY {month("metric_date")} ORDER BY metric_date)),
    states AS (
        SELECT * EXCLUDE (counties_count),
               {moving_average("new_cases")} AS cases_7day_avg, {moving_average("new_deaths")} AS deaths_7day_avg,
               (rank() OVER (PARTITION BY metric_date ORDER BY new_cases DESC))::INT AS cases_rank,
               (rank() OVER (PARTITION BY metric_date ORDER BY new_deaths DESC))::INT AS deaths_rank,
               counties_count
        FROM (SELECT metric_date, state_name, {_SUMS}, count(DISTINCT county_fips) AS counties_count
              FROM staged GROUP BY metric_date, state_name)
        WINDOW series AS (PARTITION BY state_name, {month("metric_date")} ORDER BY metric_date)),
    counties AS (
        SELECT metric_date, state_name, county_name, county_fips, new_cases, new_deaths, cumulative_cases,
               cumulative_deaths, case_fatality_rate,
               {moving_average("new_cases")} AS cases_7day_avg, {trend("new_cases")} AS trend_direction
        FROM staged
        WINDOW series AS (PARTITION BY county_fips, {month("metric_date")} ORDER BY metric_date)
        QUALIFY rank() OVER (PARTITION BY metric_date ORDER BY new_cases DESC) <= 100)"""


def upsert_sql(versions: str) -> str:
    """Build SQL that merges ``versions`` into one raw row per key.

    Names and ingestion time come from the lowest ``version``; counts and data source come from the highest.
    """
    is_first = "row_number() OVER (PARTITION BY report_date, county_fips ORDER BY version NULLS FIRST) = 1"
    is_latest = "row_number() OVER (PARTITION BY report_date, county_fips ORDER BY version DESC NULLS LAST) = 1"
    return f"""
        SELECT {REPORT_COLUMNS_SQL}, ingested_at
        FROM (SELECT report_date, county_fips, county_name, state_name, ingested_at FROM {versions} QUALIFY {is_first})
        JOIN (SELECT report_date, county_fips, {NUMERIC_COLUMNS}, data_source FROM {versions} QUALIFY {is_latest})
        USING (report_date, county_fips)"""


NUMERIC_COLUMNS = "positive_new_cases, positive_total, death_new_count, death_total"
REPORT_COLUMNS_SQL = (
    f"report_date, county_fips, county_name, state_name, {NUMERIC_COLUMNS}, data_source"
)
HAS_KEY = "report_date IS NOT NULL AND county_fips IS NOT NULL"
NEGATIVE_TOTAL = "coalesce(positive_total < 0 OR death_total < 0, false)"
IS_ANOMALY = "coalesce(positive_total < 0 OR death_total < 0 OR 2 * death_total::BIGINT > positive_total, false)"
ANOMALY_REASON = """
    CASE WHEN positive_total < death_total THEN 'deaths_exceed_cases'
         WHEN positive_total > 0 AND 2 * death_total::BIGINT > positive_total THEN 'rate_over_half'
         WHEN positive_total < 0 OR death_total < 0 THEN 'negative_total' END"""
QUALITY_SCORE = rounded_ratio("count(*) FILTER (NOT is_anomaly)", "count(*)")
_SUMS = f"""
    sum(new_cases)::BIGINT AS new_cases, sum(new_deaths)::BIGINT AS new_deaths,
    sum(cumulative_cases)::BIGINT AS cumulative_cases, sum(cumulative_deaths)::BIGINT AS cumulative_deaths,
    {rounded_ratio("sum(round(100 * case_fatality_rate)::BIGINT)", "100 * count(*)")} AS case_fatality_rate"""

METRIC_LAYER_CTES = metric_layer_ctes("raw_reports")

FEED_CTES = f"""
    feed_text AS (
        SELECT line_no, {", ".join(f"{null_if_missing(header)} AS {column}" for header, column in FEED_HEADER.items())}
        FROM case_feed),
    feed AS ({typed_rows_sql("feed_text")}),
    feed_loaded AS (
        SELECT * FROM feed WHERE {HAS_KEY}
        QUALIFY row_number() OVER (PARTITION BY report_date, county_fips ORDER BY line_no DESC) = 1 AND NOT refused)"""

LOADED_UPDATES_CTES = f"""
    loaded AS (
        SELECT * FROM report_updates WHERE {HAS_KEY}
        QUALIFY row_number() OVER (PARTITION BY load_id, report_date, county_fips ORDER BY update_id DESC) = 1
            AND state_name IS NOT NULL AND NOT {NEGATIVE_TOTAL}),
    versions AS (
        SELECT *, NULL::BIGINT AS version FROM raw_reports
        UNION ALL SELECT {REPORT_COLUMNS_SQL}, received_at, load_id FROM loaded),
    updated_raw AS ({upsert_sql("versions")})"""

LATEST_UPDATES_CTE = f"""
    latest_updates AS (
        SELECT * FROM report_updates WHERE {HAS_KEY}
        QUALIFY row_number() OVER (PARTITION BY report_date, county_fips ORDER BY update_id DESC) = 1)"""
