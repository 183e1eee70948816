"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`panelmill.queries.profiles`."""

from collections.abc import Iterable, Sequence
from itertools import combinations

from panelmill.queries.common_sql import FEED_CTES, REPORT_COLUMNS_SQL, null_if_missing
from panelmill.queries.profiles import FEED_CANDIDATE_KEYS, LINEITEM_CANDIDATE_KEYS
from panelmill.schema import FEED_HEADER

_FEED_COLUMNS = [*(name.lower() for name in FEED_HEADER), "country_name", "remark"]
_NORMALIZED_FEED = f"SELECT {', '.join(f'{null_if_missing(name)} AS {name}' for name in _FEED_COLUMNS)} FROM case_feed"

_COLUMN_PROFILES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_count,
               coalesce(100 * (count(*) - count({name})) / nullif(count(*), 0), 0) AS null_pct,
               count(DISTINCT {name}) AS unique_count, count(*) = count({name}) AS can_be_pk FROM cells"""
    for name in _FEED_COLUMNS
)


def _build_key_profiles_sql(
    relation: str, candidate_keys: Iterable[Sequence[str]]
) -> str:
    def build_profile_sql(columns: Sequence[str]) -> str:
        not_null = " AND ".join(f"{name} IS NOT NULL" for name in columns)
        key_tuple = f"row({', '.join(columns)})"
        return f"""
            SELECT '{"+".join(columns)}' AS candidate, count(*) FILTER (NOT ({not_null})) AS null_rows,
                   coalesce(100 * null_rows / nullif(count(*), 0), 0) AS null_pct,
                   count(DISTINCT {key_tuple}) AS distinct_tuples,
                   count(*) FILTER ({not_null}) - count(DISTINCT {key_tuple}) FILTER ({not_null}) AS duplicates
            FROM {relation}"""

    return f"""
        SELECT *, CASE WHEN duplicates > 0 THEN 'not_key' WHEN null_rows > 0 THEN 'key_after_filter' ELSE 'key' END
                      AS verdict
        FROM ({" UNION ALL ".join(map(build_profile_sql, candidate_keys))})"""


PROFILE_FEED_COLUMNS = f"WITH cells AS ({_NORMALIZED_FEED}) {_COLUMN_PROFILES}"

PROFILE_HEAD_SAMPLE = (
    f"WITH cells AS ({_NORMALIZED_FEED} ORDER BY line_no LIMIT 2000) {_COLUMN_PROFILES}"
)

PROFILE_FEED_KEYS = f"WITH cells AS ({_NORMALIZED_FEED}) {_build_key_profiles_sql('cells', FEED_CANDIDATE_KEYS)}"

PROFILE_LINEITEM_KEYS = _build_key_profiles_sql(
    "lineitem",
    [columns for columns in LINEITEM_CANDIDATE_KEYS if "l_batch" not in columns],
)

LOAD_KEY_DROP_IMPACT = f"""
SELECT count(*) AS total_rows, count(*) FILTER (report_date IS NULL OR county_fips_number IS NULL) AS dropped_rows,
       coalesce(100 * dropped_rows / nullif(total_rows, 0), 0) AS dropped_pct
FROM ({_NORMALIZED_FEED})
"""

_COLUMN_SETS = [
    columns
    for width in (1, 2, 3)
    for columns in combinations(REPORT_COLUMNS_SQL.split(", "), width)
]

DISCOVER_MINIMAL_KEYS = f"""
WITH found AS (
    SELECT *, string_split(candidate, '+') AS parts FROM ({_build_key_profiles_sql("raw_reports", _COLUMN_SETS)})
    WHERE duplicates = 0 AND null_rows < (SELECT count(*) FROM raw_reports))
SELECT candidate, len(parts)::INT AS width, null_rows, verdict FROM found k
WHERE NOT EXISTS (SELECT * FROM found s WHERE s.candidate <> k.candidate AND list_has_all(k.parts, s.parts))
"""

COUNTY_IDENTITY_GROUPS = f"""
WITH RECURSIVE {FEED_CTES},
sightings AS (SELECT DISTINCT county_fips, county_name, state_name FROM feed_text WHERE county_fips IS NOT NULL),
links AS (
    SELECT DISTINCT a.county_fips AS code, b.county_fips AS neighbour
    FROM sightings a JOIN sightings b USING (county_name, state_name)),
reach AS (
    SELECT county_fips, county_fips AS reached FROM sightings
    UNION SELECT county_fips, neighbour FROM reach JOIN links ON code = reached)
SELECT county_fips, min(reached) AS group_code, count(DISTINCT reached) AS group_size FROM reach GROUP BY county_fips
"""
