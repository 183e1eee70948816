"""Pre-load data profiling: exact and approximate profiles, key discovery and entity resolution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelmill.operators import profiling, sketches
from panelmill.operators.selection import head_sample, normalize_nulls
from panelmill.plans import estimates
from panelmill.plans.identity import identity_groups
from panelmill.plans.intake import normalize_feed
from panelmill.queries.common import case_feed, create_empty_warehouse, raw_reports
from panelmill.schema import REPORT_COLUMNS
from panelmill.sources.inputs import read_input

HEAD_ROWS = 2000
LOAD_KEY = ("report_date", "county_fips_number")
# Column combinations that may uniquely identify a feed row.
FEED_CANDIDATE_KEYS = (
    LOAD_KEY,
    ("report_date", "province_state_name"),
    ("report_date", "county_name", "province_state_name"),
    ("report_date", "county_fips_number", "province_state_name"),
)
LINEITEM_CANDIDATE_KEYS = (
    ("l_orderkey",),
    ("l_orderkey", "l_linenumber"),
    ("l_orderkey", "l_partkey", "l_suppkey"),
    ("l_orderkey", "l_linenumber", "l_partkey", "l_shipdate"),
    ("l_orderkey", "l_batch"),
)


def _normalize_feed_lines(feed_df: DataFrame) -> DataFrame:
    return normalize_nulls(feed_df.drop("line_no"))


def _read_normalized_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalize_feed_lines(case_feed(spark, data_dir))


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and distinct values in each feed column."""
    return profiling.profile_columns(_read_normalized_feed(spark, data_dir))


def profile_head_sample(
    spark: SparkSession, data_dir: str, head_rows: int = HEAD_ROWS
) -> DataFrame:
    """Profile the feed's columns using only its first ``head_rows`` rows."""
    return profiling.profile_columns(
        _normalize_feed_lines(
            head_sample(case_feed(spark, data_dir), "line_no", head_rows)
        )
    )


def profile_feed_keys(
    spark: SparkSession,
    data_dir: str,
    candidate_keys: Sequence[profiling.CandidateKey] = FEED_CANDIDATE_KEYS,
) -> DataFrame:
    """Check each candidate key of the feed for uniqueness and count the rows with a null key column."""
    return profiling.profile_keys(
        _read_normalized_feed(spark, data_dir), candidate_keys
    )


def profile_lineitem_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the candidate keys of ``lineitem``, a typed table from another domain."""
    return profiling.profile_keys(
        read_input(spark, data_dir, "lineitem"), LINEITEM_CANDIDATE_KEYS
    )


def load_key_drop_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows that a load keyed on date and county FIPS code would drop for null keys."""
    return profiling.key_drop_impact(_read_normalized_feed(spark, data_dir), LOAD_KEY)


def discover_minimal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for all minimal keys of up to three report columns, without a predefined candidate list."""
    return profiling.find_minimal_keys(
        raw_reports(spark, data_dir).select(*REPORT_COLUMNS)
    )


def county_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the feed's county FIPS codes into connected components linked by shared names."""
    return identity_groups(normalize_feed(case_feed(spark, data_dir)))


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for each feed column and for the load key."""
    feed_df = _read_normalized_feed(spark, data_dir)
    return sketches.approx_distinct(
        feed_df, [*([name] for name in feed_df.columns), LOAD_KEY]
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with a frequency of at least 1% in a feed column, to detect placeholders and key skew."""
    return sketches.frequent_values(_read_normalized_feed(spark, data_dir))


def approx_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counties with new cases by state, month and overall, using only stored daily sketches."""
    warehouse = create_empty_warehouse(spark)
    warehouse.replace(
        estimates.COVERAGE_SKETCHES,
        estimates.coverage_sketches(raw_reports(spark, data_dir)),
    )
    return estimates.coverage_rollup(warehouse.read(estimates.COVERAGE_SKETCHES))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper tail of county fatality rates for each day."""
    return estimates.rate_quantiles(raw_reports(spark, data_dir))
