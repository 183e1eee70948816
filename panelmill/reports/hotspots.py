"""Hotspot page reports on a single-date snapshot of county metrics, usually the latest. FIPS code breaks ties."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.functions.display import TREND_SYMBOLS, map_labels
from panelmill.functions.series import TRENDS
from panelmill.operators.ranking import top_n_rows
from panelmill.operators.reshape import share_of_total
from panelmill.operators.selection import conform_columns
from panelmill.plans.metrics import HOTSPOT_RANKS

MIN_LIST_LENGTH = 10
DEFAULT_LIST_LENGTH = 20
# The columns of the detail table and their display names.
DISPLAY_NAMES = {
    "county_name": "County",
    "state_name": "State",
    "new_cases": "New Cases",
    "cases_7day_avg": "7-Day Avg",
    "trend_symbol": "Trend",
    "case_fatality_rate": "CFR %",
    "cumulative_cases": "Total Cases",
    "cumulative_deaths": "Total Deaths",
}


def filter_by_trend(counties_df: DataFrame, trend: str) -> DataFrame:
    """Filter counties by trend (case-insensitive). ``"All"`` disables the filter."""
    label = trend.lower()
    if label not in ("all", *TRENDS):
        raise ValueError(f"trend must be 'All' or one of {TRENDS}, not {trend!r}")
    return (
        counties_df
        if label == "all"
        else counties_df.filter(F.col("trend_direction") == label)
    )


def get_top_hotspots(
    snapshot_df: DataFrame,
    trend: str = "All",
    length: int = DEFAULT_LIST_LENGTH,
    per_trend: bool = False,
) -> DataFrame:
    """Return the top ``length`` hotspots by new cases, overall or within each trend if ``per_trend`` is set."""
    if not MIN_LIST_LENGTH <= length <= HOTSPOT_RANKS:
        raise ValueError(
            f"the list length must lie between {MIN_LIST_LENGTH} and {HOTSPOT_RANKS}"
        )
    filtered_df = filter_by_trend(snapshot_df, trend)
    partition_columns = ["trend_direction"] if per_trend else []
    return top_n_rows(
        filtered_df, [F.desc("new_cases"), "county_fips"], length, by=partition_columns
    ).select(
        "place",
        "county_fips",
        "county_name",
        "state_name",
        "new_cases",
        "cases_7day_avg",
        "trend_direction",
        map_labels(F.col("trend_direction"), TREND_SYMBOLS).alias("trend_symbol"),
        "case_fatality_rate",
        "cumulative_cases",
        "cumulative_deaths",
    )


def top_counties(snapshot_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the hotspots with the highest 7-day moving average of new cases."""
    metrics_df = snapshot_df.select(
        "county_fips", "county_name", "new_cases", "cases_7day_avg"
    )
    return top_n_rows(metrics_df, [F.desc("cases_7day_avg"), "county_fips"], limit)


def format_hotspot_table(hotspots_df: DataFrame) -> DataFrame:
    """Format the output of :func:`get_top_hotspots` for the detail table."""
    return conform_columns(hotspots_df.orderBy("place"), DISPLAY_NAMES)


def summarize_hotspots(hotspots_df: DataFrame) -> DataFrame:
    """Aggregate :func:`get_top_hotspots` output to total, increasing and decreasing counts and mean fatality rate."""
    return hotspots_df.agg(
        F.count("*").alias("counties"),
        *(
            F.count_if(F.col("trend_direction") == label).alias(label)
            for label in ("increasing", "decreasing")
        ),
        F.avg("case_fatality_rate").alias("avg_rate"),
    )


def count_hotspots_by_state(
    hotspots_df: DataFrame, ordering: Literal["name", "count"] = "name", limit: int = 10
) -> DataFrame:
    """Count :func:`get_top_hotspots` rows per state, keeping the first ``limit`` states by name or descending count."""
    sort_columns = {
        "name": ["state_name"],
        "count": [F.desc("hotspots"), "state_name"],
    }[ordering]
    counts_df = hotspots_df.groupBy("state_name").agg(F.count("*").alias("hotspots"))
    return share_of_total(
        top_n_rows(counts_df, sort_columns, limit), "hotspots"
    ).select(F.lit(ordering).alias("ordering"), "*")


def count_hotspots_by_trend(hotspots_df: DataFrame) -> DataFrame:
    """Count :func:`get_top_hotspots` rows per trend, ranked by descending count."""
    counts_df = hotspots_df.groupBy("trend_direction").agg(
        F.count("*").alias("counties")
    )
    ranked_df = top_n_rows(
        counts_df, [F.desc("counties"), "trend_direction"], len(TRENDS)
    )
    return share_of_total(ranked_df, "counties").select(
        "trend_direction", "counties", "share", "place"
    )
