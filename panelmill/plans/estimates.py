"""Approximate summaries of the raw reports, for when exact distinct counts and quantiles are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.operators.sketches import approx_quantiles, distinct_sketch
from panelmill.schema import Table

COVERAGE_SKETCHES = Table(
    "coverage_sketches",
    "Per state and day, a mergeable sketch of the counties with new cases",
    {
        "report_date": "date",
        "state_name": "string",
        "county_days": "bigint",
        "counties": "binary",
    },
    ("report_date", "state_name"),
    "report_date",
)


def coverage_sketches(raw_df: DataFrame) -> DataFrame:
    """Build the :data:`COVERAGE_SKETCHES` rows. Unlike distinct counts, sketches can be merged over any period."""
    by_state = raw_df.filter("positive_new_cases > 0").groupBy(
        "report_date", "state_name"
    )
    return by_state.agg(
        F.count("*").alias("county_days"),
        distinct_sketch("county_fips").alias("counties"),
    )


def coverage_rollup(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct counties with new cases per state and month, per state, per month and overall."""
    aggs = F.sum("county_days").alias("county_days"), F.hll_union_agg("counties").alias(
        "counties"
    )
    monthly_df = sketches_df.groupBy(
        "state_name", F.date_format("report_date", "yyyy-MM").alias("report_month")
    ).agg(*aggs)
    scope = F.lit(["state_month", "state", "month", "all"])[F.grouping_id()]
    cube_df = monthly_df.cube("state_name", "report_month").agg(
        scope.alias("scope"), *aggs
    )
    return cube_df.fillna("all").select(
        "scope",
        "state_name",
        "report_month",
        "county_days",
        F.hll_sketch_estimate("counties").alias("approx_counties"),
    )


def rate_quantiles(raw_df: DataFrame) -> DataFrame:
    """Compute the daily minimum, maximum, and approximate quartiles and p99 of unrounded county fatality rates."""
    rates_df = raw_df.filter(
        "positive_total > 0 AND death_total IS NOT NULL"
    ).withColumn("rate", F.col("death_total") * 100.0 / F.col("positive_total"))
    return rates_df.groupBy("report_date").agg(
        F.count("*").alias("counties"),
        F.min("rate").alias("min_rate"),
        *approx_quantiles(
            "rate", {"q1": 0.25, "median_rate": 0.5, "q3": 0.75, "p99": 0.99}
        ),
        F.max("rate").alias("max_rate"),
    )
