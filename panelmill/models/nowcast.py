"""Adjust the latest daily counts for late-arriving reports.

Reporting delays vary by county, so missing reports are estimated per county: the probability that a report this late
will still arrive, based on the county's history, times the county's baseline count.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.execution import materialize
from panelmill.functions.cleaning import clamp_to_zero
from panelmill.functions.dates import date_literal
from panelmill.operators.selection import drop_null_keys
from panelmill.operators.versions import keep_latest_per_key
from panelmill.schema import PRIMARY_KEY, SORT_KEY

logger = logging.getLogger(__name__)

MEASURES = {"cases": "positive_new_cases", "deaths": "death_new_count"}
NOWCAST_DAYS = 7
# Delays are estimated from this range of days before the as-of date, for which nearly all reports have arrived.
SETTLED_FROM_AGE, SETTLED_TO_AGE = 15, 70
# A county with no updates for this many days is assumed to have stopped reporting.
MAX_INACTIVE_DAYS = 21
BASELINE_REPORTS = 7


def nowcast(updates: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Return ``known_count`` and ``nowcast`` by state and ``measure`` for the seven days before each ``as_of`` date.

    Each as-of date uses only the updates received by the end of that day. Null and negative counts are treated as 0.
    """
    as_of = F.explode(F.array(*map(date_literal, as_of_dates)).cast("array<date>"))
    received = (
        select_valid_counts(updates)
        .withColumn("as_of", as_of)
        .filter("received_on <= as_of")
    )
    recent = received.withColumn("age", F.datediff("as_of", "report_date")).filter(
        f"age BETWEEN 1 AND {SETTLED_TO_AGE}"
    )
    known_reports = materialize(
        keep_latest_per_key(recent, [*SORT_KEY, "as_of"], "update_id")
    )

    key_cols = ["as_of", "state_name", "age"]
    date_spine = (
        received.select("as_of", "state_name")
        .distinct()
        .withColumn("age", F.explode(_nowcast_ages()))
    )
    counts = known_reports.filter(F.col("age") <= NOWCAST_DAYS).select(
        *key_cols, *MEASURES, F.lit(True).alias("is_known")
    )
    for df in (_estimate_missing_reports(known_reports), date_spine):
        counts = counts.unionByName(df, allowMissingColumns=True)
    by_measure = counts.fillna(0, list(MEASURES)).unpivot(
        [*key_cols, "is_known"], list(MEASURES), "measure", "count"
    )
    known_count = F.sum(
        F.when(F.col("is_known"), F.col("count")).otherwise(0).cast("long")
    )
    pending_count = F.sum(F.when(F.col("is_known"), 0).otherwise(F.col("count")))
    by_day = by_measure.groupBy(
        "as_of",
        "state_name",
        F.date_sub("as_of", "age").alias("report_date"),
        "measure",
    )
    return by_day.agg(
        known_count.alias("known_count"),
        (known_count + F.round(pending_count, 3)).alias("nowcast"),
    )


def backtest_nowcast(
    updates: DataFrame, live_date: date, holdout_dates: Sequence[date]
) -> DataFrame:
    """Run :func:`nowcast` for ``live_date`` and ``holdout_dates``, adding the ``final_count`` after all updates."""
    join_keys = ["state_name", "report_date", "measure"]
    latest_reports = keep_latest_per_key(
        select_valid_counts(updates), SORT_KEY, "update_id"
    )
    by_measure = latest_reports.unpivot(
        join_keys[:2], list(MEASURES), "measure", "count"
    )
    final_counts = by_measure.groupBy(join_keys).agg(
        F.sum("count").alias("final_count")
    )
    results = (
        nowcast(updates, [live_date, *holdout_dates])
        .join(final_counts, join_keys, "left")
        .fillna(0)
    )
    results = materialize(
        results.select("as_of", *join_keys, "known_count", "final_count", "nowcast")
    )
    errors = (
        F.sum(F.abs(F.col(column) - F.col("final_count")))
        for column in ("nowcast", "known_count")
    )
    for row in (
        results.filter(F.col("as_of") != date_literal(live_date))
        .groupBy("measure")
        .agg(*errors)
        .collect()
    ):
        logger.info(
            "Held-out absolute error in %s: %.0f for the nowcast, %d for the unscaled counts",
            *row,
        )
    return results


def select_valid_counts(updates: DataFrame) -> DataFrame:
    """Select case and death counts and the ``received_on`` date from updates with a non-null key and state."""
    counts = (
        clamp_to_zero(column).cast("long").alias(measure)
        for measure, column in MEASURES.items()
    )
    valid_df = drop_null_keys(updates, [*PRIMARY_KEY, "state_name"])
    return valid_df.select(
        "update_id",
        *PRIMARY_KEY,
        "state_name",
        F.to_date("received_at").alias("received_on"),
        *counts,
    )


def _nowcast_ages() -> Column:
    return F.sequence(F.lit(1), F.lit(NOWCAST_DAYS))


def _estimate_missing_reports(known_reports: DataFrame) -> DataFrame:
    """Return the expected counts of each county's missing reports. Assumes at most one report per county and day."""
    delay = F.datediff("received_on", "report_date").alias("delay")
    counties = known_reports.groupBy("as_of", "county_fips").agg(
        F.sort_array(
            F.collect_list(F.struct("age", delay, "state_name", *MEASURES))
        ).alias("reports"),
        F.max("received_on").alias("last_heard"),
    )
    active_counties = counties.filter(
        F.datediff("as_of", "last_heard") < MAX_INACTIVE_DAYS
    )
    missing_days = active_counties.withColumn(
        "age", F.explode(F.array_except(_nowcast_ages(), "reports.age"))
    )

    settled_reports = F.filter(
        "reports", lambda report: report["age"] >= SETTLED_FROM_AGE
    )
    n_never_received = F.greatest(
        F.array_max("reports.age") - SETTLED_FROM_AGE + 1, F.lit(0)
    ) - F.size(settled_reports)
    n_received_later = F.size(
        F.filter(settled_reports, lambda report: report["delay"] > F.col("age"))
    )
    arrival_probability = (n_received_later + 1) / (
        n_received_later + n_never_received + 1
    )
    expected_counts = (
        (arrival_probability * _baseline_count(measure)).alias(measure)
        for measure in MEASURES
    )
    return missing_days.select(
        "as_of",
        F.col("reports")[0]["state_name"].alias("state_name"),
        "age",
        *expected_counts,
    )


def _baseline_count(measure: str) -> Column:
    """Average a county's latest counts, capping the largest (a possible backlog) at ``2 * second_largest + 1``."""
    recent_counts = F.sort_array(
        F.slice(f"reports.{measure}", 1, BASELINE_REPORTS), asc=False
    )
    backlog = F.greatest(recent_counts[0] - 2 * F.get(recent_counts, 1) - 1, F.lit(0))
    return (
        F.aggregate(recent_counts, F.lit(0.0), lambda acc, count: acc + count) - backlog
    ) / F.size(recent_counts)
