"""Forecast each county's new cases for the coming week."""

import logging

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from panelmill.execution import broadcast_if_small, materialize
from panelmill.functions.cleaning import clamp_to_zero, fill_count
from panelmill.models.backtest import (
    PREDICTION_DECIMALS,
    WEEK_DAYS,
    county_days,
    feature_vector,
    require_history,
    lag_weeks,
)

logger = logging.getLogger(__name__)


def forecast_cases(raw: DataFrame) -> DataFrame:
    """Return ``predicted_cases`` and ``actual_cases`` for the table's last seven days, training on earlier data.

    A single regression is fitted across all counties. It predicts next week's change on a log scale, so large and
    small counties contribute equally. Features include the county's recent weekly changes, the distribution of cases
    within its last week, and the mean change in its state, which is far less noisy than the county's.

    Raises :class:`NotEnoughHistoryError` if there are counties to forecast but no training data.
    """
    examples = _build_examples(raw)
    # A county that stops reporting carries no signal about the case trend and would bias every forecast downward.
    train_df = examples.filter("week >= 1 AND label IS NOT NULL")
    test_df = examples.filter("week = 0")
    if test_df.isEmpty():
        predictions = test_df.withColumn("prediction", F.lit(None).cast("double"))
    else:
        predictions = (
            LinearRegression(regParam=1e-3, solver="normal")
            .fit(require_history(train_df))
            .transform(test_df)
        )
    cases = clamp_to_zero(F.expm1(F.col("level") + F.col("prediction")))
    forecast = predictions.select(
        "county_fips",
        "last_week_cases",
        "actual_cases",
        F.round(cases, PREDICTION_DECIMALS).alias("predicted_cases"),
    )
    logger.info(
        "Mean absolute log error of the forecast: %s; of repeating last week: %s",
        *forecast_errors(forecast),
    )
    return forecast


def forecast_errors(forecast: DataFrame) -> Row:
    """Return the mean absolute error in ``ln(1 + cases)`` for the ``model`` and a naive last-week ``baseline``."""
    prediction_cols = {"model": "predicted_cases", "baseline": "last_week_cases"}
    errors = (
        F.avg(F.abs(F.log1p(column) - F.log1p("actual_cases"))).alias(name)
        for name, column in prediction_cols.items()
    )
    return forecast.agg(*errors).first()


def _aggregate_county_weeks(raw: DataFrame) -> DataFrame:
    """Aggregate by county and week into ``cases``, a log-scale ``level`` and within-week distribution features."""
    cases = clamp_to_zero("new_cases")
    return (
        county_days(raw)
        .groupBy("county_fips", "week")
        .agg(
            # Hash the state name, because aggregating a string would force a sort aggregate instead of a hash aggregate.
            F.min_by(F.xxhash64("state_name"), "age").alias("state"),
            F.sum(cases).alias("cases"),
            F.log1p(F.avg(cases) * WEEK_DAYS).alias("level"),
            # The mean of the logs is robust to a backlog reported on a single day.
            F.log1p(F.expm1(F.avg(F.log1p(cases))) * WEEK_DAYS).alias("typical_level"),
            F.log1p(F.avg(F.when(F.col("age") < 3, cases)) * WEEK_DAYS).alias(
                "closing_level"
            ),
            F.log(F.count("*") / WEEK_DAYS).alias("coverage"),
        )
        .withColumn("spikiness", F.col("level") - F.col("typical_level"))
        .withColumn("closing_lift", fill_count(F.col("closing_level") - F.col("level")))
    )


def _build_examples(raw: DataFrame) -> DataFrame:
    """Build ``features`` for each county-week up to the cutoff, with next week's log change as the ``label``."""

    def build_lag_diffs(column: str, max_lag: int) -> dict[str, Column]:
        lags = range(1, max_lag + 1)
        return {
            f"{column}_{lag}": fill_count(F.col(column) - lag_weeks(column, lag))
            for lag in lags
        }

    county_features = (
        build_lag_diffs("level", 3)
        | build_lag_diffs("spikiness", 2)
        | build_lag_diffs("closing_lift", 1)
    )
    state_features = build_lag_diffs("typical_level", 2)
    weekly_stats = _aggregate_county_weeks(raw).withColumns(
        county_features | state_features | {"next_cases": lag_weeks("cases", -1)}
    )
    weekly_stats = materialize(weekly_stats.filter("week >= 0"))
    state_means = weekly_stats.groupBy("state", "week").agg(
        *(F.avg(name).alias(name) for name in state_features)
    )
    feature_cols = [*county_features, *state_features, "closing_lift", "coverage"]
    return (
        weekly_stats.drop(*state_features)
        .join(broadcast_if_small(state_means), ["state", "week"])
        .select(
            "county_fips",
            "week",
            "level",
            feature_vector(*map(F.col, feature_cols), F.exp(-F.col("level"))),
            F.col("cases").alias("last_week_cases"),
            fill_count("next_cases").alias("actual_cases"),
            (F.log1p("next_cases") - F.col("level")).alias("label"),
        )
    )
