"""Predict which counties will be hotspots within a week."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.execution import materialize
from panelmill.functions.cleaning import clamp_to_zero, fill_count
from panelmill.models.backtest import (
    PREDICTION_DECIMALS,
    county_days,
    feature_vector,
    require_history,
    lag_weeks,
)
from panelmill.operators.ranking import daily_cutoffs, join_cutoffs
from panelmill.plans.metrics import HOTSPOT_RANKS

logger = logging.getLogger(__name__)


def hotspot_risk(raw: DataFrame, k: int = HOTSPOT_RANKS) -> DataFrame:
    """Predict each county's ``risk`` of a daily top-``k`` rank in the table's last week, training on earlier data.

    ``hotspot_now`` is the status on the cutoff date and ``hotspot_soon`` is the observed outcome. Case counts are
    normalised by each day's top-``k`` threshold, so the model generalises from one wave to the next.

    Raises :class:`NotEnoughHistoryError` if there are counties to score but no training data.
    """
    examples = materialize(_build_examples(raw, k))
    train_df = examples.filter("week >= 1")
    test_df = examples.filter("week = 0")
    if test_df.isEmpty():
        scored = test_df.withColumn("risk", F.lit(None).cast("double"))
    else:
        model = LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-4).fit(
            require_history(train_df)
        )
        scored = model.transform(test_df).withColumn(
            "risk", vector_to_array(F.col("probability"))[1]
        )
    risk = F.round("risk", PREDICTION_DECIMALS).alias("risk")
    predictions = scored.select("county_fips", "hotspot_now", "hotspot_soon", risk)
    logger.info("Held-out area under the ROC curve: %s", held_out_auc(predictions))
    return predictions


def held_out_auc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC for counties that are not currently hotspots, or ``None`` unless both classes are present."""
    non_hotspots = predictions.filter(~F.col("hotspot_now")).withColumn(
        "label", F.col("hotspot_soon").cast("double")
    )
    if non_hotspots.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(non_hotspots)


def _build_examples(raw: DataFrame, k: int) -> DataFrame:
    """Build ``features`` and ``label`` for each county-week up to the cutoff that has a report on its last day."""
    daily_cases = county_days(raw)
    daily_cases = join_cutoffs(
        daily_cases,
        daily_cutoffs(daily_cases, "report_date", "new_cases", k),
        "report_date",
    )
    is_hotspot = F.col("new_cases") >= F.col("cutoff")
    threshold_ratio = (clamp_to_zero("new_cases") + 1) / (clamp_to_zero("cutoff") + 1)
    weekly_stats = daily_cases.groupBy("county_fips", "week").agg(
        F.log(F.avg(threshold_ratio)).alias("margin"),
        F.log(F.max(threshold_ratio)).alias("best_margin"),
        F.log(F.avg(F.when(F.col("age") < 3, threshold_ratio))).alias("closing_margin"),
        F.avg(F.log(threshold_ratio)).alias("typical_margin"),
        F.count_if(is_hotspot).alias("hot_days"),
        F.max(F.when(F.col("age") == 0, is_hotspot)).alias("hotspot_now"),
    )
    margin = F.col("margin")
    features = feature_vector(
        margin,
        F.col("best_margin") - margin,
        F.col("closing_margin") - margin,
        F.col("typical_margin") - margin,
        fill_count(margin - lag_weeks("margin", 1)),
        fill_count(lag_weeks("best_margin", 1) - lag_weeks("margin", 1)),
        F.col("hot_days"),
    )
    hotspot_soon = fill_count(lag_weeks("hot_days", -1)) > 0
    examples = weekly_stats.select(
        "county_fips",
        "week",
        "hotspot_now",
        features,
        hotspot_soon.alias("hotspot_soon"),
        hotspot_soon.cast("double").alias("label"),
    )
    return examples.filter("week >= 0 AND hotspot_now IS NOT NULL")
