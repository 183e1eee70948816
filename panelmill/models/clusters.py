"""Cluster counties by the shape of their case curve."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.execution import materialize, run_concurrently, with_join_hint
from panelmill.functions.cleaning import clamp_to_zero, fill_count
from panelmill.functions.dates import week_of
from panelmill.schema import Table
from panelmill.sources.warehouse import Warehouse

# k-means can converge to a poor local optimum, so fit once per seed and keep the model with the lowest cost.
SEEDS = (1, 2, 3)

CLUSTER_CURVES = Table(
    "cluster_curves",
    "Each cluster's size and mean curve: the share of its counties' cases that falls in each week",
    {
        "cluster_no": "int",
        "counties": "bigint",
        "weeks": "array<date>",
        "mean_curve": "array<double>",
    },
    ("cluster_no",),
)


def build_case_curves(raw: DataFrame, weeks: Column, min_cases: int) -> DataFrame:
    """Build a ``curve`` for each county with at least ``min_cases``: the fraction of its cases in each of ``weeks``."""
    weekly_cases = raw.groupBy("county_fips", week_of("report_date").alias("week")).agg(
        F.sum(clamp_to_zero("positive_new_cases")).alias("cases")
    )
    counties = weekly_cases.groupBy("county_fips").agg(
        F.sum("cases").alias("total_cases"),
        F.map_from_entries(F.collect_list(F.struct("week", "cases"))).alias("by_week"),
    )
    curve = F.transform(
        weeks,
        lambda week: fill_count(F.try_element_at("by_week", week))
        / F.col("total_cases"),
    )
    return counties.filter(F.col("total_cases") >= min_cases).select(
        "county_fips", "total_cases", curve.alias("curve")
    )


def cluster_counties(
    warehouse: Warehouse, raw: DataFrame, n_clusters: int = 5, min_cases: int = 100
) -> DataFrame:
    """Return each county's ``cluster_no`` and squared ``distance`` to its centroid, and store the centroids.

    Curves are normalised by total cases, so counties with similarly timed waves cluster together regardless of size.
    """
    week_starts = raw.select(week_of("report_date").cast("string")).distinct().collect()
    weeks = F.lit(sorted(week_start for (week_start,) in week_starts)).cast(
        "array<date>"
    )
    curves = materialize(build_case_curves(raw, weeks, min_cases)).withColumn(
        "features", array_to_vector(F.col("curve"))
    )
    assignments = _assign_clusters(curves, n_clusters)
    centroids = assignments.groupBy("cluster_no").agg(
        F.count("*").alias("counties"),
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean_curve"),
    )
    warehouse.replace(CLUSTER_CURVES, centroids.withColumn("weeks", weeks))
    diffs = F.zip_with("curve", "mean_curve", lambda share, mean: share - mean)
    squared_distance = F.aggregate(
        diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff
    )
    return assignments.join(
        with_join_hint(warehouse.read(CLUSTER_CURVES), n_clusters), "cluster_no"
    ).select(
        "county_fips", "total_cases", "cluster_no", squared_distance.alias("distance")
    )


def _assign_clusters(curves: DataFrame, n_clusters: int) -> DataFrame:
    # MLlib's k-means fails with fewer than two distinct points.
    curve_hash = F.xxhash64("curve")
    if not curves.agg(F.min(curve_hash) < F.max(curve_hash)).first()[0]:
        return curves.withColumn("cluster_no", F.lit(0))
    estimators = (
        KMeans(
            k=n_clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster_no"
        )
        for seed in SEEDS
    )
    models = run_concurrently(
        curves.sparkSession,
        *(partial(estimator.fit, curves) for estimator in estimators)
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(curves)
