"""Tests for trained models, evaluated on held-out data or against an independent reference fit."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelmill.errors import NotEnoughHistoryError
from panelmill.models.clusters import CLUSTER_CURVES, cluster_counties
from panelmill.models.early_warning import hotspot_risk
from panelmill.models.forecast import forecast_cases
from panelmill.models.nowcast import nowcast
from panelmill.operators.selection import get_latest_date, filter_trailing_days
from panelmill.queries.models import late_report_nowcast
from panelmill.sources.inputs import read_input
from tests.support import (
    day,
    make_raw_df,
    make_report,
    run_sql,
    update,
    make_updates_df,
    values,
)


@pytest.fixture(scope="module")
def raw(spark, large_tables):
    return read_input(spark, large_tables, "raw_reports")


def test_forecast_outperforms_last_week_baseline(raw):
    log_cases = np.log1p(forecast_cases(raw).drop("county_fips").toPandas())
    mae = log_cases.sub(log_cases.actual_cases, axis=0).abs().mean()
    assert mae.predicted_cases < mae.last_week_cases


def test_future_hotspots_have_higher_risk_scores(raw):
    non_hotspots_pdf = hotspot_risk(raw).where("NOT hotspot_now").toPandas()
    positive_scores, negative_scores = (
        non_hotspots_pdf.risk[non_hotspots_pdf.hotspot_soon == label].to_numpy()
        for label in (True, False)
    )
    assert min(len(positive_scores), len(negative_scores)) >= 20
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.85


@pytest.mark.parametrize(
    ("model", "prediction"),
    [(forecast_cases, "predicted_cases"), (hotspot_risk, "risk")],
)
def test_held_out_week_does_not_leak_into_predictions(
    spark, sample_tables, model, prediction
):
    original_df = read_input(spark, sample_tables, "raw_reports")
    is_held_out = (
        F.datediff(F.lit(get_latest_date(original_df, "report_date")), "report_date")
        < 7
    )
    perturbed_cases = F.when(
        is_held_out, F.pmod(F.hash("county_fips"), 5000)
    ).otherwise(F.col("positive_new_cases"))
    perturbed_df = original_df.withColumn("positive_new_cases", perturbed_cases)
    assert values(model(perturbed_df), "county_fips", prediction) == values(
        model(original_df), "county_fips", prediction
    )


@pytest.mark.parametrize("model", [forecast_cases, hotspot_risk])
def test_fourteen_day_input_raises_not_enough_history_error(
    spark, sample_tables, model
):
    with pytest.raises(NotEnoughHistoryError):
        model(
            filter_trailing_days(
                read_input(spark, sample_tables, "raw_reports"), "report_date", 13
            )
        )


def test_nowcast_outperforms_known_count_baseline(spark, large_tables):
    nowcast_pdf = late_report_nowcast(spark, large_tables).toPandas()
    held_out = nowcast_pdf[nowcast_pdf.as_of < nowcast_pdf.as_of.max()].set_index(
        "measure"
    )
    errors = (
        held_out[["nowcast", "known_count"]]
        .sub(held_out.final_count, axis=0)
        .abs()
        .groupby("measure")
        .sum()
    )
    assert (errors.nowcast <= 0.7 * errors.known_count).all(), errors


def test_nowcast_corrects_constant_reporting_delay_without_lookahead(spark):
    def make_late_update(n, cases):
        return update(
            n,
            day("2024-03-01", n),
            cases=cases,
            received_at=datetime(2024, 3, 4, 12) + timedelta(days=n),
        )

    updates_df = make_updates_df(
        spark,
        *(make_late_update(n, 10) for n in range(38)),
        *(make_late_update(n, 9999) for n in range(38, 45))
    )
    estimates_df = nowcast(updates_df, [day("2024-03-01", 40)]).where(
        "measure = 'cases'"
    )
    assert (
        values(estimates_df, "known_count", "nowcast") == [(0, 10)] * 2 + [(10, 10)] * 5
    )


@pytest.mark.parametrize(
    "weekly_cases", [(5, 5, 5, 5), (0, 0, 0, 0), (5, 9, 0), (0, 2**31 - 1, 0, 7, 1)]
)
def test_models_handle_single_county_with_constant_or_extreme_history(
    spark, warehouse, weekly_cases
):
    daily_cases = (cases for cases in weekly_cases for _ in range(7))
    county_df = make_raw_df(
        spark,
        *(
            make_report(day("2024-01-01", n), cases=cases)
            for n, cases in enumerate(daily_cases)
        )
    )
    [predicted], [risk] = values(forecast_cases(county_df), "predicted_cases"), values(
        hotspot_risk(county_df), "risk"
    )
    assert 0 <= predicted < np.inf and 0 <= risk <= 1
    assert values(cluster_counties(warehouse, county_df, min_cases=1), "distance") == (
        [0] if any(weekly_cases) else []
    )


def compute_kmeans_cost(curves, seed):
    """Run Lloyd's algorithm from five random curves and return the sum of squared distances at convergence."""
    centroids, labels = (
        np.random.default_rng(seed).choice(curves, 5, replace=False),
        None,
    )
    while True:
        distances = ((curves[:, None] - centroids) ** 2).sum(axis=2)
        if np.array_equal(labels, distances.argmin(axis=1)):
            return distances.min(axis=1).sum()
        labels = distances.argmin(axis=1)
        centroids = np.array(
            [curves[labels == label].mean(axis=0) for label in np.unique(labels)]
        )


def test_clustering_cost_is_close_to_best_of_ten_reference_runs(
    raw, warehouse, large_tables
):
    weekly_sql = """SELECT county_fips, date_trunc('week', report_date) AS week,
                       sum(greatest(positive_new_cases, 0))::DOUBLE AS cases FROM raw_reports GROUP BY ALL"""
    cases = (
        run_sql(large_tables, weekly_sql)
        .to_pandas()
        .pivot(index="county_fips", columns="week")
        .fillna(0)
        .to_numpy()
    )
    cases = cases[cases.sum(axis=1) >= 100]
    curves = cases / cases.sum(axis=1, keepdims=True)

    distances = values(cluster_counties(warehouse, raw), "distance")

    assert sum(distances) <= 1.2 * min(
        compute_kmeans_cost(curves, seed) for seed in range(10)
    )
    clusters = warehouse.read(CLUSTER_CURVES).collect()
    assert sum(cluster.counties for cluster in clusters) == len(curves)
    assert [sum(cluster.mean_curve) for cluster in clusters] == pytest.approx([1] * 5)
