"""Check that multi-step jobs return the same results when executor memory and disk are lost between steps."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from panelmill.queries import (
    ingest,
    ingest_sql,
    metrics,
    metrics_sql,
    profiles,
    profiles_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def losses(spark, monkeypatch):
    """Drop all cached blocks and shuffle output before each write and after each checkpoint; return the loss events."""
    java_context = spark.sparkContext._jsc
    loss_events = []
    original_write = DataFrameWriter.parquet
    original_checkpoint = DataFrame.checkpoint

    def simulate_executor_loss(value):
        spark_env = java_context.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in java_context.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        loss_events.append(value)
        return value

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: original_write(simulate_executor_loss(writer), path),
    )
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: simulate_executor_loss(original_checkpoint(df)),
    )
    return loss_events


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(ingest.ingest_feed, ingest_sql.INGEST_FEED, id="load"),
        pytest.param(metrics.county_metrics, metrics_sql.COUNTY_METRICS, id="metrics"),
        pytest.param(
            profiles.county_identity_groups,
            profiles_sql.COUNTY_IDENTITY_GROUPS,
            id="iteration",
        ),
        pytest.param(
            streams.stream_state_totals, streams_sql.STREAM_STATE_TOTALS, id="stream"
        ),
    ],
)
def test_results_are_unaffected_by_executor_loss(spark, odd_tables, losses, query, sql):
    assert_same_rows(query(spark, odd_tables).toArrow(), run_sql(odd_tables, sql))
    assert len(losses) >= 3
