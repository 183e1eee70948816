"""Tests for scratch tables, salted joins and counter aggregation."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import functions as F

from panelmill.llm.tables import (
    Scratch,
    hot_keys,
    join_salted,
    most_frequent,
    materialize_table,
)
from panelmill.llm.tallies import aggregate_counters
from panelmill.session import session_defaults
from tests.support import values


def test_scratch_tables_are_deleted_on_exit_and_materialized_tables_remain(spark):
    with Scratch(spark, "test") as scratch:
        scratch_df = scratch.table(spark.range(5), "numbers")
        materialized_df = materialize_table(scratch_df, "numbers")
        files = [
            Path(urlparse(df.inputFiles()[0]).path)
            for df in (scratch_df, materialized_df)
        ]
    assert [file.exists() for file in files] == [False, True]
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    skewed_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    counts_df = skewed_df.groupBy("key").count()
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_defaults(spark, spark_conf):
        joined_df = join_salted(
            skewed_df,
            counts_df.filter("key <> 1"),
            hot_keys(counts_df, "key"),
            "id",
            "left",
        )
        partition_sizes = values(
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows")),
            "rows",
        )
        assert values(joined_df.groupBy("count").agg(F.count("*"))) == [
            (None, 1),
            (1, 19_999),
            (10_000, 10_000),
        ]
    assert max(partition_sizes) < 1.5 * 30_000 / len(partition_sizes)


def test_most_frequent_never_exceeds_row_limit(spark):
    counts_df = spark.range(1, 101).withColumn(
        "count", F.when(F.col("id") <= 5, 1000 * F.col("id")).otherwise(1)
    )
    assert [most_frequent(counts_df, limit).count() for limit in (0, 3, 99, 100)] == [
        0,
        3,
        5,
        100,
    ]


def test_aggregate_counters_sums_large_and_negative_values_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr("panelmill.llm.tallies.TASKS_PER_GROUP", 2)
    n_counters = 70_000

    def count_partition(batches):
        counters = np.zeros(n_counters, np.int64)
        for batch in batches:
            counters[[0, 1, -1]] += np.array([1, 2**40, -128]) * len(batch)
        return counters

    totals = aggregate_counters(
        spark.range(0, 5, numPartitions=7), count_partition, n_counters
    )
    assert (
        totals[[0, 1, -1]].tolist() == [5, 5 * 2**40, -640]
        and np.count_nonzero(totals) == 3
    )
