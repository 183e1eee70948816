"""Tests for scratch directories, concurrent actions and temporary session settings."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from panelmill.errors import PanelmillError
from panelmill.execution import (
    MAX_BROADCAST_ROWS,
    materialize,
    run_concurrently,
    scratch_folder,
    with_join_hint,
)
from panelmill.session import build_session, session_defaults
from tests.support import get_physical_plan


def test_scratch_folders_and_checkpoints_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 5
    assert checkpoint_dir in scratch_folder(spark, "a") != scratch_folder(spark, "a")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{"sparkContext.master": "yarn", "conf.get.return_value": None}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(PanelmillError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "a")


def test_join_above_broadcast_threshold_splits_skewed_partitions(spark):
    skewed_df = spark.range(0, 300_000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_defaults(spark, skew_join_conf):
        keys_df = with_join_hint(
            spark.range(10).toDF("key"), at_most=MAX_BROADCAST_ROWS + 1
        )
        joined_df = skewed_df.join(keys_df, "key").selectExpr("count(*)", "max(load)")
        assert joined_df.collect()[0][0] == 100_006
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


def test_run_concurrently_preserves_order_and_waits_for_all_actions_before_raising(
    spark,
):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(3).count())
        )
    assert completed == [3]


def test_session_defaults_preserve_explicit_settings_and_reset_on_exit(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session_defaults(spark, {explicit_key: "999", unset_key: "5"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_build_session_preserves_existing_settings(spark):
    conf_key = "spark.sql.files.openCostInBytes"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "3m")
    try:
        assert build_session().conf.get(conf_key) == "3m"
    finally:
        spark.conf.set(conf_key, original_value)
