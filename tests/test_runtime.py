"""Tests for scratch directories, materialization, session settings and partition sizing."""

import pytest
from pyspark import SparkContext
from pyspark.sql.conf import RuntimeConfig

from farelake.runtime import (
    materialize,
    run_concurrently,
    create_scratch_dir,
    session_settings,
    size_partitions,
    ensure_parallelism,
)
from tests.comparison import physical_plan


def test_scratch_dirs_are_created_under_checkpoint_dir(spark, tmp_path, monkeypatch):
    settings = {"spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(RuntimeConfig, "get", lambda _self, *args: settings.get(*args))
    scratch_dirs = {create_scratch_dir(spark, "test") for _ in range(2)}
    assert scratch_dirs == set(map(str, tmp_path.iterdir())) and len(scratch_dirs) == 2


def test_create_scratch_dir_raises_on_cluster_without_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(RuntimeConfig, "get", lambda *_: None)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _self: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(spark, "test")


def test_materialized_result_is_broadcast_only_below_threshold(spark):
    large_df = spark.range(10**12)
    keys_df = materialize(spark.range(1000).groupBy("id").count())
    assert "BroadcastHashJoin" in physical_plan(large_df.join(keys_df, "id"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in physical_plan(large_df.join(keys_df, "id"))


def test_session_settings_are_restored_after_failure(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "farelake.test.unset": "set"}
    with pytest.raises(ZeroDivisionError), session_settings(spark, settings):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]


def test_ensure_parallelism_repartitions_only_with_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, 1, cores)
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert ensure_parallelism(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == cores


def test_partition_count_scales_with_rows_and_is_at_least_core_count(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100 * cores, 1, 4 * cores)
    resized_dfs = [
        size_partitions(partitioned_df, count * cores, per_task=10)
        for count in (0, 10, 20, 100)
    ]
    assert [df.rdd.getNumPartitions() / cores for df in resized_dfs] == [1, 1, 2, 4]
    assert {df.count() for df in resized_dfs} == {100 * cores}
