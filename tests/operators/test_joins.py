from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from plantlytics.operators.joins import (
    fan_out_join,
    join_lookup,
    build_unique_key_lookup,
)
from plantlytics.operators.lineage import (
    checkpoint,
    checkpoint_with_metrics,
    get_checkpoint_dir,
    run_concurrently,
)
from plantlytics.operators.ranking import top_per_group
from plantlytics.operators.sizing import (
    MAX_BROADCAST_ROWS,
    MAX_GROUP_ROWS,
    MAX_JOIN_FANOUT,
    broadcast_if_small,
    is_estimated_small,
)
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    create_session_with_settings,
)

NEVER_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_join_lookup_is_null_safe_and_distinguishes_null_from_zero(spark):
    df = spark.createDataFrame([(None,), (0,), (1,)], "key int")
    lookup_df = spark.createDataFrame(
        [(None, "none"), (1, "one")], "key int, name string"
    )
    assert collect_sorted_rows(join_lookup(df, lookup_df, ["key"])) == [
        (None, "none"),
        (0, None),
        (1, "one"),
    ]


def test_join_lookup_on_aggregate_uses_skew_join(spark):
    session = create_session_with_settings(
        spark,
        {
            **NEVER_BROADCAST,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        },
    )
    df = session.range(0, 20_000, 1, 8).selectExpr(
        "id", "if(id % 10 = 0, id, -1) AS key"
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_unique_key_lookup_excludes_ambiguous_keys(spark):
    df = spark.createDataFrame(
        [("A", 1), ("A", 2), ("a", 3), (None, 4)], "key string, id int"
    )
    assert collect_sorted_rows(build_unique_key_lookup(df, "key", "id")) == [("a", 3)]


def test_fan_out_join_distributes_hot_key_across_partitions(spark):
    session = create_session_with_settings(
        spark, {MAX_JOIN_FANOUT.setting: 5, "spark.sql.shuffle.partitions": 8}
    )
    left_df = session.range(0, 102, 1, 1).selectExpr(
        "id AS a", "greatest(id, 99) AS key"
    )
    right_df = session.range(0, 301, 1, 1).selectExpr(
        "id AS b", "greatest(id - 200, 99) AS key"
    )
    joined_df = fan_out_join(left_df, right_df, ["key"])
    assert collect_sorted_rows(joined_df, "a", "b") == collect_sorted_rows(
        left_df.join(right_df, "key"), "a", "b"
    )
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id().alias("task")).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 10_000


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS key")
    top_df = top_per_group(df, ["key"], [F.desc("id")], 2, "rank")
    assert collect_sorted_rows(top_df, "id", "rank") == [
        (96, 2),
        (97, 2),
        (98, 1),
        (99, 1),
    ]
    assert "Partial" in get_physical_plan(top_df).partition("Exchange")[2]


@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (11, False)])
def test_broadcast_if_small_respects_row_threshold(spark, size, is_broadcast):
    session = create_session_with_settings(
        spark, {**NEVER_BROADCAST, MAX_BROADCAST_ROWS.setting: 10}
    )
    joined_df = session.range(100).join(broadcast_if_small(session.range(size)), "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_is_estimated_small_handles_very_large_estimates(spark):
    assert is_estimated_small(spark.range(300_000), MAX_GROUP_ROWS)
    assert not is_estimated_small(spark.range(500_000), MAX_GROUP_ROWS)
    df = spark.range(0, 1000, 1, 1)
    for _ in range(11):
        df = checkpoint(df.join(F.broadcast(df), "id"))
    assert not is_estimated_small(df, MAX_GROUP_ROWS)


def test_checkpoint_uses_configured_directory(spark):
    df, metrics = checkpoint_with_metrics(spark.range(5), highest=F.max("id"))
    assert metrics == {"rows": 5, "highest": 4}
    assert "ReliableCheckpointRDD" in df.rdd.toDebugString().decode()
    assert spark.conf.get("spark.checkpoint.dir") in get_checkpoint_dir(spark)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
