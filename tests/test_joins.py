import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from starledger.operators.joins import (
    join_totals_to_spine,
    lookup_join,
    merge_by_key,
    cross_join_members,
)
from tests.support import create_df, get_executed_plan, session_settings, values


def skewed_df(spark):
    """Return 9,000 rows with a skewed join key: a third have key 0 and a third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(9000, numPartitions=12).withColumn("key", key)


def names(spark):
    return spark.range(6000).select(
        col("id").cast("int").alias("key"), F.hex("id").alias("name")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(
    spark, as_on_a_cluster, how
):
    joined_df = lookup_join(skewed_df(spark), names(spark), ["key"], how)
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert values(joined_df) == values(skewed_df(spark).join(names(spark), "key", how))


def test_lookup_join_spreads_skewed_keys_across_partitions(spark, as_on_a_cluster):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        joined_df = lookup_join(skewed_df(spark), names(spark), ["key"], "left")
        partition_sizes = values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 2000


def test_lookup_join_broadcasts_based_on_measured_size(spark):
    df = skewed_df(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2000"}):
        small_join_df = lookup_join(
            df, df.where("key < 10").groupBy("key").count(), ["key"]
        )
        large_join_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert "Broadcast" in get_executed_plan(
            small_join_df
        ) and "Broadcast" not in get_executed_plan(large_join_df)


def test_join_totals_to_spine_preserves_spine_and_fills_nulls_with_zero(spark):
    spine_df = create_df(spark, "month int", [(1,), (2,)])
    sales_df = create_df(spark, "month int, sales int", [(1, 5), (9, 7)])
    cash_df = create_df(spark, "month int, cash int", [(2, None)])
    assert values(join_totals_to_spine(spine_df, ["month"], sales_df, cash_df)) == [
        (1, 5, 0),
        (2, 0, 0),
    ]


def test_merge_by_key_matches_null_keys(spark):
    left_df = create_df(spark, "k int, a int", [(1, 1), (None, 2)])
    right_df = create_df(spark, "k int, b int", [(None, 3), (4, 4)])
    assert values(merge_by_key(["k"], [left_df, right_df])) == [
        (1, 1, None),
        (4, None, 4),
        (None, 2, 3),
    ]


def test_cross_join_members_handles_small_and_large_member_lists(spark):
    df = create_df(spark, "name string", [("a",), ("b",)])
    assert values(cross_join_members(df, spark.range(2))) == [
        ("a", 0),
        ("a", 1),
        ("b", 0),
        ("b", 1),
    ]
    joined_df = cross_join_members(df, spark.range(600_000))
    assert values(joined_df.groupBy("name").sum("id")) == [
        (name, sum(range(600_000))) for name in "ab"
    ]
