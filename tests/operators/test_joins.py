import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import collect_multiset, make_df, get_physical_plan
from tillworks.operators.joins import (
    anti_join_null_safe,
    broadcast_if_small,
    join_salted,
    join_skewed,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_with_aggregated_lookup(spark, settings, how):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        }
    )
    df = spark.range(0, 60_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS value"
    )
    lookup = spark.range(60_000).groupBy((col("id") % 30_000).alias("key")).count()
    joined = join_skewed(df, lookup, "key", how)
    assert collect_multiset(joined) == collect_multiset(df.join(lookup, "key", how))
    assert "skew=true" in get_physical_plan(joined)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_spreads_duplicate_rows_across_partitions(spark, settings, how):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    key_expr = "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(0, 4800, numPartitions=24).selectExpr(key_expr, "'same' AS value")
    lookup = spark.range(3000).selectExpr("id % 2000 AS key", "id AS payload")
    joined = join_salted(df, lookup, "key", how, hot_key_rows=100)
    assert collect_multiset(joined) == collect_multiset(df.join(lookup, "key", how))
    hot_rows_per_task = collect_multiset(
        joined.select("key", spark_partition_id().alias("task")).filter(
            "nvl(key, 0) = 0"
        ),
        "task",
    )
    assert max(hot_rows_per_task.values()) <= hot_rows_per_task.total() / 2


def test_salted_join_detects_hot_keys_in_another_table_without_evaluating_input(spark):
    source = spark.range(0, 900, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup = spark.range(500).toDF("key")
    join_salted(
        source.filter("raise_error(string(key)) IS NULL"),
        lookup,
        "key",
        hot_key_rows=100,
        hot_in=source,
    )

    df = source.union(source)
    joined = join_salted(df, lookup, "key", hot_key_rows=100, hot_in=source)
    assert collect_multiset(joined) == collect_multiset(df.join(lookup, "key"))
    assert "_salt" in get_physical_plan(joined)


@pytest.mark.parametrize(("key", "how"), [("int(id) AS id", "inner"), ("id", "full")])
def test_salted_join_rejects_key_type_mismatch_and_full_outer_join(spark, key, how):
    with pytest.raises(ValueError, match="salted join"):
        join_salted(spark.range(3), spark.range(3).selectExpr(key), "id", how)


def test_skew_join_leaves_session_config_unchanged(spark):
    original_conf = spark.conf.getAll
    join_skewed(spark.range(3), spark.range(3), "id").count()
    assert spark.conf.getAll == original_conf


def test_broadcasts_only_within_row_limit(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = [
        get_physical_plan(
            spark.range(9).join(
                broadcast_if_small(spark.range(row_count), most_rows=3), "id"
            )
        )
        for row_count in (3, 4)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_null_safe_anti_join_treats_nulls_as_equal(spark):
    df = make_df(spark, "a int, b int", [(1, None), (1, 2), (None, None)])
    assert collect_multiset(
        anti_join_null_safe(df, df.filter("a = 1 AND b IS NULL"), ["a", "b"])
    ) == collect_multiset([(1, 2), (None, None)])
