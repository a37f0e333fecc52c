import pytest
from pyspark.sql.functions import desc, lit

from tests.support import (
    assert_sequential_keys,
    collect_multiset,
    make_df,
    get_physical_plan,
)
from tillworks.operators.keys import assign_serial_keys, assign_uuid_keys, get_max_key


def test_serial_keys_continue_from_last_key_across_uneven_partitions(spark):
    df = (
        spark.range(0, 1000, numPartitions=10)
        .filter("id BETWEEN 150 AND 420 OR id = 777")
        .select(lit("same"))
    )
    result = assign_serial_keys(df, "key", after=41)
    assert_sequential_keys(result.rows, "key", after=41)
    assert result.last_key == 41 + 272
    assert "Exchange" not in get_physical_plan(result.rows)


@pytest.mark.parametrize("partitions", [1, 7])
def test_ordered_keys_are_independent_of_partitioning(spark, settings, partitions):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result = assign_serial_keys(
        spark.range(300).repartition(partitions), "key", [desc("id")]
    )
    assert collect_multiset(result.rows) == collect_multiset(
        [(300 - row_id, row_id) for row_id in range(300)]
    )


def test_serial_keys_are_stable_across_filtered_reads(spark):
    keyed_df = assign_serial_keys(spark.range(200).repartition(5), "key").rows
    assert collect_multiset(keyed_df.filter("id % 2 = 0")) + collect_multiset(
        keyed_df.filter("id % 2 = 1")
    ) == collect_multiset(keyed_df)


def test_empty_input_allocates_no_keys(spark):
    empty_df = spark.range(0)
    result = assign_serial_keys(empty_df, "key", ["id"], after=5)
    assert (result.rows.count(), result.last_key, get_max_key(empty_df, "id")) == (
        0,
        5,
        0,
    )


def test_uuid_keys_depend_only_on_natural_key(spark):
    df = make_df(spark, "name string, size int", [("a", 1), ("a", 2), ("b", 1)])
    assert sorted(
        collect_multiset(assign_uuid_keys(df, "key", ["name"]), "key").values()
    ) == [1, 2]
