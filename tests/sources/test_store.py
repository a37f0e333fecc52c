import pytest
from pyspark import TaskContext
from pyspark.sql.functions import raise_error

from tests.support import (
    assert_sequential_keys,
    collect_multiset,
    make_df,
    get_physical_plan,
    collect_values,
)
from tillworks.operators.constraints import ConstraintViolation, UniqueKey, enforce_keys
from tillworks.sources.buckets import read_hash_partition, write_hash_partitioned
from tillworks.sources.slices import partition_by_range
from tillworks.sources.store import Transaction, Store
from tillworks.sources.views import register_view


def stop(draft):
    raise InterruptedError


def trigger_write_failure(draft):
    draft.append(
        "b", draft.spark.range(1).select(raise_error("lost").cast("long").alias("id"))
    )


def trigger_key_violation(draft):
    draft.check(enforce_keys, [UniqueKey("a", ("id",))])


@pytest.mark.parametrize(
    ("mishap", "error"),
    [
        (stop, InterruptedError),
        (trigger_write_failure, Exception),
        (trigger_key_violation, ConstraintViolation),
    ],
)
def test_failed_job_commits_nothing_and_rerun_is_idempotent(
    spark, store, mishap, error
):
    def job(draft, after_write):
        draft.append("a", spark.range(2))
        draft.replace("b", spark.range(5))
        after_write(draft)

    store.publish("first", Transaction.replace, "a", spark.range(1))
    with pytest.raises(error):
        store.publish("second", job, mishap)
    assert {name: df.count() for name, df in store.snapshot().items()} == {"a": 1}

    for _ in range(2):
        tables = Store(spark, store.root).publish("second", job, lambda draft: None)
    assert collect_multiset(tables.row_counts(["a", "b"])) == collect_multiset(
        [("a", 3), ("b", 5)]
    )


def test_materialize_creates_new_version_and_keeps_old_ones_readable(spark, store):
    versions = [store.materialize("numbers", spark.range(count)) for count in range(6)]
    assert [df.count() for df in versions] == list(range(6))
    assert store.snapshot()["numbers"].count() == 5


def test_later_commit_fails_on_concurrent_write(spark, store):
    def write_with_conflict(draft):
        draft.replace("a", spark.range(9))
        store.materialize("a", spark.range(1))

    with pytest.raises(FileExistsError):
        store.publish(None, write_with_conflict)
    assert store.snapshot()["a"].count() == 1


def test_surrogate_keys_stay_sequential_across_versions(spark, store):
    for batch_id in (1, 2, 2, 1, 3):
        tables = store.publish(
            "load",
            Transaction.append_keyed,
            "t",
            spark.range(4),
            "key",
            (),
            10,
            batch=batch_id,
        )
    assert tables["t"].count() == 12
    assert_sequential_keys(tables["t"], "key", after=10)
    assert_sequential_keys(tables.last_written("t"), "key", after=18)


def test_task_retries_leave_no_key_gaps_or_duplicates(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    def inject_task_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    def job(draft):
        keyed_df = draft.append_keyed(
            "t", inject_task_failure(spark.range(100).repartition(3)), "key"
        )
        draft.append("copy", inject_task_failure(keyed_df))

    tables = store.publish("load", job)
    assert_sequential_keys(tables["t"], "key")
    assert sorted(collect_values(tables["t"], "id")) == list(range(100))
    assert collect_multiset(tables["copy"]) == collect_multiset(tables["t"])


@pytest.mark.parametrize(
    ("newest_by", "expected"),
    [([], [("a", 1), ("b", 2), (None, 3)]), (["at"], [("a", 5), ("b", 2), (None, 3)])],
)
def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(
    spark, store, newest_by, expected
):
    for rows in ([("a", 5), ("b", 1), (None, 1)], [("a", 1), (None, 3)], [("b", 2)]):
        tables = store.publish(
            None,
            Transaction.upsert,
            "t",
            make_df(spark, "key string, at int", rows),
            ["key"],
            newest_by,
        )
    assert collect_multiset(tables["t"]) == collect_multiset(expected)
    matched_df = tables.lookup(
        "t", make_df(spark, "key string", [("a",), ("a",), ("z",)])
    )
    assert get_physical_plan(matched_df).index("Window") < get_physical_plan(
        matched_df
    ).index("LeftSemi")
    assert collect_multiset(matched_df) == collect_multiset(expected[:1])
    compacted_df = store.publish(None, Transaction.compact, "t")["t"]
    assert collect_multiset(compacted_df) == collect_multiset(expected)
    assert "Exchange" not in get_physical_plan(compacted_df)


def test_merge_rewrites_only_affected_partitions_and_reads_need_no_shuffle(
    spark, store
):
    def merge(*rows):
        return store.publish(
            None,
            Transaction.merge,
            "t",
            make_df(spark, "id int, at int", rows),
            ["id"],
            partition_by_range("id", 10),
            ["at"],
        )

    assert merge()["t"].count() == 0
    before_df = merge((1, 5), (11, 5), (12, 5), (21, 5), (None, 5))["t"]
    after_df = merge((11, 4), (12, 6), (13, 1))["t"]
    assert collect_multiset(after_df) == collect_multiset(
        [(1, 5), (11, 5), (12, 6), (13, 1), (21, 5), (None, 5)]
    )
    assert {
        file.split("/")[-2]
        for file in {*before_df.inputFiles()} ^ {*after_df.inputFiles()}
    } == {"_slice=1"}
    assert "Exchange" not in get_physical_plan(after_df)
    assert len(merge((1, 9), (11, 9), (21, 9)).manifest.tables["t"].parts) == 1


@pytest.mark.parametrize("user", ["7", None])
def test_key_lookup_prunes_to_one_hash_partition(spark, store, user):
    df = spark.range(0, 100, numPartitions=2).selectExpr(
        "nullif(string(id % 50), '0') AS user", "id"
    )
    for _ in range(2):
        log_df = store.publish(None, write_hash_partitioned, "log", df, "user", 3)[
            "log"
        ]
    assert set(collect_values(log_df, "bucket")) == {0, 1, 2}
    user_df = read_hash_partition(log_df, "user", user, 3)
    assert collect_values(user_df, "user") == [user] * 4
    assert "PartitionFilters: [isnotnull(bucket" in get_physical_plan(user_df)


def test_register_view_replaces_existing_view(spark):
    for count in (1, 2):
        register_view(spark.range(count), "numbers")
    assert spark.sql("SELECT * FROM numbers").count() == 2
