from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import documents
from tests.support import (
    collect_multiset,
    get_physical_plan,
    collect_rows,
    collect_values,
)
from tillworks.llm.sharding import FeistelPermutation, assign_shards, write_shards


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000, 2049])
def test_permutation_is_bijective_and_invertible(spark, count):
    permutation = FeistelPermutation(count, seed=count)
    permuted = spark.range(count).withColumn(
        "position", permutation.position_of(col("id"))
    )
    ids, positions, recovered_ids = zip(
        *collect_rows(
            permuted.withColumn("back", permutation.number_at(col("position")))
        )
    )
    assert sorted(positions) == list(range(count)) and recovered_ids == ids


def test_permutation_supports_random_access_over_a_trillion_ids(spark):
    permutation = FeistelPermutation(10**12 + 1)
    permuted = spark.range(10**12 - 99, 10**12 + 1).withColumn(
        "position", permutation.position_of(col("id"))
    )
    for row_id, position, recovered_id in collect_rows(
        permuted.withColumn("back", permutation.number_at(col("position")))
    ):
        assert 0 <= position <= 10**12 and recovered_id == row_id


def test_different_seeds_produce_uncorrelated_permutations(spark):
    positions = spark.range(5000).select(
        "id",
        *(
            FeistelPermutation(5000, seed).position_of(col("id")).alias(str(seed))
            for seed in (0, 1)
        ),
    )
    correlations = np.corrcoef(np.array(collect_rows(positions)).T)
    assert np.abs(correlations - np.eye(3)).max() < 0.05


def test_shards_are_balanced_contiguous_and_independent_of_partitioning(spark):
    rows = (
        [(n, f"text {n}") for n in range(500)]
        + [(7, "text 7")] * 200
        + [(None, None), (None, ""), (3, "x" * 10**6)]
    )
    docs = documents(spark, rows, clashing=True)
    sharded = assign_shards(docs, 16, ["doc_id", "text"])
    result = collect_rows(sharded, "doc_id", "text", "shard", "slot")

    slots_by_shard = defaultdict(list)
    for *_, shard, slot in result:
        slots_by_shard[shard].append(slot)
    assert sorted(slots_by_shard) == list(range(16)) and {
        len(slots) for slots in slots_by_shard.values()
    } == {43, 44}
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert collect_multiset(sharded, "doc_id", "text") == collect_multiset(rows)
    assert set(collect_rows(sharded, "row", "order", "a.b")) == {("own",) * 3}
    resharded = assign_shards(docs.repartition(7), 16, ["doc_id", "text"])
    assert collect_multiset(
        resharded, "doc_id", "text", "shard", "slot"
    ) == collect_multiset(result)
    assert "Python" not in get_physical_plan(sharded)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, ["text"] * 90), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in collect_values(pq.ParquetFile(file).read(), "slot")
        ] == list(range(30))


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert collect_rows(assign_shards(documents(spark, []), 16)) == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)
