import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc_nulls_last

from tests.support import collect_multiset, make_df, get_physical_plan
from tillworks.operators.ranking import top_n_per_group, with_row_numbers


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(0, 100, numPartitions=4).withColumn("odd", col("id") % 2),
        ["odd"],
        ["id"],
        2,
    )
    assert "2, Partial" in get_physical_plan(top_df)
    assert collect_multiset(top_df) == collect_multiset(
        [(0, 0, 1), (2, 0, 2), (1, 1, 1), (3, 1, 2)]
    )


@pytest.mark.parametrize("hot_key_rows", [50, 1_000_000])
def test_row_numbers_match_sort_order_with_and_without_skew_handling(
    spark, settings, hot_key_rows
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(4)
    keys = (
        ["hot"] * 900
        + [None] * 300
        + ["warm"] * 100
        + [f"cold {i % 90}" for i in range(300)]
    )
    rows = [(key, rng.choice([None, 7, rng.randrange(500)])) for key in keys]
    rng.shuffle(rows)
    df = make_df(spark, "key string, at int", rows)
    result = with_row_numbers(
        df, "key", [desc_nulls_last("at")], hot_key_rows=hot_key_rows
    )

    counts_by_key, expected = Counter(), []
    for key, sort_value in sorted(
        rows, key=lambda row: 1 if row[1] is None else -row[1]
    ):
        counts_by_key[key] += 1
        expected.append((key, sort_value, counts_by_key[key]))
    assert collect_multiset(result) == collect_multiset(expected)
    assert ("_slice" in get_physical_plan(result)) == (hot_key_rows == 50)
