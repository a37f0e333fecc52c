import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    collect_multiset,
    make_df,
    get_physical_plan,
    collect_rows,
    collect_values,
)
from tillworks.llm.columns import word_count
from tillworks.llm.mixing import (
    round_robin_weights,
    mix_sources,
    weights_by_name,
    prose_quality,
    explode_copies,
    compute_source_targets,
)

MIX_INPUT_SCHEMA = "doc_id long, source string, words long, worth double"


def run_mix(
    docs, weighting=round_robin_weights(3, 1, 2), share=1.5, epochs=2, **options
):
    return mix_sources(
        docs, weighting, col("words"), col("worth"), share, epochs, **options
    )


def test_excess_is_redistributed_until_no_target_exceeds_epoch_cap(spark):
    sources = [
        ("a", 10, 3.0),
        ("b", 1000, 1.0),
        ("c", 400, 2.0),
        ("empty", 0, 3.0),
        ("unwanted", 90, None),
    ]
    targets_df = compute_source_targets(
        make_df(spark, "source string, source_size long, weight double", sources),
        1.5,
        2,
    )
    assert dict(collect_rows(targets_df, "source", "target")) == {
        "a": 20,
        "b": 1430,
        "c": 800,
        "empty": 0,
        "unwanted": 0,
    }


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    names = ["B", "a", "\N{FULLWIDTH LATIN SMALL LETTER Z}", "\N{GRINNING FACE}", None]
    weights_df = round_robin_weights(3, 1, 2)(
        make_df(spark, "source string", [(name,) for name in reversed(names)])
    )
    assert dict(collect_rows(weights_df)) == dict(zip(names, [3, 1, 2, 3, 1]))


def test_sources_meet_targets_regardless_of_partitioning(spark, settings):
    rng = random.Random(1)
    rows = [
        (n, rng.choice(["hot"] * 4 + ["a", "z", "zz", None]), rng.randint(0, 200), 1.0)
        for n in range(3000)
    ]
    rows += [(7, "hot", 50, 1.0)] * 1500 + [
        (None, "a", None, None),
        (None, "a", -4, float("nan")),
        (9, "zz", 30, -1.0),
    ]
    docs = make_df(spark, MIX_INPUT_SCHEMA, rows)
    result = collect_rows(
        run_mix(docs),
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "taken",
    )

    assert len(result) == len(rows)
    by_source = defaultdict(list)
    for _, source, size, source_size, target, copies, sampled_size in result:
        assert (
            sampled_size == size * copies
            and copies - target // source_size in (0, 1)
            and copies <= 2
        )
        by_source[source, source_size, target].append((size, sampled_size))
    for (_, source_size, target), size_pairs in by_source.items():
        sizes, sampled_size = zip(*size_pairs)
        assert (
            sum(sizes) == source_size
            and abs(sum(sampled_size) - target) <= max(sizes) / 2
        )
    assert sum(target for *_, target in by_source) == pytest.approx(
        1.5 * sum(size for _, size, _ in by_source)
    )

    settings({"spark.sql.shuffle.partitions": "3"})
    repartitioned_df = run_mix(docs.repartition(5))
    assert collect_multiset(
        repartitioned_df,
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "taken",
    ) == collect_multiset(result)


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs = make_df(
        spark,
        MIX_INPUT_SCHEMA,
        [(n, "web", 10, 1.0 + 3 * (n % 2)) for n in range(20_000)],
    )
    counts_by_quality = Counter(
        collect_values(
            explode_copies(run_mix(docs, weights_by_name({"web": 1}), share=0.05)),
            "worth",
        )
    )
    assert counts_by_quality.total() == 1000
    assert counts_by_quality[4.0] / counts_by_quality[1.0] == pytest.approx(4, rel=0.25)


def test_handles_any_text_length_and_conflicting_columns(spark):
    texts = [
        None,
        "",
        " \t\n",
        "a\N{NO-BREAK SPACE}b c",
        "word " * 200_000,
        "12 ## 34 " * 50,
    ]
    docs = make_df(
        spark,
        "doc_id long, source string, text string",
        [(n, "s", text) for n, text in enumerate(texts)],
    )
    result_df = mix_sources(
        with_conflicting_columns(docs),
        round_robin_weights(1),
        word_count("text"),
        prose_quality("text"),
        2,
        2,
    )
    assert sorted(
        collect_rows(result_df, "doc_id", "size", "copies", "key", "a.b")
    ) == [
        (n, size, 2, "own", "own") for n, size in enumerate([0, 0, 0, 2, 200_000, 150])
    ]
    assert collect_values(
        docs.select(prose_quality("text").alias("worth")), "worth"
    ) == [0.05] * 4 + [1.0, 0.05]
    assert "Python" not in get_physical_plan(result_df)


def test_empty_input_and_zero_word_count(spark):
    assert run_mix(make_df(spark, MIX_INPUT_SCHEMA, [])).count() == 0
    assert collect_rows(
        run_mix(make_df(spark, MIX_INPUT_SCHEMA, [(1, None, 0, 1.0)])),
        "target",
        "copies",
    ) == [(0, 0)]
