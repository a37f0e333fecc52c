import struct

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.corpus import documents, make_text, words
from tests.support import make_df, get_physical_plan, collect_rows, collect_values
from tillworks.llm.syncmers import (
    CHARACTER_UNIT_PATTERN,
    SyncmerSelector,
    fingerprint_documents,
    fingerprint_similarity,
    find_shared_passages,
)


def reference_kmer_hash(units) -> int:
    state = 42
    for unit in units:
        state = xxhash.xxh64_intdigest(
            struct.pack("<Q", xxhash.xxh64_intdigest(unit.encode(), 42)), state
        )
    return struct.unpack("<q", struct.pack("<Q", state))[0]


def reference_closed_syncmers(units, k: int, s: int) -> list[dict]:
    anchors = []
    for start in range(len(units) - k + 1):
        kmer = units[start : start + k]
        smer_hashes = [
            reference_kmer_hash(kmer[offset : offset + s])
            for offset in range(k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append({"position": start, "hash": reference_kmer_hash(kmer)})
    return anchors


@pytest.mark.parametrize(
    "syncmers, cut",
    [
        (SyncmerSelector(), str.split),
        (SyncmerSelector(12, 4, CHARACTER_UNIT_PATTERN), list),
    ],
)
def test_anchors_match_brute_force(spark, syncmers, cut):
    texts = [
        make_text(300, 1),
        "la " * 40,
        "é\N{GRINNING FACE} ñ\n" * 20 + make_text(30, 2),
    ]
    actual = collect_values(
        fingerprint_documents(documents(spark, texts), syncmers=syncmers), "anchors"
    )
    assert actual == [
        reference_closed_syncmers(cut(text), syncmers.k, syncmers.s) for text in texts
    ]
    positions = [anchor["position"] for anchor in actual[0]]
    assert (
        max(current - previous for previous, current in zip(positions, positions[1:]))
        <= syncmers.k - syncmers.s
    )


def test_similarity_reflects_text_overlap(spark):
    base_words = words(900, 3)
    other_words = words(900, 4)
    pairs = [
        (base_words, base_words),
        (base_words, base_words[:600] + other_words[:300]),
        (base_words, other_words),
        ([], []),
        ([], base_words),
        (["hi"], ["hi"]),
    ]
    pairs_df = make_df(
        spark,
        "text string, other string",
        [(" ".join(left), " ".join(right)) for left, right in pairs],
    )
    pairs_df = fingerprint_documents(
        fingerprint_documents(pairs_df), "other", prefix="other_"
    )
    similarities = collect_values(
        pairs_df.select(
            fingerprint_similarity(col("anchors"), col("other_anchors")).alias("near")
        ),
        "near",
    )
    assert similarities == [1, pytest.approx(0.5, abs=0.06), 0, 1, 0, 1]


def test_locates_shared_passage_in_every_document_that_repeats_it(spark):
    passage = words(80, 5)
    rows = [
        (n, " ".join(words(10 * n, 10 + n) + passage + words(25, 20 + n)))
        for n in (1, 2, 3)
    ]
    docs = documents(
        spark, [*rows, rows[2], (4, make_text(200, 6)), (5, None), (None, rows[0][1])]
    )
    matches = sorted(collect_rows(find_shared_passages(fingerprint_documents(docs))))
    assert [(doc_id, origin_id) for doc_id, _, _, origin_id, _ in matches] == [
        (2, 1),
        (3, 1),
    ]
    for doc_id, start, end, _, origin_start in matches:
        assert (
            0 <= start - 10 * doc_id == origin_start - 10 < 6
            and 0 <= 10 * doc_id + 80 - end < 6
        )


def test_fingerprint_edge_cases(spark):
    long_text = make_text(150_000, 7)
    result = fingerprint_documents(
        documents(
            spark,
            [
                None,
                "",
                " \n",
                "two words",
                (None, "two  words"),
                "中文" * 20,
                long_text,
            ],
            True,
        )
    )
    fingerprints = collect_values(result, "fingerprint")
    assert (
        fingerprints[:3] == [""] * 3
        and fingerprints[3] == fingerprints[4]
        and fingerprints[3].startswith("0:")
        and "," in fingerprints[5]
    )
    assert int(fingerprints[6].rpartition(",")[2].partition(":")[0]) > 149_980
    assert (
        "a.b" in result.columns
        and "Exchange" not in get_physical_plan(result)
        and "Python" not in get_physical_plan(result)
    )
    assert collect_rows(fingerprint_documents(documents(spark, []))) == []
