"""Tests for WARC writing and fixity audits, using synthetic pages and deliberately corrupted replicas."""

import gzip
import hashlib
import re
import shutil
from datetime import datetime

import pytest

from tests.llm.corpus import make_text, with_conflicting_columns
from tests.support import make_df, collect_rows
from tillworks.llm.warc import fixity
from tillworks.llm.warc.fixity import MerkleTree, audit
from tillworks.llm.warc.records import to_warc_records, hash_records, write_archive

PAGES_SCHEMA = "page_id long, url string, html string"
PAGE_ROWS = [
    (n, f"https://example.org/{n}", f"<p>é {make_text(300, n)}") for n in range(395)
]
PAGE_ROWS += [
    (None, None, None),
    (396, "a\r\nb", "ends\r\n\r\n"),
    PAGE_ROWS[0],
    PAGE_ROWS[0],
    (399, "long", "x" * 3_000_000),
]


def parsed(data: bytes) -> list[bytes]:
    """Split a WARC file into records using their Content-Length headers."""
    records, start = [], 0
    while start < len(data):
        block_start = data.index(b"\r\n\r\n", start) + 4
        end = (
            block_start
            + int(re.search(rb"Content-Length: (\d+)", data[start:block_start])[1])
            + 4
        )
        assert (
            data.startswith(b"WARC/1.1\r\n", start)
            and data[end - 4 : end] == b"\r\n\r\n"
        )
        records.append(data[start:end])
        start = end
    return records


def write_test_archive(spark, rows, path, compressed=False):
    pages = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows)).coalesce(1)
    write_archive(
        to_warc_records(pages, datetime(2024, 1, 1)),
        str(path),
        records_per_file=100,
        gzip=compressed,
    )
    return path


def build_merkle_tree(spark, archive_dir) -> MerkleTree:
    return MerkleTree.build(spark, str(archive_dir), f"{archive_dir}-tree")


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    return write_test_archive(
        spark, PAGE_ROWS, tmp_path_factory.mktemp("warc") / "an archive"
    )


@pytest.fixture(scope="module")
def expected(spark, original):
    return build_merkle_tree(spark, original)


def test_records_are_written_and_hashed_byte_for_byte(spark, original, settings):
    expected_rows, blocks = [], []
    for file in sorted(original.glob("*.warc")):
        offset = 0
        for record in parsed(file.read_bytes()):
            expected_rows.append(
                (file.name, offset, len(record), hashlib.sha256(record).digest())
            )
            blocks.append(record.partition(b"\r\n\r\n")[2][:-4].decode())
            offset += len(record)
    assert blocks == [html or "" for *_, html in PAGE_ROWS]
    settings({"spark.sql.files.maxPartitionBytes": "100k"})
    assert (
        sorted(
            collect_rows(
                hash_records(spark, str(original)), "file", "offset", "length", "digest"
            )
        )
        == expected_rows
    )


def test_compressed_replica_has_same_root_and_truncation_is_detected(
    spark, expected, tmp_path
):
    replica_dir = write_test_archive(
        spark, PAGE_ROWS, tmp_path / "mirror", compressed=True
    )
    replica_tree = build_merkle_tree(spark, replica_dir)
    assert (
        replica_tree.root() == expected.root()
        and collect_rows(audit(expected, replica_tree)) == []
    )

    truncated_dir = shutil.copytree(
        replica_dir, tmp_path / "broken", ignore=shutil.ignore_patterns(".*")
    )
    file = truncated_dir / "00000-001.warc.gz"
    assert len(parsed(gzip.decompress(file.read_bytes()))) == 100
    file.write_bytes(file.read_bytes()[:-9000])
    findings = collect_rows(
        audit(expected, build_merkle_tree(spark, truncated_dir)).orderBy(
            "expected_offset"
        ),
        "file",
        "finding",
    )
    assert findings[0] == ("00000-001.warc", "altered") and set(findings[1:]) == {
        ("00000-001.warc", "missing")
    }


def test_audit_locates_each_type_of_corruption(spark, original, expected, tmp_path):
    replica_dir = shutil.copytree(
        original, tmp_path / "replica", ignore=shutil.ignore_patterns(".*")
    )
    files = sorted(replica_dir.glob("*.warc"))
    first, second, third = (parsed(file.read_bytes()) for file in files[:3])
    corrupted_record = first[50][:400] + b"\xff" + first[50][401:]
    files[0].write_bytes(b"".join([*first[:50], corrupted_record, *first[51:]])[:-1])
    files[1].write_bytes(b"".join(second[1:]))
    files[2].write_bytes(b"".join([*third, third[7]]))
    (replica_dir / "stray.warc").write_bytes(b"not a record")

    def get_offset(records, index):
        return sum(map(len, records[:index]))

    findings = collect_rows(
        audit(expected, build_merkle_tree(spark, replica_dir)),
        "finding",
        "records",
        "target_uri",
        "expected_offset",
        "found_offset",
    )
    assert set(findings) == {
        (
            "altered",
            1,
            "https://example.org/50",
            get_offset(first, 50),
            get_offset(first, 50),
        ),
        (
            "altered",
            1,
            "https://example.org/99",
            get_offset(first, 99),
            get_offset(first, 99),
        ),
        ("missing", 1, "https://example.org/100", 0, None),
        ("moved", 99, "https://example.org/101", get_offset(second, 1), 0),
        ("unexpected", 1, "https://example.org/207", None, get_offset(third, 100)),
        ("unexpected", 1, None, None, 0),
    }


def test_audit_traverses_only_the_corrupted_range(
    spark, original, expected, tmp_path, monkeypatch
):
    replica_dir = shutil.copytree(original, tmp_path / "replica")
    file = replica_dir / "00000-002.warc"
    data = file.read_bytes()
    file.write_bytes(data[:100_000] + b"#" + data[100_001:])
    monkeypatch.setattr(fixity, "_findings", lambda compared: compared)
    compared = collect_rows(
        audit(expected, build_merkle_tree(spark, replica_dir)), "file", "position"
    )
    assert {(name, offset >> 16) for name, offset in compared} == {(file.name, 1)}


def test_audit_of_empty_archive_reports_all_records_missing(spark, expected, tmp_path):
    empty_tree = build_merkle_tree(
        spark, write_test_archive(spark, [], tmp_path / "empty")
    )
    assert (
        empty_tree.root() is None and collect_rows(audit(empty_tree, empty_tree)) == []
    )
    assert collect_rows(audit(expected, empty_tree), "finding") == [("missing",)] * len(
        PAGE_ROWS
    )
