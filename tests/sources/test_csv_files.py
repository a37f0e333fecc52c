from datetime import date

import pytest

from tests.support import collect_multiset, make_df
from tillworks.sources.csv_files import read_csv, write_csv

SCHEMA = "id long, note string, price double, day date, tail string"


def test_round_trip_preserves_all_values(spark, tmp_path):
    texts = [
        "a,b",
        'say "hi"',
        "\\",
        '\\"',
        "one\ntwo",
        "one\r\ntwo",
        "\r",
        " x ",
        " ",
        "",
        None,
        "Ёж 🦔",
        "#",
        "NULL",
    ]
    prices = [0.1, 1e-7, 1.005, float("inf"), None]
    rows = [
        (n, text, prices[n % 5], date(1500 + n, 2, 3) if n % 2 else None, text)
        for n, text in enumerate(texts)
    ]
    write_csv(make_df(spark, SCHEMA, rows), str(tmp_path / "export"))
    assert collect_multiset(
        read_csv(spark, str(tmp_path / "export"), SCHEMA, required=["id"])
    ) == collect_multiset(rows)


def test_parses_crlf_line_endings_and_unquoted_empty_strings(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(
        b"id,note,price,day,tail\r\n1,null,2.5,2020-01-02,\r\n"
    )
    df = read_csv(spark, str(tmp_path), SCHEMA, line_breaks=False)
    assert collect_multiset(df) == collect_multiset(
        [(1, None, 2.5, date(2020, 1, 2), "")]
    )


# Intentionally malformed CSV files.
@pytest.mark.parametrize(
    ("text", "error"),
    [
        ("id,note,price,day,tail\n1,a,cheap,null,b\n", "bad price: cheap"),
        ("id,note,price,day,tail\n1,a,,null,b\n", "bad price"),
        ("id,note,price,day,tail\n1.5,a,2.5,null,b\n", "bad id"),
        ("id,note,price,day,tail\n1,a,2.5,2020,b\n", "bad day"),
        ("id,note,price,day,tail\n1,a,2.5\n", "FAILED_READ_FILE"),
        ("id,note,price,day,tail\n1,a,2.5,null,b,c\n", "FAILED_READ_FILE"),
        ("id,tail,price,day,note\n1,a,2.5,null,b\n", "FAILED_READ_FILE"),
        ("id,note,price,day,tail\nnull,a,2.5,null,b\n", "has no id"),
        (
            'id,note,price,day,tail\n1,a,2.5,null,"b\n' + "2,a,2.5,null,b\n" * 99,
            "unclosed quote",
        ),
        ('id,note,price,day,tail\n1,"a",2.5,null,"Ru', "unclosed quote"),
        ('id,note,price,day,tail\n1,"Sam"Lee,2.5,null,b\n', "FAILED_READ_FILE"),
        ("id,note,price,day,tail\n1,a,0x1p3,null,b\n", "bad price: 0x1p3"),
        ("id,note,price,day,tail\n1,a,7.0f,null,b\n", "bad price: 7.0f"),
    ],
)
def test_malformed_record_fails_read(spark, tmp_path, text, error):
    (tmp_path / "export.csv").write_text(text)
    with pytest.raises(Exception, match=error):
        read_csv(spark, str(tmp_path), SCHEMA, required=["id"]).collect()
