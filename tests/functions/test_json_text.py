import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import make_df, collect_values
from tillworks.functions.json_text import parse_object_array
from tillworks.plans.cafes.menus import parse_menu

json_scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.text()
    | st.integers(-(10**6), 10**6).map(lambda n: n / 8)
)
values = st.recursive(
    json_scalars,
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=8,
)


def canonicalize_json(spark, texts):
    df = make_df(spark, "text string", [(text,) for text in texts]).coalesce(1)
    return collect_values(
        df.select(parse_menu(col("text"))["menu"].alias("json")), "json"
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.dictionaries(st.text(), values, max_size=4), min_size=5, max_size=20)
)
def test_canonical_json_ignores_formatting_and_preserves_values(spark, objects):
    plain = [json.dumps(value, ensure_ascii=False) for value in objects]
    reformatted = [
        json.dumps(dict(reversed(value.items())), indent=2) for value in objects
    ]
    canonical = canonicalize_json(spark, plain + reformatted)
    assert canonical[: len(objects)] == canonical[len(objects) :]
    assert [json.loads(text) for text in canonical[: len(objects)]] == objects


def test_normalizes_numbers_and_duplicate_keys(spark):
    equivalent = [
        '{"a":450}',
        '{"a":450.00}',
        '{"a":4.5e2}',
        '{"a":1,"a":45000E-2}',
        '{"\\u0061":450}',
    ]
    assert set(canonicalize_json(spark, equivalent)) == {'{"a":450}'}
    distinct = [
        '{"a":0.1}',
        '{"a":0.10000000000000000001}',
        '{"a":"0.1"}',
        '{"a":1e999}',
        '{"a":"\\ud800"}',
    ]
    assert len(set(canonicalize_json(spark, distinct)) - {None}) == len(distinct)


def test_malformed_or_non_object_json_returns_null(spark):
    # Deliberately invalid inputs.
    invalid = [
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        "[{}]",
        "3",
        "",
        None,
    ]
    invalid += [
        "[" * 100_000,
        '{"a":[1}}',
        '{"a":-[]}',
        "{{}:1}",
        '{"a":-Infinity}',
        "{}}",
        '{"a":"\n"}',
    ]
    assert canonicalize_json(spark, invalid) == [None] * len(invalid)


def test_parse_object_array_accepts_only_well_formed_arrays_of_objects(spark):
    # Deliberately invalid inputs.
    invalid = [
        '{"a":1}',
        '[{"a":1}] x',
        '[{"a":1}]]',
        '[{"a":1}],[]',
        '[{"a":1}',
        "[{'a':1}]",
        "[1]",
        "null",
        "",
        None,
    ]
    df = make_df(
        spark,
        "text string",
        [(text,) for text in [' [{"a":1},{"b":2,"a":"x"}] ', "[]", *invalid]],
    )
    parsed_df = df.select(parse_object_array(col("text"), "a: string")["a"].alias("a"))
    assert collect_values(parsed_df, "a") == [["1", "x"], []] + [None] * len(invalid)
