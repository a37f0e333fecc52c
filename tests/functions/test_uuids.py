import uuid

from pyspark.sql.functions import col

from tests.support import make_df, collect_values
from tillworks.functions.uuids import parse_uuid, deterministic_uuid

# Synthetic UUID for testing.
SAMPLE_UUID = "0a1b2c3d-4e5f-6071-8293-a4b5c6d7e8f9"
UUID_HEX_DIGITS = SAMPLE_UUID.replace("-", "")


def test_parse_uuid_normalizes_valid_formats_and_rejects_invalid_ones(spark):
    four_digit_groups = "-".join(
        UUID_HEX_DIGITS[start : start + 4] for start in range(0, 32, 4)
    )
    valid = [
        SAMPLE_UUID,
        SAMPLE_UUID.upper(),
        UUID_HEX_DIGITS,
        f"{{{SAMPLE_UUID}}}",
        f"{{{UUID_HEX_DIGITS}}}  ",
        f"{SAMPLE_UUID}   ",
        four_digit_groups,
    ]
    invalid = [
        f" {SAMPLE_UUID}",
        f"{{{SAMPLE_UUID}",
        f"{SAMPLE_UUID}}}",
        f"{SAMPLE_UUID}\n",
        f"{SAMPLE_UUID}-",
        SAMPLE_UUID[:-1],
        f"g{SAMPLE_UUID[1:]}",
        f"0-{UUID_HEX_DIGITS[1:]}",
        "",
        None,
    ]
    df = make_df(spark, "text string", [(text,) for text in valid + invalid])
    assert collect_values(df.select(parse_uuid(col("text")).alias("id")), "id") == [
        SAMPLE_UUID
    ] * len(valid) + [None] * len(invalid)


def test_distinct_keys_get_distinct_valid_uuids(spark):
    keys = [("ab", "c"), ("a", "bc"), ("a", None), (None, "a"), ("a", ""), ("ab", "c")]
    ids = collect_values(
        make_df(spark, "x string, y string", keys).select(
            deterministic_uuid("x", "y").alias("id")
        ),
        "id",
    )
    assert len(set(ids)) == 5 and ids[0] == ids[-1]
    assert all(
        str(uuid.UUID(text)) == text and uuid.UUID(text).version == 3 for text in ids
    )
