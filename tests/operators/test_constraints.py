import pytest
from pyspark.sql.functions import col

from tests.support import collect_multiset, make_df
from tillworks.operators.constraints import (
    ConstraintViolation,
    ForeignKey,
    UniqueKey,
    check_foreign_key,
    validate_rows,
    check_unique,
    enforce_keys,
    all_not_null,
    within_max_lengths,
)


def test_nulls_pass_every_rule_except_not_null(spark):
    df = make_df(
        spark,
        "name string, size int",
        [("ёж", 1), ("ok", None), (None, 1), ("long", 0)],
    )
    rules = {
        "no_name": all_not_null("name"),
        "too_long": within_max_lengths({"name": 2}),
        "too_small": col("size") > 0,
    }
    result = validate_rows(df, rules)
    assert collect_multiset(result.accepted) == collect_multiset(
        [("ёж", 1), ("ok", None)]
    )
    assert collect_multiset(result.rejected) == collect_multiset(
        [(None, 1, ["no_name"]), ("long", 0, ["too_long", "too_small"])]
    )


def test_nulls_violate_primary_key_but_not_unique_key(spark):
    df = make_df(
        spark, "a int, b int", [(1, 1), (1, 1), (1, 2), (2, None), (3, None), (3, None)]
    )
    assert collect_multiset(check_unique(df, ["a", "b"])) == collect_multiset(
        [(["1", "1"], 2)]
    )
    assert collect_multiset(
        check_unique(df, ["a", "b"], primary=True)
    ) == collect_multiset([(["1", "1"], 2), (["2", None], 1), (["3", None], 2)])


def test_foreign_key_check_counts_orphans_and_ignores_nulls(spark):
    child = make_df(spark, "owner int", [(1,), (2,), (2,), (None,)])
    parent = make_df(spark, "id int", [(1,), (1,), (3,), (None,)])
    assert collect_multiset(
        check_foreign_key(child, "owner", parent, "id")
    ) == collect_multiset([("2", 2)])


def test_enforce_keys_reports_violated_constraint(spark):
    tables = {
        "pets": make_df(spark, "owner int", [(1,), (9,)]),
        "people": make_df(spark, "id int", [(1,), (2,)]),
    }
    enforce_keys(tables, [UniqueKey("people", ("id",), primary=True)])
    with pytest.raises(ConstraintViolation, match=r"pets\.owner.*'9'"):
        enforce_keys(
            tables,
            [
                UniqueKey("pets", ("owner",)),
                ForeignKey("pets", "owner", "people", "id"),
            ],
        )
