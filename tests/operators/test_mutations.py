import pytest
from pyspark.sql.functions import col, sqrt

from tests.support import collect_multiset, make_df, get_physical_plan
from tillworks.operators.constraints import ForeignKey
from tillworks.operators.mutations import (
    append_rows,
    make_length_validator,
    delete_where,
    migrate_columns,
    update_where,
    with_columns_evaluated_once,
)


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    table = make_df(spark, "id long, discount smallint, note string", [(1, 5, "old")])
    table = append_rows(table, make_df(spark, "id int", [(2,)]), {"discount": 0})
    table = append_rows(
        table, make_df(spark, "discount int, id int", [(None, 3)]), {"discount": 0}
    )
    assert collect_multiset(table) == collect_multiset(
        [(1, 5, "old"), (2, 0, None), (3, None, None)]
    )
    assert table.dtypes[:2] == [("id", "bigint"), ("discount", "smallint")]
    with pytest.raises(ValueError, match="colour"):
        append_rows(table, make_df(spark, "colour string", []))


def test_update_assignments_use_original_values(spark):
    df = make_df(spark, "a int, b int", [(1, 2), (5, 6), (None, 7)])
    swapped = update_where(df, col("a") < 3, {"a": col("b"), "b": col("a")})
    assert collect_multiset(swapped) == collect_multiset([(2, 1), (5, 6), (None, 7)])


def test_expensive_expression_is_not_inlined_into_filters(spark):
    df = with_columns_evaluated_once(spark.range(9), {"root": sqrt("id")}).filter(
        "root BETWEEN 2 AND 2.1"
    )
    assert collect_multiset(df) == collect_multiset([(4, 2.0)])
    assert get_physical_plan(df).count("SQRT") == 1


def test_migration_preserves_original_values_in_rejected_rows(spark):
    df = make_df(
        spark,
        "n string, tag string, spare int",
        [("1", "a", 0), (None, None, 0), ("x", "long", 0)],
    )
    result = migrate_columns(
        df,
        {"n": lambda column: column.try_cast("int"), "tag": make_length_validator(2)},
        drop=["spare"],
    )
    assert collect_multiset(result.accepted) == collect_multiset(
        [(1, "a"), (None, None)]
    )
    assert collect_multiset(result.rejected) == collect_multiset(
        [("x", "long", 0, ["n", "tag"])]
    )


def test_deletes_cascade_through_foreign_keys(spark):
    tables = {
        "towns": make_df(spark, "town int, size int", [(1, 10), (2, 20), (3, None)]),
        "shops": make_df(
            spark, "shop int, town int", [(1, 1), (2, 2), (3, None), (4, 3)]
        ),
        "tills": make_df(
            spark, "till int, shop int", [(1, 1), (2, 2), (3, 4), (4, None)]
        ),
        "staff": make_df(
            spark, "name string, shop int", [("a", 1), ("b", 2), ("c", 4)]
        ),
    }
    foreign_keys = [
        ForeignKey("tills", "shop", "shops", "shop"),
        ForeignKey("staff", "shop", "shops", "shop", on_delete="set null"),
        ForeignKey("shops", "town", "towns", "town"),
    ]
    remaining = delete_where(
        tables, {"towns": col("size") < 15, "shops": col("shop") == 4}, foreign_keys
    )
    assert collect_multiset(remaining["towns"]) == collect_multiset(
        [(2, 20), (3, None)]
    )
    assert collect_multiset(remaining["shops"]) == collect_multiset([(2, 2), (3, None)])
    assert collect_multiset(remaining["tills"]) == collect_multiset([(2, 2), (4, None)])
    assert collect_multiset(remaining["staff"]) == collect_multiset(
        [("a", None), ("b", 2), ("c", None)]
    )
