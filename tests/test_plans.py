"""Check physical plans for properties that affect scalability."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import udf
from pyspark.sql.classic.dataframe import DataFrame

from tests.catalogue import EXPECTED_SQL, QUERIES
from tests.support import assert_matches_sql, get_physical_plan, write_tables

PLAN_ANTIPATTERNS = {
    "a join without keys": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python called row by row": r"BatchEvalPython",
    "a sort or window in one task": r"Sort .*\n.*Exchange SinglePartition",
}


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed or written during the test."""
    captured_plans = []

    def capture_plans(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def wrapper(self, *args):
            captured_plans.append(get_physical_plan(get_df(self)))
            return original(self, *args)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(DataFrame, "checkpoint", lambda df: df)
    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    return captured_plans


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


def find_antipatterns(plan):
    return [
        antipattern
        for antipattern, regex in PLAN_ANTIPATTERNS.items()
        if re.search(regex, plan)
    ]


def test_detects_each_antipattern(spark):
    df = spark.range(0, 9, numPartitions=2)
    identity_udf = udf(lambda value: value, "long")
    antipattern_dfs = [
        df.crossJoin(df),
        df.select(identity_udf("id")),
        df.selectExpr("rank() OVER (ORDER BY -id)"),
    ]
    assert [
        find_antipatterns(get_physical_plan(result_df)) for result_df in antipattern_dfs
    ] == [[antipattern] for antipattern in PLAN_ANTIPATTERNS]


@pytest.mark.parametrize("name", QUERIES)
def test_query_avoids_antipatterns_and_handles_empty_tables(
    spark, empty_dir, plans, name
):
    result_df = QUERIES[name](spark, empty_dir)
    for plan in [*plans, get_physical_plan(result_df)]:
        assert find_antipatterns(plan) == []
    if name in EXPECTED_SQL:
        assert_matches_sql(result_df, empty_dir, EXPECTED_SQL[name])
    else:
        assert result_df.collect() == []


def test_cafe_load_scans_reports_four_times_and_parses_menus_once(
    spark, settings, empty_dir, plans
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    QUERIES["cafe_load"](spark, empty_dir)
    assert "".join(plans).count("cafe_reports.parquet") == 4
    assert "".join(plans).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("name", "scan"),
    [
        ("logs_between", "GreaterThanOrEqual(datetime,2021-05-01"),
        ("car_monthly_avg_price", "GreaterThanOrEqual(date,2022-01-01)"),
        ("yearly_check_change", "LessThan(report_date,2023-01-01)"),
        ("period_salary", "LessThanOrEqual(work_date,2023-05-31)"),
        ("order_lines_by_age_band", "LessThanOrEqual(order_dt,2021-05-30"),
        ("unpaid_order_count", "In(status_id, [1,2])"),
        ("unpaid_order_count", "ReadSchema: struct<order_id:bigint,city_id:bigint>"),
        ("approx_heavy_users", "ReadSchema: struct<user_id:string>"),
    ],
)
def test_filters_and_projections_are_pushed_down(
    spark, settings, empty_dir, name, scan
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert scan in get_physical_plan(QUERIES[name](spark, empty_dir))
