"""Compare every query that has a SQL equivalent against DuckDB, on data with nulls, duplicates and skewed keys."""

import pytest

from tests.catalogue import EXPECTED_SQL, QUERIES
from tests.support import (
    assert_matches_sql,
    assert_sequential_keys,
    collect_rows,
    run_sql,
    collect_values,
)

SORT_KEYS = {
    "car_avg_price_by_brand_year",
    "car_monthly_avg_price",
    "cars_per_client",
    "most_manager_changes",
    "priciest_pizza",
    "district_extremes",
    "preference_report",
    "above_average_dishes",
}
# Sort columns for queries whose ordering does not break ties.
PARTIAL_SORT_KEYS = {"yearly_check_change": ("name", "year")}
# Unique keys that the reference SQL does not cover.
UNIQUE_KEYS = {
    "cafe_managers": ("manager_uuid",),
    "cafe_restaurants": ("restaurant_uuid",),
    "cafe_load": ("restaurant_uuid", "report_date"),
    "cafe_incremental_load": ("batch", "restaurant_uuid"),
    "migrate_and_append_orders": ("order_id",),
}
LAST_PAYMENT = "SELECT max(payment_id) AS last FROM order_statuses"
# Sequential keys omitted from the reference SQL, each with a query for the value the sequence starts after.
SERIAL_KEYS = {
    "car_shop_load": ("sale_id", "SELECT 0 AS last"),
    "car_shop_incremental_load": ("sale_id", "SELECT 0 AS last"),
    "rate_history": ("history_id", "SELECT 0 AS last"),
    "stream_car_sales_ingest": ("client_id", "SELECT 0 AS last"),
    "stream_rate_history": ("history_id", "SELECT 0 AS last"),
    "add_payments": ("payment_id", LAST_PAYMENT),
    "stream_payments": ("payment_id", LAST_PAYMENT),
}


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, messy_dir, name):
    result = assert_matches_sql(
        QUERIES[name](spark, messy_dir), messy_dir, EXPECTED_SQL[name]
    )
    assert result.num_rows > 0
    if name in SORT_KEYS:
        assert collect_rows(result) == collect_rows(
            run_sql(messy_dir, EXPECTED_SQL[name])
        )
    if name in PARTIAL_SORT_KEYS:
        assert collect_rows(result, *PARTIAL_SORT_KEYS[name]) == sorted(
            collect_rows(result, *PARTIAL_SORT_KEYS[name])
        )
    if name in UNIQUE_KEYS:
        assert len(set(collect_rows(result, *UNIQUE_KEYS[name]))) == result.num_rows
    if name in SERIAL_KEYS:
        key_column, last_key_sql = SERIAL_KEYS[name]
        assert_sequential_keys(
            result,
            key_column,
            *collect_values(run_sql(messy_dir, last_key_sql), "last")
        )
