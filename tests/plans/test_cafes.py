"""All names and phone numbers are synthetic test data, and some menus are intentionally malformed."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    make_df,
    collect_rows,
    run_sql,
    collect_values,
    write_tables,
)
from tillworks.plans.cafes import (
    expected_sql,
    geography,
    jobs,
    menus,
    model,
    queries,
    reports,
    staffing,
)
from tillworks.plans.cafes.forecast import forecast_checks
from tillworks.streaming.expected_sql import STREAM_CAFE_SALES_UPSERT


def make_report(name="A", day=1, **overrides):
    return {
        "report_date": day and date(2022, 1, day),
        "cafe_name": name,
        "type": "bar",
        "avg_check": Decimal(100),
        "manager": "Kim",
        "manager_phone": "1",
        "longitude": 1.0,
        "latitude": 1.0,
        "menu": "{}",
        "received_at": datetime(2023, 1, 1),
        **overrides,
    }


def build_cafe_tables(spark, *rows):
    raw = make_df(spark, "cafe_reports", list(rows))
    return raw, model.build_restaurants(
        model.build_sites(raw), model.validate_menus(model.parse_menus(raw)).accepted
    )


def test_builds_one_restaurant_per_site_and_distinct_menu(spark):
    _, restaurants = build_cafe_tables(
        spark,
        make_report(menu='{"a": {"x": 1}, "b": 2}'),
        make_report(menu='{"b": 0, "a": {"x": 1.0}, "b": 2e0}', latitude=91.0),
        make_report(menu='{"c": {}}', type="canteen"),
        make_report("no menu", menu='{"cut off'),
        make_report("n" * 51),
        make_report(None),
    )
    expected = [
        ("A", degrees, degrees, sections)
        for degrees in (1.0, None)
        for sections in (1, 2)
    ]
    assert collect_multiset(
        restaurants, "name", "longitude", "latitude", "sections"
    ) == collect_multiset(expected)
    assert len(set(collect_values(restaurants, "restaurant_uuid"))) == 4
    assert json.loads(min(collect_values(restaurants, "menu"))) == {
        "a": {"x": 1},
        "b": 2,
    }


def test_only_in_range_json_numbers_parse_as_prices(spark):
    pizzas = '{"a": 1, "a": 2.005, "b": "9", "c": true, "d": 9999.995, "e": 1e2, "f": {"S": 5}, "g": null, "h": -1e-99}'
    _, restaurants = build_cafe_tables(
        spark,
        make_report(
            "A",
            menu=f'{{"revision": 7, "text": "{{\\"x\\": 1}}", "\\u041fицца": {pizzas}}}',
        ),
        make_report("B", menu='{"Пицца": ["a"], "пицца": {"z": 5}}'),
        make_report("C", menu='{"Пицца": {}}'),
    )
    expected_prices = {
        **dict.fromkeys("bcdfg"),
        "a": Decimal("2.01"),
        "e": 100,
        "h": 0,
        "z": 5,
    }
    assert (
        dict(collect_rows(menus.build_price_list(restaurants), "item", "price"))
        == expected_prices
    )
    assert collect_rows(menus.find_most_expensive_items(restaurants)) == [
        ("A", "Пицца", "e", 100)
    ]
    assert collect_rows(menus.find_largest_menu_section(restaurants)) == [("A", 8)]
    assert (
        collect_rows(menus.find_largest_menu_section(restaurants.where("name != 'A'")))
        == []
    )


def test_price_list_handles_special_characters_and_long_numbers(spark):
    items = {":": 1, 'say ":"': 2, "0.5\\": 3, "-": 4, "": 5, '\\"' * 5000: 6}
    menu = (
        json.dumps({"s": items, "list": [{"x": "y"}]})[:-1]
        + ', "t": {"long": 1.00499999999999999999, "far": 1e99}}'
    )
    _, restaurants = build_cafe_tables(spark, make_report(menu=menu))
    assert dict(collect_rows(menus.build_price_list(restaurants), "item", "price")) == {
        **items,
        "long": 1,
        "far": None,
    }


def test_menu_parsing_handles_long_keys_long_numbers_and_deep_nesting(spark):
    long_name = "x" * 60_000
    nested_json = "[" * 20_000 + '{"a":' * 1200 + "1" + "}" * 1200 + "]" * 20_000
    _, restaurants = build_cafe_tables(
        spark,
        make_report("key", menu=f'{{"Пицца": {{"{long_name}": 7, "b": 1}}}}'),
        make_report(
            "number",
            menu=f'{{"Пицца": {{"a": {"9" * 5000}, "b": 2.{"9" * 1500}, "c": 1e-{"9" * 30}}}, "n": 1}}',
        ),
        make_report(
            "deep",
            menu=f'{{"Пицца": {{"a": {nested_json}, "b": 5}}, "more": {nested_json}}}',
        ),
    )
    assert collect_multiset(restaurants, "name", "sections") == collect_multiset(
        [("key", 1), ("number", 2), ("deep", 2)]
    )
    assert collect_rows(menus.find_largest_menu_section(restaurants)) == [("number", 3)]
    assert collect_rows(
        menus.find_most_expensive_items(restaurants), "item", "price"
    ) == [(long_name, 7), ("b", 5), ("b", 3)]
    assert collect_multiset(
        menus.build_price_list(restaurants).where("name = 'number'"), "price"
    ) == collect_multiset([(None,), (3,), (0,)])


def test_top_restaurants_by_type_rank_by_rounded_mean_then_name(spark):
    checks = {
        "D": ["9.00", "9.00", "9.01"],
        "C": ["9.00"],
        "B": ["9.00", "9.01"],
        "A": ["9.00", None],
    }
    raw, restaurants = build_cafe_tables(
        spark,
        *(
            make_report(name, day, avg_check=check and Decimal(check))
            for name in checks
            for day, check in enumerate(checks[name], 1)
        ),
        make_report("E", type="pizzeria", avg_check=Decimal(0)),
    )
    top = reports.top_restaurants_by_type(
        model.daily_checks(raw), restaurants, on="name"
    )
    assert collect_multiset(top) == collect_multiset(
        [
            ("B", "bar", Decimal("9.01")),
            ("A", "bar", 9),
            ("C", "bar", 9),
            ("E", "pizzeria", 0),
        ]
    )


def test_manager_changes_count_distinct_managers_and_break_ties_by_name(
    spark, tmp_path
):
    phones = {"D": "123", "C": "12", "B": "1212", "A": "1", "Z": "1"}
    rows = [
        make_report(name, day, manager_phone=phone)
        for name in phones
        for day, phone in enumerate(phones[name], 1)
    ]
    rows += [
        make_report("A", None, manager_phone="2"),
        make_report("A", manager_phone="8", manager=None),
    ]
    rows += [make_report("no menu", manager_phone=phone, menu=None) for phone in "1234"]
    data_dir = write_tables(tmp_path, cafe_reports=rows)
    assert collect_rows(queries.most_manager_changes(spark, data_dir)) == [
        ("D", 3),
        ("B", 2),
        ("C", 2),
    ]


def test_district_means_are_weighted_by_days_and_exclude_boundary_points(spark):
    raw, restaurants = build_cafe_tables(
        spark,
        *(make_report("A", day, avg_check=Decimal(10)) for day in (1, 2)),
        make_report("B", avg_check=Decimal(11)),
        make_report("B", report_date=date(2021, 12, 31)),
        make_report("border", longitude=2.0),
    )
    square = [[(0, 0), (2, 0), (2, 2), (0, 2)]]
    districts = make_df(
        spark, "districts", [("mid", square), ("mid", square), (None, square)]
    )
    assert collect_multiset(
        reports.district_yearly_checks(
            model.daily_checks(raw), restaurants, districts, on="name"
        )
    ) == collect_multiset(
        [("mid", "bar", 2022, 2, 3, Decimal("10.33")), ("mid", "bar", 2021, 1, 1, 100)]
    )


def test_incremental_load_upserts_checks_adds_cafes_and_preserves_keys(spark, store):
    first_batch, _ = build_cafe_tables(
        spark, make_report("A", 1), make_report("A", 2), make_report("B", 1, menu=None)
    )
    second_batch, _ = build_cafe_tables(
        spark,
        make_report("A", 1, avg_check=Decimal(7), received_at=datetime(2023, 2, 1)),
        make_report("A", 2, avg_check=Decimal(999), received_at=datetime(2022, 2, 1)),
        make_report("B", 3),
    )
    initial_keys = collect_rows(
        store.publish("reports", jobs.load_reports, first_batch, batch=1)[
            "cafe_restaurants"
        ],
        "restaurant_uuid",
        "name",
    )
    for _ in range(2):
        tables = store.publish("reports", jobs.load_reports, second_batch, batch=2)
    sales = tables["daily_sales"].join(tables["cafe_restaurants"], "restaurant_uuid")
    assert collect_multiset(
        sales.selectExpr("name", "day(report_date)", "avg_check")
    ) == collect_multiset([("A", 1, 7), ("A", 2, 100), ("B", 1, 100), ("B", 3, 100)])
    assert len(initial_keys) == 1 and initial_keys[0] in collect_rows(
        sales, "restaurant_uuid", "name"
    )
    assert collect_multiset(
        tables["superseded_reports"], "avg_check", "counted_check"
    ) == collect_multiset([(100, 7), (999, 100)])


def test_tenure_ends_at_managers_next_report_in_any_cafe(spark):
    reports_by_phone = {
        "1": [("A", 1), ("A", 2), ("B", 5), ("B", 6)],
        "2": [("A", 1), ("B", 5), ("B", 5)],
        "3": [("A", 3), ("B", 3)],
        "4": [("A", 1), ("A", 2), ("B", 2), ("A", 7)],
    }
    raw, restaurants = build_cafe_tables(
        spark,
        *(
            make_report(*cafe_day, manager_phone=phone)
            for phone in reports_by_phone
            for cafe_day in reports_by_phone[phone]
        ),
    )
    assignments = model.aggregate_assignments(raw)
    tenures = staffing.build_manager_tenures(
        assignments, model.build_managers(assignments), restaurants
    )
    assert collect_multiset(
        tenures.selectExpr(
            "phone", "name", "day(begin_date)", "day(end_date)", "is_valid"
        )
    ) == collect_multiset(
        [
            ("1", "A", 1, 5, True),
            ("1", "B", 5, 6, True),
            ("2", "A", 1, 5, True),
            ("2", "B", 5, None, True),
            ("3", "A", 3, 3, False),
            ("3", "B", 3, None, True),
            ("4", "A", 1, 2, True),
            ("4", "B", 2, 7, True),
        ]
    )


def test_returning_manager_counts_as_handover(spark):
    raw, _ = build_cafe_tables(
        spark,
        *(
            make_report("A", day, manager_phone=phone)
            for day, phone in zip((1, 2, 5, 9), "1121")
        ),
    )
    assert collect_multiset(
        staffing.find_manager_handovers(raw), "from_phone", "to_phone", "days_in_post"
    ) == collect_multiset([("1", "2", 4), ("2", "1", 4)])


def test_yearly_change_compares_to_previous_year_with_sales(spark):
    means = {2018: 0, 2019: 100, 2021: 150, 2023: 300}
    raw, restaurants = build_cafe_tables(
        spark,
        *(
            make_report(report_date=date(year, 1, 1), avg_check=Decimal(mean))
            for year, mean in means.items()
        ),
    )
    changes = reports.yearly_check_change(
        model.daily_checks(raw), restaurants, date(2023, 6, 15), on="name"
    )
    assert collect_rows(changes, "year", "prev_avg_check", "diff") == [
        (2018, None, None),
        (2019, 0, None),
        (2021, 100, 50),
    ]


def test_district_extremes_exclude_empty_districts_and_boundary_points(spark):
    longitudes = [0.2, 0.4, 0.6, 1.2, 1.4, 2.5, 3.0, 3.0]
    _, restaurants = build_cafe_tables(
        spark,
        *(
            make_report(str(n), longitude=x, latitude=0.5)
            for n, x in enumerate(longitudes)
        ),
    )
    names = ["three", "two", None, "empty"]
    squares = [
        (name, [[(x, 0), (x + 1, 0), (x + 1, 1), (x, 1)]])
        for x, name in enumerate(names)
    ]
    extremes = geography.district_extremes(
        restaurants, make_df(spark, "districts", squares)
    )
    assert collect_rows(extremes) == [("three", 3), (None, 1)]


def test_load_writes_excluded_records_to_audit_tables(spark, store):
    raw, _ = build_cafe_tables(
        spark,
        make_report(),
        make_report(
            avg_check=Decimal(90),
            received_at=datetime(2023, 1, 2),
            manager="Jo",
            type="pub",
            menu="[]",
        ),
        make_report("B", None, menu=None),
    )
    tables = store.publish(None, jobs.load_reports, raw)
    assert collect_values(tables["daily_sales"], "avg_check") == [90]
    assert collect_rows(tables["superseded_reports"], "avg_check", "counted_check") == [
        (100, 90)
    ]
    assert sorted(collect_values(tables["rejected_reports"], "reasons")) == [
        ["bad_type"],
        ["missing_date"],
    ]
    assert collect_rows(tables["rejected_menus"]) == [
        ("A", "[]", ["not_a_json_object"])
    ]
    assert collect_rows(tables["shared_phones"], "name", "name_count") == [("Kim", 2)]
    assert collect_rows(tables["unloaded_cafes"]) == [("B", 1)]


def test_analyses_of_stored_tables_match_reference_sql(spark, store, scale):
    tables = jobs.run_cafes(spark, scale("sf0.01"), store.root, queries.TODAY)
    for name in set(jobs.ANALYSES) - {"closest_restaurant_pair"}:
        actual = (
            spark.sql(f"SELECT * FROM {name}") if name in jobs.VIEWS else tables[name]
        )
        assert_matches_sql(actual, scale("sf0.01"), getattr(expected_sql, name.upper()))


@pytest.fixture(scope="module")
def sites(messy_dir):
    return [
        site
        for site in collect_rows(run_sql(messy_dir, expected_sql.SITES))
        if site[2] is not None
    ]


def test_nearest_competitors_and_closest_pair_match_brute_force(
    spark, messy_dir, sites
):
    expected = brute_force.nearest_competitors(sites)
    actual = collect_rows(queries.nearest_rival_restaurant(spark, messy_dir))
    assert sorted(row[:4] for row in actual) == sorted(sites)
    assert all(
        (row[5], row[4]) == pytest.approx(expected[row[:4]], abs=1e-6) for row in actual
    )

    metres, *pair = min(
        (metres, *sorted([site[0], competitor]), site[1])
        for site, (metres, competitor) in expected.items()
    )
    assert collect_rows(queries.closest_restaurant_pair(spark, messy_dir)) == [
        pytest.approx((*pair, metres), abs=1e-6)
    ]


def test_restaurant_clusters_match_brute_force(spark, messy_dir, sites):
    expected = [
        (*site, min(cluster)[0], len(cluster))
        for cluster in brute_force.brute_force_clusters(sites, 100)
        for site in cluster
    ]
    assert collect_multiset(
        queries.restaurant_clusters(spark, messy_dir)
    ) == collect_multiset(expected)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, scale):
    checks = run_sql(
        scale("sf0.1"),
        "SELECT type, year(report_date) AS year, avg_check FROM cafe_reports",
    )
    groups = checks.to_pandas().dropna().groupby(["type", "year"]).avg_check
    actual = collect_rows(queries.approx_check_percentiles(spark, scale("sf0.1")))
    assert {row[:2] for row in actual} == {
        key for key in groups.groups if key[0] in model.RESTAURANT_TYPES
    }
    for restaurant_type, year, count, *estimates in actual:
        values = groups.get_group((restaurant_type, year))
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (values == estimate).any()
            assert (
                (values < estimate).mean() - 0.002
                <= quantile
                <= (values <= estimate).mean() + 0.002
            )


def test_forecast_beats_per_cafe_mean_baseline(spark, scale):
    daily_checks = (
        run_sql(scale("sf0.01"), STREAM_CAFE_SALES_UPSERT)
        .to_pandas()
        .astype({"avg_check": float})
    )
    is_train = daily_checks.report_date < date(2023, 1, 1)
    means = daily_checks[is_train].groupby("cafe_name").avg_check.mean()
    forecast = (
        queries.cafe_check_forecast(spark, scale("sf0.01"))
        .toPandas()
        .astype({"avg_check": float})
    )
    assert len(forecast) == daily_checks[~is_train].cafe_name.isin(means.index).sum()
    baseline_mae = (forecast.cafe_name.map(means) - forecast.avg_check).abs().mean()
    assert (
        forecast.predicted_check - forecast.avg_check
    ).abs().mean() < 0.65 * baseline_mae


def test_forecast_handles_short_history_without_data_leakage(spark):
    checks = [
        ("once", 2022, 50),
        ("once", 2023, 999),
        ("shut", 2022, 0),
        ("shut", 2023, 7),
        ("new", 2023, 7),
    ]
    rows = [(name, date(year, 3, 1), Decimal(check)) for name, year, check in checks]
    daily_checks = make_df(
        spark, "name string, report_date date, avg_check decimal(9,2)", rows
    )
    forecast = forecast_checks(daily_checks, date(2023, 1, 1))
    assert dict(collect_rows(forecast, "name", "predicted_check")) == pytest.approx(
        {"once": 50, "shut": 0}
    )
