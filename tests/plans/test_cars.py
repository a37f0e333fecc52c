"""All names and phone numbers are synthetic test data."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import (
    assert_sequential_keys,
    collect_multiset,
    make_df,
    collect_rows,
    run_sql,
    collect_values,
    write_tables,
)
from tillworks.plans.cars import expected_sql, jobs, model, queries, reports
from tillworks.plans.cars.identity import resolve_client_identities
from tillworks.plans.cars.pricing import predict_list_prices
from tillworks.plans.cars.staging import split_raw_sales
from tillworks.sources.csv_files import write_csv


def make_sale(**overrides):
    return {
        "id": 1,
        "auto": "Nova Model X, red",
        "gasoline_consumption": 7.0,
        "price": 9000.0,
        "date": date(2022, 3, 1),
        "person": "Sam Lee",
        "phone": "+1 555",
        "discount": 0,
        "brand_origin": "Ruritania",
        **overrides,
    }


def raw(spark, *sales):
    return make_df(spark, "car_sales_raw", list(sales))


def test_composite_fields_are_split_without_trimming_by_default(spark):
    sales = raw(
        spark,
        make_sale(person="Dr. Sam Lee"),
        make_sale(auto="Solo", person=""),
        make_sale(auto="A,b c,d", person="Al  Bo"),
    )
    columns = ("car_brand", "car_model", "car_color", "first_name", "last_name")
    assert collect_rows(split_raw_sales(sales).accepted, *columns) == [
        ("Nova", " Model X", " red", "Dr.", "Sam"),
        ("Solo", "", "", "", ""),
        ("A,b", "", "b c", "Al", ""),
    ]
    assert collect_rows(
        split_raw_sales(sales, trim=True).accepted, "car_model", "car_color"
    )[0] == ("Model X", "red")


def test_list_prices_use_exact_decimal_arithmetic(spark):
    cases = [
        (9000.0, 10, "10000.00"),
        (100.02, 20, "125.03"),
        (1.005, 0, "1.01"),
        (0.00005, 99, "0.01"),
    ]
    staged = split_raw_sales(
        raw(
            spark,
            *(
                make_sale(price=price, discount=discount)
                for price, discount, _ in cases
            ),
        )
    ).accepted
    assert collect_values(staged, "price") == [
        Decimal(list_price) for *_, list_price in cases
    ]


def test_rejected_rows_list_each_failed_validation_rule(spark):
    cases = [
        (make_sale(auto="Porsche 911 S, red", brand_origin=None), []),
        (make_sale(gasoline_consumption=-0.04, price=9999999.994), []),
        (make_sale(discount=None, price=-1.0), ["missing_value"]),
        (make_sale(discount=100), ["bad_discount"]),
        (make_sale(discount=-32768, price=9999999.0), ["bad_discount"]),
        (make_sale(discount=99, price=9999999.0), ["bad_price"]),
        (make_sale(price=0.004), ["bad_price"]),
        (
            make_sale(price=1e300, gasoline_consumption=99.95),
            ["bad_price", "bad_consumption"],
        ),
        (
            make_sale(price=float("nan"), gasoline_consumption=float("nan")),
            ["bad_price", "bad_consumption"],
        ),
        (
            make_sale(auto="Nova X, aquamarine", person=None),
            ["missing_value", "too_long"],
        ),
    ]
    result = split_raw_sales(
        raw(spark, *({**row, "id": n} for n, (row, _) in enumerate(cases)))
    )
    assert collect_values(result.accepted, "id") == [0, 1]
    assert collect_values(result.rejected, "reasons") == [
        reasons for _, reasons in cases if reasons
    ]


def test_shared_phones_and_multiple_consumption_values_fan_out_sales(spark, store):
    sales = raw(
        spark,
        make_sale(price=100.0),
        make_sale(
            price=200.0,
            person="Ann Lee",
            gasoline_consumption=None,
            brand_origin="Atlantis",
        ),
        make_sale(price=1000.0, auto="Nova Y, red", phone="+7"),
    )
    tables = jobs.merge_export(store, sales)
    assert collect_multiset(tables["sales"], "car_price") == {
        (100,): 4,
        (200,): 4,
        (1000,): 1,
    }
    assert collect_multiset(tables["origin_conflicts"]) == collect_multiset(
        [("Nova", "Ruritania", 2, "Ruritania"), ("Nova", "Atlantis", 1, "Ruritania")]
    )

    purchases = model.to_purchases(tables["staged"])
    for facts in (
        reports.read_stored_sales(tables),
        reports.derive_weighted_sales(purchases),
    ):
        assert (
            collect_values(reports.monthly_avg_price(facts), "price_avg")
            == [0, 0, Decimal("244.44")] + [0] * 9
        )
    for facts in (
        reports.read_stored_sales(tables, True),
        reports.derive_weighted_sales(purchases, True),
    ):
        duplicated_cars = ", ".join([" Model X, Nova"] * 4)
        assert collect_rows(reports.cars_per_client(facts)) == [
            ("Ann Lee", duplicated_cars),
            ("Sam Lee", duplicated_cars + ",  Y, Nova"),
        ]

    skus = tables["sales"].select(
        col("car_id").alias("sku_id"), "car_id", "color_id", lit(100).alias("price")
    )
    assert collect_multiset(
        model.resolve_sale_skus(tables["staged"], tables, skus.distinct()), "car_price"
    ) == {(100,): 2 * 8}


def test_sku_resolution_spreads_skewed_join_key_across_partitions(spark, store):
    skewed_sales = [make_sale(id=n) for n in range(40)]
    tables = jobs.merge_export(
        store,
        raw(
            spark,
            make_sale(id=40, date=date(2023, 1, 1)),
            *skewed_sales,
            make_sale(id=41, date=date(2020, 1, 1)),
        ),
    )
    skus = tables["sales"].select(
        lit(1).alias("sku_id"), "car_id", "color_id", col("car_price").alias("price")
    )
    matched = model.resolve_sale_skus(
        tables["staged"], tables, skus.distinct(), tile_side=8
    )
    rows = collect_rows(
        matched.select("sale_date", "raw_id", "sale_id", spark_partition_id())
    )
    assert len(rows) == len({row[:3] for row in rows}) == 40 * 40 + 2
    assert [row[0] for row in rows] == sorted(row[0] for row in rows)
    assert max(collect_multiset([row[3:] for row in rows]).values()) < len(rows) / 4


def test_origin_conflicts_accumulate_across_exports_and_report_stored_country(
    spark, store
):
    def load_and_get_conflicts(*origins):
        sales = raw(
            spark,
            *(
                make_sale(auto=f"{brand} X, red", brand_origin=country)
                for brand, country in origins
            ),
        )
        variants = model.count_variants(
            model.to_purchases(split_raw_sales(sales).accepted)
        )
        return store.publish(None, jobs.load_catalog, variants)["origin_conflicts"]

    assert (
        load_and_get_conflicts(("Nova", "R"), ("Zed", "R"), ("Calm", "R")).count() == 0
    )
    assert collect_multiset(
        load_and_get_conflicts(
            ("Nova", "A"), ("Nova", "A"), ("Nova", "B"), ("Zed", "Q"), ("Calm", "R")
        )
    ) == collect_multiset(
        [
            ("Nova", "R", 1, "R"),
            ("Nova", "A", 2, "R"),
            ("Nova", "B", 1, "R"),
            ("Zed", "R", 1, "R"),
            ("Zed", "Q", 1, "R"),
        ]
    )
    tables = store.publish(
        None, jobs.delete_dimension_rows, {"countries": col("country") == "R"}
    )
    assert collect_values(tables["origin_conflicts"], "chosen_country") == [None] * 5


def test_avg_price_by_brand_year_filters_date_range_and_rounds_half_up(spark, tmp_path):
    prices_by_date = {
        date(2014, 12, 31): 9.0,
        date(2015, 1, 1): 1.0,
        date(2015, 6, 1): 1.01,
        date(2022, 12, 31): 3.0,
        date(2023, 1, 1): 9.0,
    }
    data_dir = write_tables(
        tmp_path,
        car_sales_raw=[
            make_sale(date=day, price=price)
            for day, price in {**prices_by_date, None: 9.0}.items()
        ],
    )
    assert collect_rows(queries.car_avg_price_by_brand_year(spark, data_dir)) == [
        ("Nova", 2015, Decimal("1.01")),
        ("Nova", 2022, 3),
    ]


def test_phone_prefix_query_counts_distinct_phones(spark, tmp_path):
    phones = [
        ("A", "+1 555"),
        ("B", "+1 555"),
        ("A", "+12"),
        ("A", " +1"),
        ("A", "+7 +1"),
        ("A", None),
        (None, "+1 9"),
    ]
    data_dir = write_tables(
        tmp_path,
        car_sales_raw=[
            make_sale(person=person, phone=phone) for person, phone in phones
        ],
    )
    assert collect_rows(queries.car_clients_with_phone_prefix(spark, data_dir)) == [
        (2,)
    ]


def test_failed_run_resumes_and_incremental_loads_preserve_keys(
    spark, store, tmp_path, monkeypatch
):
    first_path = str(tmp_path / "first")
    second_path = str(tmp_path / "second")
    write_csv(
        raw(spark, make_sale(gasoline_consumption=None), make_sale(date=None)),
        first_path,
    )
    write_csv(
        raw(
            spark,
            make_sale(
                person="Ann Lee", gasoline_consumption=None, brand_origin="Atlantis"
            ),
        ),
        second_path,
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(jobs, "write_reports", lambda txn: 1 / 0)
        jobs.run_car_shop(spark, first_path, store.root)
    assert list(store.snapshot()) == ["raw"]

    jobs.run_car_shop(spark, first_path, store.root)
    for export_path in (second_path, f"file://{second_path}/", first_path):
        tables = jobs.run_car_shop(spark, export_path, store.root)
    assert collect_multiset(
        model.build_sale_details(tables, "batch"),
        "batch",
        "client_id",
        "car_id",
        "first_name",
    ) == collect_multiset([(1, 1, 1, "Sam"), (2, 1, 1, "Sam"), (2, 2, 1, "Ann")])
    assert_sequential_keys(tables["sales"].where("batch = 2"), "sale_id", after=1)
    assert [tables[name].count() for name in ("raw", "rejected", "countries")] == [
        3,
        1,
        2,
    ]
    assert collect_rows(tables["car_price_range_by_country"]) == [
        ("Ruritania", 9000, 9000)
    ]
    assert collect_rows(tables["car_null_consumption"]) == [(2, Decimal("66.67"))]


def test_malformed_export_publishes_nothing(spark, store, tmp_path):
    write_csv(raw(spark, make_sale(), make_sale(price=None)), str(tmp_path / "export"))
    with pytest.raises(Exception, match="has no price"):
        jobs.run_car_shop(spark, str(tmp_path / "export"), store.root)
    assert not store.snapshot()


def test_identity_resolution_is_transitive_and_ignores_blank_values(spark):
    records = [("A", "3"), ("A", "2"), ("B", "2"), ("B", "1"), ("B", "1"), ("C", "9")]
    records += [("", "9"), ("", "1"), ("A", None)]
    assert collect_multiset(
        resolve_client_identities(
            make_df(spark, "person string, phone string", records)
        )
    ) == collect_multiset(
        [
            ("A", "3", "1", 4),
            ("A", "2", "1", 4),
            ("B", "2", "1", 4),
            ("B", "1", "1", 4),
            ("C", "9", "9", 1),
        ]
    )


def test_price_predictions_beat_per_car_model_mean_baseline(spark, scale):
    staged = (
        run_sql(scale("sf0.01"), expected_sql.CAR_SALES_STAGING)
        .to_pandas()
        .astype({"price": float})
    )
    train = staged[staged.sale_date < queries.PREDICTION_START_DATE]
    predictions = (
        queries.car_price_model(spark, scale("sf0.01"))
        .toPandas()
        .astype({"price": float})
    )
    car_keys = ["car_brand", "car_model"]
    baseline = predictions.join(
        train.groupby(car_keys).price.mean().rename("plain"), on=car_keys
    ).plain.fillna(train.price.mean())
    assert len(predictions) == len(staged) - len(train)
    assert (predictions.predicted_price - predictions.price).abs().mean() < 0.5 * (
        baseline - predictions.price
    ).abs().mean()


def test_price_predictions_cover_unseen_cars_without_data_leakage(spark):
    def predict(*sales):
        staged = split_raw_sales(raw(spark, *sales)).accepted
        return dict(
            collect_rows(
                predict_list_prices(staged, date(2022, 1, 1)), "id", "predicted_price"
            )
        )

    train = [
        make_sale(date=date(2021, 1, 1), price=100.0),
        make_sale(date=date(2021, 1, 1), price=400.0, auto="Zed One, red"),
    ]
    holdout = [
        make_sale(id=2),
        make_sale(id=3, auto="Nova New, red"),
        make_sale(id=4, auto="Odd One, red", date=date(9999, 1, 1)),
    ]
    assert predict(*train, *holdout) == pytest.approx({2: 100, 3: 100, 4: 200})
    assert predict(*holdout) == {2: None, 3: None, 4: None}
