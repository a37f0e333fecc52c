"""All users and IDs are synthetic test data."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.support import (
    assert_sequential_keys,
    collect_multiset,
    make_df,
    get_physical_plan,
    collect_rows,
    run_sql,
    collect_values,
    write_tables,
)
from tillworks.operators.constraints import ConstraintViolation, ValidationResult
from tillworks.plans.delivery import (
    event_log,
    expected_sql,
    intake,
    jobs,
    lookups,
    orders,
    payments,
    preferences,
    queries,
    tastes,
    users,
)
from tillworks.plans.delivery.sql_functions import (
    register_calendar_functions,
    register_preference_views,
)
from tillworks.plans.delivery.statements import find_slowest_queries
from tillworks.sources.tables import read_tables
from tillworks.streaming.queries import stream_user_logs

ANN, BEN = (f"0000000{letter}-0000-0000-0000-000000000000" for letter in "ab")
NOW = datetime(2021, 5, 31, 12)
YESTERDAY = datetime(2021, 5, 30, 23, 59, 59)


@pytest.fixture
def small_business(spark, tmp_path):
    return write_tables(
        tmp_path / "input",
        app_users=[
            {"user_id": ANN.upper(), "birth_date": "1990-12-31 ", "city_id": 4},
            {"user_id": "broken"},
        ],
        food_orders=[
            (
                1,
                datetime(2021, 5, 29),
                ANN,
                "Mobile",
                4,
                None,
                None,
                [(None, None), None],
            ),
            (2, YESTERDAY, ANN),
            (3, YESTERDAY.replace(microsecond=1), ANN),
        ],
        order_items=[(1, 10, 1), (1, 10, 1), (2, 11, 1), (3, 10, 5)],
        dishes=[(10, "curry", 1, 0, None), (11, "cod", 0, 1, 0)],
        order_statuses=[(2, 2, NOW, 40, Decimal(5))],
        user_logs=[
            (1, f"{{{BEN}}}", ANN, "open"),
            (2, None, None, "x" * 129),
            (3, "broken"),
        ],
    )


def test_user_migration_trims_trailing_spaces_and_reports_invalid_columns(spark):
    accounts = [
        (
            ANN.replace("-", "") + "  ",
            " Ann" + " " * 200,
            None,
            1,
            "f ",
            "2031-01-02 ",
            "2020-01-02 03:04:05 ",
        ),
        (None, "é" * 101, "", 1, "unspecified", "1990-02-30", ""),
    ]
    result = users.migrate_users(make_df(spark, "app_users", accounts))
    assert collect_rows(result.accepted) == [
        (ANN, " Ann", None, 1, "f", date(2031, 1, 2), datetime(2020, 1, 2, 3, 4, 5))
    ]
    assert collect_values(result.rejected, "reasons") == [
        ["first_name", "gender", "birth_date", "registration_date"]
    ]


def test_age_bands_use_age_as_of_yesterday(spark):
    birth_dates = [
        date(2002, 6, 14),
        date(2002, 6, 15),
        date(2023, 1, 1),
        date(1922, 6, 15),
        date(1922, 6, 14),
        None,
    ]
    users_df = make_df(
        spark, "user_id int, birth_date date", list(enumerate(birth_dates))
    )
    assert collect_multiset(
        users.user_age_bands(users_df, date(2023, 6, 15))
    ) == collect_multiset([(0, "20-30"), (1, "0-20"), (3, "40-100")])


def test_calendar_functions_are_callable_from_sql(spark):
    register_calendar_functions(spark)
    result = spark.sql("""
        SELECT age_yesterday(DATE '2002-06-15', DATE '2023-06-15'), age_yesterday(current_date() - 400),
            is_before_today(TIMESTAMP_NTZ '2021-05-30 23:59:59', DATE '2021-05-31'),
            is_before_today(TIMESTAMP_NTZ '2021-05-30 23:59:59.5', DATE '2021-05-31')
    """)
    assert tuple(result.first()) == (20, 1, True, False)


def test_birthday_filter_does_not_swap_day_and_month(spark):
    accounts = [
        {"city_id": 4, "first_name": birth_date, "birth_date": birth_date}
        for birth_date in ("1990-11-01", "1990-01-11")
    ]
    users_df = users.migrate_users(make_df(spark, "app_users", accounts)).accepted
    assert collect_values(
        users.birthday_users(users_df, month=11, day=1), "first_name"
    ) == ["1990-11-01"]


def test_generated_order_ids_start_after_max_id_including_rejected_rows(spark, store):
    rows = [
        (1, None, ANN, None, 1),
        (1, None, ANN, None, 2),
        (9, NOW, ANN),
        (9, NOW, None),
        (9, NOW, None),
    ]
    rows += [(None, YESTERDAY, BEN)] * 2
    tables = store.publish(
        "orders", jobs.migrate_orders, make_df(spark, "food_orders", rows), NOW
    )
    assert collect_multiset(
        tables["orders"], "order_id", "source_order_id", "order_dt", "user_id"
    ) == collect_multiset(
        [(1, 1, None, ANN), (10, None, NOW, BEN), (11, None, NOW, BEN)]
    )
    assert collect_values(tables["rejected_orders"], "order_id") == [9] * 3


def test_duplicate_payment_offsets_unpaid_order_count(spark):
    orders_df = make_df(
        spark, "order_id long, city_id long", [(1, 1), (2, 1), (None, 2), (2, None)]
    )
    statuses = make_df(
        spark, "order_statuses", [(1, 1), (1, 2), (1, 2), (2, 1), (None, 1)]
    )
    assert collect_multiset(
        orders.unpaid_order_count(orders_df, statuses)
    ) == collect_multiset([(1, 0), (2, 0)])


def test_status_with_null_timestamp_sorts_as_latest(spark):
    orders_df = make_df(
        spark,
        "food_orders",
        [(1, None, ANN), (2, None, ANN), (2, None, BEN), (3, None, BEN)],
    )
    statuses = make_df(
        spark,
        "order_statuses",
        [(1, 3, None), (2, 5, NOW), (3, 1, NOW), (3, 2, NOW), (3, 7, None)],
    )
    latest = orders.latest_order_status(orders_df, statuses)
    assert collect_multiset(
        latest, "user_id", "order_id", "status_name"
    ) == collect_multiset([(ANN, 1, "cooking"), (BEN, 3, "paid")])


def test_above_average_dishes_exclude_dish_equal_to_mean(spark):
    items = make_df(spark, "order_items", [(1, 1, 1), (1, 2, 2), (1, 3, 3)])
    dishes = make_df(spark, "dishes", [(1, "one"), (2, "two"), (3, "three")])
    assert collect_rows(preferences.above_average_dishes(items, dishes)) == [
        ("three", 3)
    ]


def test_visitor_timeline_normalizes_uuid_and_orders_events_by_time(spark):
    events = [
        (1, ANN.upper(), None, "pay", NOW),
        (2, ANN, None, "open", YESTERDAY),
        (3, ANN),
        (4, BEN, None, "x", NOW),
    ]
    logs_df = event_log.migrate_events(make_df(spark, "user_logs", events)).accepted
    assert collect_values(
        event_log.get_visitor_timeline(logs_df, f"{{{ANN.upper()}}}"), "event"
    ) == ["open", "pay"]


def test_lookups_push_down_filters_and_aggregate_only_matching_rows(
    spark, store, small_business, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    inputs = read_tables(
        spark, small_business, "food_orders", "order_statuses", "user_logs"
    )
    tables = store.publish("lookups", lookups.write_lookup_tables, *inputs)
    city_lookup = lookups.count_unpaid_orders_in_city(tables, 4)
    user_lookup = lookups.get_latest_user_order_status(tables, ANN)
    assert (
        "EqualTo(city_id,4)" in get_physical_plan(city_lookup)
        and get_physical_plan(city_lookup).count("partial_sum") == 1
    )
    assert f"EqualTo(user_id,{ANN})" in get_physical_plan(user_lookup)
    assert get_physical_plan(user_lookup).rindex("partial_max") < get_physical_plan(
        user_lookup
    ).index("LeftSemi")
    assert f"EqualTo(visitor_uuid,{BEN})" in get_physical_plan(
        event_log.get_visitor_timeline(tables["logs_by_visitor"], BEN.upper())
    )
    assert collect_rows(lookups.count_unpaid_orders_in_city(tables, 99)) == [
        (0,)
    ] and collect_rows(user_lookup) == [(2, YESTERDAY, None, "paid")]


def test_incremental_load_is_idempotent_and_continues_id_sequences(
    spark, store, small_business, tmp_path
):
    jobs.run_migration(spark, small_business, store.root, NOW)
    batch_dir = write_tables(
        tmp_path / "later",
        food_orders=[{"user_id": BEN, "payment_requests": [(None, Decimal(3))]}] * 2,
        app_users=[{"first_name": "Cy"}, {"first_name": "Cy"}, {"birth_date": "soon"}],
        user_logs=[(None, "broken"), (None, BEN, ANN, "pay")],
    )
    for _ in range(2):
        tables = intake.run_intake(spark, batch_dir, store.root, NOW)
    assert collect_multiset(
        tables["orders"].where("order_id > 3"), "order_id", "order_dt"
    ) == collect_multiset([(4, NOW), (5, NOW)])
    assert_sequential_keys(tables["payments"], "payment_id", after=39)
    assert sorted(collect_values(tables["payments"], "order_id")) == [1, 2, 4, 5]
    assert (
        len(set(collect_values(tables["users"], "user_id")))
        == tables["users"].count()
        == 3
    )
    assert collect_multiset(tables["rejected_users"], "reasons") == collect_multiset(
        [(["user_id"],), (["birth_date"],)]
    )
    assert collect_multiset(
        event_log.get_user_events(tables["user_logs"], ANN), "log_id", "event"
    ) == collect_multiset([(1, "open"), (2, "pay")])


def test_registering_views_triggers_no_spark_job(spark, small_business):
    sales_tables = read_tables(
        spark, small_business, "food_orders", "order_items", "dishes"
    )
    spark.sparkContext.setJobGroup("views", "registering views")
    register_preference_views(
        preferences.get_order_lines_before(*sales_tables, NOW.date()),
        queries.user_age_bands(spark, small_business),
    )
    spark.sparkContext.setJobGroup("others", "")
    assert spark.table("order_lines_by_age_band").count() == 3
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("views") == []


def test_reconciliation_and_ledger_deduplicate_payments(spark):
    costs = [(1, 5), (1, 10), (2, 10), (3, 10), (4, None), (5, 0), (None, 1)]
    orders_df = make_df(
        spark,
        "food_orders",
        [
            {"order_id": order_id, "user_id": f"u{cost}", "final_cost": cost}
            for order_id, cost in costs
        ],
    )
    payment_rows = [
        (1, 2, NOW, 1, 10),
        (1, 2, NOW, 1, 10),
        (2, 2, NOW, 2, None),
        (3, 2, NOW, 3, 6),
        (3, 2, None, 4, 6),
    ]
    statuses = make_df(
        spark,
        "order_statuses",
        [*payment_rows, (4, 2, NOW, 5, 1), (5, 2, NOW), (9, 2, NOW, 6, 1)],
    )
    assert collect_multiset(
        payments.reconcile_payments(orders_df, statuses),
        "order_id",
        "payments",
        "paid",
        "state",
    ) == collect_multiset(
        [
            (1, 1, 10, "settled"),
            (2, 1, 0, "underpaid"),
            (3, 2, 12, "overpaid"),
            (4, 1, 1, "unknown"),
            (5, 0, 0, "unpaid"),
        ]
    )
    assert collect_multiset(
        payments.build_sales_ledger(orders_df, statuses)
    ) == collect_multiset(
        [
            (1, NOW, "u10", 10),
            (2, NOW, "u10", None),
            (3, NOW, "u10", 6),
            (4, None, "u10", 6),
            (5, NOW, "uNone", 1),
        ]
    )


def test_preference_shares_are_weighted_by_quantity_and_ignore_returns(spark):
    schema = "day date, age_group string, spicy int, fish int, meat int, quantity int, lines long"
    line_groups = [
        (1, 0, None, 1, 2),
        (0, 1, 1, 4, 1),
        (1, 1, 1, 0, 9),
        (1, 1, 1, -3, 1),
        (1, 1, 1, None, 1),
    ]
    shares = preferences.compute_weighted_preferences(
        make_df(spark, schema, [(NOW.date(), "0-20", *group) for group in line_groups])
    )
    assert collect_rows(shares, "portions", "spicy", "fish", "meat") == [
        (6, Decimal("33.33"), *[Decimal("66.67")] * 2)
    ]


def test_logs_between_bounds_are_inclusive(spark):
    microsecond = timedelta(microseconds=1)
    timestamps = [YESTERDAY - microsecond, YESTERDAY, NOW, NOW, NOW + microsecond, None]
    events = make_df(
        spark,
        "user_logs",
        [
            {"log_id": n, "datetime": timestamp}
            for n, timestamp in enumerate(timestamps)
        ],
    )
    assert collect_values(event_log.logs_between(events, YESTERDAY, NOW), "log_id") == [
        1,
        2,
        3,
    ]


def test_slowest_queries_rank_by_unrounded_mean(spark):
    durations = {
        "a": ["1.00"],
        "b": ["1.00", "1.00", "1.01"],
        "c": ["1.00"],
        "d": ["0.99"],
    }
    executions = [
        (0, query, Decimal(ms), 2) for query in durations for ms in durations[query]
    ]
    slowest = find_slowest_queries(
        make_df(
            spark,
            "dbid long, query string, exec_ms decimal(18,2), rows long",
            executions,
        ),
        2,
    )
    assert collect_multiset(
        slowest, "query", "mean_ms", "calls", "rows"
    ) == collect_multiset([("b", 1, 3, 6), ("a", 1, 1, 2)])


def test_migration_is_atomic_and_idempotent(spark, store, small_business):
    with pytest.raises(ConstraintViolation, match="broken"):
        jobs.run_migration(spark, small_business, store.root, NOW, strict=True)
    assert not store.snapshot()

    for _ in range(2):
        tables = jobs.run_migration(spark, small_business, store.root, NOW)
    assert collect_multiset(jobs.join_payments_to_statuses(tables)) == collect_multiset(
        [(40, 2, 5, 2, NOW), (41, 1, None, 2, NOW)]
    )
    assert_sequential_keys(tables["orders"], "order_id")
    assert collect_values(tables["birthday_users"], "user_id") == [ANN]
    assert collect_values(
        event_log.get_user_events(tables["user_logs"], ANN), "visitor_uuid"
    ) == [BEN]
    assert collect_multiset(
        tables["rejected_user_logs"], "log_id", "reasons"
    ) == collect_multiset([(2, ["event"]), (3, ["visitor_uuid"])])
    assert collect_rows(
        spark.sql("SELECT age_group, count(*) FROM order_lines_by_age_band GROUP BY 1")
    ) == [("20-30", 3)]


def test_user_buckets_are_balanced_and_match_between_batch_and_streaming(spark, scale):
    user_buckets = set(
        collect_rows(
            queries.partition_user_logs(spark, scale("sf0.01")), "user_id", "bucket"
        )
    )
    assert len(dict(user_buckets)) == len(user_buckets)
    assert all(
        sum(bucket == user_bucket for _, user_bucket in user_buckets)
        >= len(user_buckets) / 4
        for bucket in range(3)
    )
    assert (
        set(collect_rows(stream_user_logs(spark, scale("sf0.01")), "user_id", "bucket"))
        == user_buckets
    )


def test_log_is_not_published_on_row_count_mismatch(spark, store, monkeypatch):
    monkeypatch.setattr(
        event_log,
        "migrate_events",
        lambda events: ValidationResult(events.limit(1), events.limit(0)),
    )
    with pytest.raises(ConstraintViolation, match="by 1 rows"):
        store.publish(
            "log", jobs.write_partitioned_log, make_df(spark, "user_logs", [(1,), (2,)])
        )
    assert not store.snapshot()


def test_refresh_overwrites_report_only_on_success(
    spark, store, small_business, tmp_path
):
    def collect_shares(report):
        return collect_rows(report, "spicy", "fish", "meat")

    report = jobs.refresh_preference_report(
        spark, small_business, store.root, date(2021, 5, 30)
    )
    assert collect_shares(report) == [(100, 0, None)]
    # Intentionally corrupt the input files so that the refresh fails.
    corrupt_dir = write_tables(tmp_path / "damaged")
    for name in ("app_users", "food_orders", "order_items", "dishes"):
        (tmp_path / "damaged" / f"{name}.parquet").write_text("not Parquet at all")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        jobs.refresh_preference_report(spark, corrupt_dir, store.root, NOW.date())
    assert collect_shares(store.snapshot()["preference_report"]) == [(100, 0, None)]
    for _ in range(2):
        report = jobs.refresh_preference_report(
            spark, small_business, store.root, NOW.date()
        )
        assert collect_shares(report) == [(50, 0, None), (0, 50, 0)]


def test_approx_active_visitors_are_within_five_percent_of_exact(
    spark, scale, messy_dir
):
    for data_dir in (scale("sf0.1"), messy_dir):
        expected = sorted(
            collect_rows(run_sql(data_dir, expected_sql.EXACT_ACTIVE_VISITORS))
        )
        actual = sorted(collect_rows(queries.approx_active_visitors(spark, data_dir)))
        assert [row[:3] for row in actual] == [row[:3] for row in expected]
        assert all(
            row[3:] == pytest.approx(expected_row[3:], rel=0.05, abs=2)
            for row, expected_row in zip(actual, expected)
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    user_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 600 IN (1, 2, 4) THEN 'just' WHEN id % 300 = 5 THEN 'light' END"
    events = spark.range(0, 300_000, numPartitions=6).selectExpr(
        f"coalesce({user_expr}, string(id)) AS user_id"
    )
    heavy_hitters = event_log.find_heavy_hitter_users(
        events.union(make_df(spark, "user_id string", [(None,)] * 9000))
    )
    assert dict(
        collect_rows(heavy_hitters, "user_id", "estimated_rows")
    ) == pytest.approx({"hot": 100_000, "just": 1500}, abs=150)
    assert set(collect_values(heavy_hitters, "total_rows")) == {300_000}


def test_taste_segments_have_low_within_cluster_variance(spark, messy_dir):
    actual = (
        queries.user_taste_segments(spark, messy_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    expected_shares = (
        run_sql(messy_dir, expected_sql.TASTE_SHARES)
        .to_pandas()
        .set_index("user_id")
        .sort_index()
    )
    shares = actual[list(preferences.DISH_FLAGS)]
    assert shares.index.equals(expected_shares.index) and np.allclose(
        shares, expected_shares
    )

    centroids = shares.groupby(actual.segment).mean()
    squared_distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == actual.segment).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(actual)), actual.segment].sum()
        <= 0.6 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


def test_recommendations_beat_popularity_baseline_on_holdout_orders(spark, scale):
    purchases_sql = f"""
        SELECT DISTINCT order_dt < DATE '{queries.TRAINING_CUTOFF_DATE}' AS is_early, user_id, item
        FROM food_orders JOIN order_items USING (order_id) JOIN dishes ON object_id = item
        WHERE user_id IS NOT NULL AND order_dt IS NOT NULL AND "count" > 0"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for is_train, user, item in collect_rows(run_sql(scale("sf0.1"), purchases_sql)):
        (train if is_train else holdout)[user].add(item)
    buyer_counts = Counter(item for items in train.values() for item in items)
    popular_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline = {
        user: [item for item in popular_items if item not in train[user]][:5]
        for user in train
    }
    baseline_hits = sum(
        item in holdout[user] for user, items in baseline.items() for item in items
    )

    recommendations = collect_rows(queries.dish_recommendations(spark, scale("sf0.1")))
    assert collect_multiset([row[:2] for row in recommendations]) == collect_multiset(
        [(user, rank) for user in train for rank in range(1, 6)]
    )
    assert len(
        {(user, item) for user, _, item in recommendations if item not in train[user]}
    ) == len(recommendations)
    assert (
        sum(item in holdout[user] for user, _, item in recommendations)
        >= 1.4 * baseline_hits
    )


def test_recommendations_are_limited_to_dishes_not_yet_ordered(spark):
    order_history = make_df(
        spark,
        "user_id string, tried array<long>",
        [("all", [1, 2, 3]), ("some", [1, 2]), ("one", [1])],
    )
    recommendations = tastes.recommend_dishes(
        order_history, make_df(spark, "dishes", [(1,), (2,), (3,), (3,)])
    )
    assert collect_multiset(recommendations) == collect_multiset(
        [("some", 1, 3), ("one", 1, 2), ("one", 2, 3)]
    )
