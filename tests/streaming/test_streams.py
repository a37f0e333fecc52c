"""Streaming job tests. All IDs are synthetic."""

import json
import re
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from tests.support import (
    make_arrow_table,
    assert_sequential_keys,
    collect_multiset,
    make_df,
    collect_rows,
    collect_values,
)
from tillworks.sources.folders import HadoopDirectory
from tillworks.sources.tables import table_path
from tillworks.streaming import delivery, payroll, sales
from tillworks.streaming.feeds import read_file_stream, replay_table

ANN, BEN = (f"0000000{letter}-0000-0000-0000-000000000000" for letter in "ab")
EARLY = datetime(2021, 5, 1)
LATE = datetime(2021, 5, 2)


class InputDirectory:
    """A streaming source directory where tests write Parquet files for one input table."""

    def __init__(self, spark, data_dir, table):
        self.table = table
        self.folder = Path(table_path(str(data_dir), table))
        self.folder.mkdir()
        self.feed = read_file_stream(spark, str(self.folder), table, files_per_batch=1)

    def deliver(self, *rows):
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        staging_path = self.folder / "_arriving"
        pq.write_table(make_arrow_table(self.table, list(rows)), staging_path)
        staging_path.rename(self.folder / file_name)


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table: InputDirectory(spark, tmp_path, table)


@pytest.fixture(params=["before publishing", "after publishing"])
def crash(request, monkeypatch, store):
    """Run a stream and fail it after the next micro-batch writes its tables, before Spark commits the batch."""
    original_create = HadoopDirectory.create

    def create_with_failure(*args):
        if request.param == "after publishing":
            original_create(*args)
        raise InterruptedError

    def run_until_crash(job):
        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(HadoopDirectory, "create", create_with_failure)
            job.catch_up(store.root)

    return run_until_crash


def test_payments_are_written_exactly_once_after_crash(spark, store, inbox, crash):
    orders = inbox("food_orders")
    job = delivery.payments(
        orders.feed, make_df(spark, "order_statuses", [{"payment_id": 40}]), LATE
    )
    orders.deliver({"order_id": 1, "payment_requests": [(EARLY, Decimal(5))] * 2})
    job.catch_up(store.root)
    orders.deliver({"order_id": 2, "payment_requests": [(None, None)]})
    crash(job)
    assert (
        store.snapshot()["payments"].count()
        == store.snapshot()["order_statuses"].count()
    )

    orders.deliver({"order_id": 3, "payment_requests": [(EARLY, Decimal(-1))]})
    tables = job.catch_up(store.root)
    assert collect_multiset(tables["payments"]) == collect_multiset(
        [(41, 1, 5), (42, 1, 5), (43, 2, None), (44, 3, -1)]
    )
    payment_times = collect_multiset(
        tables["order_statuses"], "payment_id", "status_dt"
    )
    assert payment_times == collect_multiset(
        [(41, EARLY), (42, EARLY), (43, LATE), (44, EARLY)]
    )


def test_hours_are_counted_exactly_once_after_crash(spark, store, inbox, crash):
    logs = inbox("work_logs")
    job = payroll.monthly_salary(
        logs.feed, make_df(spark, "employees", [(ANN, "Ann", 100)])
    )
    logs.deliver((1, ANN, "p", date(2023, 5, 31), 100, False, False))
    crash(job)
    logs.deliver(
        (2, ANN, "p", date(2023, 5, 1), 70, False, False),
        (3, BEN, "p", date(2023, 5, 1), 8, False, False),
    )
    assert collect_rows(job.catch_up(store.root)["monthly_salaries"]) == [
        (ANN, date(2023, 5, 1), 170, 17250)
    ]


def test_late_rate_request_is_applied_in_submission_order(spark, store, inbox, crash):
    def make_request(percent, submitted_at):
        return (
            BEN,
            "Ben",
            None,
            json.dumps([{"employee_id": ANN, "rate_change": percent}]),
            submitted_at,
        )

    requests = inbox("employees")
    job = payroll.rate_changes(
        requests.feed, make_df(spark, "employees", [(ANN, "Ann", 9), (BEN, "Ben", 5)])
    )
    requests.deliver(make_request(10, LATE))
    assert collect_multiset(job.catch_up(store.root)["rates"]) == collect_multiset(
        [(ANN, 9, 1), (BEN, 5, 0)]
    )
    requests.deliver(make_request(100, EARLY), make_request("ten", EARLY))
    crash(job)
    tables = job.catch_up(store.root)
    assert collect_multiset(tables["rates"]) == collect_multiset(
        [(ANN, 19, 2), (BEN, 5, 0)]
    )
    assert collect_values(tables["rejected_calls"], "reasons") == [["bad_rate_change"]]


def test_running_stream_picks_up_new_files(store, inbox):
    statuses = inbox("order_statuses")
    query = delivery.order_status(statuses.feed).start(
        store.root, processingTime="200 milliseconds"
    )
    try:
        for row, expected in (
            ((1, 3, LATE), (1, 3, LATE, False)),
            ((1, 2, EARLY), (1, 3, LATE, True)),
        ):
            statuses.deliver(row)
            # Wait twice: the first call can return after a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_rows(store.snapshot()["current_statuses"]) == [expected]
    finally:
        query.stop()


def test_stale_report_does_not_overwrite_correction(store, inbox, crash):
    def make_report(avg_check, received_at):
        return {
            "cafe_name": "A",
            "report_date": date(2021, 1, 1),
            "avg_check": avg_check,
            "received_at": received_at,
        }

    reports = inbox("cafe_reports")
    job = replace(sales.cafe_checks(reports.feed), most_parts=2)
    for row in (
        make_report(Decimal(1), EARLY),
        make_report(Decimal(2), LATE),
        make_report(Decimal(3), EARLY),
        make_report(None, LATE),
    ):
        reports.deliver(row)
        if row["received_at"] == LATE:
            crash(job)
        tables = job.catch_up(store.root)
    assert collect_values(tables["daily_checks"], "avg_check") == [2]
    assert len(tables.manifest.tables["daily_checks"].parts) == 1
    assert collect_values(tables["rejected_reports"], "reasons") == [["missing_check"]]


def test_client_surrogate_keys_are_stable_across_batches(store, inbox, crash):
    def make_sale(client_name, day):
        return (
            1,
            "Nova X, red",
            None,
            10.0,
            date(2021, 1, day),
            client_name,
            "+1",
            0,
            "Ruritania",
        )

    raw_sales = inbox("car_sales_raw")
    job = sales.car_sales(raw_sales.feed)
    raw_sales.deliver(make_sale("Zoe", 9))
    job.catch_up(store.root)
    raw_sales.deliver(make_sale("Abe", 1), make_sale("Zoe", 2), make_sale(None, 3))
    crash(job)
    tables = job.catch_up(store.root)
    assert collect_multiset(tables["client_totals"]) == collect_multiset(
        [
            (1, "Zoe", "+1", 2, 20, date(2021, 1, 9)),
            (2, "Abe", "+1", 1, 10, date(2021, 1, 1)),
        ]
    )
    assert collect_multiset(
        tables.row_counts(["staged", "rejected"])
    ) == collect_multiset([("staged", 3), ("rejected", 1)])


def test_status_can_arrive_before_its_order(store, inbox, crash):
    orders = inbox("food_orders")
    statuses = inbox("order_statuses")
    job = delivery.unpaid_orders(orders.feed, statuses.feed)
    statuses.deliver((1, 1), (1, 2), (1, 3))
    assert job.catch_up(store.root)["unpaid_counts"].count() == 0
    orders.deliver((1, EARLY, None, None, 7), (2, LATE, None, None, 7))
    assert collect_rows(job.catch_up(store.root)["unpaid_counts"]) == [
        (7, EARLY.date(), 1, 1, 0)
    ]
    orders.deliver((1, EARLY, None, None, 7))
    statuses.deliver((1, 2))
    crash(job)
    assert collect_rows(job.catch_up(store.root)["unpaid_counts"]) == [
        (7, EARLY.date(), 2, 4, -2)
    ]


def test_logs_rate_history_and_statuses_are_written_exactly_once_after_crash(
    spark, store, inbox, crash
):
    entries, employee_updates, events, statuses = map(
        inbox, ("work_logs", "employees", "user_logs", "order_statuses")
    )
    streams = {
        "logs": (
            entries,
            payroll.work_logs(entries.feed, make_df(spark, "projects", [])),
            (1, ANN),
        ),
        "rate_history": (
            employee_updates,
            payroll.rate_history(employee_updates.feed),
            (ANN, "Ann", 5),
        ),
        "user_logs": (events, delivery.user_logs(events.feed), (1, ANN)),
        "current_statuses": (statuses, delivery.order_status(statuses.feed), (1, 2)),
    }
    for table, (input_dir, job, row) in streams.items():
        input_dir.deliver(row)
        crash(job)
        [stored_row] = collect_rows(job.catch_up(store.root)[table])
        assert {row[0], row[-1]} <= set(stored_row)


def test_late_entries_are_flagged_and_invalid_entries_quarantined(spark, store, inbox):
    entries = inbox("work_logs")
    cases = [
        ("p", date(2021, 4, 25), 16),
        ("p", date(2021, 4, 24), 1),
        ("p", None, 25),
        ("shut", None, 0),
        (None,) * 3,
    ]
    entries.deliver(
        *((log_id, ANN, *case, None, False, LATE) for log_id, case in enumerate(cases))
    )
    tables = payroll.work_logs(
        entries.feed, make_df(spark, "projects", [("shut", False)])
    ).catch_up(store.root)
    assert collect_multiset(
        tables["logs"], "log_id", "required_review"
    ) == collect_multiset([(0, False), (1, True), (4, False)])
    assert collect_multiset(
        tables["rejected_entries"], "log_id", "outcome"
    ) == collect_multiset([(2, "invalid_hours"), (3, "project_closed")])


def test_rate_history_records_updates_even_if_rate_is_unchanged(store, inbox):
    employee_updates = inbox("employees")
    employee_updates.deliver((ANN, "Ann", 5), (BEN, "Ben", None))
    employee_updates.deliver((ANN, "Anne", 5))
    tables = payroll.rate_history(employee_updates.feed, LATE.date()).catch_up(
        store.root
    )
    assert collect_multiset(tables["rate_history"]) == collect_multiset(
        [(1, ANN, 5, LATE.date()), (2, ANN, 5, LATE.date())]
    )
    assert collect_rows(tables["rejected_writes"], "id", "reasons") == [
        (BEN, ["missing_rate"])
    ]


def make_employee_row(number):
    return (
        f"{number:08}{ANN[8:]}",
        "Kim",
        5,
        json.dumps([{"employee_id": f"{number:08}{ANN[8:]}", "rate_change": 1}]),
    )


# Partitioned table -> (source table, job factory taking the input stream and employees, factory for the n-th input row).
MICRO_BATCH_CASES = {
    "user_logs": (
        "user_logs",
        lambda stream_df, _: delivery.user_logs(stream_df, 4),
        lambda n: (n, ANN),
    ),
    "current_statuses": (
        "order_statuses",
        lambda stream_df, _: delivery.order_status(stream_df, 4),
        lambda n: (n, 1),
    ),
    "order_tallies": (
        "order_statuses",
        lambda stream_df, _: delivery.unpaid_orders(
            stream_df.selectExpr("*", "1 AS city_id", "status_dt AS order_dt"),
            stream_df,
            4,
        ),
        lambda n: (n, 1, EARLY),
    ),
    "daily_checks": (
        "cafe_reports",
        lambda stream_df, _: sales.cafe_checks(stream_df),
        lambda n: (date(2021, 1 + n % 12, 1), "A", None, Decimal(n)),
    ),
    "monthly_salaries": (
        "work_logs",
        payroll.monthly_salary,
        lambda n: (
            n,
            make_employee_row(0)[0],
            "p",
            date(2021, 1 + n % 12, 1),
            8,
            False,
            False,
        ),
    ),
    "client_totals": (
        "car_sales_raw",
        lambda stream_df, _: sales.car_sales(stream_df),
        lambda n: (
            n,
            "Nova X, red",
            None,
            10.0,
            date(2021, 1, 1),
            f"Buyer {n}",
            "+1",
            0,
            "Ruritania",
        ),
    ),
    "rate_changes": ("employees", payroll.rate_changes, make_employee_row),
}


@pytest.mark.parametrize("table", MICRO_BATCH_CASES)
def test_late_row_reads_and_rewrites_only_one_partition(
    spark, store, inbox, monkeypatch, table
):
    source_table, build_job, make_row = MICRO_BATCH_CASES[table]
    input_dir = inbox(source_table)
    job = build_job(
        input_dir.feed,
        make_df(spark, "employees", [make_employee_row(n) for n in range(24)]),
    )
    input_dir.deliver(*map(make_row, range(24)))
    files_before = set(job.catch_up(store.root)[table].inputFiles())

    read_paths = []
    original_parquet = DataFrameReader.parquet
    input_dir.deliver(make_row(0))
    with monkeypatch.context() as patched:
        patched.setattr(
            DataFrameReader,
            "parquet",
            lambda reader, *paths: read_paths.extend(paths)
            or original_parquet(reader, *paths),
        )
        tables = job.catch_up(store.root)

    def get_partitions(paths):
        return {
            re.search(r"_slice=\d+", path)[0] for path in paths if f"/{table}/" in path
        }

    assert (
        len(get_partitions(files_before)) >= 6 and len(get_partitions(read_paths)) == 1
    )
    assert get_partitions(
        files_before ^ set(tables[table].inputFiles())
    ) <= get_partitions(read_paths)


def test_compaction_limits_part_count_and_write_amplification(store, inbox):
    events = inbox("user_logs")
    for log_id in range(1, 7):
        events.deliver((log_id, ANN), (log_id, "broken"))
    tables = replace(delivery.user_logs(events.feed), most_parts=3).catch_up(store.root)
    for table in ("user_logs", "rejected_user_logs"):
        layout = tables.manifest.tables[table]
        assert [layout.folded[part] for part in layout.parts] == [6]
        assert_sequential_keys(tables[table], "log_id")
    assert len(list(Path(store.root, "user_logs").iterdir())) == 6 + 3


def test_multi_file_table_is_replayed_in_place(spark, store, inbox, tmp_path):
    events = inbox("user_logs")
    for log_ids in ([1, 2, 2], [], [3, 1], [2, 4]):
        events.deliver(*((log_id, ANN) for log_id in log_ids))
    tables = delivery.user_logs(
        replay_table(spark, str(tmp_path), "user_logs", batches=4)
    ).catch_up(store.root)
    assert tables.manifest.version == 4
    assert tables["user_logs"].count() == 4
    assert_sequential_keys(tables["user_logs"], "log_id")
