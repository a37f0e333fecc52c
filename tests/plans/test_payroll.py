"""Payroll tests. All IDs are synthetic, and some rate change requests are intentionally malformed."""

import json
import random
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest

from tests.support import (
    assert_matches_sql,
    assert_sequential_keys,
    collect_multiset,
    make_df,
    get_physical_plan,
    collect_rows,
    collect_values,
    write_tables,
)
from tillworks.plans.payroll import (
    expected_sql,
    jobs,
    projects,
    queries,
    rates,
    salaries,
    timesheets,
)

TODAY = date(2023, 6, 15)
ANN, BEN, CAT = (f"0000000{letter}-0000-0000-0000-000000000000" for letter in "abc")


def make_rate_change_payload(*changes):
    return json.dumps(
        [
            {"employee_id": employee_id, "rate_change": percent}
            for employee_id, percent in changes
        ]
    )


def entry(hours=8, **changes):
    return {
        "log_id": 1,
        "employee_id": ANN,
        "project_id": "p",
        "work_date": TODAY,
        "work_hours": hours,
        "required_review": False,
        "is_paid": False,
        "logged_at": datetime(2023, 6, 15, 23, 59),
        **changes,
    }


def run_rate_changes(spark, *employees):
    employees_df = make_df(spark, "employees", list(employees))
    return rates.apply_rate_changes(
        employees_df, rates.validate_rate_requests(employees_df).accepted
    )


def test_rate_changes_compound_in_submission_order_and_truncate(spark):
    ledger_df = run_rate_changes(
        spark,
        (
            ANN,
            "Ann",
            1005,
            make_rate_change_payload((ANN.upper(), "-10"), (BEN, 10), (CAT, 5)),
            None,
        ),
        (
            BEN,
            "Ben",
            -15,
            make_rate_change_payload((ANN, 10), (ANN.replace("a", "f"), 10)),
            datetime(2022, 1, 1),
        ),
        (CAT, "Cat", None, "[]", None),
    )
    final_rates_df = rates.get_final_rates(ledger_df)
    assert collect_multiset(
        final_rates_df, "id", "rate", "changes"
    ) == collect_multiset([(ANN, 995, 2), (BEN, -16, 1), (CAT, None, 1)])
    assert collect_multiset(
        rates.build_rate_change_entries(ledger_df, TODAY)
    ) == collect_multiset(
        [(ANN, 1, 1105, date(2022, 1, 1)), (ANN, 2, 995, TODAY), (BEN, 1, -16, TODAY)]
    )


def test_one_invalid_element_rejects_entire_request(spark):
    invalid_percentages = [1.5, 5.0, 1e20, "ten", " 5", "", None, True, 2**31, [5]]
    payloads = [
        make_rate_change_payload((ANN, 1), (ANN, percent))
        for percent in invalid_percentages
    ]
    payloads += [
        make_rate_change_payload((ANN.replace("-", ""), 1)),
        make_rate_change_payload((ANN + "\n", 1)),
    ]
    payloads += [
        make_rate_change_payload((ANN, 1))[:-1],
        make_rate_change_payload((ANN, 1))[1:-1],
        "[null]",
    ]
    validated = rates.validate_rate_requests(
        make_df(
            spark,
            "employees",
            [{"id": BEN, "rate_changes": payload} for payload in payloads],
        )
    )
    assert validated.accepted.count() == 0
    assert [
        reasons[0] for reasons in collect_values(validated.rejected, "reasons")
    ] == [
        *["bad_rate_change"] * len(invalid_percentages),
        *["bad_employee_id"] * 2,
        *["not_an_array_of_objects"] * 2,
        "bad_employee_id",
    ]


def test_long_rate_history_matches_reference_loop(spark, settings):
    settings({"spark.sql.execution.arrow.maxBytesPerBatch": "1000"})
    percents = random.Random(9).choices([-20, 0, 25], k=3500)
    rate, expected = 10**6, []
    for step, percent in enumerate(percents, 1):
        rate += int(Fraction(rate * percent, 100))
        expected.append((step, rate))
    ledger_df = run_rate_changes(
        spark,
        (
            ANN,
            "Ann",
            10**6,
            make_rate_change_payload(*((ANN, percent) for percent in percents)),
            None,
        ),
    )
    assert collect_multiset(
        rates.build_rate_change_entries(ledger_df, TODAY), "step", "rate"
    ) == collect_multiset(expected)
    assert (
        collect_rows(rates.get_final_rates(ledger_df), "changes", "rate")
        == expected[-1:]
    )


def test_employees_without_changes_skip_arrow_udf(spark):
    ledger_df = run_rate_changes(
        spark,
        (ANN, "Ann", 100, make_rate_change_payload((BEN, 10)), None),
        (BEN, "Ben", 100),
        (CAT, "Cat", 100),
    )
    assert collect_values(ledger_df.filter("is_run"), "id") == [BEN]
    assert "Arrow" not in get_physical_plan(ledger_df.filter("NOT is_run"))


def test_rate_overflow_fails_job(spark):
    with pytest.raises(Exception, match="overflows 64 bits"):
        run_rate_changes(
            spark,
            (
                ANN,
                "Ann",
                1000,
                make_rate_change_payload(*[(ANN, 2**31 - 1)] * 3, (ANN, -100)),
                None,
            ),
        ).collect()


def test_only_rates_strictly_below_mean_get_extra_indexation(spark):
    employees_df = make_df(
        spark, "id string, rate int", [("a", 100), ("b", 200), ("c", 300), ("d", None)]
    )
    assert collect_values(rates.index_rates(employees_df, 10), "rate") == [
        112,
        220,
        330,
        None,
    ]


def test_indexation_applies_before_request_with_same_timestamp(spark):
    midnight = datetime(2022, 1, 1)
    employees_df = make_df(
        spark,
        "employees",
        [
            (ANN, "Ann", 100, make_rate_change_payload((ANN, 900)), midnight),
            (BEN, "Ben", 200),
            (CAT,),
        ],
    )
    replayed_df = rates.replay_with_indexation(
        employees_df,
        rates.validate_rate_requests(employees_df).accepted,
        [midnight.date(), date(2022, 4, 1)],
        percent=2,
    )
    assert collect_multiset(
        replayed_df, "id", "rate", "times_below_mean"
    ) == collect_multiset([(ANN, 1060, 1), (BEN, 212, 1), (CAT, None, 0)])


def test_time_entries_are_rejected_flagged_or_accepted(spark):
    accepted = ("accepted", False)
    flagged = ("accepted", True)
    invalid = ("invalid_hours", None)
    cases = [
        *zip(
            map(entry, (0, 1, 16, 17, 24, 25, None)),
            (invalid, accepted, accepted, flagged, flagged, invalid, accepted),
        ),
        *zip(
            (entry(work_date=TODAY + timedelta(days)) for days in (-8, -7, 1)),
            (flagged, accepted, flagged),
        ),
        (entry(work_date=None, project_id=None), accepted),
        (entry(17, work_date=None, project_id="unsure"), flagged),
        (entry(99, project_id="closed"), ("project_closed", None)),
    ]
    entries_df = make_df(
        spark, "work_logs", [{**row, "log_id": n} for n, (row, _) in enumerate(cases)]
    )
    validated_df = timesheets.validate_time_entries(
        entries_df, make_df(spark, "projects", [("closed", False), ("unsure", None)])
    )
    assert collect_rows(
        validated_df.orderBy("log_id"), "outcome", "required_review"
    ) == [expected for _, expected in cases]


@pytest.mark.parametrize(("per_worker", "bonus"), [(False, 11), (True, 16)])
def test_project_closure_converts_saved_hours_to_bonus(spark, per_worker, bonus):
    requested_at = datetime(2023, 5, 2)
    project_states = [
        ("p", True, 100),
        ("open-ended", None, None),
        ("idle", True, 9),
        ("shut", False, 9),
    ]
    project_rows = [(*state, requested_at) for state in project_states]
    logs = [
        entry(10, employee_id=employee_id, project_id=project_id)
        for employee_id in (ANN, ANN, BEN, BEN)
        for project_id in ("p", "open-ended")
    ]
    requests = projects.validate_close_requests(
        make_df(spark, "projects", project_rows)
    )
    workers_df = projects.aggregate_project_workers(make_df(spark, "work_logs", logs))
    closures_df = projects.closures(requests.accepted, workers_df, per_worker)
    assert collect_multiset(closures_df, "project_id", "bonus") == collect_multiset(
        [("p", bonus), ("open-ended", 0), ("idle", 0)]
    )
    assert collect_multiset(
        projects.bonus_logs(closures_df, workers_df), "employee_id", "work_hours"
    ) == collect_multiset([(ANN, bonus), (BEN, bonus)])
    assert collect_values(requests.rejected, "project_id") == ["shut"]


def test_overtime_applies_above_standard_hours(spark):
    logs = [
        entry(160),
        entry(5, is_paid=None),
        entry(170, employee_id=BEN),
        entry(None, employee_id=CAT),
    ]
    employees_df = make_df(
        spark, "id string, rate int", [(ANN, 100), (BEN, 100), (CAT, 100)]
    )
    salary_df = salaries.period_salary(
        make_df(spark, "work_logs", logs), employees_df, TODAY, TODAY
    )
    assert collect_multiset(salary_df, "id", "salary") == collect_multiset(
        [(ANN, 16000), (BEN, 17250), (CAT, None)]
    )


def test_salary_uses_rate_of_highest_step_effective_on_work_date(spark):
    history = [
        (ANN, 0, 10, date(2023, 5, 2)),
        (ANN, 1, 99, date(2023, 5, 9)),
        (ANN, 2, 20, date(2023, 5, 5)),
    ]
    logs = [
        entry(hours, work_date=date(2023, 5, day))
        for day, hours in ((1, 50), (2, 150), (9, 30), (9, -10))
    ]
    history = make_df(
        spark, "employee_id string, step int, rate long, from_date date", history
    )
    salary_df = salaries.compute_salary_at_historic_rates(
        make_df(spark, "work_logs", logs), history
    )
    assert collect_rows(salary_df, "worked_hours", "salary") == [
        (170, 150 * 10 + 10 * 20 + 10 * 25)
    ]


def test_reports_are_callable_from_sql(spark, scale):
    data_dir = scale("sf0.001")
    queries.period_salary(spark, data_dir)
    result_df = spark.sql(
        "SELECT * FROM period_salary(DATE '2023-05-01', DATE '2023-05-31')"
    )
    assert_matches_sql(result_df, data_dir, expected_sql.PERIOD_SALARY)

    ranking = collect_rows(queries.top_project_workers(spark, data_dir))
    project_id = ranking[0][0]
    result_df = spark.sql(f"SELECT * FROM top_project_workers('{project_id}')")
    assert "EqualTo(project_id," in get_physical_plan(result_df)
    assert collect_multiset(result_df) == collect_multiset(
        [row[1:] for row in ranking if row[0] == project_id]
    )


def test_month_close_is_idempotent_and_atomic(spark, store, tmp_path, monkeypatch):
    june_dir = write_tables(
        tmp_path / "input",
        employees=[
            (
                ANN,
                "Ann",
                100,
                make_rate_change_payload((ANN, 100), (ANN, 0)),
                datetime(2022, 1, 1),
            ),
            (BEN, "Ben", 150),
        ],
        projects=[("p", True, 100, datetime(2023, 6, 15))],
        work_logs=[entry(8), entry(30, log_id=2)],
    )

    def run_june_close(percent=10):
        return jobs.run_month_close(
            spark,
            june_dir,
            store.root,
            date(2023, 6, 1),
            date(2023, 6, 30),
            percent,
            TODAY,
        )

    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(salaries, "period_salary", lambda *_: 1 / 0)
        run_june_close()
    assert not store.snapshot()

    run_june_close()
    tables = run_june_close()
    assert collect_rows(tables["salaries"]) == [
        (ANN, 220, 24, 16, 24 * 220, date(2023, 6, 1))
    ]
    assert collect_rows(tables["projects"]) == [("p", False, 100, None)]
    assert collect_values(tables["rejected_entries"], "outcome") == ["invalid_hours"]
    history_df = tables["rate_history"].orderBy("history_id")
    assert_sequential_keys(history_df, "history_id")
    assert collect_values(history_df, "step")[:2] == [0, 0]
    assert collect_rows(
        history_df.filter(f"employee_id = '{ANN}'"), "step", "rate"
    ) == [(0, 100), (1, 200), (2, 200), (3, 220)]
    assert collect_rows(
        history_df.filter(f"employee_id = '{BEN}'"), "step", "rate"
    ) == [(0, 150), (1, 168)]
    with pytest.raises(ValueError, match="another run"):
        run_june_close(percent=5)

    july_fields = {"work_date": date(2023, 7, 1), "logged_at": datetime(2023, 7, 1)}
    july_dir = write_tables(
        tmp_path / "july",
        employees=[
            (ANN, "Ann", 1),
            (CAT, "Cat", 50, make_rate_change_payload((ANN, 50)), datetime(2023, 7, 2)),
        ],
        work_logs=[
            entry(**july_fields),
            entry(2, project_id=None, **july_fields),
            entry(3, project_id=None),
        ],
    )
    for _ in range(2):
        tables = jobs.run_month_close(
            spark,
            july_dir,
            store.root,
            date(2023, 7, 1),
            date(2023, 7, 31),
            None,
            TODAY,
        )
    assert collect_multiset(
        tables["salaries"], "rate", "worked_hours"
    ) == collect_multiset([(220, 24), (330, 2)])
    assert sorted(collect_values(tables["rejected_entries"], "outcome")) == [
        "invalid_hours",
        "project_closed",
    ]
    assert collect_rows(tables["rate_history"].orderBy("history_id")) == [
        *collect_rows(history_df),
        (7, CAT, 0, 50, date(2023, 7, 1)),
        (8, ANN, 4, 330, date(2023, 7, 2)),
    ]


def test_top_workers_are_grouped_by_name_and_null_hours_rank_first(spark):
    names_by_id = {"1": "Kim", "2": "Kim", "3": "Abe", "4": None, "5": "Zoe"}
    hours_by_id = {"1": 3, "2": 3, "3": 6, "4": 6, "5": None, "unknown": 99}
    logs_df = make_df(
        spark,
        "work_logs",
        [
            entry(9, employee_id="3", project_id=None),
            *(
                entry(hours_by_id[employee_id], employee_id=employee_id)
                for employee_id in hours_by_id
            ),
        ],
    )
    top_workers_df = projects.top_project_workers(
        logs_df, make_df(spark, "employees", list(names_by_id.items()))
    )
    assert collect_rows(top_workers_df) == [
        ("p", 1, "Zoe", None),
        ("p", 2, "Abe", 6),
        ("p", 3, "Kim", 6),
    ]


def test_budget_overrun_date_is_first_day_above_estimate(spark):
    logs = [
        entry(hours, work_date=date(2023, 5, day))
        for day, hours in ((1, 10), (2, 5), (2, -5), (3, 1))
    ]
    logs += [entry(50, work_date=None, employee_id=BEN), entry(2, employee_id=None)]
    burn_df = projects.compute_budget_burn(
        make_df(spark, "projects", [("p", True, 10), ("idle", True, None)]),
        make_df(spark, "work_logs", logs),
        make_df(spark, "employees", [(ANN, "Ann", 100)]),
    )
    assert collect_multiset(burn_df) == collect_multiset(
        [("p", 10, 63, 2, 1100, date(2023, 5, 3)), ("idle", None, 0, 0, 0, None)]
    )


def test_only_payable_duplicates_count_as_excess_hours(spark):
    logs = [
        entry(1),
        entry(1),
        entry(1),
        entry(2, is_paid=True),
        entry(2),
        entry(3),
        entry(3, required_review=True),
    ]
    duplicates_df = timesheets.find_duplicate_entries(
        make_df(spark, "work_logs", [*logs, entry(4), entry(None), entry(None)])
    )
    assert collect_multiset(
        duplicates_df, "work_hours", "submissions", "excess_hours"
    ) == collect_multiset([(1, 3, 2), (2, 2, 2), (3, 2, 0)])


def test_entry_with_same_timestamp_as_close_request_is_rejected(spark, tmp_path):
    requested_at = datetime(2023, 6, 15)
    submissions = [
        (10, requested_at - timedelta(microseconds=1)),
        (25, requested_at - timedelta(1)),
        (10, requested_at),
        (25, requested_at),
    ]
    data_dir = write_tables(
        tmp_path,
        projects=[("p", True, 20, requested_at), ("idle", True, 5)],
        work_logs=[
            entry(hours, logged_at=logged_at) for hours, logged_at in submissions
        ],
    )
    assert collect_multiset(
        queries.replay_work_and_closures(spark, data_dir)
    ) == collect_multiset([("p", 1, 2, 1, 10, 7, 1), ("idle", 0, 0, 0, 0, 0, 0)])
