import shutil

import pytest

from tests.support import collect_rows, run_sql
from tillworks.cli import main
from tillworks.plans.audit.expected_sql import FOREIGN_KEY_ORPHANS
from tillworks.plans.delivery.expected_sql import DELIVERY_RUN
from tillworks.sources.tables import table_path
from tillworks.streaming.expected_sql import STREAM_RATE_HISTORY


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command and return the row counts it prints, keyed by table."""

    def run_command(*args):
        main([str(arg) for arg in args])
        return {
            table: int(row_count)
            for table, row_count in map(str.split, capsys.readouterr().out.splitlines())
        }

    return run_command


def test_delivery_migration_prints_expected_row_counts(run, scale, tmp_path):
    row_counts = run(
        "delivery-migration", scale("sf0.001"), tmp_path, "--now", "2021-05-31 12:00"
    )
    assert row_counts == dict(collect_rows(run_sql(scale("sf0.001"), DELIVERY_RUN)))


def test_key_audit_prints_foreign_key_orphan_count(run, scale, tmp_path):
    row_counts = run("key-audit", scale("sf0.001"), tmp_path)
    assert (
        row_counts["foreign_key_orphans"]
        == run_sql(scale("sf0.001"), FOREIGN_KEY_ORPHANS).num_rows
    )


def test_stream_ingests_each_file_once_even_after_compaction(
    run, scale, store, tmp_path
):
    rows_per_file = run_sql(scale("sf0.001"), STREAM_RATE_HISTORY).num_rows
    stream_args = ("stream", tmp_path, store.root, "--name", "rate-history")
    (tmp_path / "employees.parquet").mkdir()
    for file_count in (1, 2):
        shutil.copy(
            table_path(scale("sf0.001"), "employees"),
            tmp_path / "employees.parquet" / f"{file_count}.parquet",
        )
        assert run(*stream_args)["rate_history"] == file_count * rows_per_file

    run("compact", store.root, "--most-parts", 1)
    assert run(*stream_args)["rate_history"] == 2 * rows_per_file
    assert len(store.snapshot().manifest.tables["rate_history"].parts) == 1


def test_stream_requires_directory_source(run, scale, tmp_path):
    with pytest.raises(NotADirectoryError):
        run("stream", scale("sf0.001"), tmp_path, "--name", "order-status")


def test_payroll_close_rejects_reversed_date_range(run, scale, tmp_path):
    period_args = ("--first-day", "2023-05-31", "--last-day", "2023-05-01")
    with pytest.raises(ValueError, match="before it begins"):
        run("payroll-close", scale("sf0.001"), tmp_path, *period_args, "--percent", 10)


def test_payroll_close_requires_date_range(capsys):
    with pytest.raises(SystemExit):
        main(["payroll-close", "in", "out", "--percent", "10"])
    assert "--first-day" in capsys.readouterr().err
