"""Command-line interface with one subcommand per batch job and one for streaming jobs."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from tillworks.plans.audit.jobs import run_key_audit
from tillworks.plans.cafes.jobs import merge_reports, run_cafes
from tillworks.plans.cars.jobs import run_car_shop
from tillworks.plans.delivery.intake import run_intake
from tillworks.plans.delivery.jobs import refresh_preference_report, run_migration
from tillworks.plans.maintenance import compact_tables
from tillworks.plans.payroll.jobs import run_month_close
from tillworks.session import build_session
from tillworks.sources.store import Store
from tillworks.streaming.jobs import STREAMS, run_stream


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print the row count of each table in its output folder."""
    options = vars(_build_parser().parse_args(argv))
    spark = SparkSession.getActiveSession() or build_session()
    options.pop("job")(spark, **options)
    tables = Store(spark, options["output_folder"]).snapshot()
    for table_name, row_count in (
        sorted(tables.row_counts(tables).collect()) if tables else ()
    ):
        print(f"{table_name}\t{row_count}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Run a job on Spark and publish its tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    now = datetime.now(UTC).replace(tzinfo=None)

    def add_command(
        name: str, job: Callable[..., object], source: str | None = "input_folder"
    ) -> argparse.ArgumentParser:
        summary = (job.__doc__ or "").partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        if source:
            subparser.add_argument(source)
        subparser.add_argument("output_folder")
        subparser.set_defaults(job=job)
        return subparser

    def add_date_option(
        subparser: argparse.ArgumentParser, flag: str, default: date | None = None
    ) -> None:
        subparser.add_argument(
            flag,
            type=date.fromisoformat,
            default=default,
            required=not default,
            metavar="YYYY-MM-DD",
        )

    add_command("car-shop", run_car_shop, source="csv_folder")

    add_date_option(add_command("cafes", run_cafes), "--today", now.date())
    add_date_option(add_command("cafes-merge", merge_reports), "--today", now.date())

    payroll = add_command("payroll-close", run_month_close)
    add_date_option(payroll, "--first-day")
    add_date_option(payroll, "--last-day")
    add_date_option(payroll, "--today", now.date())
    payroll.add_argument(
        "--percent", type=int, help="by how much all rates are indexed, if they are"
    )

    migration = add_command("delivery-migration", run_migration)
    migration.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=now,
        help="the current time, in UTC",
    )
    migration.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad user instead of quarantining it",
    )

    intake = add_command("delivery-intake", run_intake)
    intake.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=now,
        help="the current time, in UTC",
    )

    add_date_option(
        add_command("preference-report", refresh_preference_report),
        "--today",
        now.date(),
    )

    add_command("key-audit", run_key_audit)

    compact = add_command("compact", compact_tables, source=None)
    compact.add_argument(
        "--most-parts",
        type=int,
        default=argparse.SUPPRESS,
        help="how many parts a table may keep",
    )

    stream = add_command("stream", run_stream)
    stream.add_argument("--name", choices=STREAMS, required=True)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes', say",
    )
    return parser
