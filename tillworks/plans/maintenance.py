"""Table maintenance operations shared by all business domains."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, SparkSession

from tillworks.operators.constraints import ForeignKey, enforce_keys
from tillworks.operators.mutations import delete_where
from tillworks.sources.store import Transaction, Snapshot, Store


def purge(
    txn: Transaction,
    conditions: Mapping[str, Column],
    foreign_keys: Iterable[ForeignKey],
) -> None:
    """Delete rows matching each table's condition, rewrite the affected tables, and check referential integrity."""
    foreign_keys = [key for key in foreign_keys if key.table in txn]
    changed_tables = delete_where(txn, conditions, foreign_keys)
    for table, df in changed_tables.items():
        txn.replace(table, df)
    txn.check(
        enforce_keys, [key for key in foreign_keys if key.parent in changed_tables]
    )


def compact_tables(
    spark: SparkSession, output_folder: str, most_parts: int = 100
) -> Snapshot:
    """Compact tables that have accumulated more than ``most_parts`` parts from repeated loads or micro-batches.

    Stop any streaming query that writes to the folder first. On restart, it resumes where it left off.
    """

    def compact(txn: Transaction) -> None:
        for table, layout in txn.manifest.tables.items():
            if len(layout.parts) > most_parts:
                txn.compact(table)

    return Store(spark, output_folder).publish(None, compact)
