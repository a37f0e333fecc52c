"""Job entry point for the key audit."""

from pyspark.sql import SparkSession

from tillworks.plans.audit.queries import foreign_key_orphans, unique_key_violations
from tillworks.sources.store import Transaction, Snapshot, Store


def run_key_audit(
    spark: SparkSession, input_folder: str, output_folder: str
) -> Snapshot:
    """Publish the unique and foreign key violations found in the input tables."""

    def write_audit_tables(transaction: Transaction) -> None:
        transaction.replace(
            "unique_key_violations", unique_key_violations(spark, input_folder)
        )
        transaction.replace(
            "foreign_key_orphans", foreign_key_orphans(spark, input_folder)
        )

    return Store(spark, output_folder).publish(None, write_audit_tables)
