"""Results by name, for readers who write SQL."""

from pyspark.sql import DataFrame


def register_view(rows: DataFrame, name: str) -> DataFrame:
    """Make ``rows`` the session's view of that name, in place of any earlier one, and return the view."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)
