"""Helpers for building test data and comparing results."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.sources.tables import SCHEMAS, table_path


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing columns are null. ``schema`` is DDL or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write every input table to ``data_dir`` and return its path. Tables not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in result order, with timestamps as naive UTC datetimes."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return [
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in zip(*values)
    ]


def collect_multiset(result: DataFrame | pa.Table | list, *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    rows = result if isinstance(result, list) else collect_rows(result, *columns)
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def collect_values(result: DataFrame | pa.Table, column: str) -> list:
    return [value for (value,) in collect_rows(result, column)]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> pa.Table:
    """Assert that ``result`` matches DuckDB on the columns selected by ``sql``, and return the full result."""
    expected = run_sql(data_dir, sql)
    actual = result.toArrow()
    assert collect_multiset(actual, *expected.column_names) == collect_multiset(
        expected
    )
    return actual


def assert_sequential_keys(
    result: DataFrame | pa.Table, column: str, after: int = 0
) -> None:
    keys = sorted(collect_values(result, column))
    assert keys == list(range(after + 1, after + 1 + len(keys)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()
