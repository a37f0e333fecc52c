"""Generate a copy of the input tables with injected nulls, duplicate rows, duplicate keys and key skew."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillworks.sources.tables import SCHEMAS, table_path

NON_NULL_COLUMNS = {
    "car_sales_raw": {"id", "auto", "price"},
    "cafe_reports": {"received_at"},
    "employees": {"id"},
    "projects": {"id"},
    "work_logs": {"log_id", "logged_at"},
    "dishes": {"object_id"},
    "user_logs": {"log_id"},
}
TABLES_WITHOUT_DUPLICATES = {"employees", "projects", "work_logs"}
SKEWED_COLUMNS = {
    "car_sales_raw": "auto",
    "cafe_reports": "manager_phone",
    "work_logs": "project_id",
    "food_orders": "user_id",
    "order_items": "item",
    "order_statuses": "order_id",
    "user_logs": "visitor_uuid",
}


def write_messy_tables(data_dir: str, output_dir: Path) -> None:
    rng = random.Random(11)
    for name in SCHEMAS:
        table = pq.read_table(table_path(data_dir, name))
        rows = table.to_pylist()
        for row in rows[1:]:
            if name in SKEWED_COLUMNS and rng.random() < 1 / 3:
                row[SKEWED_COLUMNS[name]] = rows[0][SKEWED_COLUMNS[name]]
            for column in row:
                if column not in NON_NULL_COLUMNS.get(name, ()) and rng.random() < 0.03:
                    row[column] = rng.choice([None, rng.choice(rows)[column]])
        if name == "user_logs":
            # Redelivered events are always exact duplicates, so rows sharing a log_id must stay identical.
            events_by_id = {row["log_id"]: row for row in rows}
            rows = [events_by_id[row["log_id"]] for row in rows]
        if name not in TABLES_WITHOUT_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 15)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), table_path(str(output_dir), name)
        )
