"""DuckDB SQL for the expected results of the key audits."""

from tillworks.plans.delivery.expected_sql import USERS_CTE
from tillworks.plans.expected_sql import build_with_clause

UNIQUE_KEY_VIOLATIONS = """
SELECT 'car_sale_id' AS key_name, CAST(id AS VARCHAR) AS value1, CAST(NULL AS VARCHAR) AS value2, count(*) AS row_count
FROM car_sales_raw GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'order_id', CAST(order_id AS VARCHAR), NULL, count(*)
FROM food_orders GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
UNION ALL
SELECT 'cafe_day', cafe_name, strftime(report_date, '%Y-%m-%d'), count(*)
FROM cafe_reports GROUP BY cafe_name, report_date HAVING count(*) > 1 OR cafe_name IS NULL OR report_date IS NULL
UNION ALL
SELECT 'payment_id', CAST(payment_id AS VARCHAR), NULL, count(*)
FROM order_statuses GROUP BY payment_id HAVING count(payment_id) > 1
UNION ALL
SELECT 'manager_phone', manager_phone, NULL, count(*)
FROM (SELECT DISTINCT manager, manager_phone FROM cafe_reports)
GROUP BY manager_phone HAVING count(manager_phone) > 1"""

FOREIGN_KEY_ORPHANS = build_with_clause(USERS_CTE) + " UNION ALL ".join(
    f"""SELECT '{table}.{column}' AS child_column, CAST({column} AS VARCHAR) AS missing_key, count(*) AS row_count
    FROM {table} c ANTI JOIN {parent} p ON c.{column} = p.{parent_column} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, column, parent, parent_column in (
        ("work_logs", "employee_id", "employees", "id"),
        ("work_logs", "project_id", "projects", "id"),
        ("order_items", "order_id", "food_orders", "order_id"),
        ("order_items", "item", "dishes", "object_id"),
        ("order_statuses", "order_id", "food_orders", "order_id"),
        ("food_orders", "user_id", "users", "user_id"),
        ("user_logs", "user_id", "users", "user_id"),
    )
)
