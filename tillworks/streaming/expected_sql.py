"""DuckDB SQL for each stream's expected output after all input is processed. Serial IDs and buckets are omitted."""

from tillworks.plans.cafes.expected_sql import CHECKS
from tillworks.plans.cars.expected_sql import STAGING_CTES
from tillworks.plans.delivery.expected_sql import ADD_PAYMENTS, PARTITION_USER_LOGS
from tillworks.plans.expected_sql import build_with_clause
from tillworks.plans.payroll.expected_sql import APPLY_RATE_CHANGES, LOG_WORK, SALARY

STREAM_CAR_SALES_INGEST = f"""{build_with_clause(STAGING_CTES)}
SELECT person, phone, count(*) AS purchases, CAST(sum(discounted_price) AS DECIMAL(19,2)) AS total_paid,
    max(sale_date) AS last_sale_date
FROM staged GROUP BY person, phone"""

STREAM_CAFE_SALES_UPSERT = f"{build_with_clause(CHECKS)} SELECT name AS cafe_name, * EXCLUDE (name) FROM checks"

STREAM_WORK_LOGS = LOG_WORK

STREAM_RATE_HISTORY = """
SELECT id AS employee_id, rate, DATE '2023-06-15' AS from_date FROM employees WHERE rate IS NOT NULL"""

STREAM_RATE_CHANGES = f"SELECT id, rate, changes FROM ({APPLY_RATE_CHANGES})"

STREAM_MONTHLY_SALARY = f"""
SELECT employee_id, month, worked_hours, {SALARY} AS salary
FROM (
    SELECT employee_id, rate, CAST(date_trunc('month', work_date) AS DATE) AS month,
        CAST(sum(work_hours) AS BIGINT) AS worked_hours
    FROM work_logs JOIN employees ON id = employee_id
    WHERE work_date IS NOT NULL AND required_review = false AND is_paid = false GROUP BY 1, 2, 3
)"""

STREAM_PAYMENTS = ADD_PAYMENTS

STREAM_USER_LOGS = f"SELECT DISTINCT ON (log_id) * FROM ({PARTITION_USER_LOGS})"

STREAM_CURRENT_ORDER_STATUS = """
SELECT order_id, status_id, status_dt, bool_or(status_id = 2) OVER (PARTITION BY order_id) AS is_paid
FROM order_statuses WHERE order_id IS NOT NULL AND status_id BETWEEN 1 AND 6
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY status_dt DESC NULLS FIRST, status_id DESC) = 1"""

STREAM_UNPAID_ORDERS = """
SELECT city_id, CAST(order_dt AS DATE) AS day,
    count(*) FILTER (status_id = 1) AS created, count(*) FILTER (status_id = 2) AS paid, created - paid AS unpaid
FROM food_orders JOIN order_statuses USING (order_id)
WHERE city_id IS NOT NULL AND order_dt IS NOT NULL AND status_id IN (1, 2) GROUP BY 1, 2"""
