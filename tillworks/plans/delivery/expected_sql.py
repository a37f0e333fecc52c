"""DuckDB SQL for the expected results of the delivery queries, excluding generated serial ids and hash buckets."""

from tillworks.plans.expected_sql import exact_ratio, build_with_clause


def _parse_uuid_sql(column: str) -> str:
    stripped = rf"regexp_replace(rtrim({column}, ' '), '^\{{(.*)\}}$', '\1')"
    return f"""CASE WHEN regexp_full_match({stripped}, '([0-9a-fA-F]{{4}}-?){{7}}[0-9a-fA-F]{{4}}')
        THEN CAST(TRY_CAST(replace({stripped}, '-', '') AS UUID) AS VARCHAR) END"""


def _parse_timestamp_sql(column: str, pattern: str) -> str:
    parsed = f"try_strptime(rtrim({column}, ' '), '{pattern}')"
    return f"CASE WHEN strftime({parsed}, '{pattern}') = rtrim({column}, ' ') AND year({parsed}) > 0 THEN {parsed} END"


USERS_CTE = f"""
users AS (
    SELECT id AS user_id, rtrim(first_name, ' ') AS first_name, rtrim(last_name, ' ') AS last_name, city_id,
        rtrim(gender, ' ') AS gender, CAST(born AS DATE) AS birth_date, registered AS registration_date
    FROM (
        SELECT *, {_parse_uuid_sql("user_id")} AS id, {_parse_timestamp_sql("birth_date", "%Y-%m-%d")} AS born,
            {_parse_timestamp_sql("registration_date", "%Y-%m-%d %H:%M:%S")} AS registered
        FROM app_users
    ) u
    WHERE (u.user_id IS NULL OR id IS NOT NULL) AND (u.birth_date IS NULL OR born IS NOT NULL)
        AND (u.registration_date IS NULL OR registered IS NOT NULL)
        AND (length(rtrim(u.first_name, ' ')) > 100 OR length(rtrim(u.last_name, ' ')) > 100
            OR length(rtrim(u.gender, ' ')) > 10) IS NOT TRUE
)"""


def _build_order_line_ctes(today: str) -> str:
    return build_with_clause(
        USERS_CTE,
        f"""
bands AS (
    SELECT DISTINCT user_id,
        CASE WHEN age <= 20 THEN '0-20' WHEN age <= 30 THEN '20-30' WHEN age <= 40 THEN '30-40' ELSE '40-100' END
            AS age_group
    FROM (SELECT user_id, year(age(TIMESTAMP '{today}' - INTERVAL 1 DAY, birth_date)) AS age FROM users)
    WHERE user_id IS NOT NULL AND age BETWEEN 1 AND 100
),
lines AS (
    SELECT order_id, user_id, CAST(order_dt AS DATE) AS day, age_group, spicy, fish, meat, "count" AS quantity
    FROM food_orders JOIN order_items USING (order_id) JOIN dishes ON object_id = item JOIN bands USING (user_id)
    WHERE order_dt + INTERVAL 1 SECOND <= TIMESTAMP '{today}'
)""",
    )


def _preference_report_sql(today: str) -> str:
    shares = (
        f"{exact_ratio(f'100 * sum({flag})', 'any_value(kinds)', 5)} AS {flag}"
        for flag in ("spicy", "fish", "meat")
    )
    return f"""{_build_order_line_ctes(today)}
SELECT day, age_group, {", ".join(shares)}
FROM (SELECT *, count(*) OVER () AS kinds FROM (SELECT DISTINCT * EXCLUDE (order_id, user_id) FROM lines))
GROUP BY day, age_group ORDER BY day, age_group"""


_TODAY = "2021-05-31"
_NOW = "TIMESTAMP '2021-05-31 12:00:00'"

MIGRATE_USERS = f"{build_with_clause(USERS_CTE)} SELECT * FROM users"

BIRTHDAY_USERS = f"""{build_with_clause(USERS_CTE)}
SELECT user_id, first_name, last_name, city_id, gender FROM users
WHERE city_id = 4 AND strftime(birth_date, '%m-%d') = '12-31'"""

USER_AGE_BANDS = f"{_build_order_line_ctes(_TODAY)} SELECT * FROM bands"

ORDER_LINES_BY_AGE_BAND = f"{_build_order_line_ctes(_TODAY)} SELECT * FROM lines"

PREFERENCE_REPORT = _preference_report_sql(_TODAY)

PREFERENCE_REPORT_REFRESH = " UNION ALL ".join(
    f"SELECT DATE '{today}' AS as_of, * FROM ({_preference_report_sql(today)})"
    for today in ("2021-05-29", "2021-05-30", "2021-05-31")
)

PREFERENCE_SHARES_WEIGHTED = f"""{_build_order_line_ctes(_TODAY)}
SELECT day, age_group, CAST(sum(quantity) AS BIGINT) AS portions,
    {exact_ratio("100 * sum(if(spicy = 1, quantity, 0))", "sum(quantity)", 5)} AS spicy,
    {exact_ratio("100 * sum(if(fish = 1, quantity, 0))", "sum(quantity)", 5)} AS fish,
    {exact_ratio("100 * sum(if(meat = 1, quantity, 0))", "sum(quantity)", 5)} AS meat
FROM lines WHERE quantity > 0 GROUP BY day, age_group"""

ABOVE_AVERAGE_DISHES = """
SELECT name, CAST(sum(total) AS BIGINT) AS orders_quantity
FROM (
    SELECT item, sum("count") AS total FROM order_items GROUP BY item
    QUALIFY total * count(*) OVER () > sum(total) OVER ()
)
JOIN dishes ON object_id = item
GROUP BY name ORDER BY 2 DESC, 1 NULLS FIRST"""

MIGRATE_AND_APPEND_ORDERS = f"""
SELECT * FROM (
    SELECT DISTINCT order_id AS source_order_id, order_dt, user_id, device_type, total_cost
    FROM food_orders WHERE order_id IS NOT NULL
) QUALIFY count(*) OVER (PARTITION BY source_order_id) = 1
UNION ALL SELECT NULL, {_NOW}, user_id, device_type, total_cost FROM food_orders WHERE order_id IS NULL"""

ADD_PAYMENTS = f"""
SELECT order_id, request.amount AS payment_sum, 2 AS status_id, coalesce(request.requested_at, {_NOW}) AS status_dt
FROM (SELECT order_id, unnest(payment_requests) AS request FROM food_orders) WHERE request IS NOT NULL"""

UNPAID_ORDER_COUNT = """
SELECT city_id, count(*) FILTER (status_id = 1) - count(*) FILTER (status_id = 2) AS unpaid
FROM food_orders LEFT JOIN order_statuses USING (order_id) WHERE city_id IS NOT NULL GROUP BY city_id"""

CITY_UNPAID_ORDERS = f"""
SELECT CAST(1 AS BIGINT) AS city_id, coalesce(max(unpaid), 0) AS unpaid FROM ({UNPAID_ORDER_COUNT}) WHERE city_id = 1"""

LATEST_ORDER_STATUS = """
SELECT user_id, order_id, order_dt, final_cost,
    ['created', 'paid', 'cooking', 'on_the_way', 'delivered', 'cancelled'][status_id] AS status_name
FROM food_orders JOIN order_statuses USING (order_id) WHERE user_id IS NOT NULL AND status_id BETWEEN 1 AND 6
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY
    status_dt DESC NULLS FIRST, order_id DESC, status_id DESC, order_dt DESC NULLS LAST, final_cost DESC NULLS LAST
) = 1"""

ORDER_PAYMENT_RECONCILIATION = """
SELECT order_id, due, count(payment_id) AS payments, CAST(coalesce(sum(payment_sum), 0) AS DECIMAL(28,2)) AS paid,
    CASE WHEN payments = 0 THEN 'unpaid' WHEN paid = due THEN 'settled' WHEN paid < due THEN 'underpaid'
        WHEN paid > due THEN 'overpaid' ELSE 'unknown' END AS state
FROM (SELECT order_id, max(final_cost) AS due FROM food_orders WHERE order_id IS NOT NULL GROUP BY order_id)
LEFT JOIN (SELECT DISTINCT order_id, payment_id, payment_sum FROM order_statuses WHERE payment_id IS NOT NULL)
    USING (order_id)
GROUP BY order_id, due"""

USER_SALES_LEDGER = """
SELECT payment_id, status_dt AS sale_dt, min(user_id) AS user_id, payment_sum AS sale_sum
FROM order_statuses JOIN food_orders USING (order_id) WHERE payment_id IS NOT NULL
GROUP BY payment_id, order_id, status_dt, payment_sum"""

PARTITION_USER_LOGS = f"""
SELECT visitor AS visitor_uuid, user_id, event, datetime, log_id
FROM (SELECT *, {_parse_uuid_sql("visitor_uuid")} AS visitor FROM user_logs) l
WHERE (l.visitor_uuid IS NULL OR visitor IS NOT NULL) AND (event IS NULL OR length(event) <= 128)"""

LOGS_BETWEEN = """
SELECT * FROM user_logs WHERE datetime >= TIMESTAMP '2021-05-01' AND datetime <= TIMESTAMP '2021-05-02 23:59:59'"""

VISITOR_TIMELINES = f"""
SELECT visitor AS visitor_uuid, row_number() OVER (PARTITION BY visitor ORDER BY datetime, log_id) AS position,
    event, datetime
FROM (SELECT *, {_parse_uuid_sql("visitor_uuid")} AS visitor FROM user_logs) WHERE visitor IS NOT NULL AND datetime IS NOT NULL"""


def _min_and_mode_sql(table: str, column: str) -> str:
    return f"""
    SELECT min({column}) FROM {table}
    UNION (SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


DELIVERY_LOOKUPS = f"""
WITH stored AS ({PARTITION_USER_LOGS})
SELECT 'city' AS lookup, '1' AS subject, CAST(1 AS BIGINT) AS position, unpaid FROM ({CITY_UNPAID_ORDERS})
UNION ALL BY NAME
SELECT 'user' AS lookup, user_id AS subject, 1 AS position, * EXCLUDE (user_id)
FROM ({LATEST_ORDER_STATUS}) WHERE user_id IN ({_min_and_mode_sql("food_orders", "user_id")})
UNION ALL BY NAME
SELECT 'visitor' AS lookup, visitor_uuid AS subject, event, datetime,
    row_number() OVER (PARTITION BY visitor_uuid ORDER BY datetime, log_id) AS position
FROM stored WHERE datetime IS NOT NULL AND visitor_uuid IN ({_min_and_mode_sql("stored", "visitor_uuid")})"""

DROPPED_COLUMN_AUDIT = f"""{build_with_clause(USERS_CTE)},
homes AS (SELECT user_id, min(city_id) AS home FROM users GROUP BY user_id HAVING count(DISTINCT city_id) = 1),
compared AS (
    SELECT 'food_orders.city_id' AS name, CAST(city_id AS VARCHAR) AS value, CAST(home AS VARCHAR) AS rebuilt
    FROM food_orders LEFT JOIN homes USING (user_id)
    UNION ALL SELECT 'food_orders.final_cost', final_cost, total_cost FROM food_orders
    UNION ALL SELECT 'user_logs.log_date', log_date, CAST(datetime AS DATE) FROM user_logs
)
SELECT dropped_column, verdict, count(name) AS row_count
FROM unnest(['food_orders.city_id', 'food_orders.final_cost', 'user_logs.log_date']) c(dropped_column)
CROSS JOIN unnest(['empty', 'no_source', 'same', 'differs']) v(verdict)
LEFT JOIN compared ON name = dropped_column AND verdict = CASE WHEN value IS NULL THEN 'empty'
    WHEN rebuilt IS NULL THEN 'no_source' WHEN value = rebuilt THEN 'same' ELSE 'differs' END
GROUP BY 1, 2"""

EXACT_ACTIVE_VISITORS = f"""
SELECT period, CAST(date_trunc(period, datetime) AS DATE) AS period_start,
    count(*) AS events, count(DISTINCT visitor) AS visitors, count(DISTINCT user_id) AS users
FROM (SELECT *, {_parse_uuid_sql("visitor_uuid")} AS visitor, unnest(['day', 'month']) AS period FROM user_logs)
WHERE datetime IS NOT NULL GROUP BY 1, 2"""

TASTE_SHARES = """
SELECT user_id, sum(if(spicy = 1, "count", 0)) / sum("count") AS spicy,
    sum(if(fish = 1, "count", 0)) / sum("count") AS fish, sum(if(meat = 1, "count", 0)) / sum("count") AS meat
FROM food_orders JOIN order_items USING (order_id) JOIN dishes ON object_id = item
WHERE user_id IS NOT NULL AND "count" > 0 GROUP BY user_id"""

DELIVERY_RUN = f"""
SELECT 'orders' AS output, count(*) AS row_count FROM ({MIGRATE_AND_APPEND_ORDERS})
UNION ALL SELECT 'rejected_orders', count(order_id)
    FROM food_orders ANTI JOIN ({MIGRATE_AND_APPEND_ORDERS}) ON order_id = source_order_id
UNION ALL SELECT 'users', count(*) FROM ({MIGRATE_USERS})
UNION ALL SELECT 'rejected_users', (SELECT count(*) FROM app_users) - count(*) FROM ({MIGRATE_USERS})
UNION ALL SELECT 'user_logs', count(*) FROM ({PARTITION_USER_LOGS})
UNION ALL SELECT 'rejected_user_logs', (SELECT count(*) FROM user_logs) - count(*) FROM ({PARTITION_USER_LOGS})
UNION ALL SELECT 'order_statuses', (SELECT count(*) FROM order_statuses) + count(*) FROM ({ADD_PAYMENTS})
UNION ALL SELECT 'payments', (SELECT count(payment_id) FROM order_statuses) + count(*) FROM ({ADD_PAYMENTS})
UNION ALL SELECT 'birthday_users', count(*) FROM ({BIRTHDAY_USERS})
UNION ALL SELECT 'preference_report', count(*) FROM ({PREFERENCE_REPORT})"""
