"""Expected results of the restaurant queries, in DuckDB SQL. UUID keys and canonical menu JSON are excluded."""

from tillworks.plans.expected_sql import exact_ratio, build_with_clause

CHECKS = """
checks AS (
    SELECT cafe_name AS name, report_date, avg_check, received_at
    FROM cafe_reports WHERE cafe_name IS NOT NULL AND report_date IS NOT NULL AND avg_check IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cafe_name, report_date ORDER BY received_at DESC, avg_check DESC) = 1
)"""

_TABLES = """
texts AS (
    SELECT DISTINCT menu FROM cafe_reports WHERE CASE WHEN json_valid(menu) THEN json_type(menu) = 'OBJECT' END
),
sections AS (
    SELECT menu, s.key AS section, arg_max(s.type, s.id) AS kind, arg_max(CAST(s.value AS VARCHAR), s.id) AS body
    FROM texts, json_each(menu) s GROUP BY menu, s.key
),
items AS (
    SELECT menu, section, i.key AS item, arg_max(CAST(i.value AS VARCHAR), i.id) AS body
    FROM sections, json_each(if(kind = 'OBJECT', sections.body, '{}')) i GROUP BY menu, section, i.key
),
prices AS (SELECT menu, section, item, TRY_CAST(body AS DECIMAL(6,2)) AS price FROM items),
contents AS (
    SELECT menu, list_sort(list([section, item, coalesce(CAST(TRY_CAST(body AS DOUBLE) AS VARCHAR), body)])) AS content,
        CAST(count(DISTINCT section) AS INT) AS sections
    FROM texts LEFT JOIN (
        SELECT menu, section, item, body FROM items
        UNION ALL SELECT menu, section, NULL, if(kind = 'OBJECT', kind, body) FROM sections
    ) USING (menu)
    GROUP BY menu
),
menus AS (
    SELECT cafe_name AS name, min(menu) AS menu, sections
    FROM cafe_reports JOIN contents USING (menu) GROUP BY cafe_name, content, sections
),
restaurants AS (
    SELECT * FROM (
        SELECT DISTINCT cafe_name AS name, type,
            if(abs(longitude) <= 180 AND abs(latitude) <= 90, longitude, NULL) AS longitude,
            if(abs(longitude) <= 180 AND abs(latitude) <= 90, latitude, NULL) AS latitude
        FROM cafe_reports WHERE length(cafe_name) <= 50 AND type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria')
    ) JOIN menus USING (name)
),
sites AS (SELECT DISTINCT name, type, longitude, latitude FROM restaurants),
sales AS (SELECT * FROM restaurants JOIN checks USING (name)),
managers AS (
    SELECT manager AS name, manager_phone AS phone, count(*) OVER (PARTITION BY manager_phone) AS name_count
    FROM cafe_reports WHERE length(manager) <= 50 AND length(manager_phone) <= 30
    GROUP BY manager, manager_phone
    QUALIFY row_number() OVER (PARTITION BY manager_phone ORDER BY count(*) DESC, manager) = 1
),
shifts AS (
    SELECT DISTINCT cafe_name AS name, manager_phone AS phone, report_date AS day FROM cafe_reports
    WHERE report_date IS NOT NULL
        AND manager_phone IN (SELECT phone FROM managers) AND cafe_name IN (SELECT name FROM restaurants)
),
tenures AS (
    SELECT name, phone, min(day) AS begin_date, max(next_day) AS end_date
    FROM (SELECT *, lead(day) OVER (PARTITION BY phone ORDER BY day, name) AS next_day FROM shifts)
    GROUP BY name, phone
)"""

_INSIDE = """
areas AS MATERIALIZED (
    SELECT row_number() OVER () AS area, district_name, district_geom FROM districts
    WHERE list_count(district_geom) = len(district_geom)
        AND len(list_filter(flatten(district_geom), lambda p: p.lon IS NULL OR p.lat IS NULL)) = 0
),
edges AS (
    SELECT area, district_name, ring[i].lon AS x1, ring[i].lat AS y1,
        ring[i % len(ring) + 1].lon AS x2, ring[i % len(ring) + 1].lat AS y2
    FROM (
        SELECT *, generate_subscripts(ring, 1) AS i
        FROM (SELECT area, district_name, unnest(district_geom) AS ring FROM areas)
    )
),
inside AS (
    SELECT x AS longitude, y AS latitude, district_name
    FROM (SELECT DISTINCT longitude AS x, latitude AS y FROM restaurants)
    JOIN edges ON y >= least(y1, y2) AND y <= greatest(y1, y2)
    GROUP BY x, y, area, district_name
    HAVING count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
        AND NOT bool_or(x BETWEEN least(x1, x2) AND greatest(x1, x2) AND (x2 - x1) * (y - y1) = (y2 - y1) * (x - x1))
)"""

_LOADED = build_with_clause(CHECKS, _TABLES)
_MAPPED = build_with_clause(CHECKS, _TABLES, _INSIDE)
_MEAN_CHECK = exact_ratio("sum(avg_check)", "count(*)")

SITES = f"{_LOADED} SELECT * FROM sites"

CAFE_RESTAURANTS = (
    f"{_LOADED} SELECT name, type, longitude, latitude, sections FROM restaurants"
)

CAFE_MANAGERS = f"{_LOADED} SELECT * FROM managers"

CAFE_LOAD = f"{_LOADED} SELECT name, type, longitude, latitude, report_date, avg_check FROM sales"

_TOTALS = """name, type, longitude, latitude, sections,
    (SELECT count(*) FROM checks c WHERE c.name = r.name) AS sales_rows,
    (SELECT CAST(coalesce(sum(avg_check), 0) AS DECIMAL(19,2)) FROM checks c WHERE c.name = r.name) AS check_sum,
    (SELECT count(*) FROM tenures t WHERE t.name = r.name) AS tenure_rows,
    (SELECT CAST(coalesce(sum(end_date - begin_date), 0) AS BIGINT) FROM tenures t WHERE t.name = r.name) AS tenure_days
FROM restaurants r"""

_FIRST_BATCH = """(
    SELECT * FROM cafe_reports WHERE received_at < DATE '2023-01-01' AND CAST(received_at AS DATE) <= report_date + 1
)"""

CAFE_INCREMENTAL_LOAD = f"""
SELECT * FROM ({_LOADED.replace("cafe_reports", _FIRST_BATCH)} SELECT 1 AS batch, {_TOTALS})
UNION ALL SELECT * FROM ({_LOADED} SELECT 2 AS batch, {_TOTALS})"""

SUPERSEDED_CAFE_REPORTS = f"""{build_with_clause(CHECKS)}
SELECT DISTINCT name, c.report_date, r.received_at, r.avg_check, c.avg_check AS counted_check
FROM cafe_reports r JOIN checks c ON name = cafe_name AND c.report_date = r.report_date
WHERE r.avg_check IS NOT NULL AND (r.received_at <> c.received_at OR r.avg_check <> c.avg_check)"""

CAFE_DELETE_CASCADE = f"""{_LOADED}
SELECT name, type, longitude, latitude,
    (SELECT count(*) FROM checks c WHERE c.name = r.name) AS sales_rows,
    (SELECT count(*) FROM tenures t JOIN managers USING (phone) WHERE t.name = r.name AND name_count = 1) AS tenure_rows
FROM restaurants r WHERE type <> 'bar' AND longitude IS NOT NULL"""

MANAGER_TENURES = (
    f"{_LOADED} SELECT *, end_date IS DISTINCT FROM begin_date AS is_valid FROM tenures"
)

MANAGER_HANDOVERS = """
WITH days AS (
    SELECT cafe_name AS name, report_date AS day, first(manager_phone ORDER BY received_at DESC, manager_phone) AS phone
    FROM cafe_reports WHERE cafe_name IS NOT NULL AND report_date IS NOT NULL AND manager_phone IS NOT NULL
    GROUP BY 1, 2
),
runs AS (
    SELECT name, phone, min(day) AS first_day
    FROM (
        SELECT *, row_number() OVER (PARTITION BY name ORDER BY day)
            - row_number() OVER (PARTITION BY name, phone ORDER BY day) AS run
        FROM days
    )
    GROUP BY name, phone, run
)
SELECT name, lead(first_day) OVER later AS handover_date, phone AS from_phone, lead(phone) OVER later AS to_phone,
    CAST(lead(first_day) OVER later - first_day AS INT) AS days_in_post
FROM runs WINDOW later AS (PARTITION BY name ORDER BY first_day)
QUALIFY handover_date IS NOT NULL"""

MOST_MANAGER_CHANGES = f"""{_LOADED}
SELECT name, count(*) AS changed FROM tenures GROUP BY name ORDER BY changed DESC, name LIMIT 3"""

MENU_PRICE_LIST = f"{_LOADED} SELECT DISTINCT name, section, item, price FROM restaurants JOIN prices USING (menu)"

LARGEST_PIZZA_MENU = f"""{_LOADED}
SELECT name, count(*) AS pizza_count FROM restaurants JOIN prices USING (menu) WHERE section = 'Пицца'
GROUP BY name QUALIFY count(*) = max(count(*)) OVER ()"""

PRICIEST_PIZZA = f"""{_LOADED}
SELECT name, section, max(price) AS price FROM restaurants JOIN prices USING (menu)
WHERE section = 'Пицца' AND price IS NOT NULL GROUP BY name, section ORDER BY 3 DESC, 1"""

TOP_RESTAURANTS_BY_TYPE = f"""{_LOADED}
SELECT * FROM (SELECT name, type, {_MEAN_CHECK} AS avg_profit FROM sales GROUP BY name, type)
QUALIFY row_number() OVER (PARTITION BY type ORDER BY avg_profit DESC, name) <= 3"""

YEARLY_CHECK_CHANGE = f"""{_LOADED}
SELECT *, {exact_ratio("100 * (avg_check - prev_avg_check)", "prev_avg_check", 18)} AS diff
FROM (
    SELECT year, name, type, mean AS avg_check,
        lag(mean) OVER (PARTITION BY name, type, longitude, latitude, menu ORDER BY year) AS prev_avg_check
    FROM (
        SELECT CAST(year(report_date) AS INT) AS year, name, type, longitude, latitude, menu, {_MEAN_CHECK} AS mean
        FROM sales WHERE year(report_date) < 2023 GROUP BY ALL
    )
)
ORDER BY name, year"""

RESTAURANT_DISTRICTS = f"""{_MAPPED}
SELECT DISTINCT name, type, longitude, latitude, district_name
FROM sites LEFT JOIN inside USING (longitude, latitude)"""

DISTRICT_EXTREMES = f"""{_MAPPED}
SELECT district_name, count(*) AS restaurant_count FROM restaurants JOIN inside USING (longitude, latitude)
GROUP BY district_name QUALIFY count(*) IN (min(count(*)) OVER (), max(count(*)) OVER ())
ORDER BY 2 DESC, 1 NULLS FIRST"""

DISTRICT_YEARLY_CHECKS = f"""{_MAPPED}
SELECT district_name, type, CAST(year(report_date) AS INT) AS year,
    count(DISTINCT name) AS restaurants, count(*) AS sales_rows, {_MEAN_CHECK} AS avg_check
FROM sales JOIN (SELECT DISTINCT * FROM inside WHERE district_name IS NOT NULL) USING (longitude, latitude)
GROUP BY 1, 2, 3"""

CAFE_RUN = f"""{_LOADED}
SELECT 'daily_sales' AS output, count(*) AS row_count FROM sales
UNION ALL SELECT 'tenures', count(*) FROM tenures JOIN restaurants USING (name)
UNION ALL SELECT 'cafe_managers', count(*) FROM managers
UNION ALL SELECT 'cafe_restaurants', count(*) FROM restaurants
UNION ALL SELECT 'top_restaurants_by_type', count(*) FROM ({TOP_RESTAURANTS_BY_TYPE})
UNION ALL SELECT 'yearly_check_change', count(*) FROM ({YEARLY_CHECK_CHANGE})
UNION ALL SELECT 'most_manager_changes', count(*) FROM ({MOST_MANAGER_CHANGES})
UNION ALL SELECT 'largest_pizza_menu', count(*) FROM ({LARGEST_PIZZA_MENU})
UNION ALL SELECT 'priciest_pizza', count(*) FROM ({PRICIEST_PIZZA})
UNION ALL SELECT 'district_extremes', count(*) FROM ({DISTRICT_EXTREMES})
UNION ALL SELECT 'closest_restaurant_pair', least(count(*), 1)
    FROM (SELECT type FROM sites WHERE longitude IS NOT NULL GROUP BY type HAVING count(DISTINCT name) > 1)"""
