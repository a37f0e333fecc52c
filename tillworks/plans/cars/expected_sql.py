"""Expected car shop query results, in DuckDB SQL. ``sale_id`` is omitted because its order is undefined."""

from tillworks.plans.expected_sql import exact_ratio, build_with_clause

STAGING_CTES = """
split AS (
    SELECT id, person, phone, discount, date AS sale_date, gasoline_consumption AS raw_consumption,
        split_part(auto, ' ', 1) AS car_brand,
        ltrim(split_part(auto, ',', 1), split_part(auto, ' ', 1)) AS car_model,
        split_part(auto, ',', 2) AS car_color,
        CASE WHEN starts_with(auto, 'Porsche 911') THEN 'Germany' ELSE brand_origin END AS brand_origin,
        split_part(person, ' ', 1) AS first_name,
        split_part(person, ' ', 2) AS last_name,
        TRY_CAST(CAST(gasoline_consumption AS VARCHAR) AS DECIMAL(3,1)) AS gasoline_consumption,
        TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(9,2)) AS discounted_price,
        CAST(replace(CAST(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(30,22)) AS VARCHAR), '.', '') AS HUGEINT) AS units,
        nullif(100 - CAST(discount AS HUGEINT), 0) * 1000000000000000000 AS units_per_cent
    FROM car_sales_raw
),
priced AS (
    SELECT *,
        TRY_CAST(CAST((2 * units + units_per_cent) // (2 * units_per_cent) AS BIGINT) * 0.01 AS DECIMAL(9,2)) AS price
    FROM split
),
judged AS (
    SELECT *, list_filter([
        CASE WHEN sale_date IS NULL OR person IS NULL OR phone IS NULL OR discount IS NULL OR brand_origin IS NULL
            THEN 'missing_value' END,
        CASE WHEN discount < 0 OR discount > 99 THEN 'bad_discount' END,
        CASE WHEN discount BETWEEN 0 AND 99 AND (price IS NULL OR price <= 0) THEN 'bad_price' END,
        CASE WHEN raw_consumption IS NOT NULL AND (gasoline_consumption IS NULL OR gasoline_consumption < 0)
            THEN 'bad_consumption' END,
        CASE WHEN length(car_color) > 10
            OR greatest(length(first_name), length(last_name), length(brand_origin)) > 30
            OR greatest(length(car_brand), length(car_model), length(phone)) > 50 THEN 'too_long' END
    ], lambda rule: rule IS NOT NULL) AS broken
    FROM priced
),
staged AS (SELECT * FROM judged WHERE len(broken) = 0)"""


def _build_table_ctes(batch_expr: str) -> str:
    """Build the CTEs for the shop's tables. ``batch_expr`` is the SQL that assigns each staged row to a load batch."""
    return f"""
loads AS (SELECT *, {batch_expr} AS batch FROM staged),
clients AS (
    SELECT row_number() OVER (ORDER BY min(batch), phone, person) AS client_id,
        first_name, last_name, phone, min(batch) AS since
    FROM loads GROUP BY person, phone, first_name, last_name
),
countries AS (
    SELECT row_number() OVER (ORDER BY min(batch), brand_origin) AS country_id, brand_origin AS country
    FROM loads GROUP BY brand_origin
),
colors AS (
    SELECT row_number() OVER (ORDER BY min(batch), car_color) AS color_id, car_color AS color
    FROM loads GROUP BY car_color
),
brands AS (
    SELECT row_number() OVER (ORDER BY batch, brand) AS brand_id, brand, country
    FROM (
        SELECT batch, car_brand AS brand, brand_origin AS country FROM loads GROUP BY batch, car_brand, brand_origin
        QUALIFY row_number() OVER (PARTITION BY car_brand ORDER BY batch, count(*) DESC, brand_origin) = 1
    )
),
cars AS (
    SELECT row_number() OVER (ORDER BY min(batch), brand, car_model, gasoline_consumption NULLS FIRST) AS car_id,
        brand_id, brand, car_model AS model, gasoline_consumption, country, min(batch) AS since
    FROM loads JOIN brands ON brand = car_brand
    GROUP BY brand_id, brand, car_model, gasoline_consumption, country
),
facts AS (
    SELECT s.batch, client_id, car_id, color_id, b.first_name, b.last_name, b.phone, brand, model,
        c.gasoline_consumption, color, sale_date, price AS car_price, discount, discounted_price, country
    FROM loads s
    JOIN clients b ON b.phone = s.phone AND b.since <= s.batch
    JOIN cars c ON brand = car_brand AND model = car_model AND c.since <= s.batch
    JOIN colors ON color = car_color
)"""


TABLE_CTES = _build_table_ctes("1")
_WITH_STAGING = build_with_clause(STAGING_CTES)
_WITH_TABLES = build_with_clause(STAGING_CTES, TABLE_CTES)
_MEAN_PRICE = exact_ratio("sum(car_price)", "count(car_price)")

CAR_CSV_IMPORT = """
SELECT * REPLACE (CASE WHEN starts_with(auto, 'Porsche 911') THEN 'Germany' ELSE brand_origin END AS brand_origin)
FROM car_sales_raw"""

CAR_SALES_STAGING = f"""{_WITH_STAGING}
SELECT id, car_brand, car_model, car_color, brand_origin, gasoline_consumption, price, discounted_price, discount,
    sale_date, first_name, last_name, phone
FROM staged"""

CAR_SALES_VIOLATIONS = f"{_WITH_STAGING} SELECT id, unnest(broken) AS rule FROM judged"

CAR_CLIENTS = (
    f"{_WITH_TABLES} SELECT client_id, first_name, last_name, phone FROM clients"
)

CAR_CATALOG = f"""{_WITH_TABLES}
SELECT car_id, brand_id, country_id, brand, model, gasoline_consumption, country
FROM cars JOIN countries USING (country)"""

BRAND_ORIGIN_CONFLICTS = f"""{_WITH_TABLES}
SELECT brand, brand_origin AS country, count(*) AS purchases, brands.country AS chosen_country
FROM staged JOIN brands ON brand = car_brand GROUP BY brand, brand_origin, brands.country
QUALIFY count(*) OVER (PARTITION BY brand) > 1"""

CAR_SHOP_LOAD = f"{_WITH_TABLES} SELECT * EXCLUDE (batch, country) FROM facts"

CAR_SHOP_INCREMENTAL_LOAD = f"""{build_with_clause(STAGING_CTES, _build_table_ctes("if(sale_date < DATE '2022-01-01', 1, 2)"))}
SELECT * EXCLUDE (country) FROM facts"""

CAR_DELETE_CASCADE = f"""{CAR_SHOP_LOAD}
WHERE NOT starts_with(phone, '+210') AND coalesce(gasoline_consumption, 0) <= 15 AND color <> ' brown'"""

CAR_DELETE_SET_NULL = f"""{_WITH_TABLES}
SELECT car_id, model, gasoline_consumption, kept AS brand, if(kept IS NULL, NULL, nullif(country, 'Germany')) AS country
FROM (
    SELECT *, nullif(brand, (SELECT brand FROM cars GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 1)) AS kept
    FROM cars
)"""

CAR_NULL_CONSUMPTION = f"""
SELECT count(*) - count(gasoline_consumption) AS nulls_percentage_gasoline_consumption,
    {exact_ratio("100 * (count(*) - count(gasoline_consumption))", "count(*)", 5)} AS null_percent
FROM car_sales_raw"""

CAR_AVG_PRICE_BY_BRAND_YEAR = f"""{_WITH_TABLES}
SELECT brand AS brand_name, CAST(year(sale_date) AS INT) AS year, {_MEAN_PRICE} AS price_avg
FROM facts WHERE year(sale_date) BETWEEN 2015 AND 2022
GROUP BY 1, 2 ORDER BY 1, 2"""

CAR_MONTHLY_AVG_PRICE = f"""{_WITH_TABLES}
SELECT CAST(number AS INT) AS month, 2022 AS year, CAST(coalesce({_MEAN_PRICE}, 0) AS DECIMAL(9,2)) AS price_avg
FROM range(1, 13) months(number) LEFT JOIN facts ON year(sale_date) = 2022 AND month(sale_date) = number
GROUP BY number ORDER BY number"""

CARS_PER_CLIENT = f"""{_WITH_TABLES}
SELECT person, string_agg(entry, ', ' ORDER BY entry) AS cars
FROM (SELECT first_name || ' ' || last_name AS person, model || ', ' || brand AS entry FROM facts)
GROUP BY person ORDER BY person"""

CAR_PRICE_RANGE_BY_COUNTRY = f"""{_WITH_TABLES}
SELECT country AS brand_origin, max(car_price) AS price_max, min(car_price) AS price_min FROM facts GROUP BY country"""

CAR_CLIENTS_WITH_PHONE_PREFIX = f"""{_WITH_TABLES}
SELECT count(DISTINCT phone) AS persons_from_usa_count FROM clients WHERE starts_with(phone, '+1')"""

CAR_SHOP_RUN = f"""{_WITH_TABLES}
SELECT 'staged' AS output, count(*) AS row_count FROM staged
UNION ALL SELECT 'rejected', count(*) FROM judged WHERE len(broken) > 0
UNION ALL SELECT 'clients', count(*) FROM clients
UNION ALL SELECT 'countries', count(*) FROM countries
UNION ALL SELECT 'brands', count(*) FROM brands
UNION ALL SELECT 'colors', count(*) FROM colors
UNION ALL SELECT 'cars', count(*) FROM cars
UNION ALL SELECT 'sales', count(*) FROM facts
UNION ALL SELECT 'car_null_consumption', 1
UNION ALL SELECT 'car_avg_price_by_brand_year', count(DISTINCT (brand, year(sale_date)))
    FROM facts WHERE year(sale_date) BETWEEN 2015 AND 2022
UNION ALL SELECT 'car_monthly_avg_price', 12
UNION ALL SELECT 'cars_per_client', count(DISTINCT first_name || ' ' || last_name) FROM facts
UNION ALL SELECT 'car_price_range_by_country', count(DISTINCT country) FROM facts
UNION ALL SELECT 'car_clients_with_phone_prefix', 1"""

CLIENT_IDENTITY_GROUPS = """
WITH RECURSIVE records AS (SELECT DISTINCT person, phone FROM car_sales_raw WHERE person <> '' AND phone <> ''),
links AS (SELECT DISTINCT a.phone AS phone, b.phone AS other FROM records a JOIN records b USING (person)),
reached AS (
    SELECT phone, other FROM links
    UNION
    SELECT r.phone, l.other FROM reached r JOIN links l ON l.phone = r.other
)
SELECT person, phone, group_phone, count(*) OVER (PARTITION BY group_phone) AS group_size
FROM records JOIN (SELECT phone, min(other) AS group_phone FROM reached GROUP BY phone) USING (phone)"""
