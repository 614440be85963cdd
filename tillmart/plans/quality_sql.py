"""DuckDB reference queries for `tillmart.plans.quality`, run against the input tables."""

from tillmart.plans.marts_sql import (
    MONTH_EXPR,
    TOTAL_SALES_EXPR,
    TOTAL_SALES_OR_ZERO_EXPR,
)
from tillmart.plans.quality import JOIN_KEYS
from tillmart.schemas import MANDATORY_COLUMNS

_SALE_COLUMNS = ", ".join(MANDATORY_COLUMNS)
_DEDUPLICATED_PRODUCTS = (
    "(FROM dim_product QUALIFY id = min(id) OVER (PARTITION BY name))"
)

UNMATCHED_KEYS = " UNION ALL ".join(f"""
    SELECT '{fact_key}' AS key_column, s.{fact_key} AS key_value, count(*) AS sale_rows,
           {TOTAL_SALES_EXPR} AS total_sales, min(sales_date) AS first_date, max(sales_date) AS last_date
    FROM sales_fact s ANTI JOIN {table} d ON d.{dim_key} = s.{fact_key} GROUP BY s.{fact_key}
    """ for table, dim_key, fact_key in JOIN_KEYS if table != "dim_product")

JOIN_KEY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS dimension, count(*) AS dimension_rows, count(*) - count({dim_key}) AS null_keys,
           (SELECT count({dim_key}) FROM (SELECT {dim_key} FROM {table} GROUP BY ALL HAVING count(*) > 1))
               AS repeated_keys,
           (SELECT count(DISTINCT d.{dim_key})
            FROM {table} d ANTI JOIN sales_fact s ON d.{dim_key} = s.{fact_key}) AS unused_keys,
           (SELECT count(*) FROM sales_fact s SEMI JOIN {table} d ON d.{dim_key} = s.{fact_key})
               AS matched_sales,
           (SELECT count(*) FROM sales_fact s JOIN {table} d ON d.{dim_key} = s.{fact_key}) AS joined_rows
    FROM {table}
    """ for table, dim_key, fact_key in JOIN_KEYS)

INVALID_LINE_TOTALS = f"""
SELECT {_SALE_COLUMNS}, (price::DECIMAL(30,2) * quantity)::DECIMAL(30,2) AS expected_total,
       (total_cost - expected_total)::DECIMAL(30,2) AS difference,
       if(difference IS NULL, 'incomplete', 'mismatch') AS problem
FROM sales_fact WHERE difference IS DISTINCT FROM 0
"""

DEDUPLICATED_SALES = f"""
SELECT {_SALE_COLUMNS}, count(*) AS copies, count(DISTINCT landed_at) AS deliveries,
       min(landed_at) AS first_landed_at
FROM sales_fact GROUP BY ALL
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count, min({name})::VARCHAR AS min_value,
           max({name})::VARCHAR AS max_value
    FROM sales_fact
    """ for name in MANDATORY_COLUMNS)

LATE_ARRIVALS = f"""
SELECT store_id, {MONTH_EXPR} AS sales_month, count(*) AS sale_rows,
       count(*) FILTER (delay > 1) AS late_rows, count(*) FILTER (delay < 0) AS future_rows,
       max(delay)::INTEGER AS max_delay_days,
       coalesce(sum(total_cost) FILTER (delay > 1), 0)::DECIMAL(28,2) AS late_total
FROM (SELECT *, landed_at::DATE - sales_date AS delay FROM sales_fact)
WHERE delay IS NOT NULL GROUP BY ALL
"""

SALES_DATE_GAPS = """
WITH calendar AS (
    SELECT id AS store_id, store_opening_date,
           unnest(generate_series(DATE '2024-01-01', DATE '2025-03-31', INTERVAL 1 DAY))::DATE
               AS sales_date
    FROM dim_store
), missing AS (
    SELECT store_id, sales_date,
           sales_date - (row_number() OVER (PARTITION BY store_id ORDER BY sales_date))::INTEGER
               AS stretch
    FROM calendar ANTI JOIN sales_fact USING (store_id, sales_date)
    WHERE store_opening_date IS NULL OR sales_date >= store_opening_date
)
SELECT store_id, min(sales_date) AS gap_start, max(sales_date) AS gap_end,
       count(*)::INTEGER AS gap_days
FROM missing GROUP BY store_id, stretch
"""

DAILY_VOLUME_OUTLIERS = """
WITH days AS (
    SELECT store_id, sales_date, count(*) AS sale_rows,
           median(count(*)) OVER (PARTITION BY store_id, dayofweek(sales_date)) AS median_rows
    FROM sales_fact WHERE store_id IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY store_id, sales_date
)
SELECT *, median(abs(sale_rows - median_rows)) OVER (PARTITION BY store_id, dayofweek(sales_date))
    AS median_deviation
FROM days QUALIFY abs(sale_rows - median_rows) > 5 * greatest(median_deviation, 1)
"""

PRICE_DEVIATIONS = f"""
SELECT store_id, id AS product_id, count(*) AS sale_rows,
       count(*) FILTER (price < list_price) AS below_rows,
       count(*) FILTER (price > list_price) AS above_rows,
       sum(quantity * (price::DECIMAL(30,2) - list_price))::DECIMAL(30,2) AS price_gap
FROM (SELECT *, if(sales_date < updated_date::DATE, old_price, current_price) AS list_price
      FROM sales_fact JOIN {_DEDUPLICATED_PRODUCTS} ON name = product_name)
WHERE sales_date IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
  AND list_price IS NOT NULL
GROUP BY ALL
"""

DATE_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule_name, d.{entity_key} AS entity_id, {limit_column} AS limit_date,
           count(*) AS sale_rows, {TOTAL_SALES_OR_ZERO_EXPR} AS total_sales
    FROM sales_fact s JOIN {join_clause} WHERE sales_date {operator} {limit_column} GROUP BY d.{entity_key}, {limit_column}
    """
    for rule, entity_key, join_clause, operator, limit_column in (
        (
            "before_customer_joined",
            "customer_id",
            "dim_customer d USING (customer_id)",
            "<",
            "customer_joining_date",
        ),
        (
            "before_store_opened",
            "id",
            "dim_store d ON id = store_id",
            "<",
            "store_opening_date",
        ),
        (
            "before_seller_joined",
            "id",
            "dim_sales_team d ON id = sales_person_id",
            "<",
            "joining_date",
        ),
        (
            "after_product_expiry",
            "id",
            f"{_DEDUPLICATED_PRODUCTS} d ON name = product_name",
            ">",
            "expiry_date",
        ),
    )
)
