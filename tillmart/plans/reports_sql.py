"""DuckDB reference queries for `tillmart.plans.reports`, run against the input tables."""

from tillmart.plans.marts_sql import (
    MATCHED_CTE,
    MONTH_EXPR,
    TOTAL_SALES_EXPR,
    TOTAL_SALES_OR_ZERO_EXPR,
)

RFM_PROFILES = f"""
SELECT customer_id, (DATE '2025-03-31' - max(sales_date))::INTEGER AS recency_days,
       count(DISTINCT sales_date) AS buying_days, {TOTAL_SALES_OR_ZERO_EXPR} AS total_spend
FROM sales_fact SEMI JOIN dim_customer USING (customer_id)
WHERE sales_date <= DATE '2025-03-31' GROUP BY customer_id
"""

# Defines `items`, one row per basket and product, and `basket_count`.
_BASKET_ITEMS_CTE = """items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, sales_date) AS basket,
           product_name
    FROM sales_fact
    WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND sales_date IS NOT NULL
      AND product_name IS NOT NULL
), basket_count AS (SELECT count(DISTINCT basket) FROM items)"""

STORE_GROWTH = f"""{MATCHED_CTE}, months AS (
    SELECT store_id, sales_month, date_trunc('month', sales_date) AS first_day,
           {TOTAL_SALES_OR_ZERO_EXPR} AS total_sales, count(DISTINCT customer_id) AS customers
    FROM matched WHERE sales_date IS NOT NULL GROUP BY ALL
)
SELECT m.store_id, m.sales_month, m.total_sales, m.customers, p.total_sales AS previous_total,
       CASE WHEN p.total_sales > 0
            THEN (m.total_sales - p.total_sales)::DOUBLE / p.total_sales::DOUBLE END AS growth,
       (SELECT 1 + count(*) FROM months o
        WHERE o.sales_month = m.sales_month AND o.total_sales > m.total_sales)::INTEGER
           AS store_rank
FROM months m
LEFT JOIN months p ON p.store_id = m.store_id AND p.first_day + INTERVAL 1 MONTH = m.first_day
"""

RUNNING_TOTALS = f"""{MATCHED_CTE}
SELECT store_id, sales_date, day_total,
       (sum(day_total) OVER (PARTITION BY store_id, sales_month ORDER BY sales_date))::DECIMAL(28,2)
           AS month_to_date,
       (sum(day_total) OVER (PARTITION BY store_id ORDER BY sales_date
                             RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(28,2) AS week_total
FROM (SELECT store_id, sales_date, sales_month, {TOTAL_SALES_OR_ZERO_EXPR} AS day_total
      FROM matched WHERE sales_date IS NOT NULL GROUP BY ALL)
"""

SUBTOTALS = f"""{MATCHED_CTE}
SELECT CASE WHEN grouping(sales_month) THEN 'chain' WHEN grouping(store_id) THEN 'month'
            WHEN grouping(sales_person_id) THEN 'store' ELSE 'seller' END AS total_level,
       sales_month, store_id, sales_person_id, count(*) AS sale_rows,
       count(DISTINCT customer_id) AS customers, {TOTAL_SALES_OR_ZERO_EXPR} AS total_sales
FROM matched GROUP BY ROLLUP (sales_month, store_id, sales_person_id)
"""

PAYMENT_MIX = f"""{MATCHED_CTE}
SELECT *, sale_rows / sum(sale_rows) OVER (PARTITION BY store_id, sales_month) AS row_share
FROM (SELECT store_id, sales_month,
             coalesce(nullif(lower(trim(payment_mode, ' ')), ''), 'unknown') AS payment_mode,
             count(*) AS sale_rows, {TOTAL_SALES_OR_ZERO_EXPR} AS total_sales
      FROM matched GROUP BY ALL)
"""

HOME_STORES = f"""
WITH counts AS (
    SELECT sales_person_id, {MONTH_EXPR} AS sales_month, store_id AS home_store_id, count(*) AS home_rows
    FROM sales_fact
    WHERE sales_date IS NOT NULL AND store_id IN (SELECT id FROM dim_store)
      AND sales_person_id IN (SELECT id FROM dim_sales_team)
    GROUP BY ALL
), homes AS (
    SELECT *, (sum(home_rows) OVER seller_month - home_rows)::BIGINT AS away_rows FROM counts
    WINDOW seller_month AS (PARTITION BY sales_person_id, sales_month)
    QUALIFY row_number() OVER (seller_month ORDER BY home_rows DESC, home_store_id) = 1
)
SELECT *, coalesce(
    home_store_id != lag(home_store_id) OVER (PARTITION BY sales_person_id ORDER BY sales_month),
    false) AS moved
FROM homes
"""

TOP_CUSTOMERS = f"""{MATCHED_CTE}
SELECT store_id, sales_month,
       (row_number() OVER (PARTITION BY store_id, sales_month
                           ORDER BY sum(total_cost) DESC, customer_id))::INTEGER AS place,
       customer_id, customer_name AS full_name, {TOTAL_SALES_EXPR} AS total_sales
FROM matched WHERE sales_date IS NOT NULL AND total_cost IS NOT NULL
GROUP BY store_id, sales_month, customer_id, customer_name QUALIFY place <= 10
"""

TEAM_SALES = f"""{MATCHED_CTE}, teams AS (
    WITH RECURSIVE below AS (
        SELECT id AS person_id, id AS member FROM dim_sales_team
        UNION SELECT person_id, id FROM below JOIN dim_sales_team ON manager_id = member
    )
    SELECT *, count(*) OVER (PARTITION BY person_id) AS team_size FROM below
)
SELECT person_id, sales_month, team_size,
       coalesce(sum(total_cost) FILTER (member = person_id), 0)::DECIMAL(28,2) AS own_sales,
       {TOTAL_SALES_OR_ZERO_EXPR} AS team_sales
FROM teams JOIN matched ON sales_person_id = member WHERE sales_date IS NOT NULL GROUP BY ALL
"""

RFM_SCORES = f"""
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY buying_days) - 1) // count(*) OVER ())::INTEGER
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER ())::INTEGER
           AS spend_score
FROM ({RFM_PROFILES})
"""

COHORT_RETENTION = """
WITH members AS (
    SELECT *, strftime(customer_joining_date, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dim_customer
)
SELECT cohort_month, date_diff('month', customer_joining_date, sales_date)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention
FROM members JOIN sales_fact USING (customer_id) WHERE months_since >= 0
GROUP BY cohort_month, months_since, cohort_size
"""

DORMANT_CUSTOMERS = f"""
SELECT customer_id, first_name || ' ' || last_name AS full_name, phone_number,
       DATE '2025-03-31' - recency_days AS last_purchase, recency_days AS idle_days,
       coalesce(total_spend, 0) AS total_spend
FROM dim_customer LEFT JOIN ({RFM_PROFILES}) USING (customer_id)
WHERE coalesce(customer_joining_date <= DATE '2025-03-31', true)
  AND coalesce(recency_days >= 90, true)
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE traits AS (
    SELECT customer_id, [regexp_replace(phone_number, '[^0-9]', '', 'g')] AS trait
    FROM dim_customer WHERE regexp_matches(phone_number, '[1-9]')
    UNION ALL
    SELECT customer_id, [lower(trim(part, ' ')) FOR part IN [first_name, last_name, address]]
    FROM dim_customer
    WHERE trim(first_name, ' ') != '' AND trim(last_name, ' ') != '' AND trim(address, ' ') != ''
), reached AS (
    SELECT customer_id, customer_id AS other FROM dim_customer
    UNION SELECT r.customer_id, b.customer_id
    FROM reached r JOIN traits a ON a.customer_id = r.other JOIN traits b USING (trait)
)
SELECT customer_id, group_id, count(*) OVER person AS group_size,
       coalesce(sum(spend) OVER person, 0)::DECIMAL(28,2) AS group_spend
FROM (SELECT customer_id, min(other) AS group_id FROM reached GROUP BY ALL)
LEFT JOIN (SELECT customer_id, {TOTAL_SALES_EXPR} AS spend FROM sales_fact GROUP BY ALL) USING (customer_id)
WINDOW person AS (PARTITION BY group_id)
"""

ABC_CLASSES = f"""
WITH revenues AS (
    SELECT store_id, lower(trim(product_name, ' ')) AS product, {TOTAL_SALES_EXPR} AS revenue
    FROM sales_fact WHERE store_id IS NOT NULL AND product_name IS NOT NULL
    GROUP BY ALL HAVING revenue > 0
), ranked AS (
    SELECT *, (row_number() OVER best)::INTEGER AS place, sum(revenue) OVER best AS through,
           sum(revenue) OVER (PARTITION BY store_id) AS whole
    FROM revenues WINDOW best AS (PARTITION BY store_id ORDER BY revenue DESC, product)
)
SELECT store_id, product, revenue, place, through::DOUBLE / whole::DOUBLE AS cumulative_share,
       CASE WHEN 100 * (through - revenue) < 80 * whole THEN 'A'
            WHEN 100 * (through - revenue) < 95 * whole THEN 'B' ELSE 'C' END AS revenue_class
FROM ranked
"""

PRODUCT_PAIRS = f"""
WITH {_BASKET_ITEMS_CTE}, counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS baskets FROM items
)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*)::DOUBLE * (FROM basket_count) / (a.baskets::DOUBLE * b.baskets) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_name < b.product_name
GROUP BY a.product_name, b.product_name, a.baskets, b.baskets HAVING count(*) >= 5
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {_BASKET_ITEMS_CTE}, occurrences AS (
    SELECT basket, [product_name] AS members FROM items
    QUALIFY 500 * count(*) OVER (PARTITION BY product_name) >= greatest(1000, (FROM basket_count))
    UNION ALL
    SELECT basket, list_append(members, product_name)
    FROM occurrences JOIN items USING (basket) WHERE product_name > members[-1]
    QUALIFY 500 * count(*) OVER (PARTITION BY members, product_name)
        >= greatest(1000, (FROM basket_count))
)
SELECT array_to_string(members, ' | ') AS products, len(members)::INTEGER AS set_size,
       count(*) AS baskets, count(*) / (FROM basket_count) AS support
FROM occurrences GROUP BY members
"""

RETURNS_WITH_PURCHASES = """
WITH returned AS (SELECT row_number() OVER () AS number, * FROM sales_fact WHERE quantity < 0)
SELECT r.customer_id, r.store_id, r.product_name, r.sales_date, r.price, r.quantity,
       p.sales_date AS purchase_date, p.price AS purchase_price, p.store_id AS purchase_store_id,
       p.sales_person_id AS purchase_sales_person_id,
       (-r.quantity::DECIMAL(10,0) * (r.price::DECIMAL(19,2) - p.price))::DECIMAL(30,2)
           AS excess_refund
FROM returned r LEFT JOIN (FROM sales_fact WHERE quantity > 0) p
    ON p.customer_id = r.customer_id AND p.product_name = r.product_name
       AND p.sales_date <= r.sales_date
QUALIFY row_number() OVER (
    PARTITION BY number ORDER BY p.sales_date DESC, p.price DESC NULLS LAST,
                                 p.store_id NULLS LAST, p.sales_person_id NULLS LAST) = 1
"""
