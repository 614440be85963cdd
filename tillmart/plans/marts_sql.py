"""DuckDB reference queries that reproduce `tillmart.plans.marts` results from the input tables."""

# Joins sales `s` to the customer `c`, store `o` and seller `t` dimensions.
DIMENSION_JOINS = """s JOIN dim_customer c ON c.customer_id = s.customer_id
    JOIN dim_store o ON o.id = s.store_id JOIN dim_sales_team t ON t.id = s.sales_person_id"""

MONTH_EXPR = "strftime(sales_date, '%Y-%m')"
TOTAL_SALES_EXPR = "sum(total_cost)::DECIMAL(28,2)"
TOTAL_SALES_OR_ZERO_EXPR = "coalesce(sum(total_cost), 0)::DECIMAL(28,2)"

# Defines `matched`: sales that match all three dimensions, with month, customer name and seller name.
MATCHED_CTE = f"""
WITH matched AS (
    SELECT s.*, {MONTH_EXPR} AS sales_month, c.first_name || ' ' || c.last_name AS customer_name,
           c.address, c.phone_number, t.first_name || ' ' || t.last_name AS seller_name,
           t.manager_id, o.store_manager_name
    FROM sales_fact {DIMENSION_JOINS}
)"""

CUSTOMER_MART_COLUMNS = """s.customer_id, c.first_name, c.last_name, c.address, c.pincode, c.phone_number,
    sales_date, total_cost"""
SALES_TEAM_MART_COLUMNS = f"""store_id, sales_person_id, t.first_name AS sales_person_first_name,
    t.last_name AS sales_person_last_name, store_manager_name, manager_id, is_manager,
    t.address AS sales_person_address, t.pincode AS sales_person_pincode, sales_date, total_cost,
    {MONTH_EXPR} AS sales_month"""

_IN_BATCH = "coalesce(landed_at >= TIMESTAMP '2025-02-15', false)"

ENRICHED_SALES = f"""
SELECT s.customer_id, store_id, sales_person_id, sales_date, total_cost, payment_mode, c.first_name,
       c.last_name, c.address AS customer_address, c.pincode AS customer_pincode, phone_number,
       o.address AS store_address, store_manager_name, t.first_name AS sales_person_first_name,
       t.last_name AS sales_person_last_name, manager_id, is_manager,
       t.address AS sales_person_address, t.pincode AS sales_person_pincode,
       t.joining_date AS sales_person_joining_date
FROM sales_fact {DIMENSION_JOINS}
"""

CUSTOMER_MONTHLY = f"""{MATCHED_CTE}
SELECT customer_id, customer_name AS full_name, address, phone_number,
       sales_month AS sales_date_month, {TOTAL_SALES_EXPR} AS total_sales
FROM matched GROUP BY ALL
"""

MERGED_CUSTOMER_MONTHLY = f"""{MATCHED_CTE}
SELECT customer_id, customer_name AS full_name, address, phone_number,
       sales_month AS sales_date_month, {TOTAL_SALES_EXPR} AS total_sales,
       CASE WHEN bool_and({_IN_BATCH}) THEN 'inserted' WHEN bool_or({_IN_BATCH}) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM matched GROUP BY ALL
"""

CUSTOMER_DAILY = f"""{MATCHED_CTE}
SELECT DISTINCT customer_id, sales_date, sales_month, count(*) OVER one_day AS sale_rows,
       (sum(total_cost) OVER one_day)::DECIMAL(28,2) AS day_total,
       (sum(total_cost) OVER (one_month ORDER BY sales_date))::DECIMAL(28,2) AS month_to_date,
       (sum(total_cost) OVER one_month)::DECIMAL(28,2) AS month_total
FROM matched WHERE sales_date IS NOT NULL
WINDOW one_day AS (PARTITION BY customer_id, sales_date),
       one_month AS (PARTITION BY customer_id, sales_month)
"""

CUSTOMER_MONTH_SHARES = f"""{MATCHED_CTE}
SELECT customer_id, sales_date, total_cost, sales_month AS sales_date_month,
       (sum(total_cost) OVER (PARTITION BY customer_id, sales_month))::DECIMAL(28,2) AS month_total,
       total_cost::DOUBLE / nullif(month_total, 0) AS month_share
FROM matched
"""

SELLER_INCENTIVES = f"""{MATCHED_CTE}, totals AS (
    SELECT store_id, sales_person_id, seller_name AS full_name, sales_month, {TOTAL_SALES_EXPR} AS total_sales
    FROM matched GROUP BY ALL
)
SELECT *, (CASE WHEN total_sales = max(total_sales) OVER (PARTITION BY store_id, sales_month)
                THEN round(total_sales * 0.01, 2) ELSE 0 END)::DECIMAL(28,2) AS incentive
FROM totals
"""

INCENTIVE_CORRECTIONS = f"""{MATCHED_CTE}, totals AS (
    SELECT store_id, sales_month, sales_person_id, {TOTAL_SALES_EXPR} AS due,
           (sum(total_cost) FILTER (landed_at IS NULL OR landed_at <
               date_trunc('month', sales_date) + INTERVAL 1 MONTH + INTERVAL 2 DAY))::DECIMAL(28,2)
               AS known
    FROM matched WHERE sales_date IS NOT NULL GROUP BY ALL
), incentives AS (
    SELECT store_id, sales_month, sales_person_id,
           if(known = max(known) OVER contest, round(known * 0.01, 2), 0)::DECIMAL(28,2)
               AS paid_incentive,
           if(due = max(due) OVER contest, round(due * 0.01, 2), 0)::DECIMAL(28,2) AS due_incentive
    FROM totals WINDOW contest AS (PARTITION BY store_id, sales_month)
)
SELECT *, (due_incentive - paid_incentive)::DECIMAL(28,2) AS adjustment
FROM incentives WHERE due_incentive != paid_incentive
"""

RECONCILIATION = f"""{MATCHED_CTE}, source AS (
    SELECT {MONTH_EXPR} AS sales_month, count(*) AS source_rows, {TOTAL_SALES_OR_ZERO_EXPR} AS source_total
    FROM sales_fact GROUP BY ALL
), kept AS (
    SELECT sales_month AS kept_month, count(*) AS kept_rows, {TOTAL_SALES_EXPR} AS kept_total,
           count(DISTINCT customer_id) AS customers,
           count(DISTINCT (store_id, sales_person_id)) AS sellers
    FROM matched GROUP BY ALL
)
SELECT source.*, source_rows - coalesce(kept_rows, 0) AS unmatched_rows,
       (source_total - coalesce(kept_total, 0))::DECIMAL(28,2) AS unmatched_total,
       coalesce(customers, 0) AS customer_mart_rows, coalesce(kept_total, 0) AS customer_mart_total,
       coalesce(sellers, 0) AS team_mart_rows, coalesce(kept_total, 0) AS team_mart_total,
       true AS balanced
FROM source LEFT JOIN kept ON sales_month IS NOT DISTINCT FROM kept_month
"""

SALES_TEAM_ROWS = f"SELECT {SALES_TEAM_MART_COLUMNS} FROM sales_fact {DIMENSION_JOINS}"

MONTH_END_STATEMENT = f"""{MATCHED_CTE}
SELECT *, total_sales::DOUBLE / nullif(sum(total_sales) OVER (PARTITION BY store_id), 0)::DOUBLE
    AS store_share
FROM (SELECT store_id, manager_id, store_manager_name, count(DISTINCT sales_person_id) AS sellers,
             count(*) AS sale_rows, {TOTAL_SALES_OR_ZERO_EXPR} AS total_sales
      FROM matched WHERE sales_month = '2025-02' GROUP BY ALL)
"""

REFRESHED_PARTITIONS = f"""{MATCHED_CTE}
SELECT sales_month, store_id, count(*) FILTER (NOT {_IN_BATCH}) AS rows_before,
       count(*) AS rows_after, {TOTAL_SALES_EXPR} AS total_sales, bool_or({_IN_BATCH}) AS refreshed
FROM matched GROUP BY ALL
"""

SELLER_EXPORT = f"""
SELECT nullif(concat_ws(' ', t.first_name, t.last_name), '') AS sales_person_name, store_id,
       sales_date, total_cost
FROM sales_fact {DIMENSION_JOINS}
"""

SNAPSHOT_METRICS = f"""{MATCHED_CTE}, runs AS (
    SELECT unnest([TIMESTAMP '2025-02-01', TIMESTAMP '2025-03-01', TIMESTAMP '2025-04-02'])
        AS run_time
)
SELECT unnest(['customer_data_mart', 'sales_data_mart']) AS mart, epoch_ms(run_time) AS snapshot_ms,
       count(customer_id) AS row_count, {TOTAL_SALES_OR_ZERO_EXPR} AS total_sales,
       run_time = TIMESTAMP '2025-04-02' AS is_latest
FROM runs LEFT JOIN matched ON landed_at IS NULL OR landed_at < run_time GROUP BY run_time
"""


def _first_run_expr(date_column: str) -> str:
    return f"""CASE WHEN {date_column} >= DATE '2025-01-01' THEN 4 WHEN {date_column} >= DATE '2024-03-01'
        THEN 3 WHEN {date_column} >= DATE '2024-02-01' THEN 2 ELSE 1 END"""


DEFERRED_AND_RELEASED = f"""
SELECT s.customer_id, store_id, sales_person_id, sales_date, total_cost,
       {_first_run_expr("landed_at")} AS received_run,
       CASE WHEN c.customer_id IS NOT NULL AND o.id IS NOT NULL AND t.id IS NOT NULL
            THEN greatest(received_run, {_first_run_expr("customer_joining_date")},
                          {_first_run_expr("store_opening_date")}, {_first_run_expr("joining_date")})
       END AS published_run
FROM sales_fact {DIMENSION_JOINS.replace("JOIN", "LEFT JOIN")}
"""
