"""DuckDB reference queries that reproduce `tillmart.plans.loads` results from the input tables."""

from tillmart.plans.landing_sql import LANDING_CTES
from tillmart.plans.ledger_sql import LATEST_ATTEMPTS
from tillmart.plans.marts_sql import (
    CUSTOMER_MART_COLUMNS,
    MONTH_EXPR,
    SALES_TEAM_MART_COLUMNS,
    TOTAL_SALES_EXPR,
    TOTAL_SALES_OR_ZERO_EXPR,
    DIMENSION_JOINS,
)

# Defines `outcomes`: one row per file, with its expected load metrics and latest ledger status.
_OUTCOME_CTES = f"""{LANDING_CTES}, published AS (
    SELECT file_path, total_cost FROM conformed {DIMENSION_JOINS}
), outcomes AS (
    SELECT file_path, file_name, status, latest_id, coalesce(latest_status = 'I', false) AS done,
           (SELECT count(reason) FROM parsed p WHERE p.file_path = f.file_path) AS refused,
           (SELECT count(*) FROM conformed p WHERE p.file_path = f.file_path) AS good,
           (SELECT count(*) FROM published p WHERE p.file_path = f.file_path) AS kept,
           (SELECT {TOTAL_SALES_OR_ZERO_EXPR} FROM published p WHERE p.file_path = f.file_path) AS kept_total
    FROM files f LEFT JOIN {LATEST_ATTEMPTS} USING (file_name)
)"""

LOAD_REPORT = f"""{_OUTCOME_CTES}
SELECT file_path, status,
       ends_with(file_name, '.csv') AND EXISTS (
           FROM staging_ledger l WHERE l.file_name = outcomes.file_name AND l.status = 'A'
       ) AS was_in_flight,
       refused AS rejected_rows, good - kept AS unmatched_rows, kept AS published_rows,
       kept_total AS published_total
FROM outcomes
"""

LANDED_CUSTOMER_ROWS = (
    f"{LANDING_CTES} SELECT {CUSTOMER_MART_COLUMNS} FROM conformed {DIMENSION_JOINS}"
)

LANDED_SALES_TEAM_ROWS = (
    f"{LANDING_CTES} SELECT {SALES_TEAM_MART_COLUMNS} FROM conformed {DIMENSION_JOINS}"
)

LANDED_CUSTOMER_MONTHLY = f"""{LANDING_CTES}
SELECT s.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.address, c.phone_number,
       {MONTH_EXPR} AS sales_date_month, {TOTAL_SALES_EXPR} AS total_sales
FROM conformed {DIMENSION_JOINS} GROUP BY ALL
"""

RESUMED_LOAD = f"""{_OUTCOME_CTES}
SELECT file_path,
       CASE WHEN done THEN 'skip' WHEN latest_id IS NULL THEN 'load' ELSE 'reprocess' END AS action,
       if(done, 0, kept) AS published_rows, if(done, 0, kept_total) AS published_total,
       'I' AS final_status
FROM outcomes WHERE status = 'accepted'
"""

OVERLAPPING_LOADS = f"""{_OUTCOME_CTES}
SELECT file_path, done AS already_done, if(done, 0, 1)::BIGINT AS times_loaded,
       if(done, 0, kept) AS published_rows, if(done, 0, kept_total) AS published_total
FROM outcomes WHERE status = 'accepted'
"""

INCENTIVES_WITH_LANDED_SALES = f"""{LANDING_CTES}, both_sources AS (
    SELECT customer_id, store_id, sales_person_id, sales_date, total_cost, true AS landed
    FROM conformed
    UNION ALL
    SELECT customer_id, store_id, sales_person_id, sales_date, total_cost, false FROM sales_fact
), totals AS (
    SELECT store_id, sales_person_id, t.first_name || ' ' || t.last_name AS full_name,
           {MONTH_EXPR} AS sales_month, {TOTAL_SALES_EXPR} AS total_sales, count(*) FILTER (landed) AS landed_rows,
           sum(total_cost) FILTER (NOT landed) AS earlier_total, bool_and(landed) AS is_new
    FROM both_sources {DIMENSION_JOINS} GROUP BY ALL
)
SELECT store_id, sales_person_id, full_name, sales_month, total_sales,
       if(total_sales = max(total_sales) OVER contest, round(total_sales * 0.01, 2), 0)
           ::DECIMAL(28,2) AS incentive,
       landed_rows,
       (CASE WHEN earlier_total = max(earlier_total) OVER contest
             THEN round(earlier_total::DECIMAL(28,2) * 0.01, 2) WHEN NOT is_new THEN 0 END)
           ::DECIMAL(28,2) AS incentive_before
FROM totals WINDOW contest AS (PARTITION BY store_id, sales_month)
"""

LANDED_SELLER_EXPORT = f"""{LANDING_CTES}
SELECT nullif(concat_ws(' ', t.first_name, t.last_name), '') AS sales_person_name, store_id,
       {MONTH_EXPR} AS sales_month, sales_date, total_cost
FROM conformed {DIMENSION_JOINS}
"""
