"""DuckDB reference queries for `tillmart.plans.database`, run against the input tables."""

from tillmart.plans.marts_sql import CUSTOMER_MONTHLY, SELLER_INCENTIVES

CUSTOMER_LOAD_OUTCOMES = f"""
SELECT * REPLACE ((sales_date_month || '-01')::DATE AS sales_date_month),
       CASE WHEN length(full_name) > 100 THEN 'full_name'
            WHEN length(address) > 200 THEN 'address'
            WHEN length(phone_number) > 20 THEN 'phone_number'
            WHEN abs(total_sales) >= 100000000 THEN 'total_sales' ELSE 'loaded' END AS outcome
FROM ({CUSTOMER_MONTHLY})
"""

SALES_TEAM_LOAD_OUTCOMES = f"""
SELECT *, CASE WHEN length(full_name) > 255 THEN 'full_name'
               WHEN abs(total_sales) >= 100000000 THEN 'total_sales' ELSE 'loaded' END AS outcome
FROM ({SELLER_INCENTIVES})
"""
