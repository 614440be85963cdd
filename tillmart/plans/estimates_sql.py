"""DuckDB reference queries for the exact results in `tillmart.plans.estimates`."""

PRICE_ELASTICITY = """
SELECT product_name, count(*) AS sale_rows, regr_slope(ln(quantity), ln(price)) AS elasticity,
       regr_intercept(ln(quantity), ln(price)) AS intercept
FROM sales_fact WHERE product_name IS NOT NULL AND price > 0 AND quantity > 0
GROUP BY product_name
HAVING count(*) >= 30 AND count(DISTINCT price) > 1 AND count(DISTINCT quantity) > 1
"""

HEAVY_HITTERS = " UNION ALL ".join(f"""
    SELECT '{key_col}' AS key_column, {key_col}::VARCHAR AS key_value, count(*) AS rows_estimate
    FROM sales_fact WHERE {key_col} IS NOT NULL
    GROUP BY {key_col} HAVING 100 * count(*) >= (SELECT count(*) FROM sales_fact)
    """ for key_col in ("customer_id", "store_id", "sales_person_id", "product_name"))
