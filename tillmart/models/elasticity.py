"""Price elasticity of demand, measured on the quantity per sale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def estimate_price_elasticity(sales: DataFrame, min_sales: int) -> DataFrame:
    """Regress log quantity on log price per product by least squares, in a single aggregation."""
    log_quantity = F.log("quantity")
    log_price = F.log("price")
    return (
        sales.filter("product_name IS NOT NULL AND price > 0 AND quantity > 0")
        .groupBy("product_name")
        .agg(
            F.count("*").alias("sale_rows"),
            F.regr_slope(log_quantity, log_price).alias("elasticity"),
            F.regr_intercept(log_quantity, log_price).alias("intercept"),
            F.expr(
                "min(price) < max(price) AND min(quantity) < max(quantity) AS varies"
            ),
        )
        .filter(F.col("varies") & (F.col("sale_rows") >= min_sales))
        .drop("varies")
    )
