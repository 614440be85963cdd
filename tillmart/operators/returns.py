"""Match product returns to their original purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.operators.joins import join_lookup
from tillmart.workspace import materialize

_CUSTOMER_PRODUCT_KEY = ("customer_id", "product_name")
_CUSTOMER_PRODUCT_DATE_KEY = (*_CUSTOMER_PRODUCT_KEY, "sales_date")


def returns_with_purchases(sales: DataFrame) -> DataFrame:
    """Left join each return to the customer's latest purchase of that product as of that date.

    Same-day ties are broken by highest price, then lowest store and seller ID, with nulls last.
    ``excess_refund`` is the amount refunded above the price paid.

    This as-of join avoids pairing individual sales. Both sides are reduced to one row per day and
    a window forward-fills the latest purchase, so window partitions are bounded by the number of
    days, even for the walk-in account.
    """
    returns = sales.filter("quantity < 0").select(
        "customer_id", "store_id", "product_name", "sales_date", "price", "quantity"
    )
    return_keys = materialize(
        returns.select(*_CUSTOMER_PRODUCT_DATE_KEY).dropna().distinct()
    )

    # The hash is only a pre-filter to avoid aggregating customer-product pairs with no returns.
    key_hash = F.xxhash64(*_CUSTOMER_PRODUCT_KEY).alias("item")
    purchases = (
        sales.filter("quantity > 0")
        .dropna(subset=list(_CUSTOMER_PRODUCT_DATE_KEY))
        .select("*", key_hash)
    )
    purchases = join_lookup(
        purchases, return_keys.select(key_hash).distinct(), "item", "left_semi"
    )
    tie_breakers = (-F.col("price"), F.col("store_id"), F.col("sales_person_id"))
    sort_key = F.struct(
        *(field for column in tie_breakers for field in (column.isNull(), column))
    )
    purchase_details = F.struct(
        F.col("sales_date").alias("purchase_date"),
        *(
            F.col(name).alias(f"purchase_{name}")
            for name in ("price", "store_id", "sales_person_id")
        ),
    )
    daily_purchases = purchases.groupBy(*_CUSTOMER_PRODUCT_DATE_KEY).agg(
        F.min_by(purchase_details, sort_key).alias("purchase")
    )

    # The default range frame includes all rows with the same date, so same-day purchases match.
    as_of_window = Window.partitionBy(*_CUSTOMER_PRODUCT_KEY).orderBy("sales_date")
    join_key = F.to_json(F.struct(*_CUSTOMER_PRODUCT_DATE_KEY)).alias("day")
    matches = (
        daily_purchases.unionByName(return_keys, allowMissingColumns=True)
        .withColumn("latest", F.last("purchase", ignorenulls=True).over(as_of_window))
        .filter("purchase IS NULL AND latest IS NOT NULL")
        .select(join_key, "latest.*")
    )
    excess_refund = F.abs(F.col("quantity").cast("decimal(10,0)")) * F.expr(
        "price - purchase_price"
    )
    return (
        join_lookup(returns.select("*", join_key), materialize(matches), "day", "left")
        .drop("day")
        .withColumn("excess_refund", excess_refund.cast("decimal(30,2)"))
    )
