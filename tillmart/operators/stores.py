"""Store and seller reports. Window functions run over aggregates, never over raw sales rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions import dates, money, text
from tillmart.operators.enrich import (
    Dimensions,
    aggregate_by_customer,
    aggregate_matched_sales,
)
from tillmart.schemas import TOTAL_TYPE


def compute_monthly_growth(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute each store's monthly sales, customer count, month-over-month growth and rank."""
    month = F.col("month")
    total = F.col("total_sales")
    store_window = Window.partitionBy("store_id").orderBy(month)
    is_consecutive = F.lag(month).over(store_window) == F.add_months(month, -1)
    prev_total = F.col("previous_total")
    dated_sales = sales.dropna(subset="sales_date")
    return (
        aggregate_by_customer(dated_sales, dimensions, "store_id", dates.sale_month())
        .groupBy("store_id", month)
        .agg(
            money.sum_amount_or_zero(total).alias("total_sales"),
            F.count("*").alias("customers"),
        )
        .withColumn(
            "previous_total", F.when(is_consecutive, F.lag(total).over(store_window))
        )
        .select(
            "store_id",
            dates.month_key(month).alias("sales_month"),
            total,
            "customers",
            prev_total,
            F.when(
                prev_total > 0, money.safe_divide(total - prev_total, prev_total)
            ).alias("growth"),
            F.rank()
            .over(Window.partitionBy(month).orderBy(total.desc()))
            .alias("store_rank"),
        )
    )


def compute_daily_running_totals(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute each store's daily sales with month-to-date and trailing seven-day totals."""
    month_window = Window.partitionBy("store_id", dates.month_start()).orderBy(
        "sales_date"
    )
    week_window = (
        Window.partitionBy("store_id")
        .orderBy(F.unix_date("sales_date"))
        .rangeBetween(-6, 0)
    )
    return (
        aggregate_matched_sales(
            sales.dropna(subset="sales_date"), dimensions, "store_id", "sales_date"
        )
        .withColumn("day_total", money.coalesce_zero("total_sales"))
        .withColumn("week_total", F.sum("day_total").over(week_window).cast(TOTAL_TYPE))
        .withColumn(
            "month_to_date", F.sum("day_total").over(month_window).cast(TOTAL_TYPE)
        )
        .select("store_id", "sales_date", "day_total", "month_to_date", "week_total")
    )


def compute_subtotals(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Roll up row counts, distinct customers and sales at chain, month, store and seller level.

    A distinct count would shuffle every customer once per level. Instead, flag each customer's
    first row in each group. The flags are additive, so the rollup runs on per-seller aggregates.
    """
    keys = ("sales_month", "store_id", "sales_person_id")
    levels = {"chain": (), "month": keys[:1], "store": keys[:2], "seller": keys}

    def is_first_in_group(group_cols: tuple[str, ...]) -> Column:
        current_key = F.struct("customer_id", *group_cols)
        prev_key = F.lag(current_key).over(
            Window.partitionBy("customer_id").orderBy(*keys)
        )
        return ~current_key.eqNullSafe(prev_key)

    agg_exprs = [
        F.sum("sale_rows").alias("sale_rows"),
        money.sum_amount_or_zero("total_sales").alias("total_sales"),
    ]
    seller_totals = (
        aggregate_by_customer(
            sales, dimensions, dates.month_start().alias("sales_month"), *keys[1:]
        )
        .withColumns(
            {
                level: is_first_in_group(group_cols)
                for level, group_cols in levels.items()
            }
        )
        .groupBy(*keys)
        .agg(*agg_exprs, *(F.count_if(level).alias(level) for level in levels))
    )
    # A rollup of empty input returns no rows; this placeholder guarantees a grand total row.
    placeholder_row = sales.sparkSession.sql("SELECT 0L AS sale_rows")
    total_level = F.expr(
        "decode(grouping_id(), 0, 'seller', 1, 'store', 3, 'month', 'chain')"
    )
    customer_counts = [F.when(total_level == level, F.sum(level)) for level in levels]
    return (
        seller_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*keys)
        .agg(
            total_level.alias("total_level"),
            F.coalesce(*customer_counts, F.lit(0)).alias("customers"),
            *agg_exprs,
        )
        .filter("sale_rows > 0 OR total_level = 'chain'")
        .withColumn("sales_month", dates.month_key("sales_month"))
        .select("total_level", *keys, "sale_rows", "customers", "total_sales")
    )


def find_home_stores(sales: DataFrame) -> DataFrame:
    """Find the store where each seller made the most sales each month, and flag changes."""
    seller_window = Window.partitionBy("sales_person_id").orderBy("month")
    top_store = F.min(F.struct((-F.col("count")).alias("fewer"), "store_id"))[
        "store_id"
    ]
    home_store = F.col("home_store_id")
    return (
        sales.dropna(subset="sales_date")
        .groupBy("sales_person_id", dates.sale_month(), "store_id")
        .count()
        .groupBy("sales_person_id", "month")
        .agg(
            top_store.alias("home_store_id"),
            F.max("count").alias("home_rows"),
            (F.sum("count") - F.max("count")).alias("away_rows"),
        )
        .select(
            "sales_person_id",
            dates.month_key("month").alias("sales_month"),
            home_store,
            "home_rows",
            "away_rows",
            (home_store != F.lag(home_store).over(seller_window))
            .eqNullSafe(True)
            .alias("moved"),
        )
    )


def find_top_customers(
    sales: DataFrame, dimensions: Dimensions, top_n: int
) -> DataFrame:
    """Return the top N customers by matched sales for each store and month.

    Spark applies the limit in each task before the window shuffle, so skewed stores stay cheap.
    """
    rank_window = Window.partitionBy("store_id", "month").orderBy(
        F.desc("total_sales"), "customer_id"
    )
    valid_sales = sales.dropna(subset=["sales_date", "total_cost"])
    name_cols = ("first_name", "last_name")
    return (
        aggregate_by_customer(
            valid_sales, dimensions, "store_id", dates.sale_month(), details=name_cols
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "store_id",
            dates.month_key("month").alias("sales_month"),
            "place",
            "customer_id",
            text.full_name().alias("full_name"),
            "total_sales",
        )
    )


def classify_products_abc(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes per store by the cumulative revenue share of higher-ranked products."""
    rank_window = Window.partitionBy("store_id").orderBy(F.desc("revenue"), "product")
    running_window = rank_window.rowsBetween(Window.unboundedPreceding, 0)
    store_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_total = F.col("through")
    store_total = F.col("store_total")
    scaled_prior_revenue = (running_total - F.col("revenue")) * 100
    return (
        sales.dropna(subset=["store_id", "product_name", "total_cost"])
        .groupBy("store_id", text.trim_and_lower("product_name").alias("product"))
        .agg(money.sum_amount().alias("revenue"))
        .filter("revenue > 0")
        .select(
            "*",
            F.row_number().over(rank_window).alias("place"),
            F.sum("revenue").over(running_window).cast(TOTAL_TYPE).alias("through"),
            F.sum("revenue").over(store_window).cast(TOTAL_TYPE).alias("store_total"),
        )
        .withColumns(
            {
                "cumulative_share": money.safe_divide(running_total, store_total),
                "revenue_class": F.when(
                    scaled_prior_revenue < store_total * a_percent, "A"
                )
                .when(scaled_prior_revenue < store_total * b_percent, "B")
                .otherwise("C"),
            }
        )
        .drop("through", "store_total")
    )


def compute_payment_mix(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Aggregate each store's monthly sales by trimmed, lowercased payment mode."""
    mode = F.coalesce(
        F.nullif(text.trim_and_lower("payment_mode"), F.lit("")), F.lit("unknown")
    )
    store_month_window = Window.partitionBy("store_id", "sales_month")
    month = dates.month_start().alias("sales_month")
    return (
        aggregate_matched_sales(
            sales, dimensions, "store_id", month, mode.alias("payment_mode")
        )
        .withColumn("total_sales", money.coalesce_zero("total_sales"))
        .withColumn(
            "row_share",
            F.col("sale_rows") / F.sum("sale_rows").over(store_month_window),
        )
        .withColumn("sales_month", dates.month_key("sales_month"))
    )


def build_month_end_statement(month_sales: DataFrame) -> DataFrame:
    """Aggregate one month of the sales-team mart by store and the seller's direct manager."""
    store_total = F.sum("total_sales").over(Window.partitionBy("store_id"))
    return (
        month_sales.groupBy("store_id", "manager_id", "store_manager_name")
        .agg(
            F.count_distinct("sales_person_id").alias("sellers"),
            F.count("*").alias("sale_rows"),
            money.sum_amount_or_zero().alias("total_sales"),
        )
        .withColumn("store_share", money.safe_divide(F.col("total_sales"), store_total))
    )
