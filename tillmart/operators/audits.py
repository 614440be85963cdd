"""Data-quality checks on the sales and their dimensions."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions import dates, money
from tillmart.operators.enrich import (
    SALE_MEASURES,
    Dimensions,
    select_measures,
    flag_matched,
)
from tillmart.operators.joins import join_lookup, join_lookup_preaggregated
from tillmart.operators.sizing import estimate_num_partitions
from tillmart.schemas import MANDATORY_COLUMNS

WIDE_TOTAL_TYPE = "decimal(30,2)"


def find_unmatched_keys(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Summarize the sales excluded from the marts by each null or unmatched foreign key."""
    unmatched_dfs = [
        sales.groupBy(key)
        .agg(
            F.count("*").alias("sale_rows"),
            money.sum_amount().alias("total_sales"),
            F.min("sales_date").alias("first_date"),
            F.max("sales_date").alias("last_date"),
        )
        .join(dimension_keys, key, "left_anti")
        .withColumnRenamed(key, "key_value")
        .select(F.lit(key).alias("key_column"), "*")
        for key, dimension_keys in dimensions.keys().items()
    ]
    return reduce(DataFrame.union, unmatched_dfs)


def audit_join_key(
    name: str, dimension_keys: DataFrame, sale_keys: DataFrame
) -> DataFrame:
    """Compute key quality and join cardinality metrics from per-key counts.

    Both DataFrames must contain only the join key column.
    """
    dim_counts = (
        dimension_keys.toDF("key").groupBy("key").agg(F.count("*").alias("listed"))
    )
    sale_counts = sale_keys.toDF("key").groupBy("key").agg(F.count("*").alias("sold"))
    return dim_counts.join(sale_counts, "key", "left").selectExpr(
        f"'{name}' AS dimension",
        "zeroifnull(sum(listed)) AS dimension_rows",
        "zeroifnull(sum(listed) FILTER (WHERE key IS NULL)) AS null_keys",
        "count_if(key IS NOT NULL AND listed > 1) AS repeated_keys",
        "count_if(key IS NOT NULL AND sold IS NULL) AS unused_keys",
        "zeroifnull(sum(sold)) AS matched_sales",
        "zeroifnull(sum(sold * listed)) AS joined_rows",
    )


def find_invalid_line_totals(sales: DataFrame) -> DataFrame:
    """Return sales whose total differs from price times quantity or cannot be validated."""
    return (
        sales.select(*MANDATORY_COLUMNS)
        .withColumn("expected_total", F.expr("price * quantity").cast(WIDE_TOTAL_TYPE))
        .withColumn(
            "difference", F.expr("total_cost - expected_total").cast(WIDE_TOTAL_TYPE)
        )
        .filter("NOT difference <=> 0")
        .withColumn(
            "problem", F.nvl2("difference", F.lit("mismatch"), F.lit("incomplete"))
        )
    )


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Return one row per distinct sale, with its occurrence and delivery counts.

    Nearly all sales are distinct, so partial aggregation would not reduce the shuffle.
    Repartitioning by the sale columns first lets both counts share a single shuffle.
    """
    repartitioned = sales.repartition(
        estimate_num_partitions(sales), *MANDATORY_COLUMNS
    )
    return repartitioned.groupBy(*MANDATORY_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.count_distinct("landed_at").alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
    )


def profile_columns(
    df: DataFrame, columns: tuple[str, ...] = MANDATORY_COLUMNS
) -> DataFrame:
    """Compute each column's null count, exact cardinality and range in a single scan.

    Grouping sets count each column's values separately; the metrics are derived from those counts.
    """
    value_counts = df.groupingSets([[name] for name in columns], *columns).agg(
        F.count("*").alias("_rows")
    )
    metrics_sql = ", ".join(f"""struct(
            '{name}' AS column_name,
            zeroifnull(sum(_rows)) div {len(columns)} AS row_count,
            zeroifnull(sum(_rows) FILTER (WHERE `{name}` IS NOT NULL)) AS filled,
            count(`{name}`) AS distinct_count,
            string(min(`{name}`)) AS min_value,
            string(max(`{name}`)) AS max_value
        )""" for name in columns)
    return value_counts.selectExpr(f"inline(array({metrics_sql}))").selectExpr(
        "column_name",
        "row_count",
        "row_count - filled AS null_count",
        "distinct_count",
        "min_value",
        "max_value",
    )


def summarize_late_arrivals(sales: DataFrame, late_after_days: int) -> DataFrame:
    """Summarize late-arriving sales by store and month."""
    delay_days = F.datediff(F.col("landed_at").cast("date"), "sales_date")
    is_late = delay_days > late_after_days
    return (
        sales.dropna(subset=["sales_date", "landed_at"])
        .groupBy("store_id", dates.month_start().alias("sales_month"))
        .agg(
            F.count("*").alias("sale_rows"),
            F.count_if(is_late).alias("late_rows"),
            F.count_if(delay_days < 0).alias("future_rows"),
            F.max(delay_days).alias("max_delay_days"),
            money.sum_amount_or_zero(F.when(is_late, F.col("total_cost"))).alias(
                "late_total"
            ),
        )
        .withColumn("sales_month", dates.month_key("sales_month"))
    )


def find_sales_date_gaps(
    sales: DataFrame, stores: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Find the date ranges within a period in which an open store has no sales.

    Sentinel dates are added just outside each store's period to catch leading and trailing gaps.
    """
    open_stores = stores.select(
        F.col("id").alias("store_id"),
        F.greatest("store_opening_date", F.lit(start_date)).alias("since"),
    ).filter(F.col("since") <= end_date)
    sales_days = (
        sales.filter(F.col("sales_date").between(start_date, end_date))
        .select("store_id", F.col("sales_date").alias("day"))
        .distinct()
        .join(open_stores, "store_id")
        .filter("day >= since")
        .drop("since")
    )
    sentinel_dates = F.array(F.date_sub("since", 1), F.date_add(F.lit(end_date), 1))
    next_day = F.lead("day").over(Window.partitionBy("store_id").orderBy("day"))
    return (
        sales_days.union(open_stores.select("store_id", F.explode(sentinel_dates)))
        .select(
            "store_id",
            F.date_add("day", 1).alias("gap_start"),
            F.date_sub(next_day, 1).alias("gap_end"),
        )
        .withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1)
        .filter("gap_days > 0")
    )


def find_daily_volume_outliers(sales: DataFrame, mad_threshold: float) -> DataFrame:
    """Find outliers in daily row counts per store using the median absolute deviation (MAD).

    An outlier is more than ``mad_threshold`` MADs from the median for its store and weekday.
    A MAD below 1 is treated as 1.
    """
    weekday_window = Window.partitionBy("store_id", "weekday")
    abs_deviation = F.abs(F.col("sale_rows") - F.col("median_rows"))
    return (
        sales.dropna(subset=["store_id", "sales_date"])
        .groupBy("store_id", "sales_date")
        .agg(F.count("*").alias("sale_rows"))
        .withColumn("weekday", F.dayofweek("sales_date"))
        .withColumn("median_rows", F.median("sale_rows").over(weekday_window))
        .withColumn("median_deviation", F.median(abs_deviation).over(weekday_window))
        .filter(
            abs_deviation > mad_threshold * F.greatest("median_deviation", F.lit(1))
        )
        .drop("weekday")
    )


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Return one row per ``product_name``, keeping the lowest id as ``product_id``."""
    row_number = F.row_number().over(Window.partitionBy("name").orderBy("id"))
    return (
        products.dropna(subset="name")
        .withColumn("place", row_number)
        .filter("place = 1")
        .drop("place")
        .withColumnsRenamed({"id": "product_id", "name": "product_name"})
    )


def compute_price_deviations(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compare charged prices with the list price on the sale date, per store and product."""
    priced_sales = sales.dropna(subset=["sales_date", "price", "quantity"])
    list_price = F.expr("if(sales_date < date(updated_date), old_price, current_price)")
    return (
        join_lookup(priced_sales, deduplicate_products(products), "product_name")
        .withColumn("gap", F.col("price") - list_price)
        .dropna(subset="gap")
        .groupBy("store_id", "product_id")
        .agg(
            F.count("*").alias("sale_rows"),
            F.count_if(F.col("gap") < 0).alias("below_rows"),
            F.count_if(F.col("gap") > 0).alias("above_rows"),
            F.sum(F.col("quantity") * F.col("gap"))
            .cast(WIDE_TOTAL_TYPE)
            .alias("price_gap"),
        )
    )


def find_date_violations(
    sales: DataFrame, dimensions: Dimensions, products: DataFrame
) -> DataFrame:
    """Summarize sales that predate their customer, store or seller, or postdate product expiry."""
    too_early = F.expr("sales_date < limit_date")
    too_late = F.expr("sales_date > limit_date")

    def check_rule(
        rule: str, key: str, limits: DataFrame, is_violation: Column
    ) -> DataFrame:
        limits = limits.toDF(key, "entity_id", "limit_date").dropna(subset="limit_date")
        return (
            join_lookup_preaggregated(
                select_measures(sales, key, "sales_date"),
                limits,
                key,
                "inner",
                SALE_MEASURES,
            )
            .filter(is_violation)
            .groupBy(F.lit(rule).alias("rule_name"), "entity_id", "limit_date")
            .agg(
                F.sum("sale_rows").alias("sale_rows"),
                money.sum_amount_or_zero("total_sales").alias("total_sales"),
            )
        )

    signup_dates = dimensions.customers.select(
        "customer_id", "customer_id", "customer_joining_date"
    )
    opening_dates = dimensions.stores.select("id", "id", "store_opening_date")
    hire_dates = dimensions.sellers.select("id", "id", "joining_date")
    expiry_dates = deduplicate_products(products).select(
        "product_name", "product_id", "expiry_date"
    )
    return (
        check_rule("before_customer_joined", "customer_id", signup_dates, too_early)
        .union(check_rule("before_store_opened", "store_id", opening_dates, too_early))
        .union(
            check_rule("before_seller_joined", "sales_person_id", hire_dates, too_early)
        )
        .union(
            check_rule("after_product_expiry", "product_name", expiry_dates, too_late)
        )
    )


def compute_source_totals(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute monthly row counts and totals for all sales and for unmatched sales."""
    flagged = flag_matched(sales, dimensions, "store_id", "sales_person_id")
    measures = select_measures(
        flagged, dates.month_start().alias("sales_month"), "customer_id", "matched"
    )
    customers = dimensions.customers.selectExpr("customer_id", "true AS is_customer")
    is_unmatched = F.expr("NOT matched OR is_customer IS NULL")
    return (
        join_lookup_preaggregated(
            measures, customers, "customer_id", "left", SALE_MEASURES
        )
        .groupBy("sales_month")
        .agg(
            F.sum("sale_rows").alias("source_rows"),
            money.sum_amount("total_sales").alias("source_total"),
            F.sum(F.when(is_unmatched, F.col("sale_rows"))).alias("unmatched_rows"),
            money.sum_amount(F.when(is_unmatched, F.col("total_sales"))).alias(
                "unmatched_total"
            ),
        )
        .withColumn("sales_month", dates.month_key("sales_month"))
    )


def reconcile(
    source: DataFrame, customer_mart: DataFrame, team_mart: DataFrame
) -> DataFrame:
    """Reconcile both monthly marts against `compute_source_totals`, excluding unmatched sales.

    Months present only in a mart are included and reported as unbalanced.
    """

    def aggregate_mart(mart: DataFrame, month_col: str, name: str) -> DataFrame:
        return mart.groupBy(F.col(month_col).alias("sales_month")).agg(
            F.count("*").alias(f"{name}_rows"),
            money.sum_amount("total_sales").alias(f"{name}_total"),
        )

    agg_exprs = [
        agg_expr
        for name in ("source", "unmatched", "customer_mart", "team_mart")
        for agg_expr in (
            F.zeroifnull(F.sum(f"{name}_rows")).alias(f"{name}_rows"),
            money.sum_amount_or_zero(f"{name}_total").alias(f"{name}_total"),
        )
    ]
    expected = "source_total - unmatched_total"
    return (
        source.unionByName(
            aggregate_mart(customer_mart, "sales_date_month", "customer_mart"), True
        )
        .unionByName(aggregate_mart(team_mart, "sales_month", "team_mart"), True)
        .groupBy("sales_month")
        .agg(*agg_exprs)
        .withColumn(
            "balanced",
            F.expr(
                f"customer_mart_total = {expected} AND team_mart_total = {expected}"
            ),
        )
    )
