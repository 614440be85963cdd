"""Reports on stores, sellers, customers and products."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators import (
    baskets,
    customers,
    hierarchy,
    identity,
    marts,
    returns,
    stores,
)
from tillmart.operators.enrich import filter_matched_sales
from tillmart.sources.tables import TableReader

AS_OF = date(2025, 3, 31)


def store_monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each store's monthly sales, customer count, rank and month-over-month growth."""
    tables = TableReader(spark, tables_dir)
    return stores.compute_monthly_growth(tables.sales, tables.dimensions)


def store_daily_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each store's daily sales with month-to-date and trailing seven-day totals."""
    tables = TableReader(spark, tables_dir)
    return stores.compute_daily_running_totals(tables.sales, tables.dimensions)


def sales_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up sales totals at the chain, month, store and seller levels for drill-down."""
    tables = TableReader(spark, tables_dir)
    return stores.compute_subtotals(tables.sales, tables.dimensions)


def payment_mode_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down each store's monthly sales by payment mode."""
    tables = TableReader(spark, tables_dir)
    return stores.compute_payment_mix(tables.sales, tables.dimensions)


def sales_person_home_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive each seller's monthly home store from sales, showing cover shifts and transfers."""
    tables = TableReader(spark, tables_dir)
    matched_df = filter_matched_sales(
        tables.sales, tables.dimensions, "store_id", "sales_person_id"
    )
    return stores.find_home_stores(matched_df)


def top_customers_per_store_month(
    spark: SparkSession, tables_dir: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` customers by total sales for each store and month."""
    tables = TableReader(spark, tables_dir)
    return stores.find_top_customers(tables.sales, tables.dimensions, places)


def manager_chain_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up monthly sales so each manager's total includes direct and indirect reports."""
    tables = TableReader(spark, tables_dir)
    dated_df = tables.sales.dropna(subset="sales_date")
    return hierarchy.roll_up_team_sales(
        marts.aggregate_seller_monthly(dated_df, tables.dimensions), tables.sellers
    )


def customer_value_scores(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute RFM (recency, frequency, monetary) scores of 1 to 5 for customers with purchases."""
    tables = TableReader(spark, tables_dir)
    return customers.compute_rfm_scores(
        customers.build_rfm_profiles(tables.sales, tables.customers, as_of)
    )


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the share of each monthly signup cohort that purchases in each month since signup."""
    tables = TableReader(spark, tables_dir)
    return customers.compute_cohort_retention(tables.sales, tables.customers)


def dormant_customers(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF, idle_days: int = 90
) -> DataFrame:
    """List customers who are inactive or have never purchased, for a win-back campaign."""
    tables = TableReader(spark, tables_dir)
    return customers.find_dormant_customers(
        tables.sales, tables.customers, as_of, idle_days
    )


def customer_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group accounts that share a phone, or a name and address, and total their purchases."""
    tables = TableReader(spark, tables_dir)
    return identity.resolve_identities(tables.customers, tables.sales)


def product_revenue_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each store's products by revenue and assign ABC classes for inventory planning."""
    return stores.classify_products_abc(TableReader(spark, tables_dir).sales)


def basket_product_pairs(
    spark: SparkSession, tables_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Find product pairs that occur in the same basket and compute their lift."""
    return baskets.find_product_pairs(TableReader(spark, tables_dir).sales, min_baskets)


def frequent_product_sets(
    spark: SparkSession, tables_dir: str, min_support: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Find all frequent itemsets across baskets, as candidates for product bundles."""
    return baskets.find_frequent_itemsets(
        TableReader(spark, tables_dir).sales, min_support
    )


def match_returns_to_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match each return to its original purchase and report refunds above the price paid."""
    return returns.returns_with_purchases(TableReader(spark, tables_dir).sales)
