"""Data-quality reports on the typed sales history."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators import audits
from tillmart.sources.tables import TableReader

# (dimension table, join key, foreign key column in sales)
JOIN_KEYS = (
    ("dim_customer", "customer_id", "customer_id"),
    ("dim_store", "id", "store_id"),
    ("dim_sales_team", "id", "sales_person_id"),
    ("dim_product", "name", "product_name"),
)


def unmatched_sales_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report null or unmatched foreign keys and the sales amounts they exclude from the marts."""
    tables = TableReader(spark, tables_dir)
    return audits.find_unmatched_keys(tables.sales, tables.dimensions)


def dimension_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit each join key for uniqueness, usage, completeness and join cardinality."""
    tables = TableReader(spark, tables_dir)
    reports = [
        audits.audit_join_key(
            name, tables.read(name).select(key), tables.sales.select(sales_column)
        )
        for name, key, sales_column in JOIN_KEYS
    ]
    return reduce(DataFrame.union, reports)


def line_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return sales whose total differs from price times quantity or can't be validated."""
    return audits.find_invalid_line_totals(TableReader(spark, tables_dir).sales)


def distinct_sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate repeated and redelivered sales, adding occurrence and delivery counts."""
    return audits.deduplicate_sales(TableReader(spark, tables_dir).sales)


def sales_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the mandatory sales columns for nulls, cardinality and range."""
    return audits.profile_columns(TableReader(spark, tables_dir).sales)


def late_arrival_report(
    spark: SparkSession, tables_dir: str, late_after_days: int = 1
) -> DataFrame:
    """Measure sales arrival lag per store, to determine when monthly totals are reliable."""
    return audits.summarize_late_arrivals(
        TableReader(spark, tables_dir).sales, late_after_days
    )


def missing_store_days(
    spark: SparkSession,
    tables_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2025, 3, 31),
) -> DataFrame:
    """Find date ranges in which an open store has no sales data."""
    tables = TableReader(spark, tables_dir)
    return audits.find_sales_date_gaps(tables.sales, tables.stores, first_day, last_day)


def store_day_anomalies(
    spark: SparkSession, tables_dir: str, deviations: float = 5
) -> DataFrame:
    """Flag outliers in daily row counts per store, which suggest duplicate or incomplete deliveries."""
    return audits.find_daily_volume_outliers(
        TableReader(spark, tables_dir).sales, deviations
    )


def list_price_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare charged prices with the list price on the sale date, per store and product."""
    tables = TableReader(spark, tables_dir)
    return audits.compute_price_deviations(tables.sales, tables.products)


def sales_outside_valid_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find sales dated before the customer, store or seller start date, or after product expiry."""
    tables = TableReader(spark, tables_dir)
    return audits.find_date_violations(tables.sales, tables.dimensions, tables.products)
