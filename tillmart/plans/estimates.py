"""Approximate aggregations and statistical models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmart.models import elasticity, forecast, lapse, recommend, segments
from tillmart.operators import customers, estimates
from tillmart.operators.enrich import SALE_JOIN_KEYS
from tillmart.plans.reports import AS_OF
from tillmart.sinks.files import overwrite_table
from tillmart.sources.tables import TableReader
from tillmart.workspace import truncate_lineage, resolve_output_dir

TRAINING_CUTOFF = date(2024, 12, 31)


def approx_active_customers(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write customer sketches per store and month, and estimate distinct counts from them."""
    sketches = estimates.build_customer_sketches(TableReader(spark, tables_dir).sales)
    stored = overwrite_table(
        sketches, f"{resolve_output_dir(spark, output_dir)}/customer_sketches"
    )
    return estimates.estimate_active_customers(stored)


def approx_sale_amount_quantiles(
    spark: SparkSession,
    tables_dir: str,
    percent_points: Sequence[int] = (25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate sale amount quantiles per store and month to help detect data entry errors."""
    return estimates.estimate_amount_quantiles(
        TableReader(spark, tables_dir).sales, percent_points
    )


def approx_heavy_keys(
    spark: SparkSession, tables_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters among customers, stores, sellers and products by share of sales rows."""
    key_cols = (*SALE_JOIN_KEYS, "product_name")
    return estimates.find_heavy_hitters(
        TableReader(spark, tables_dir).sales, key_cols, share
    )


def store_demand_forecast(
    spark: SparkSession,
    tables_dir: str,
    cutoff: date = date(2025, 3, 3),
    horizon: int = 28,
) -> DataFrame:
    """Forecast each store's daily sales count for staffing, and compare with actuals."""
    tables = TableReader(spark, tables_dir)
    daily_counts = truncate_lineage(forecast.count_daily_store_sales(tables.sales))
    return forecast.forecast_demand(daily_counts, tables.stores, cutoff, horizon)


def customer_segments(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF, groups: int = 5
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM)."""
    tables = TableReader(spark, tables_dir)
    profiles = customers.build_rfm_profiles(tables.sales, tables.customers, as_of)
    return segments.segment_customers(profiles, groups)


def customer_lapse_scores(
    spark: SparkSession,
    tables_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = 90,
) -> DataFrame:
    """Predict churn (no purchase for ``horizon`` days after ``cutoff``) and compare with actuals."""
    tables = TableReader(spark, tables_dir)
    return lapse.predict_churn(tables.sales, tables.customers, cutoff, horizon)


def product_recommendations(
    spark: SparkSession,
    tables_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    places: int = 10,
) -> DataFrame:
    """Recommend catalogue products that each customer has not purchased as of the cutoff."""
    tables = TableReader(spark, tables_dir)
    purchases = recommend.get_purchased_products(
        tables.sales, tables.customers, tables.products, cutoff
    )
    return recommend.recommend_products(purchases, places)


def product_price_elasticity(
    spark: SparkSession, tables_dir: str, min_sales: int = 30
) -> DataFrame:
    """Estimate each product's price elasticity from the price and quantity of its sales."""
    return elasticity.estimate_price_elasticity(
        TableReader(spark, tables_dir).sales, min_sales
    )
