"""Approximate aggregations using mergeable sketches built per partition."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions import dates
from tillmart.operators.joins import find_frequent_values
from tillmart.schemas import MONEY_TYPE

# 2^14 HyperLogLog registers: 16 KB at most, with a standard error of 0.8%.
REGISTER_BITS = 14
# A KLL sketch of this size has a normalized rank error of about 0.04%.
QUANTILE_SKETCH_SIZE = 8192


def build_customer_sketches(sales: DataFrame) -> DataFrame:
    """Return the sale count and a HyperLogLog sketch of customer IDs per store and month."""
    return (
        sales.dropna(subset=["customer_id", "store_id", "sales_date"])
        .groupBy("store_id", dates.month_start().alias("sales_month"))
        .agg(
            F.count("*").alias("sale_rows"),
            F.hll_sketch_agg("customer_id", REGISTER_BITS).alias("customers"),
        )
        .withColumn("sales_month", dates.month_key("sales_month"))
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per store-month, store, month and chain."""
    grouping_level = F.expr(
        "decode(grouping_id(), 0, 'store_month', 1, 'store', 2, 'month', 'chain')"
    )
    return (
        sketches.cube("store_id", "sales_month")
        .agg(
            grouping_level.alias("total_level"),
            F.sum("sale_rows").alias("sale_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customers_estimate"
            ),
        )
        .select(
            "total_level", "store_id", "sales_month", "sale_rows", "customers_estimate"
        )
    )


def estimate_amount_quantiles(
    sales: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles of the sale amounts per store and month.

    The sketches store integer cents, so every quantile is an exact amount from the input.
    """
    cents = (F.col("total_cost") * 100).cast("bigint")
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.arrays_zip(
        F.lit(list(percentiles)), F.kll_sketch_get_quantile_bigint("sketch", ranks)
    )
    return (
        sales.dropna(subset=["store_id", "sales_date", "total_cost"])
        .groupBy("store_id", dates.month_start().alias("month"))
        .agg(
            F.count("*").alias("sale_rows"),
            F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select(
            "store_id",
            "month",
            "sale_rows",
            F.inline(quantiles).alias("percent_point", "cents"),
        )
        .select(
            "store_id",
            dates.month_key("month").alias("sales_month"),
            "percent_point",
            "sale_rows",
            F.expr("cents * 0.01").cast(MONEY_TYPE).alias("amount"),
        )
    )


def find_heavy_hitters(
    sales: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return each column's values that occur in at least a ``min_support`` fraction of rows.

    The first pass finds candidates with a fixed number of counters; the second counts only those.
    """
    candidates = find_frequent_values(sales, list(columns), min_support / 2)
    min_count = math.ceil(sales.count() * Fraction(str(min_support)))
    candidate_counts = [
        sales.filter(F.col(column).isin(candidates[column]))
        .groupBy(column)
        .count()
        .selectExpr(
            f"'{column}' AS key_column", f"string({column}) AS key_value", "count"
        )
        for column in columns
    ]
    return (
        reduce(DataFrame.union, candidate_counts)
        .filter(F.col("count") >= min_count)
        .withColumnRenamed("count", "rows_estimate")
    )
