"""Join sales to the customer, store and seller dimensions.

A sale is *matched* if all three of its foreign keys exist in the dimensions. Only matched sales are
loaded into the marts.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.errors import DuplicateKeyError
from tillmart.functions import money
from tillmart.operators.joins import join_lookup_preaggregated, join_lookups

log = logging.getLogger(__name__)

SALE_JOIN_KEYS = ("customer_id", "store_id", "sales_person_id")
SALE_MEASURES = ("sale_rows", "total_sales")


@dataclass(frozen=True)
class Dimensions:
    """The customer, store and sales-team dimension tables, independent of their data source."""

    customers: DataFrame
    stores: DataFrame
    sellers: DataFrame

    def keys(self, *names: str) -> dict[str, DataFrame]:
        """Return the given dimension keys (default: all), aliased to their sales column names."""
        sources = {
            "customer_id": (self.customers, "customer_id"),
            "store_id": (self.stores, "id"),
            "sales_person_id": (self.sellers, "id"),
        }
        return {
            name: table.selectExpr(f"{key} AS {name}")
            for name, (table, key) in sources.items()
            if name in (names or SALE_JOIN_KEYS)
        }

    def details(self) -> dict[str, DataFrame]:
        """Return each dimension's join key and attributes, aliased to avoid name collisions."""
        return {
            "customer_id": self.customers.selectExpr(
                "customer_id",
                "first_name",
                "last_name",
                "address AS customer_address",
                "pincode AS customer_pincode",
                "phone_number",
            ),
            "store_id": self.stores.selectExpr(
                "id AS store_id", "address AS store_address", "store_manager_name"
            ),
            "sales_person_id": self.sellers.selectExpr(
                "id AS sales_person_id",
                "first_name AS sales_person_first_name",
                "last_name AS sales_person_last_name",
                "manager_id",
                "is_manager",
                "address AS sales_person_address",
                "pincode AS sales_person_pincode",
                "joining_date AS sales_person_joining_date",
            ),
        }

    def detail_columns(self) -> list[str]:
        return [name for table in self.details().values() for name in table.columns[1:]]

    def as_of(self, cutoff: Column) -> "Dimensions":
        """Filter each dimension to rows whose joining or opening date is null or before ``cutoff``."""

        def filter_as_of(table: DataFrame, date_col: str) -> DataFrame:
            return table.filter(
                F.isnull(date_col) | (F.col(date_col).cast("timestamp_ntz") < cutoff)
            )

        return Dimensions(
            filter_as_of(self.customers, "customer_joining_date"),
            filter_as_of(self.stores, "store_opening_date"),
            filter_as_of(self.sellers, "joining_date"),
        )

    def require_unique_keys(self) -> None:
        """Raise `DuplicateKeyError` on a duplicate dimension key to prevent join fan-out."""
        key_dfs = [
            ids.selectExpr(f"'{name}' AS key_column", f"{name} AS key_value")
            for name, ids in self.keys().items()
        ]
        duplicate = (
            reduce(DataFrame.union, key_dfs)
            .groupBy("key_column", "key_value")
            .count()
            .filter("key_value IS NOT NULL AND count > 1")
            .first()
        )
        if duplicate:
            raise DuplicateKeyError(
                "{} {} occurs {} times in its dimension".format(*duplicate)
            )


@dataclass(frozen=True)
class MatchCounts:
    input_rows: int
    matched_rows: int

    @property
    def unmatched_rows(self) -> int:
        return self.input_rows - self.matched_rows

    def log(self) -> None:
        """Log the counts, at WARNING level if any sales are unmatched."""
        level = logging.WARNING if self.unmatched_rows else logging.INFO
        message = (
            "sales: %d input, %d matched, %d unmatched for want of a dimension row"
        )
        log.log(level, message, self.input_rows, self.matched_rows, self.unmatched_rows)


def filter_matched_sales(
    sales: DataFrame, dimensions: Dimensions, *keys: str
) -> DataFrame:
    """Keep sales that match on the given keys (default: all), joining only the key columns."""
    return join_lookups(sales, dimensions.keys(*keys), "left_semi")


def select_measures(sales: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Project each sale to the grouping columns and its `SALE_MEASURES`."""
    return sales.select(
        *group_cols, F.expr("1L AS sale_rows"), F.expr("total_cost AS total_sales")
    )


def aggregate_matched_sales(
    sales: DataFrame, dimensions: Dimensions, *group_cols: Column | str
) -> DataFrame:
    """Aggregate matched sales into ``sale_rows`` and a nullable ``total_sales`` per group.

    Only the customer dimension grows with sales volume. Regardless of its size, unaggregated sales
    are never shuffled.
    """
    filtered = filter_matched_sales(sales, dimensions, "store_id", "sales_person_id")
    measures = select_measures(filtered, *group_cols, "customer_id")
    matched = join_lookup_preaggregated(
        measures,
        dimensions.customers.select("customer_id"),
        "customer_id",
        "left_semi",
        SALE_MEASURES,
    )
    return _sum_measures(matched.drop("customer_id"))


def aggregate_by_customer(
    sales: DataFrame,
    dimensions: Dimensions,
    *group_cols: Column | str,
    details: Sequence[str] = (),
) -> DataFrame:
    """Aggregate like `aggregate_matched_sales`, but per group and customer.

    ``details`` names the customer attributes to include. Aggregating before the customer join avoids
    shuffling them with sales, and limits skew by reducing each customer to one row per group.
    """
    filtered = filter_matched_sales(sales, dimensions, "store_id", "sales_person_id")
    totals = _sum_measures(select_measures(filtered, *group_cols, "customer_id"))
    return totals.join(
        dimensions.customers.select("customer_id", *details), "customer_id"
    )


def _sum_measures(df: DataFrame) -> DataFrame:
    return df.groupBy(*(name for name in df.columns if name not in SALE_MEASURES)).agg(
        F.sum("sale_rows").alias("sale_rows"),
        money.sum_amount("total_sales").alias("total_sales"),
    )


def count_matches(sales: DataFrame, dimensions: Dimensions) -> MatchCounts:
    """Count input and matched sales in a single pass over their join keys."""
    flagged = flag_matched(sales, dimensions, "store_id", "sales_person_id")
    measures = flagged.selectExpr("customer_id", "matched", "1L AS sale_rows")
    customers = dimensions.customers.selectExpr("customer_id", "true AS known")
    counts = join_lookup_preaggregated(
        measures, customers, "customer_id", "left", ["sale_rows"]
    ).selectExpr(
        "zeroifnull(sum(sale_rows))",
        "zeroifnull(sum(sale_rows) FILTER (WHERE matched AND known))",
    )
    return MatchCounts(*counts.first())


def enrich(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return matched sales with their customer, store and seller attributes."""
    return join_lookups(sales, dimensions.details())


def enrich_all(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Left-join dimension attributes to all sales and add a ``matched`` flag."""
    return _flag_matches(sales, dimensions.details())


def flag_matched(sales: DataFrame, dimensions: Dimensions, *keys: str) -> DataFrame:
    """Add a ``matched`` flag for whether the given keys (default: all) exist in the dimensions."""
    return _flag_matches(sales, dimensions.keys(*keys))


def _flag_matches(sales: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    flags = [f"{key}_known" for key in tables]
    lookups = {
        key: table.selectExpr("*", f"true AS {key}_known")
        for key, table in tables.items()
    }
    all_matched = F.expr(" AND ".join(f"{flag} IS NOT NULL" for flag in flags))
    return (
        join_lookups(sales, lookups, "left")
        .withColumn("matched", all_matched)
        .drop(*flags)
    )
