"""Customer and sales-team marts at row, daily and monthly grain, plus sales incentives."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions import dates, money, text
from tillmart.operators.enrich import (
    Dimensions,
    aggregate_by_customer,
    filter_matched_sales,
    aggregate_matched_sales,
)
from tillmart.operators.joins import join_lookup, join_lookups
from tillmart.operators.sizing import (
    repartition_for_write,
    fits_broadcast,
    sort_for_write,
)
from tillmart.schemas import TOTAL_TYPE
from tillmart.workspace import materialize

# Published names of the two row-level marts.
CUSTOMER_MART = "customer_data_mart"
SALES_TEAM_MART = "sales_data_mart"

INCENTIVE_RATE = Decimal("0.01")


def customer_rows(enriched: DataFrame, *also: str) -> DataFrame:
    """Select the row-level customer mart from enriched sales, plus any columns in ``also``."""
    return enriched.selectExpr(
        "customer_id",
        "first_name",
        "last_name",
        "customer_address AS address",
        "customer_pincode AS pincode",
        "phone_number",
        "sales_date",
        "total_cost",
        *also,
    )


def sales_team_rows(enriched: DataFrame, *also: str) -> DataFrame:
    """Select the row-level sales-team mart from enriched sales, plus any columns in ``also``."""
    return enriched.select(
        "store_id",
        "sales_person_id",
        "sales_person_first_name",
        "sales_person_last_name",
        "store_manager_name",
        "manager_id",
        "is_manager",
        "sales_person_address",
        "sales_person_pincode",
        "sales_date",
        "total_cost",
        dates.month_key().alias("sales_month"),
        *also,
    )


ROW_MARTS = {CUSTOMER_MART: customer_rows, SALES_TEAM_MART: sales_team_rows}


def sales_team_mart(
    sales: DataFrame, dimensions: Dimensions, folders: Sequence[str] = ()
) -> DataFrame:
    """Build the row-level sales-team mart, using only the IDs from the customer dimension.

    For a write partitioned by ``folders``, rows are repartitioned and sorted while still narrow.
    Broadcastable names and addresses are joined afterwards, so tasks don't have to buffer them.
    """
    matched_sales = filter_matched_sales(sales, dimensions, "customer_id")
    df = matched_sales.select("store_id", "sales_person_id", "sales_date", "total_cost")
    lookups = dimensions.details()
    del lookups["customer_id"]
    if not folders:
        return sales_team_rows(join_lookups(df, lookups))

    broadcast_lookups = {
        key: lookup for key, lookup in lookups.items() if fits_broadcast(lookup)
    }
    # Run shuffle joins before repartitioning, since they would undo the output partitioning.
    df = join_lookups(
        df,
        {
            key: lookup
            for key, lookup in lookups.items()
            if key not in broadcast_lookups
        },
    )
    partition_keys = [
        dates.month_start() if name == "sales_month" else name for name in folders
    ]
    df = repartition_for_write(df, partition_keys, source=sales).withColumn(
        "sales_month", dates.month_key()
    )
    df = join_lookups(sort_for_write(df, folders), broadcast_lookups)
    return df.select(*sales_team_rows(df).columns)


def build_seller_export(mart: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the seller name, store, date and amount from the sales-team mart for export."""
    seller_name = text.display_name("sales_person_first_name", "sales_person_last_name")
    return mart.select(
        seller_name.alias("sales_person_name"),
        "store_id",
        *extra_columns,
        "sales_date",
        "total_cost",
    )


def customer_monthly(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Aggregate matched sales per customer and month, with name and contact details."""
    contact_columns = ("first_name", "last_name", "address", "phone_number")
    return aggregate_by_customer(
        sales, dimensions, dates.sale_month(), details=contact_columns
    ).select(
        "customer_id",
        text.full_name().alias("full_name"),
        "address",
        "phone_number",
        dates.month_key("month").alias("sales_date_month"),
        "total_sales",
    )


def _landed_aggregates() -> list[Column]:
    return [
        money.sum_amount().alias("total_sales"),
        F.count("*").alias("landed_rows"),
        F.count("total_cost").alias("amounts"),
    ]


def roll_up_customer_rows(mart: DataFrame) -> DataFrame:
    """Compute `customer_monthly` totals from one snapshot of the row-level customer mart."""
    return mart.groupBy(
        "customer_id",
        text.full_name().alias("full_name"),
        "address",
        "phone_number",
        dates.month_key().alias("sales_date_month"),
    ).agg(*_landed_aggregates())


def roll_up_sales_team_rows(mart: DataFrame) -> DataFrame:
    """Return each seller's name and total per store and month from one row-level mart snapshot."""
    seller_name = text.full_name("sales_person_first_name", "sales_person_last_name")
    grouped = mart.groupBy(
        "store_id", "sales_person_id", seller_name.alias("full_name"), "sales_month"
    )
    return grouped.agg(*_landed_aggregates())


def aggregate_customer_daily(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Aggregate matched sales per customer and day, with month-to-date and full-month totals."""
    mtd_window = Window.partitionBy("customer_id", "sales_month").orderBy("sales_date")
    month_window = mtd_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        aggregate_by_customer(
            sales.dropna(subset="sales_date"), dimensions, "sales_date"
        )
        .withColumn("sales_month", dates.month_key())
        .select(
            "customer_id",
            "sales_date",
            "sales_month",
            "sale_rows",
            F.col("total_sales").alias("day_total"),
            F.sum("total_sales")
            .over(mtd_window)
            .cast(TOTAL_TYPE)
            .alias("month_to_date"),
            F.sum("total_sales")
            .over(month_window)
            .cast(TOTAL_TYPE)
            .alias("month_total"),
        )
    )


def with_customer_month_total(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return each matched sale with the customer's monthly total and its share of that total.

    A window over customer and month would be skewed, putting the walk-in account's whole month in
    one task. The totals are instead aggregated separately and joined back.
    """
    join_key = F.concat_ws("/", "customer_id", "month").alias("customer_month")
    totals = aggregate_by_customer(sales, dimensions, dates.sale_month())
    month_totals = materialize(
        totals.select(join_key, F.col("total_sales").alias("month_total"))
    )
    matched_sales = filter_matched_sales(
        sales, dimensions, "store_id", "sales_person_id"
    )
    keyed_sales = matched_sales.select("*", dates.sale_month()).select("*", join_key)
    return join_lookup(keyed_sales, month_totals, "customer_month").select(
        "customer_id",
        "sales_date",
        "total_cost",
        dates.month_key().alias("sales_date_month"),
        "month_total",
        money.safe_divide(F.col("total_cost"), F.col("month_total")).alias(
            "month_share"
        ),
    )


def aggregate_seller_monthly(
    sales: DataFrame, dimensions: Dimensions, *extra_keys: Column
) -> DataFrame:
    """Sum matched sales into ``total_sales`` by store, month, seller and any ``extra_keys``."""
    group_keys = (
        "store_id",
        dates.month_start().alias("sales_month"),
        "sales_person_id",
        *extra_keys,
    )
    return (
        aggregate_matched_sales(sales, dimensions, *group_keys)
        .withColumn("sales_month", dates.month_key("sales_month"))
        .drop("sale_rows")
    )


def _is_incentive_eligible(total_column: str, max_rank: int = 1) -> Column:
    rank_window = Window.partitionBy("store_id", "sales_month").orderBy(
        F.desc_nulls_last(total_column)
    )
    return F.isnotnull(total_column) & (F.rank().over(rank_window) <= max_rank)


def _incentive_amount(total_column: str, rate: Decimal, max_rank: int = 1) -> Column:
    return money.coalesce_zero(
        F.when(
            _is_incentive_eligible(total_column, max_rank),
            money.apply_rate(F.col(total_column), rate),
        )
    )


def with_incentive(
    seller_totals: DataFrame, rate: Decimal = INCENTIVE_RATE, max_rank: int = 1
) -> DataFrame:
    """Add each seller's ``incentive`` per store and month.

    Sellers ranked ``max_rank`` or better in their store and month get ``rate`` times their total.
    Ties share a rank and are all paid in full; everyone else gets 0.
    """
    return seller_totals.withColumn(
        "incentive", _incentive_amount("total_sales", rate, max_rank)
    )


def aggregate_sales_team_monthly(
    sales: DataFrame,
    dimensions: Dimensions,
    rate: Decimal = INCENTIVE_RATE,
    max_rank: int = 1,
) -> DataFrame:
    """Return each seller's name, total and incentive per store and month. See `with_incentive`."""
    seller_names = dimensions.sellers.select(
        F.col("id").alias("sales_person_id"), text.full_name().alias("full_name")
    )
    seller_totals = (
        aggregate_seller_monthly(sales, dimensions)
        .join(seller_names, "sales_person_id")
        .select(
            "store_id", "sales_person_id", "full_name", "sales_month", "total_sales"
        )
    )
    return with_incentive(seller_totals, rate, max_rank)


def find_incentive_leaders(
    seller_totals: DataFrame, rate: Decimal = INCENTIVE_RATE
) -> DataFrame:
    """Return the top `aggregate_seller_monthly` rows per store and month, with their incentive."""
    return (
        seller_totals.withColumn("leads", _is_incentive_eligible("total_sales"))
        .filter("leads")
        .select(
            "store_id",
            "sales_month",
            "sales_person_id",
            "total_sales",
            money.apply_rate(F.col("total_sales"), rate).alias("incentive"),
        )
    )


def compute_incentive_corrections(
    sales: DataFrame,
    dimensions: Dimensions,
    closing_day: int,
    rate: Decimal = INCENTIVE_RATE,
) -> DataFrame:
    """Return the non-zero incentive adjustments caused by sales that arrived after payroll close.

    A month closes at the start of ``closing_day`` of the next month.
    """
    payroll_cutoff = F.date_add(F.last_day("sales_date"), closing_day).cast(
        "timestamp_ntz"
    )
    is_on_time = dates.landed_before(payroll_cutoff).alias("in_time")
    return (
        aggregate_seller_monthly(
            sales.dropna(subset="sales_date"), dimensions, is_on_time
        )
        .groupBy("store_id", "sales_month", "sales_person_id")
        .agg(
            money.sum_amount(F.when(F.col("in_time"), F.col("total_sales"))).alias(
                "known"
            ),
            money.sum_amount("total_sales").alias("total_sales"),
        )
        .select(
            "store_id",
            "sales_month",
            "sales_person_id",
            _incentive_amount("known", rate).alias("paid_incentive"),
            _incentive_amount("total_sales", rate).alias("due_incentive"),
        )
        .withColumn(
            "adjustment", F.expr("due_incentive - paid_incentive").cast(TOTAL_TYPE)
        )
        .filter("adjustment != 0")
    )
