"""Incrementally maintain the tables derived from the published marts.

Each committed run's snapshot is merged exactly once, so the cost scales with the volume of new
sales and the months they affect rather than with the full history.
"""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.jobs.load import Locations, list_committed_snapshots
from tillmart.operators import marts
from tillmart.operators.sizing import repartition_for_write
from tillmart.schemas import TOTAL_TYPE
from tillmart.sinks.partitioned import PARTITION_COLUMNS, PartitionedMart
from tillmart.sinks.totals import (
    CUSTOMER_MONTHLY_SPEC,
    IncrementalTotalsTable,
    TotalsTableSpec,
)

# Each total is stored with counts of its file-sourced sales and its non-null amounts. When sales
# are withdrawn, these counts determine whether to delete the row or set its total to null.
COUNT_COLUMNS = ("landed_rows", "amounts")
_COUNTS_SCHEMA = "landed_rows bigint, amounts bigint"

_CUSTOMER_MONTHS_LAYOUT = replace(
    CUSTOMER_MONTHLY_SPEC,
    schema=f"{CUSTOMER_MONTHLY_SPEC.schema}, {_COUNTS_SCHEMA}",
    figures=("total_sales", *COUNT_COLUMNS),
)
_SELLER_MONTHS_LAYOUT = TotalsTableSpec(
    schema=(
        "store_id bigint, sales_person_id bigint, full_name string, sales_month string, "
        f"total_sales {TOTAL_TYPE}, incentive {TOTAL_TYPE}, {_COUNTS_SCHEMA}, incentive_before {TOTAL_TYPE}"
    ),
    key=("store_id", "sales_person_id", "sales_month"),
    month="sales_month",
    figures=("total_sales", *COUNT_COLUMNS),
)


@dataclass(frozen=True)
class MonthlyTable:
    """The monthly totals of one row-level mart."""

    mart: str
    totals: IncrementalTotalsTable
    roll_up: Callable[[DataFrame], DataFrame]
    locations: Locations

    @classmethod
    def of_customers(cls, spark: SparkSession, locations: Locations) -> "MonthlyTable":
        def finalize_totals(df: DataFrame) -> DataFrame:
            return _nullify_empty_totals(df.filter("landed_rows > 0"))

        path = f"{locations.marts}/{marts.CUSTOMER_MART}_monthly"
        totals = IncrementalTotalsTable(
            spark, path, _CUSTOMER_MONTHS_LAYOUT, finalize_totals
        )
        return cls(marts.CUSTOMER_MART, totals, marts.roll_up_customer_rows, locations)

    @classmethod
    def of_sellers(
        cls,
        spark: SparkSession,
        locations: Locations,
        rate: Decimal = marts.INCENTIVE_RATE,
        winning_ranks: int = 1,
    ) -> "MonthlyTable":
        """Return the seller table, which recomputes incentives for every month a batch affects.

        Rows that predate the first load keep their original incentive as ``incentive_before``.
        """

        def finalize_totals(df: DataFrame) -> DataFrame:
            retained_df = df.filter("landed_rows > 0 OR incentive_before IS NOT NULL")
            return marts.with_incentive(
                _nullify_empty_totals(retained_df), rate, winning_ranks
            )

        path = f"{locations.marts}/{marts.SALES_TEAM_MART}_monthly"
        totals = IncrementalTotalsTable(
            spark, path, _SELLER_MONTHS_LAYOUT, finalize_totals
        )
        return cls(
            marts.SALES_TEAM_MART, totals, marts.roll_up_sales_team_rows, locations
        )

    def catch_up(self) -> DataFrame:
        """Merge any committed runs not yet applied and return the updated table."""
        spark = self.totals.spark
        merged_batches = self.totals.batches()
        for run_id, snapshot_df in _read_new_snapshots(
            spark, self.locations, self.mart, merged_batches
        ):
            self.totals.merge(self.roll_up(snapshot_df), run_id)
        return self.totals.read()


def update_partitioned_team_mart(
    spark: SparkSession, locations: Locations
) -> PartitionedMart:
    """Append newly committed runs to the sales-team mart partitioned by month and store."""
    mart = PartitionedMart(spark, f"{locations.marts}/sales_team_by_month")
    for run_id, snapshot_df in _read_new_snapshots(
        spark, locations, marts.SALES_TEAM_MART, mart.batches()
    ):
        mart.add_batch(
            repartition_for_write(snapshot_df.drop("file_path"), PARTITION_COLUMNS),
            run_id,
        )
    return mart


def _read_new_snapshots(
    spark: SparkSession,
    locations: Locations,
    mart: str,
    processed_run_ids: Collection[str],
) -> Iterator[tuple[str, DataFrame]]:
    for run_id, path in list_committed_snapshots(spark, locations, mart).items():
        if str(run_id) not in processed_run_ids:
            yield str(run_id), spark.read.parquet(path)


def _nullify_empty_totals(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "total_sales", F.when(F.col("amounts") > 0, F.col("total_sales"))
    )
