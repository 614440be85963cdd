"""Incrementally update the monthly marts from a stream of sales.

These tables accept arbitrarily late sales, so a watermark could never evict their state. The totals
are therefore kept in the output tables, and each batch updates only the months it has sales for.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators import marts
from tillmart.operators.enrich import Dimensions
from tillmart.schemas import TOTAL_TYPE
from tillmart.sinks.snapshots import SnapshotStore
from tillmart.sinks.totals import (
    CUSTOMER_MONTHLY_SPEC,
    IncrementalTotalsTable,
    TotalsTableSpec,
)
from tillmart.streaming.base import StreamJob

SELLER_MONTHLY_SPEC = TotalsTableSpec(
    schema=f"store_id bigint, sales_month string, sales_person_id bigint, total_sales {TOTAL_TYPE}",
    key=("store_id", "sales_month", "sales_person_id"),
    month="sales_month",
    figures=("total_sales",),
)


class CustomerMonthlyStream(StreamJob):
    """Upsert each batch's totals into the monthly customer table."""

    def __init__(self, spark: SparkSession, path: str, dimensions: Dimensions):
        super().__init__(spark, path)
        self._dimensions = dimensions
        self._totals = IncrementalTotalsTable(
            spark, f"{path}/customer_monthly", CUSTOMER_MONTHLY_SPEC
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.merge(
            marts.customer_monthly(batch_df, self._dimensions), str(batch_id)
        )

    def table(self) -> DataFrame:
        return self._totals.read()


class IncentiveLeaderboardStream(StreamJob):
    """Maintain a leaderboard of the top sellers per store and month.

    Totals are stored for every seller, since a return can move a seller with no sales in the batch
    into first place. Each batch rebuilds the leaderboard from those totals, dropping former leaders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dimensions: Dimensions,
        rate: Decimal = marts.INCENTIVE_RATE,
    ):
        super().__init__(spark, path)
        self._dimensions = dimensions
        self._rate = rate
        self._totals = IncrementalTotalsTable(
            spark, f"{path}/seller_monthly", SELLER_MONTHLY_SPEC
        )
        self._boards = SnapshotStore(spark, f"{path}/board", key="batch_id")

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.dropna(subset=["sales_date", "total_cost"])
        self._totals.merge(
            marts.aggregate_seller_monthly(valid_df, self._dimensions), str(batch_id)
        )
        self._boards.publish(
            marts.find_incentive_leaders(self._totals.read(), self._rate), batch_id
        )

    def table(self) -> DataFrame:
        return self._boards.latest(
            f"{SELLER_MONTHLY_SPEC.schema}, incentive {TOTAL_TYPE}"
        )
