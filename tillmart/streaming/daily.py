"""Aggregate daily store totals from a stream that may contain duplicate or late-arriving sales."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions import dates, money
from tillmart.operators.sizing import estimate_num_partitions
from tillmart.schemas import MANDATORY_COLUMNS, SALE_SCHEMA, TABLE_SCHEMAS, TOTAL_TYPE
from tillmart.sinks.files import read_files, write_files
from tillmart.sinks.snapshots import SnapshotStore
from tillmart.sinks.swaps import FileSwapCommitter
from tillmart.sinks.totals import IncrementalTotalsTable, TotalsTableSpec
from tillmart.storage import Folder
from tillmart.streaming.base import StreamJob
from tillmart.workspace import run_concurrently, materialize

STORE_DAILY_SPEC = TotalsTableSpec(
    schema=f"store_id bigint, sales_date date, sale_rows bigint, total_sales {TOTAL_TYPE}, month string",
    key=("store_id", "sales_date"),
    month="month",
    figures=("sale_rows", "total_sales"),
)


class StoreDailyStream(StreamJob):
    """Deduplicate and aggregate on-time sales by store and day, and quarantine all other rows.

    A row is on time if it landed 0 to ``grace_days`` days after its sales date. This depends only
    on the row itself, so no watermark is needed and rows may arrive in any order. Processed sales
    are partitioned by date, and each batch is deduplicated only against partitions for its dates.
    """

    def __init__(self, spark: SparkSession, path: str, grace_days: int = 7):
        super().__init__(spark, path)
        self._grace_days = grace_days
        self._totals = IncrementalTotalsTable(
            spark, f"{path}/store_daily", STORE_DAILY_SPEC
        )
        self._set_aside = SnapshotStore(spark, f"{path}/set_aside", key="batch_id")
        self._counted = Folder(spark, f"{path}/counted_sales")

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        delay_days = F.datediff(F.col("landed_at").cast("date"), "sales_date")
        is_on_time = delay_days.between(0, self._grace_days).eqNullSafe(True)
        sales_df = batch_df.filter(is_on_time).select(*MANDATORY_COLUMNS)
        rows_per_day = _count_rows_per_day(sales_df)
        # Use earlier batches only, so a replay doesn't treat its own stored sales as duplicates.
        existing_df = self._counted_on(batch_df.sparkSession, rows_per_day).filter(
            F.col("batch_id") < batch_id
        )
        num_partitions = estimate_num_partitions(
            existing_df, more_rows=sum(rows_per_day.values())
        )
        new_sales_df = materialize(
            _deduplicate_new_sales(sales_df, existing_df, num_partitions)
        )

        totals_df = (
            new_sales_df.groupBy("store_id", "sales_date")
            .agg(
                F.count("*").alias("sale_rows"),
                money.sum_amount_or_zero().alias("total_sales"),
            )
            .withColumn("month", dates.month_key())
        )
        tagged_sales_df = new_sales_df.withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        write_sales = partial(write_files, tagged_sales_df, folders=["sales_date"])
        run_concurrently(
            self.spark,
            lambda: FileSwapCommitter(self.spark, self._counted.path).apply(
                str(batch_id), write_sales
            ),
            lambda: self._totals.merge(totals_df, str(batch_id)),
            lambda: self._set_aside.publish(batch_df.filter(~is_on_time), batch_id),
        )

    def table(self) -> DataFrame:
        return self._totals.read().drop("month")

    def set_aside(self) -> DataFrame:
        """Return quarantined rows: too late, dated after their arrival, or missing either date."""
        return self._set_aside.read(TABLE_SCHEMAS["sales_fact"])

    def _counted_on(self, spark: SparkSession, sales_dates: Iterable[str]) -> DataFrame:
        """Read previously processed sales from the partitions for the given dates."""
        existing_partitions = {name for (name,) in self._counted.find("sales_date=*")}
        root = self._counted.path
        requested_partitions = {f"sales_date={day}" for day in sales_dates}
        paths = [
            f"{root}/{name}"
            for name in sorted(existing_partitions & requested_partitions)
        ]
        return read_files(
            spark, paths, f"{SALE_SCHEMA}, batch_id bigint", base_path=root
        )


def _count_rows_per_day(sales_df: DataFrame) -> dict[str, int]:
    """Return the row count for each sales date, keyed by date string."""
    counts_df = sales_df.groupBy("sales_date").count()
    return dict(counts_df.selectExpr("string(sales_date)", "count").collect())


def _deduplicate_new_sales(
    sales_df: DataFrame, existing_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the distinct sales that are not in ``existing_df``, using null-safe equality.

    The inputs are unioned and hash-partitioned into ``num_partitions`` before any rows are compared.
    """
    combined_df = sales_df.selectExpr(*MANDATORY_COLUMNS, "false AS known").union(
        existing_df.selectExpr(*MANDATORY_COLUMNS, "true")
    )
    return (
        combined_df.repartition(num_partitions, *MANDATORY_COLUMNS)
        .groupBy(*MANDATORY_COLUMNS)
        .agg(F.max("known").alias("known"))
        .filter("NOT known")
        .drop("known")
    )
