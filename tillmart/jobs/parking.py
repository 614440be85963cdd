"""Publish sales per run, parking those with a late-arriving customer, store or seller dimension."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.operators import marts
from tillmart.operators.enrich import SALE_JOIN_KEYS, Dimensions, enrich_all
from tillmart.schemas import MONEY_TYPE, TABLE_SCHEMAS
from tillmart.sinks.snapshots import SnapshotStore
from tillmart.workspace import run_concurrently, materialize, staging_scope

_PARKED_SCHEMA = f"{TABLE_SCHEMAS['sales_fact']}, received_run int"
_TRACE_SCHEMA = (
    f"{', '.join(f'{key} bigint' for key in SALE_JOIN_KEYS)}, sales_date date, total_cost {MONEY_TYPE}, "
    "received_run int"
)


class ParkingLoad:
    """Load both row-level marts, partitioned by run, and park unmatched sales for a later retry.

    Parked sales are written last, which commits the run. The sales-team mart also includes
    ``customer_id`` and ``received_run``, so that each sale's publication delay can be traced.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._marts = {
            name: SnapshotStore(spark, f"{path}/{name}", "run")
            for name in marts.ROW_MARTS
        }
        self._parked = SnapshotStore(spark, f"{path}/parked_sales", "run")

    @staging_scope()
    def run(self, run_id: int, new_sales: DataFrame, dimensions: Dimensions) -> None:
        """Publish new and parked sales that match the dimensions. Repeating a run is a no-op."""
        committed_run_ids = self._parked.numbers()
        if run_id in committed_run_ids:
            return
        if committed_run_ids and run_id < committed_run_ids[-1]:
            raise ValueError(f"run {run_id} can't follow run {committed_run_ids[-1]}")

        parked_sales = self._parked.latest(_PARKED_SCHEMA)
        pending_sales = parked_sales.unionByName(
            new_sales.withColumn("received_run", F.lit(run_id))
        )
        # Partitioning by `matched` would make each task sort wide rows with names and addresses.
        enriched_sales = materialize(enrich_all(pending_sales, dimensions))
        matched_sales = enriched_sales.filter("matched")
        rows_by_mart = {
            marts.CUSTOMER_MART: marts.customer_rows(matched_sales),
            marts.SALES_TEAM_MART: marts.sales_team_rows(
                matched_sales, "customer_id", "received_run"
            ),
        }
        # Discard uncommitted snapshots: they may have been built from different dimension rows.
        for mart in self._marts.values():
            for uncommitted_run_id in set(mart.numbers()) - set(committed_run_ids):
                mart.retire(uncommitted_run_id)
        mart_writers = (
            partial(self._marts[name].publish, rows_by_mart[name], run_id)
            for name in rows_by_mart
        )
        run_concurrently(self._spark, *mart_writers)
        self._parked.publish(
            enriched_sales.filter("NOT matched").select(*parked_sales.columns), run_id
        )

    def sales(self) -> DataFrame:
        """Return every sale with its ``received_run`` and ``published_run`` (null while parked)."""
        team_mart = self._marts[marts.SALES_TEAM_MART]
        published_sales = team_mart.read(
            f"{_TRACE_SCHEMA}, run int", self._parked.numbers()
        )
        return published_sales.withColumnRenamed("run", "published_run").unionByName(
            self._parked.latest(_TRACE_SCHEMA), allowMissingColumns=True
        )
