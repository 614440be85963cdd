"""Ingest sales files as they arrive in the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmart.jobs.intake import Delivery, ErrorLocation, MatchedSales
from tillmart.operators import conform
from tillmart.operators.enrich import Dimensions, enrich
from tillmart.schemas import MONEY_TYPE
from tillmart.sinks.snapshots import SnapshotStore
from tillmart.sources.landing import LandingZone
from tillmart.streaming.base import StreamJob
from tillmart.workspace import run_concurrently, materialize

ENRICHED_SALE_SCHEMA = (
    "file_path string, line_no bigint, customer_id bigint, store_id bigint, "
    f"sales_person_id bigint, sales_date date, total_cost {MONEY_TYPE}, additional_columns string, "
    "phone_number string, store_manager_name string, manager_id bigint"
)


class LandingStream(StreamJob):
    """Append enriched sales from each new file, and quarantine data that fails validation.

    The stream contains the file listing rather than file contents, because each file must be parsed
    with its own header. Each batch follows the same steps as the daily load and reads its own lines
    from the landing zone in one scan, so its cost doesn't grow with previously landed data.
    """

    def __init__(
        self, spark: SparkSession, path: str, zone: LandingZone, dimensions: Dimensions
    ):
        super().__init__(spark, path)
        self.errors = ErrorLocation(spark, f"{path}/errors")
        self._zone = zone
        self._dimensions = dimensions
        self._sales = SnapshotStore(spark, f"{path}/enriched_sales", key="batch_id")
        self._schema = StructType.fromDDL(ENRICHED_SALE_SCHEMA)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Sales are written last, so a replay that finds them can skip reading files that may have moved.
        if batch_id not in self._sales.numbers():
            listing_df = materialize(batch_df)
            lines_df = self._zone.own_lines(listing_df)
            delivery = Delivery.inspect(
                listing_df, lines_df if self._zone.tree else materialize(lines_df)
            )
            routed_df = delivery.route()
            sales_df = conform.select_valid_sales(routed_df)
            run_concurrently(
                self.spark,
                lambda: self.errors.keep_rejects(
                    self._zone, delivery.files, routed_df, batch_id
                ),
                lambda: self.errors.keep_unmatched(
                    MatchedSales(sales_df, self._dimensions), batch_id
                ),
            )
            enriched_df = enrich(sales_df, self._dimensions).select(*self._schema.names)
            self._sales.publish(enriched_df, batch_id)
        self.errors.files.move_files(self._zone)

    def table(self) -> DataFrame:
        return self._sales.read(self._schema)
