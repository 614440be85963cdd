"""Shared ingestion steps: validate files, conform and enrich lines, and quarantine rejects."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions import money
from tillmart.operators import conform, manifest, marts
from tillmart.operators.enrich import (
    Dimensions,
    MatchCounts,
    flag_matched,
    filter_matched_sales,
)
from tillmart.operators.joins import join_lookup, join_lookups
from tillmart.schemas import SALE_SCHEMA, TABLE_SCHEMAS
from tillmart.sinks.shelf import FileShelf
from tillmart.sinks.snapshots import SnapshotStore
from tillmart.sources.landing import LandingZone
from tillmart.workspace import run_concurrently, materialize


@dataclass(frozen=True)
class Delivery:
    """Landed files with their materialized validation status, and their lines."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def inspect(cls, listing: DataFrame, lines: DataFrame) -> "Delivery":
        return cls(materialize(manifest.classify_files(listing, lines)), lines)

    @classmethod
    def fetch(cls, zone: LandingZone, listing: DataFrame) -> "Delivery":
        """Read and classify the listed files from a landing zone."""
        return cls.inspect(listing, zone.lines(listing))

    def parse(self) -> DataFrame:
        return conform.parse_lines(self.files, self.lines)

    def route(self, keep_text: bool = False) -> DataFrame:
        """Materialize `conform.route_lines`, partitioned by outcome to allow partition pruning."""
        return materialize(
            conform.route_lines(self.files, self.lines, keep_text), folders=["outcome"]
        )


class MatchedSales:
    """Match materialized, conformed sales against the dimensions to build mart rows.

    The customer table may be too large to broadcast, but usually few customers are missing from
    it. They are computed once with an anti join on the distinct ids. Only the customer mart then
    joins sales to that table, and each mart is enriched with names and addresses at write time.
    """

    def __init__(self, sales: DataFrame, dimensions: Dimensions):
        self.sales = sales
        self._dimensions = dimensions
        customer_ids = sales.select("customer_id").distinct()
        self._strangers = materialize(
            customer_ids.join(dimensions.customers, "customer_id", "left_anti")
        )

    def mart(self, name: str, *extra_columns: str) -> DataFrame:
        """Return the rows for one of `marts.ROW_MARTS`, including any ``extra_columns``."""
        lookups = self._dimensions.details()
        customers = lookups.pop("customer_id")
        if name == marts.CUSTOMER_MART:
            matched_sales = filter_matched_sales(self.sales, self._dimensions, *lookups)
            return marts.customer_rows(
                join_lookup(matched_sales, customers, "customer_id"), *extra_columns
            )
        sales_with_customer_id = self.sales.dropna(subset="customer_id")
        known_customer_sales = join_lookup(
            sales_with_customer_id, self._strangers, "customer_id", "left_anti"
        )
        return marts.sales_team_rows(
            join_lookups(known_customer_sales, lookups), *extra_columns
        )

    def unmatched(self) -> DataFrame:
        flagged_sales = flag_matched(
            self.sales, self._dimensions, "store_id", "sales_person_id"
        )
        unknown_customers = self._strangers.withColumn("stranger", F.lit(True))
        return (
            join_lookup(flagged_sales, unknown_customers, "customer_id", "left")
            .filter("NOT matched OR stranger OR customer_id IS NULL")
            .select(*self.sales.columns)
        )


def summarize_file_outcomes(
    files: DataFrame, routed_lines: DataFrame, unmatched_sales: DataFrame
) -> DataFrame:
    """Add line counts per outcome and the published total to each file."""
    is_valid, is_rejected, is_unmatched = (
        F.col("outcome") == o for o in (conform.GOOD, conform.REFUSED, "lost")
    )
    signed_amount = F.when(is_valid, F.col("total_cost")).when(
        is_unmatched, -F.col("total_cost")
    )
    metrics = (
        routed_lines.filter(is_valid | is_rejected)
        .select("file_path", "total_cost", "outcome")
        .union(unmatched_sales.select("file_path", "total_cost", F.lit("lost")))
        .groupBy("file_path")
        .agg(
            F.count_if(is_rejected).alias("rejected_rows"),
            F.count_if(is_unmatched).alias("unmatched_rows"),
            (F.count_if(is_valid) - F.count_if(is_unmatched)).alias("published_rows"),
            money.sum_amount(signed_amount).alias("published_total"),
        )
    )
    return files.join(metrics, "file_path", "left").fillna(0, metrics.columns[1:])


class ErrorLocation:
    """Quarantine storage for rejected files, rejected lines and sales with no dimension match."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.files = FileShelf.quarantine(spark, path)
        self._lines = SnapshotStore(spark, f"{path}/rejected_lines", key="run")
        self._sales = SnapshotStore(spark, f"{path}/unmatched_sales", key="run")

    def keep_rejects(
        self, zone: LandingZone, files: DataFrame, routed_lines: DataFrame, run_id: int
    ) -> None:
        """Quarantine a delivery's rejected files and lines, given its `Delivery.route` output."""
        rejected_file_lines, rejected_lines = (
            routed_lines.filter(F.col("outcome") == outcome)
            for outcome in (conform.IN_REJECTED_FILE, conform.REFUSED)
        )
        run_concurrently(
            self._spark,
            lambda: self.files.put(
                zone,
                manifest.select_rejected_files(files),
                str(run_id),
                lines=rejected_file_lines,
            ),
            lambda: self._lines.publish(
                conform.select_rejected_lines(rejected_lines), run_id
            ),
        )

    def keep_unmatched(self, sales: MatchedSales, run_id: int) -> DataFrame:
        """Write the unmatched sales, log the match counts and return the stored rows."""
        self._sales.publish(sales.unmatched(), run_id)
        unmatched_df = self.unmatched_sales(run_id)
        total_count, unmatched_count = run_concurrently(
            self._spark, sales.sales.count, unmatched_df.count
        )
        MatchCounts(total_count, total_count - unmatched_count).log()
        return unmatched_df

    def rejected_lines(self) -> DataFrame:
        return self._lines.read(
            f"{TABLE_SCHEMAS['landing_lines']}, reason string, bad_column string"
        )

    def unmatched_sales(self, *run_ids: int) -> DataFrame:
        """Read the unmatched sales for the given runs, or for all runs if none are given."""
        schema = f"file_path string, line_no bigint, {SALE_SCHEMA}, additional_columns string"
        return self._sales.read(schema, run_ids or None)

    def retire_run(self, run_id: int) -> None:
        """Remove the rejected lines and unmatched sales of a superseded run."""
        self._lines.retire(run_id)
        self._sales.retire(run_id)
