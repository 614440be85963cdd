"""Build, publish and refresh the marts from the typed sales history."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions import dates, money
from tillmart.jobs import increments
from tillmart.jobs.parking import ParkingLoad
from tillmart.operators import audits, enrich, marts, stores
from tillmart.schemas import MONEY_TYPE
from tillmart.sinks.files import overwrite_table
from tillmart.sinks.partitioned import (
    PARTITION_COLUMNS,
    TARGET_FILE_BYTES,
    PartitionedMart,
)
from tillmart.sinks.snapshots import SnapshotStore
from tillmart.sinks.totals import CUSTOMER_MONTHLY_SPEC, IncrementalTotalsTable
from tillmart.sources.database import Database
from tillmart.sources.dimensions import extract_dimensions
from tillmart.sources.tables import TableReader
from tillmart.workspace import (
    resolve_output_dir,
    run_concurrently,
    materialize,
    staging_scope,
)

BATCH_CUTOFF = datetime(2025, 2, 15)
SNAPSHOT_TIMES = (datetime(2025, 2, 1), datetime(2025, 3, 1), datetime(2025, 4, 2))
DEFERRAL_CUTOFFS = (datetime(2024, 2, 1), datetime(2024, 3, 1), datetime(2025, 1, 1))


def enrich_sales(
    spark: SparkSession, tables_dir: str, database: Database | None = None
) -> DataFrame:
    """Join sales to the customer, store and seller dimensions.

    Validates key uniqueness and logs match counts first. Dimensions are read from ``database`` if
    one is given.
    """
    tables = TableReader(spark, tables_dir)
    sales = tables.sales.select(
        *enrich.SALE_JOIN_KEYS, "sales_date", "total_cost", "payment_mode"
    )
    dimensions = extract_dimensions(database) if database else tables.dimensions
    _, match_counts = run_concurrently(
        spark,
        dimensions.require_unique_keys,
        lambda: enrich.count_matches(sales, dimensions),
    )
    match_counts.log()
    enriched = enrich.enrich(sales, dimensions)
    return enriched.select(*sales.columns, *dimensions.detail_columns())


def customer_monthly_mart(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's total per month, with name and contact data."""
    tables = TableReader(spark, tables_dir)
    monthly = marts.customer_monthly(tables.sales, tables.dimensions)
    return overwrite_table(
        monthly, f"{resolve_output_dir(spark, output_dir)}/customer_monthly"
    )


def customer_daily_mart(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's daily, month-to-date and monthly totals, partitioned by month."""
    tables = TableReader(spark, tables_dir)
    daily = marts.aggregate_customer_daily(tables.sales, tables.dimensions)
    base_dir = resolve_output_dir(spark, output_dir)
    return overwrite_table(daily, f"{base_dir}/customer_daily", folders=["sales_month"])


def customer_month_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each sale with its customer's monthly total, to trace a total back to its sales."""
    tables = TableReader(spark, tables_dir)
    return marts.with_customer_month_total(tables.sales, tables.dimensions)


def sales_team_incentive_mart(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    rate: Decimal = marts.INCENTIVE_RATE,
    winning_ranks: int = 1,
) -> DataFrame:
    """Write each seller's total per store and month, with the top seller's incentive."""
    tables = TableReader(spark, tables_dir)
    monthly = marts.aggregate_sales_team_monthly(
        tables.sales, tables.dimensions, rate, winning_ranks
    )
    return overwrite_table(
        monthly, f"{resolve_output_dir(spark, output_dir)}/sales_team_monthly"
    )


def incentive_restatement(
    spark: SparkSession,
    tables_dir: str,
    closing_day: int = 3,
    rate: Decimal = marts.INCENTIVE_RATE,
) -> DataFrame:
    """Compute incentive corrections for sales that arrived after payroll closed."""
    tables = TableReader(spark, tables_dir)
    return marts.compute_incentive_corrections(
        tables.sales, tables.dimensions, closing_day, rate
    )


def mart_reconciliation(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both monthly marts and reconcile them against the source totals for each month."""
    tables = TableReader(spark, tables_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    stored_marts = run_concurrently(
        spark,
        lambda: customer_monthly_mart(spark, tables_dir, base_dir),
        lambda: sales_team_incentive_mart(spark, tables_dir, base_dir),
    )
    return audits.reconcile(
        audits.compute_source_totals(tables.sales, tables.dimensions), *stored_marts
    )


def _open_partitioned_mart(
    spark: SparkSession, output_dir: str | None
) -> PartitionedMart:
    return PartitionedMart(
        spark, f"{resolve_output_dir(spark, output_dir)}/sales_team_by_month"
    )


def _build_partitioned_mart(
    tables: TableReader, output_dir: str | None
) -> PartitionedMart:
    mart = _open_partitioned_mart(tables.spark, output_dir)
    mart.replace(
        marts.sales_team_mart(tables.sales, tables.dimensions, PARTITION_COLUMNS)
    )
    return mart


def sales_team_partitioned_mart(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the row-level sales-team mart partitioned by month and store, and read it back."""
    return _build_partitioned_mart(TableReader(spark, tables_dir), output_dir).read()


def month_end_store_statement(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    month: str = "2025-02",
) -> DataFrame:
    """Report a month's sales per store and direct manager, using only that month's mart partitions."""
    mart = _build_partitioned_mart(TableReader(spark, tables_dir), output_dir)
    return stores.build_month_end_statement(mart.read(month))


def late_partition_refresh(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = BATCH_CUTOFF,
) -> DataFrame:
    """Append newly landed sales to the sales-team mart and return per-partition metrics.

    If the mart doesn't exist, it is first built as of the cutoff. Each call then appends the sales
    landed since the previous call as new files. The report compares the mart with its state at the
    cutoff.
    """
    tables = TableReader(spark, tables_dir)
    mart = _open_partitioned_mart(spark, output_dir)
    sales = tables.sales
    dimensions = tables.dimensions
    build_mart_rows = partial(
        marts.sales_team_mart, dimensions=dimensions, folders=PARTITION_COLUMNS
    )
    increments.catch_up(
        sales,
        cutoff,
        mart.batches(),
        rebuild=lambda batch, batch_name: mart.replace(
            build_mart_rows(batch), batch_name
        ),
        add=lambda batch, batch_name: mart.add_batch(
            build_mart_rows(batch), batch_name
        ),
    )
    late_sales = sales.filter(F.col("landed_at") >= dates.timestamp(cutoff))
    month = dates.month_key().alias("sales_month")
    late_totals = enrich.aggregate_matched_sales(
        late_sales, dimensions, month, "store_id"
    )
    return (
        mart.read()
        .selectExpr(*PARTITION_COLUMNS, "total_cost", "1L AS stored", "0L AS added")
        .union(late_totals.selectExpr(*PARTITION_COLUMNS, "NULL", "0L", "sale_rows"))
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.expr("sum(stored - added) AS rows_before"),
            F.sum("stored").alias("rows_after"),
            money.sum_amount().alias("total_sales"),
            (F.sum("added") > 0).alias("refreshed"),
        )
    )


def compact_mart(
    spark: SparkSession, mart_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact small files in the month and store partitions of the sales-team mart.

    Only partitions with more files than their size requires are rewritten, and no rows change.
    Returns each partition's file count before and after compaction, and its resulting row count
    and sales total.
    """
    mart = PartitionedMart(spark, mart_dir)
    files = materialize(mart.files())
    mart.compact(files, target_bytes)
    stats_before = files.groupBy("folder").agg(
        F.count("*").alias("files_before"), F.sum("size_bytes").alias("bytes_before")
    )
    stats_after = mart.files().groupBy("folder").agg(F.count("*").alias("files_after"))
    partition_dir = F.regexp_extract("uri", "([^/]+/[^/]+)/[^/]+$", 1).alias("folder")
    return (
        mart.read()
        # Pre-aggregate by file so that each path is parsed once rather than once per row.
        .groupBy(*PARTITION_COLUMNS, F.col("_metadata.file_path").alias("uri"))
        .agg(F.count("*").alias("sale_rows"), money.sum_amount().alias("total_sales"))
        .groupBy(*PARTITION_COLUMNS, partition_dir)
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            money.sum_amount("total_sales").alias("total_sales"),
        )
        .join(stats_before.join(stats_after, "folder"), "folder")
        .select(
            *PARTITION_COLUMNS,
            "files_before",
            "bytes_before",
            "files_after",
            "sale_rows",
            "total_sales",
        )
    )


def customer_monthly_upsert(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = BATCH_CUTOFF,
) -> DataFrame:
    """Upsert newly landed sales into the monthly customer table, rewriting only affected months.

    If the table doesn't exist, it is first built as of the cutoff. Each call then merges the sales
    landed since the previous call. ``merge_action`` shows how batches ending after the cutoff
    changed each row.
    """
    tables = TableReader(spark, tables_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/customer_monthly_merged"
    table = IncrementalTotalsTable(spark, path, CUSTOMER_MONTHLY_SPEC)
    aggregate_monthly = partial(marts.customer_monthly, dimensions=tables.dimensions)
    increments.catch_up(
        tables.sales,
        cutoff,
        table.batches(),
        rebuild=lambda batch, batch_name: table.replace(
            aggregate_monthly(batch), batch_name
        ),
        add=lambda batch, batch_name: table.merge(aggregate_monthly(batch), batch_name),
    )
    return table.read_with_actions(partial(increments.ends_after, cutoff=cutoff))


def release_parked_sales(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = DEFERRAL_CUTOFFS,
) -> DataFrame:
    """Publish sales incrementally, deferring each until its customer, store and seller exist.

    Runs once on the tables as of each cutoff, then once on the full tables. Returns every sale with
    the run that received it and the run that published it, if any.
    """
    tables = TableReader(spark, tables_dir)
    load = ParkingLoad(spark, resolve_output_dir(spark, output_dir))
    is_processed = F.lit(False)
    for run_number, cutoff in enumerate(map(dates.timestamp, sorted(cutoffs)), start=1):
        has_landed = dates.landed_before(cutoff)
        load.run(
            run_number,
            tables.sales.filter(has_landed & ~is_processed),
            tables.dimensions.as_of(cutoff),
        )
        is_processed = has_landed
    load.run(len(cutoffs) + 1, tables.sales.filter(~is_processed), tables.dimensions)
    return load.sales()


def sales_person_csv_export(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sales-team mart as Parquet, export it to CSV, and read the export back."""
    tables = TableReader(spark, tables_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    mart_rows = marts.sales_team_mart(tables.sales, tables.dimensions)
    mart = overwrite_table(mart_rows, f"{base_dir}/sales_team")
    return overwrite_table(
        marts.build_seller_export(mart),
        f"{base_dir}/sales_team_export",
        data_format="csv",
    )


@staging_scope()
def publish_mart_snapshots(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = SNAPSHOT_TIMES,
) -> DataFrame:
    """Publish both row-level marts as of each run time, and list the stored snapshots."""
    tables = TableReader(spark, tables_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    sales = tables.sales.select(
        *enrich.SALE_JOIN_KEYS, "sales_date", "total_cost", "landed_at"
    )
    enriched = materialize(enrich.enrich(sales, tables.dimensions))
    snapshots = {
        mart: SnapshotStore(spark, f"{base_dir}/{mart}") for mart in marts.ROW_MARTS
    }

    def publish(mart: str, run_time: datetime) -> None:
        landed_sales = enriched.filter(dates.landed_before(dates.timestamp(run_time)))
        snapshots[mart].publish(
            marts.ROW_MARTS[mart](landed_sales), dates.epoch_ms(run_time)
        )

    snapshot_times = sorted(set(run_times))
    run_concurrently(
        spark,
        *(partial(publish, mart, ts) for ts in snapshot_times for mart in snapshots),
    )
    return reduce(
        DataFrame.union,
        (_summarize_snapshots(spark, *item) for item in snapshots.items()),
    )


def _summarize_snapshots(
    spark: SparkSession, mart: str, snapshots: SnapshotStore
) -> DataFrame:
    """Return the row count and sales total of each stored mart snapshot, including empty ones."""
    snapshot_ids = snapshots.numbers()
    metrics = (
        snapshots.read(f"snapshot_ms bigint, total_cost {MONEY_TYPE}")
        .groupBy("snapshot_ms")
        .agg(F.count("*").alias("row_count"), money.sum_amount().alias("total_sales"))
    )
    return (
        spark.range(1)
        .select(
            F.explode(F.lit(snapshot_ids).cast("array<bigint>")).alias("snapshot_ms")
        )
        .join(metrics, "snapshot_ms", "left")
        .fillna(0)
        .select(F.lit(mart).alias("mart"), "*")
        .withColumn("is_latest", F.col("snapshot_ms") == snapshot_ids[-1])
    )
