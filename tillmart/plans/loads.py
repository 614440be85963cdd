"""End-to-end load pipelines, from landed files to published marts."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions import dates, money
from tillmart.jobs import rollup
from tillmart.jobs.intake import Delivery, ErrorLocation, MatchedSales
from tillmart.jobs.load import (
    InFlightPolicy,
    LoadPolicy,
    Locations,
    SalesLoad,
    read_loaded_files,
    read_published_sales,
)
from tillmart.jobs.rollup import MonthlyTable
from tillmart.jobs.withdrawal import withdraw
from tillmart.operators import conform, manifest, marts
from tillmart.operators.joins import join_lookup
from tillmart.operators.ledger import with_ledger_status
from tillmart.plans.ledger import get_or_create_ledger
from tillmart.sinks.files import overwrite_table
from tillmart.sinks.shelf import DELIVERY_KEY, FileShelf
from tillmart.sinks.snapshots import SnapshotStore
from tillmart.sources.database import Database
from tillmart.sources.dimensions import extract_dimensions
from tillmart.sources.landing import LandingFolder, LandingTables, LandingZone
from tillmart.sources.tables import TableReader
from tillmart.workspace import (
    resolve_output_dir,
    run_concurrently,
    materialize,
    staging_scope,
)

LOAD_CUTOFF = datetime(2025, 5, 1)
LINE_METRICS = ("rejected_rows", "unmatched_rows", "published_rows", "published_total")
# Loads every accepted file not yet archived at these locations. Finding no files is not an error.
ALL_NEW_FILES_POLICY = LoadPolicy(reload_done=True, require_files=False)


def _zone(
    tables: TableReader, source_dir: str | None, skip_bom: bool = True
) -> LandingZone:
    if source_dir:
        return LandingFolder(tables.spark, source_dir, skip_bom=skip_bom)
    return LandingTables(tables.listing, tables.lines)


def _resolve_load_dir(
    spark: SparkSession, output_dir: str | None, source_dir: str | None
) -> str:
    """Resolve the output directory, which must not be temporary if source files are moved into it."""
    if source_dir and not output_dir:
        raise ValueError("loading a real source_dir needs an output_dir")
    return resolve_output_dir(spark, output_dir)


def daily_sales_load(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    source_dir: str | None = None,
    *,
    error_dir: str | None = None,
    processed_dir: str | None = None,
    ledger_dir: str | None = None,
    marts_dir: str | None = None,
    database: Database | None = None,
    in_flight: InFlightPolicy = "reprocess",
    reload_done: bool = True,
    lease_hours: float | None = None,
    trace_files: bool = False,
    skip_bom: bool = True,
) -> DataFrame:
    """Load landed files into both marts and return each file's status and metrics.

    Files are read from ``source_dir`` and dimensions from ``database``; each falls back to the
    input tables if omitted. Unspecified locations default to subdirectories of ``output_dir``.
    To resume an interrupted run, pass the same ``run_time``.

    By default, every accepted file is loaded regardless of its ledger status, and in-flight files
    only trigger a warning. ``in_flight``, ``reload_done`` and ``lease_hours`` configure the
    `LoadPolicy`, and ``trace_files`` records the file lineage that `withdraw_files` requires.
    ``skip_bom`` applies only to files in ``source_dir``.
    """
    tables = TableReader(spark, tables_dir)
    base_dir = _resolve_load_dir(spark, output_dir, source_dir)
    locations = Locations.under(
        base_dir,
        error=error_dir,
        processed=processed_dir,
        ledger=ledger_dir,
        marts=marts_dir,
    )
    source = _zone(tables, source_dir, skip_bom)
    dimensions = extract_dimensions(database) if database else tables.dimensions
    get_or_create_ledger(tables, locations)
    lease = None if lease_hours is None else timedelta(hours=lease_hours)
    policy = LoadPolicy(in_flight, reload_done, lease, trace_files=trace_files)
    load = SalesLoad(
        spark, source, dimensions, locations, run_time or dates.now(), policy
    )
    return load.run().select("file_path", "status", "was_in_flight", *LINE_METRICS)


def source_folder_load(
    spark: SparkSession,
    tables_dir: str,
    source_dir: str,
    output_dir: str,
    run_time: datetime | None = None,
    *,
    error_dir: str | None = None,
    processed_dir: str | None = None,
    marts_dir: str | None = None,
    skip_bom: bool = True,
) -> DataFrame:
    """Load ``source_dir`` into both marts and move each file to the processed or error directory.

    Files are moved by renaming, so both directories must be on the source file system. Accepted
    files are moved only after their sales are published. Any later call completes an interrupted
    run. Returns every file in both directories, with its row metrics and the checksum of the
    stored bytes.
    """
    tables = TableReader(spark, tables_dir)
    locations = Locations.under(
        output_dir, error=error_dir, processed=processed_dir, marts=marts_dir
    )
    source = _zone(tables, source_dir, skip_bom)
    run_time = run_time or dates.now()
    SalesLoad(
        spark, source, tables.dimensions, locations, run_time, ALL_NEW_FILES_POLICY
    ).run()

    archive = FileShelf.archive(spark, locations.processed)
    quarantine = FileShelf.quarantine(spark, locations.error)
    archived, quarantined = run_concurrently(
        spark, archive.checksums, quarantine.checksums
    )
    checksums = archived.union(quarantined)
    return (
        archive.files()
        .union(quarantine.files())
        .join(checksums, "stored_path")
        .join(
            read_loaded_files(spark, locations).select(*DELIVERY_KEY, *LINE_METRICS),
            DELIVERY_KEY,
            "left",
        )
        .fillna(0, list(LINE_METRICS))
        .withColumn("status", F.coalesce("reason", F.lit(manifest.ACCEPTED)))
        .select("file_path", "status", *LINE_METRICS, *checksums.columns)
    )


def roll_up_customer_months(
    spark: SparkSession,
    output_dir: str,
    *,
    ledger_dir: str | None = None,
    marts_dir: str | None = None,
) -> DataFrame:
    """Merge each completed load into the monthly customer table exactly once."""
    locations = Locations.under(output_dir, ledger=ledger_dir, marts=marts_dir)
    return (
        MonthlyTable.of_customers(spark, locations)
        .catch_up()
        .drop(*rollup.COUNT_COLUMNS)
    )


def roll_up_seller_months(
    spark: SparkSession,
    output_dir: str,
    *,
    ledger_dir: str | None = None,
    marts_dir: str | None = None,
    rate: Decimal = marts.INCENTIVE_RATE,
    winning_ranks: int = 1,
) -> DataFrame:
    """Merge completed loads into the monthly seller totals and compute the incentives."""
    locations = Locations.under(output_dir, ledger=ledger_dir, marts=marts_dir)
    table = MonthlyTable.of_sellers(spark, locations, rate, winning_ranks)
    return table.catch_up().drop(*rollup.COUNT_COLUMNS, "incentive_before")


def files_to_customer_months(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    source_dir: str | None = None,
) -> DataFrame:
    """Run the daily load, then merge the published sales into the monthly customer table."""
    base_dir = _resolve_load_dir(spark, output_dir, source_dir)
    daily_sales_load(spark, tables_dir, base_dir, run_time, source_dir)
    return roll_up_customer_months(spark, base_dir)


def files_to_incentive_mart(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    source_dir: str | None = None,
    rate: Decimal = marts.INCENTIVE_RATE,
    winning_ranks: int = 1,
) -> DataFrame:
    """Load new files into the monthly sales-team table and recompute incentives for affected months.

    If the table doesn't exist, it is backfilled from the sales history. Each row also includes its
    ``landed_rows`` count and ``incentive_before``, the incentive before any file was loaded (null
    for new rows).
    """
    tables = TableReader(spark, tables_dir)
    locations = Locations.under(_resolve_load_dir(spark, output_dir, source_dir))
    table = MonthlyTable.of_sellers(spark, locations, rate, winning_ranks)

    def backfill_from_history() -> None:
        if not table.totals.batches():
            history = marts.aggregate_sales_team_monthly(
                tables.sales, tables.dimensions, rate, winning_ranks
            )
            count_exprs = (
                "0 AS landed_rows",
                "int(total_sales IS NOT NULL) AS amounts",
            )
            history = history.selectExpr(
                "*", *count_exprs, "incentive AS incentive_before"
            )
            table.totals.merge(history, "history")

    source = _zone(tables, source_dir)
    run_time = run_time or dates.now()
    load = SalesLoad(
        spark, source, tables.dimensions, locations, run_time, ALL_NEW_FILES_POLICY
    )
    run_concurrently(spark, backfill_from_history, load.run)
    return table.catch_up().drop("amounts")


def files_to_partitioned_export(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = LOAD_CUTOFF,
) -> DataFrame:
    """Load new files into the partitioned sales-team mart and export the full mart as CSV.

    The first load processes files that arrived before ``cutoff`` and the second processes the rest.
    Each appends files only to the month and store partitions it has sales for. Returns the records
    read back from the export.
    """
    tables = TableReader(spark, tables_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    locations = Locations.under(base_dir)
    before_cutoff = F.col("modified_at") < dates.timestamp(cutoff)
    for arrival_filter in (before_cutoff, ~before_cutoff):
        source = LandingTables(tables.listing.filter(arrival_filter), tables.lines)
        SalesLoad(
            spark,
            source,
            tables.dimensions,
            locations,
            dates.now(),
            ALL_NEW_FILES_POLICY,
        ).run()
        mart = rollup.update_partitioned_team_mart(spark, locations)
    export = marts.build_seller_export(mart.read(), "sales_month")
    return overwrite_table(export, f"{base_dir}/sales_team_export", data_format="csv")


def withdraw_files(
    spark: SparkSession,
    output_dir: str,
    file_paths: Sequence[str] | DataFrame,
    *,
    ledger_dir: str | None = None,
    marts_dir: str | None = None,
    rate: Decimal = marts.INCENTIVE_RATE,
    winning_ranks: int = 1,
) -> DataFrame:
    """Roll back loaded files by removing their sales from both marts and both monthly tables.

    The files must have been loaded with ``trace_files``, and they remain archived. Returns every
    original row of the monthly customer table, with its sales count and total before and after.
    """
    locations = Locations.under(output_dir, ledger=ledger_dir, marts=marts_dir)
    if not isinstance(file_paths, DataFrame):
        path_array = F.lit(list(file_paths)).cast("array<string>")
        file_paths = spark.range(1).select(F.explode(path_array).alias("file_path"))
    customers = MonthlyTable.of_customers(spark, locations)
    sellers = MonthlyTable.of_sellers(spark, locations, rate, winning_ranks)

    # A merge doesn't delete the directories it replaces, so this DataFrame stays readable.
    before = customers.catch_up().alias("before")
    run_concurrently(
        spark, *(partial(withdraw, table, file_paths) for table in (customers, sellers))
    )
    after = customers.totals.read().alias("after")
    join_condition = [
        F.expr(f"before.{key} <=> after.{key}") for key in customers.totals.layout.key
    ]
    return before.join(after, join_condition, "left").selectExpr(
        "before.customer_id",
        "before.sales_date_month",
        "before.landed_rows AS rows_before",
        "zeroifnull(after.landed_rows) AS rows_after",
        "before.total_sales AS total_before",
        "after.total_sales AS total_after",
    )


@staging_scope()
def _load_files_to_mart(
    tables: TableReader,
    zone: LandingZone,
    mart: str,
    folder: str,
    run_time: datetime | None,
    data_format: str,
    mode: str,
) -> DataFrame:
    spark = tables.spark
    locations = Locations.under(folder)
    run_id = dates.epoch_ms(run_time or dates.now())
    errors = ErrorLocation(spark, locations.error)
    snapshots = SnapshotStore(
        spark, f"{locations.marts}/{mart}", data_format=data_format
    )
    delivery = Delivery.fetch(zone, zone.listing())
    routed = delivery.route()
    sales = MatchedSales(conform.select_valid_sales(routed), tables.dimensions)
    mart_rows = sales.mart(mart)
    run_concurrently(
        spark,
        lambda: snapshots.publish(mart_rows, run_id, mode=mode),
        lambda: errors.keep_rejects(zone, delivery.files, routed, run_id),
        lambda: errors.keep_unmatched(sales, run_id),
    )
    errors.files.move_files(zone)
    return snapshots.latest(mart_rows.schema, up_to=run_id)


def files_to_customer_mart(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    data_format: str = "parquet",
    mode: str = "overwrite",
    source_dir: str | None = None,
    skip_bom: bool = True,
) -> DataFrame:
    """Publish the row-level customer mart from landed files and return the published snapshot.

    Accepted files remain in ``source_dir`` because the sales-team mart still needs them.
    """
    tables = TableReader(spark, tables_dir)
    base_dir = _resolve_load_dir(spark, output_dir, source_dir)
    zone = _zone(tables, source_dir, skip_bom)
    return _load_files_to_mart(
        tables, zone, marts.CUSTOMER_MART, base_dir, run_time, data_format, mode
    )


def files_to_sales_team_mart(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    data_format: str = "parquet",
    mode: str = "overwrite",
    source_dir: str | None = None,
    skip_bom: bool = True,
) -> DataFrame:
    """Publish the row-level sales-team mart from landed files and return the published snapshot.

    Accepted files remain in ``source_dir`` because the customer mart still needs them.
    """
    tables = TableReader(spark, tables_dir)
    base_dir = _resolve_load_dir(spark, output_dir, source_dir)
    zone = _zone(tables, source_dir, skip_bom)
    return _load_files_to_mart(
        tables, zone, marts.SALES_TEAM_MART, base_dir, run_time, data_format, mode
    )


def _with_published_totals(files: DataFrame, locations: Locations) -> DataFrame:
    """Add each file's row count and sales total from the published customer mart."""
    file_totals = (
        read_published_sales(files.sparkSession, locations, marts.CUSTOMER_MART)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("published_rows"),
            money.sum_amount().alias("published_total"),
        )
    )
    return files.join(file_totals, "file_path", "left").fillna(
        0, file_totals.columns[1:]
    )


def resume_interrupted_load(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    in_flight: InFlightPolicy = "reprocess",
) -> DataFrame:
    """Load pending files, stop before finalizing the ledger, then resume from persisted state.

    ``in_flight`` is the policy for files an earlier run left unfinished: ``reprocess``, ``skip`` or
    ``fail``. Returns each accepted file's action, published row count and total, and final status.
    """
    tables = TableReader(spark, tables_dir)
    locations = Locations.under(resolve_output_dir(spark, output_dir))
    ledger = get_or_create_ledger(tables, locations)
    source = LandingTables.at(spark, tables_dir)
    run_time = run_time or dates.now()
    policy = LoadPolicy(in_flight=in_flight, require_files=False, trace_files=True)

    SalesLoad(spark, source, tables.dimensions, locations, run_time, policy).publish()
    SalesLoad(spark, source, tables.dimensions, locations, run_time, policy).run()

    # Rebuild the file list, since the run's report omits files archived by an earlier call.
    accepted = manifest.accepted(manifest.classify_files(tables.listing, tables.lines))
    files = with_ledger_status(
        materialize(accepted.select("file_path", "file_name")), tables.ledger
    )
    final_statuses = (
        ledger.rows()
        .groupBy("file_name")
        .agg(F.max_by("status", "id").alias("final_status"))
    )
    files = join_lookup(files, final_statuses, "file_name", "left")
    return _with_published_totals(
        files.select("file_path", "action", "final_status"), locations
    ).select("file_path", "action", "published_rows", "published_total", "final_status")


def overlapping_load_runs(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    runs: int = 2,
) -> DataFrame:
    """Run concurrent loads against a shared source and ledger; only one run publishes each file.

    Returns each accepted file's ``already_done`` flag, load count, and row count and total in the
    customer mart. Which run claims a file is nondeterministic, but the result is deterministic.
    """
    tables = TableReader(spark, tables_dir)
    locations = Locations.under(resolve_output_dir(spark, output_dir))
    get_or_create_ledger(tables, locations)
    source = LandingTables.at(spark, tables_dir)
    first_start = run_time or dates.now()
    policy = LoadPolicy(
        lease=timedelta(hours=12), require_files=False, trace_files=True
    )
    start_times = [
        first_start + timedelta(milliseconds=offset_ms) for offset_ms in range(runs)
    ]
    loads = [
        SalesLoad(spark, source, tables.dimensions, locations, start, policy)
        for start in start_times
    ]
    reports = run_concurrently(spark, *(load.run for load in loads))
    files = (
        manifest.accepted(reduce(DataFrame.union, reports))
        .groupBy("file_path")
        .agg(
            F.bool_and(F.col("action") == "skip").alias("already_done"),
            F.count_if("loaded").alias("times_loaded"),
        )
    )
    return _with_published_totals(files, locations)
