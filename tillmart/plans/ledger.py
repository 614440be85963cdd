"""Pipeline steps that manage the run ledger and the file archive.

Input tables are never modified. The ledger under ``output_dir`` is seeded from the input ledger.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions import dates
from tillmart.jobs.load import Locations, warn_if_in_flight
from tillmart.operators import ledger, manifest
from tillmart.plans.landing import inspect_landing_tables
from tillmart.sinks.ledger import RunLedger
from tillmart.sinks.shelf import FileShelf
from tillmart.sources.landing import LandingTables
from tillmart.sources.tables import TableReader
from tillmart.workspace import resolve_output_dir, run_concurrently, materialize

RUN_TIME = datetime(2025, 6, 2, 2)


def get_or_create_ledger(tables: TableReader, locations: Locations) -> RunLedger:
    """Return the run ledger, seeding a new one from the input ledger table if that exists."""
    run_ledger = RunLedger(tables.spark, locations.ledger)
    if tables.has("staging_ledger"):
        run_ledger.import_rows(tables.ledger)
    return run_ledger


def ledger_in_flight_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return landing CSV files still marked in flight, which indicate an earlier failed run."""
    tables = TableReader(spark, tables_dir)
    in_flight = ledger.find_in_flight_files(tables.ledger, tables.listing)
    warn_if_in_flight(in_flight)
    return in_flight


def ledger_file_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each file's latest ledger state, and flag in-flight files missing from landing."""
    tables = TableReader(spark, tables_dir)
    return ledger.get_file_states(tables.ledger, tables.listing)


def ledger_open_run(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Record the start of a run with an in-flight row per accepted file, and return those rows."""
    tables = TableReader(spark, tables_dir)
    locations = Locations.under(resolve_output_dir(spark, output_dir))
    delivery, run_ledger = run_concurrently(
        spark,
        lambda: inspect_landing_tables(tables),
        lambda: get_or_create_ledger(tables, locations),
    )
    manifest.require_accepted(delivery.files)
    run_ledger.open_run(run_time, lambda ledger_rows: manifest.accepted(delivery.files))
    return run_ledger.run_rows(run_time).select("file_path", *ledger.LEDGER_COLUMNS)


def finalize_run(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Mark the run's accepted files as completed, archive them, and return the ledger."""
    tables = TableReader(spark, tables_dir)
    locations = Locations.under(resolve_output_dir(spark, output_dir))
    delivery, run_ledger = run_concurrently(
        spark,
        lambda: inspect_landing_tables(tables),
        lambda: get_or_create_ledger(tables, locations),
    )
    accepted_files = manifest.accepted(delivery.files)
    run_ledger.close_run(run_time, accepted_files)
    archive = FileShelf.archive(spark, locations.processed)
    archive.put(
        LandingTables.at(spark, tables_dir),
        accepted_files,
        str(dates.epoch_ms(run_time)),
    )
    return run_ledger.rows().select(*ledger.LEDGER_COLUMNS)


def archive_done_files(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    file_name: str | None = None,
) -> DataFrame:
    """Move files marked as completed in the ledger to the processed location.

    Returns every file's resulting path and its line count at that path. If ``file_name`` is given,
    only completed files with that name are moved.
    """
    tables = TableReader(spark, tables_dir)
    landing_zone = LandingTables.at(spark, tables_dir)
    archive = FileShelf.archive(
        spark, Locations.under(resolve_output_dir(spark, output_dir)).processed
    )
    completed = materialize(ledger.find_completed_files(tables.ledger, tables.listing))
    archive.put(
        landing_zone,
        completed,
        f"sweep {dates.epoch_ms(dates.now())}",
        file_name=file_name,
    )

    landing_files = archive.still_landed(manifest.get_listed_files(tables.listing))
    archived = archive.files().join(
        archive.lines().groupBy("file_path", "batch").count(),
        ["file_path", "batch"],
        "left",
    )
    unarchived = landing_files.join(
        tables.lines.groupBy("file_path").count(), "file_path", "left"
    )
    return archived.unionByName(unarchived, allowMissingColumns=True).select(
        "file_path",
        F.coalesce("stored_path", "file_path").alias("current_path"),
        F.isnotnull("stored_path").alias("moved"),
        F.zeroifnull("count").alias("line_count"),
    )
