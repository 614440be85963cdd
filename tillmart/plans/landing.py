"""Jobs that validate and conform files in the landing zone."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions import dates, money
from tillmart.jobs.intake import Delivery, ErrorLocation
from tillmart.jobs.load import Locations
from tillmart.jobs.recovery import load_recovered
from tillmart.operators import conform, deliveries, manifest, repair
from tillmart.sinks.files import overwrite_table
from tillmart.sources.landing import LandingFolder, LandingTables
from tillmart.sources.tables import TableReader
from tillmart.workspace import resolve_output_dir, materialize


def inspect_landing_tables(tables: TableReader) -> Delivery:
    """Return all files in the landing tables with their validation status."""
    return Delivery.inspect(tables.listing, tables.lines)


def _write_parsed_lines(
    parsed: DataFrame, output_dir: str | None, name: str
) -> DataFrame:
    """Write parsed lines in one pass, partitioned by outcome (valid rows in ``outcome=good``)."""
    path = f"{resolve_output_dir(parsed.sparkSession, output_dir)}/{name}"
    return overwrite_table(parsed, path, folders=["outcome"], clustered=True)


def landing_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the landing files and report file name collisions across directories."""
    listing = TableReader(spark, tables_dir).listing
    manifest.require_csv_files(listing)
    return manifest.manifest(listing)


def classify_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify landing files as accepted or rejected by file extension and header."""
    tables = TableReader(spark, tables_dir)
    return manifest.classify_files(tables.listing, tables.lines).select(
        "file_path",
        "status",
        F.array_join("missing_columns", ",").alias("missing_columns"),
        F.array_join("extra_columns", ",").alias("extra_columns"),
    )


def header_layout_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track schema drift by reporting when each header layout was seen and its data volume."""
    tables = TableReader(spark, tables_dir)
    return manifest.summarize_header_layouts(
        manifest.classify_files(tables.listing, tables.lines)
    )


def conform_sales_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid lines from all accepted files to one typed table, and quarantine the rest."""
    parsed = inspect_landing_tables(TableReader(spark, tables_dir)).parse()
    return conform.select_valid_sales(
        _write_parsed_lines(parsed, output_dir, "conformed_sales")
    )


def conform_sales_files_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse accepted files permissively, keeping the parsable fields of malformed lines."""
    delivery = inspect_landing_tables(TableReader(spark, tables_dir))
    return conform.parse_sales_permissive(delivery.files, delivery.lines)


def rejected_sales_lines(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write malformed lines from accepted files with rejection reasons, for senders to correct."""
    delivery = inspect_landing_tables(TableReader(spark, tables_dir))
    parsed = materialize(delivery.parse().select(*conform.REJECT_COLUMNS, "outcome"))
    output_root = resolve_output_dir(spark, output_dir)
    return overwrite_table(
        conform.select_rejected_lines(parsed), f"{output_root}/rejected_lines"
    )


def extra_column_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot the extra columns of valid lines into name-value rows that join back to sales."""
    delivery = inspect_landing_tables(TableReader(spark, tables_dir))
    return conform.extract_extra_values(delivery.files, delivery.lines)


def infer_file_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer each accepted file's column types from all its values to detect schema drift."""
    delivery = inspect_landing_tables(TableReader(spark, tables_dir))
    return conform.infer_column_types(delivery.files, delivery.lines)


def rejoin_multiline_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reassemble records with multiline quoted fields, and flag those with unclosed quotes."""
    tables = TableReader(spark, tables_dir)
    return deliveries.find_multiline_records(tables.listing, tables.lines)


def duplicate_file_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find files with duplicate content, regardless of path, that would double-count sales."""
    tables = TableReader(spark, tables_dir)
    return deliveries.find_duplicate_files(tables.listing, tables.lines)


def quarantine_rejected_files(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write only the rejected files to the error location, with contents and rejection reason."""
    errors = ErrorLocation(
        spark, Locations.under(resolve_output_dir(spark, output_dir)).error
    )
    run_id = dates.epoch_ms(run_time or dates.now())
    tables = TableReader(spark, tables_dir)
    rejected = manifest.select_rejected_files(
        manifest.classify_files(tables.listing, tables.lines)
    )
    errors.files.put(LandingTables.at(spark, tables_dir), rejected, str(run_id))
    return errors.files.contents().selectExpr(
        "file_path", "line_no", "stored_path AS error_path", "reason", "line_text"
    )


def repair_quarantined_files(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    load_guesses: bool = False,
) -> DataFrame:
    """Recover sales from rejected files with misspelled headers, other delimiters or no store ID.

    Recovered sales are loaded idempotently into both marts under ``output_dir``.
    Sales with an inferred store ID are loaded only if ``load_guesses`` is set.

    Returns each data line of the repairable files with its ``repairs`` and ``outcome``: ``loaded``,
    ``guessed``, ``unmatched`` or ``refused``. Each unrepairable file has one row, with the
    outcome ``not_repaired``. The ``refused`` and ``not_repaired`` rows include a ``reason``.
    """
    tables = TableReader(spark, tables_dir)
    output_root = resolve_output_dir(spark, output_dir)
    rejected = materialize(
        manifest.select_rejected_files(
            manifest.classify_files(tables.listing, tables.lines)
        )
    )
    lines = materialize(LandingTables.at(spark, tables_dir).own_lines(rejected))
    layouts = repair.repair_layouts(lines)
    repaired = repair.repair_lines(lines, layouts, tables.sales)
    parsed = _write_parsed_lines(repaired, output_root, "recovered_sales")

    is_excluded = repair.is_store_inferred() & (not load_guesses)
    sales_to_load = conform.select_valid_sales(parsed.filter(~is_excluded))
    locations = Locations.under(output_root)
    run_time = run_time or dates.now()
    loaded = load_recovered(sales_to_load, tables.dimensions, locations, run_time)
    outcome = (
        F.when(F.isnotnull("reason"), conform.REFUSED)
        .when(F.col("loaded"), "loaded")
        .when(is_excluded, "guessed")
        .otherwise("unmatched")
    )
    unrepaired = repair.find_unrepairable_files(rejected, layouts)
    unrepaired = unrepaired.withColumn("outcome", F.lit("not_repaired"))
    return (
        parsed.join(
            loaded.withColumn("loaded", F.lit(True)),
            list(conform.SOURCE_LINE_KEY),
            "left",
        )
        .select(
            *conform.CONFORMED_COLUMNS, "repairs", outcome.alias("outcome"), "reason"
        )
        .unionByName(unrepaired, allowMissingColumns=True)
    )


def scan_landing_folder(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform a directory tree of CSV files to Parquet, and return per-file status and metrics."""
    landing_zone = LandingFolder(spark, source_dir)
    delivery = Delivery.fetch(landing_zone, landing_zone.listing())
    parsed = _write_parsed_lines(delivery.parse(), output_dir, "conformed_sales")
    is_valid = F.isnull("reason")
    file_metrics = parsed.groupBy("file_path").agg(
        F.count_if(is_valid).alias("good_rows"),
        F.count("reason").alias("rejected_rows"),
        money.sum_amount(F.when(is_valid, F.col("total_cost"))).alias("total_sales"),
    )
    files = delivery.files.select("file_path", "size_bytes", "status")
    return files.join(file_metrics, "file_path", "left").fillna(0)
