"""Queries and updates for the run ledger, which has one row per file load attempt.

The row with the highest ID is a file's latest attempt. A row without a ``file_path`` applies to
every file with its ``file_name``. Rows created by this library have a ``file_path`` and apply only
to that file, so they don't match a file with the same name that lands later in another folder.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions import dates, paths
from tillmart.operators import manifest
from tillmart.operators.joins import join_lookup

# Status codes for a load attempt.
IN_FLIGHT = "A"
DONE = "I"

LEDGER_COLUMNS = (
    "id",
    "file_name",
    "file_location",
    "created_date",
    "updated_date",
    "status",
)


def find_in_flight_files(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Return landed CSV file names with an in-flight attempt, even if a later one completed."""
    landed_names = (
        manifest.get_listed_files(listing)
        .filter(paths.is_csv())
        .select("file_name")
        .distinct()
    )
    return (
        ledger.filter(F.col("status") == IN_FLIGHT)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("open_attempts"),
            F.min("created_date").alias("first_opened"),
        )
        .join(landed_names, "file_name", "left_semi")
    )


def get_file_states(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the latest status and a summary of attempts for each file name.

    A file is ``lost`` if it is in flight but missing from the landing zone.
    """
    landed_names = (
        manifest.get_listed_files(listing)
        .selectExpr("file_name", "true AS in_landing")
        .distinct()
    )
    return (
        ledger.dropna(subset="file_name")
        .groupBy("file_name")
        .agg(
            F.max("id").alias("latest_id"),
            F.max_by("status", "id").alias("status"),
            F.count("*").alias("attempts"),
            F.min("created_date").alias("first_opened"),
            F.max("updated_date").alias("last_closed"),
        )
        .join(landed_names, "file_name", "left")
        .withColumn("in_landing", F.isnotnull("in_landing"))
        .withColumn(
            "lost", F.col("status").eqNullSafe(IN_FLIGHT) & ~F.col("in_landing")
        )
    )


def _split_by_path_presence(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into rows without a ``file_path`` and rows with one."""
    if "file_path" not in ledger.columns:
        ledger = ledger.withColumn("file_path", F.lit(None).cast("string"))
    return ledger.filter("file_path IS NULL"), ledger.filter("file_path IS NOT NULL")


def with_ledger_status(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``action`` and ``was_in_flight`` columns based on each file's ledger history.

    ``action`` is ``load`` for a new file, ``skip`` if the latest attempt completed, and
    ``reprocess`` otherwise. ``was_in_flight`` flags CSV files with any attempt still in flight.
    """

    def summarize_attempts(attempts: DataFrame, key: str) -> DataFrame:
        return attempts.groupBy(f"file_{key}").agg(
            F.expr(f"max_by(status <=> '{DONE}', id) AS {key}_done"),
            F.expr(f"bool_or(status = '{IN_FLIGHT}') AS {key}_open"),
        )

    without_path, with_path = _split_by_path_presence(ledger)
    action_expr = "decode(coalesce(path_done, name_done), true, 'skip', false, 'reprocess', 'load')"
    return (
        join_lookup(
            files, summarize_attempts(without_path, "name"), "file_name", "left"
        )
        .join(summarize_attempts(with_path, "path"), "file_path", "left")
        .select(
            *files.columns,
            F.expr(action_expr).alias("action"),
            (paths.is_csv() & F.expr("(name_open OR path_open) IS TRUE")).alias(
                "was_in_flight"
            ),
        )
    )


def find_completed_files(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the landed files whose latest load attempt completed."""
    files = manifest.get_listed_files(listing)
    return (
        with_ledger_status(files, ledger)
        .filter("action = 'skip'")
        .select(*files.columns)
    )


def build_in_flight_rows(
    files: DataFrame, ledger: DataFrame, run_time: datetime
) -> DataFrame:
    """Build one in-flight row per file. IDs exceed the ledger's maximum and may have gaps."""
    max_id = ledger.agg(F.max("id")).first()[0] or 0
    return files.select(
        "file_path",
        (F.monotonically_increasing_id() + max_id + 1).alias("id"),
        paths.file_name().alias("file_name"),
        paths.file_name().alias("file_location"),
        dates.timestamp(run_time).alias("created_date"),
        F.lit(None).cast("timestamp_ntz").alias("updated_date"),
        F.lit(IN_FLIGHT).alias("status"),
    )


def build_completed_rows(
    files: DataFrame, ledger: DataFrame, run_time: datetime
) -> DataFrame:
    """Return all ledger rows that match the given files, marked as completed."""
    without_path, with_path = _split_by_path_presence(ledger)
    return (
        join_lookup(
            without_path, files.select("file_name").distinct(), "file_name", "left_semi"
        )
        .unionByName(
            with_path.join(files.select("file_path"), "file_path", "left_semi")
        )
        .withColumns({"status": F.lit(DONE), "updated_date": dates.timestamp(run_time)})
    )
