"""Build the landing zone manifest and validate each file's suffix and header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.errors import NoAcceptedFilesError, NoInputFilesError
from tillmart.functions import csv, paths
from tillmart.operators.joins import join_lookup
from tillmart.schemas import MANDATORY_ARRAY_EXPR
from tillmart.workspace import materialize

ACCEPTED = "accepted"

# Maximum size of the IN filter on header line numbers. There are usually only two or three.
_MAX_FILTER_VALUES = 10_000


def get_listed_files(listing: DataFrame) -> DataFrame:
    """Drop folder markers from a listing and add ``file_name``."""
    return listing.filter(~paths.is_folder_marker()).withColumn(
        "file_name", paths.file_name()
    )


def manifest(listing: DataFrame) -> DataFrame:
    """Return each file with its relative path and the number of files that share its name."""
    files = get_listed_files(listing)
    name_counts = files.groupBy("file_name").agg(F.count("*").alias("same_name_files"))
    return join_lookup(files, name_counts, "file_name").select(
        "file_path",
        paths.relative_path().alias("relative_path"),
        "file_name",
        "size_bytes",
        "modified_at",
        paths.is_csv().alias("is_csv"),
        "same_name_files",
    )


def require_csv_files(listing: DataFrame) -> None:
    """Raise `NoInputFilesError` if the listing contains no CSV files."""
    if listing.filter(paths.is_csv()).isEmpty():
        raise NoInputFilesError("the landing zone holds no .csv file")


def headers(lines: DataFrame) -> DataFrame:
    """Return each file's first non-blank line and the number of non-blank lines after it.

    The first pass finds each header's line number with a hash aggregate of two numbers per file.
    The second reads only lines with those line numbers, so no other line is sorted or shuffled.
    """
    file_stats = materialize(
        lines.filter(~csv.is_blank("line_text"))
        .groupBy("file_path")
        .agg(
            F.min("line_no").alias("header_line_no"),
            (F.count("*") - 1).alias("data_lines"),
        )
    )
    line_numbers = (
        file_stats.select("header_line_no").distinct().take(_MAX_FILTER_VALUES + 1)
    )
    if len(line_numbers) <= _MAX_FILTER_VALUES:
        lines = lines.filter(
            F.col("line_no").isin([line_no for (line_no,) in line_numbers])
        )
    header_candidates = lines.selectExpr(
        "file_path", "line_no AS header_line_no", "line_text AS header_text"
    )
    return file_stats.join(header_candidates, ["file_path", "header_line_no"])


def classify_files(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per file with its header and validation ``status``.

    The status is ``bad_suffix``, ``empty``, ``missing_columns`` or ``accepted``. ``column_names``
    holds the header fields and is empty if the quoting is malformed. ``missing_columns`` lists the
    mandatory columns that don't occur exactly once, and ``extra_columns`` lists the non-mandatory
    columns in header order. All three are null for a file without a header.
    """
    is_missing_or_duplicated = (
        "wanted -> size(filter(column_names, name -> name = wanted)) != 1"
    )
    is_extra = f"name -> NOT array_contains({MANDATORY_ARRAY_EXPR}, name)"
    parsed_headers = (
        headers(lines.filter(paths.is_csv()))
        .withColumn(
            "column_names", F.coalesce(csv.split_record("header_text"), F.array())
        )
        .selectExpr(
            "*",
            f"filter({MANDATORY_ARRAY_EXPR}, {is_missing_or_duplicated}) AS missing_columns",
            f"filter(column_names, {is_extra}) AS extra_columns",
        )
    )
    status = (
        F.when(~paths.is_csv(), "bad_suffix")
        .when(F.isnull("header_text"), "empty")
        .when(F.size("missing_columns") > 0, "missing_columns")
        .otherwise(ACCEPTED)
    )
    return (
        get_listed_files(listing)
        .join(parsed_headers, "file_path", "left")
        .withColumn("status", status)
    )


def accepted(classified_files: DataFrame) -> DataFrame:
    return classified_files.filter(F.col("status") == ACCEPTED)


def select_rejected_files(classified_files: DataFrame) -> DataFrame:
    return classified_files.filter(F.col("status") != ACCEPTED)


def require_accepted(classified_files: DataFrame) -> None:
    """Raise `NoAcceptedFilesError` if no file passed validation."""
    if accepted(classified_files).isEmpty():
        raise NoAcceptedFilesError(
            "no landed file has a .csv suffix and all mandatory columns"
        )


def summarize_header_layouts(classified_files: DataFrame) -> DataFrame:
    """Return file and line counts and first and last seen times for each distinct header."""
    return (
        classified_files.filter(F.isnotnull("header_text"))
        .groupBy(
            "header_text",
            F.size("column_names").alias("column_count"),
            (F.col("status") == ACCEPTED).alias("accepted"),
        )
        .agg(
            F.count("*").alias("file_count"),
            F.sum("data_lines").alias("data_lines"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )
