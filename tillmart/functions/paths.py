"""Object key helpers. Keys are compared verbatim, without decoding or case folding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key prefixes for incoming, rejected and processed files.
SOURCE_PREFIX = "sales_data/"
ERROR_PREFIX = "sales_data_error/"
PROCESSED_PREFIX = "sales_data_processed/"


def file_name(path_col: str = "file_path") -> Column:
    """Return the part of the key after the last slash."""
    return F.substring_index(path_col, "/", -1)


def is_folder_marker(path_col: str = "file_path") -> Column:
    return F.col(path_col).endswith("/")


def is_csv(path_col: str = "file_path") -> Column:
    return F.col(path_col).endswith(".csv")


def relative_path(path_col: str = "file_path") -> Column:
    """Strip one leading source prefix from the key."""
    return F.regexp_replace(path_col, rf"\A{SOURCE_PREFIX}", "")


def replace_source_prefix(prefix: str, path_col: str = "file_path") -> Column:
    """Replace the key's source prefix with `prefix`, preserving subdirectories."""
    return F.concat(F.lit(prefix), relative_path(path_col))
