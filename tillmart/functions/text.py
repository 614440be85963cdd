"""Name formatting and text normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(
    first_name_col: str = "first_name", last_name_col: str = "last_name"
) -> Column:
    """Concatenate the first and last name with a space, returning null if either is null."""
    return F.concat(first_name_col, F.lit(" "), last_name_col)


def display_name(first_name_col: str, last_name_col: str) -> Column:
    """Concatenate the non-null names with a space, returning null if the result is empty."""
    return F.nullif(F.concat_ws(" ", first_name_col, last_name_col), F.lit(""))


def trim_and_lower(text_col: Column | str) -> Column:
    """Trim surrounding spaces and convert to lowercase (Unicode-aware)."""
    return F.lower(F.trim(text_col))
