"""Strict RFC 4180 field parsing and type casting.

Spark's CSV reader binds columns by position and tolerates malformed quoting, and its casts accept
values such as ``1e3`` and ``2025-3``. Sales files need columns bound by name and strict validation
of quoting and formats. These functions take column names.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmart.schemas import MONEY_TYPE

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
NUMBER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
_PATTERNS_BY_TYPE = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    MONEY_TYPE: NUMBER_PATTERN,
    "date": DATE_PATTERN,
}


def is_blank(line_col: str) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.ltrim(line_col) == ""


def _field_pattern(delimiter: str) -> str:
    """Build a regex that matches one field and its trailing delimiter.

    Possessive quantifiers avoid a regex stack overflow on long fields.
    """
    escaped = re.escape(delimiter)
    return f'((?:"[^"]*+")++|[^"{escaped}]*+){escaped}'


def is_well_quoted(line_col: str, delimiter: str = ",") -> Column:
    """Check that every field either has no quotes or is fully quoted with inner quotes doubled."""
    pattern = rf"\A(?:{_field_pattern(delimiter)})++\z"
    return F.expr(
        f"""NOT contains({line_col}, '"') OR {line_col} || '{delimiter}' RLIKE r'{pattern}'"""
    )


def split_record(line_col: str, delimiter: str = ",") -> Column:
    """Split a line into unquoted fields, returning null if its quoting is malformed."""
    unquoted = F.expr(f"""transform(
            regexp_extract_all({line_col} || '{delimiter}', r'{_field_pattern(delimiter)}'),
            f -> if(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)
        )""")
    fast_path = F.when(
        ~F.col(line_col).contains('"'), F.split(line_col, re.escape(delimiter))
    )
    return fast_path.when(is_well_quoted(line_col, delimiter), unquoted)


def field_at(fields_col: str, position: str) -> Column:
    """Return the field at a 1-based position, or null if it is empty or out of range."""
    return F.expr(f"nullif(try_element_at({fields_col}, {position}), '')")


def join_fields(fields_col: str, positions: str) -> Column:
    """Concatenate the non-empty fields at the given positions, separated by commas."""
    selected_expr = (
        f"transform({positions}, at -> nullif(try_element_at({fields_col}, at), ''))"
    )
    return F.array_join(F.expr(selected_expr), ",")


def safe_cast(text_col: str, data_type: str) -> Column:
    """Cast text to a conformed type, returning null if it is malformed or out of range."""
    if data_type == "string":
        return F.col(text_col)
    pattern = _PATTERNS_BY_TYPE[data_type]
    return F.expr(
        f"CASE WHEN {text_col} RLIKE r'{pattern}' THEN try_cast({text_col} AS {data_type}) END"
    )
