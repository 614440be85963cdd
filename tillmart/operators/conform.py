"""Parse the lines of accepted files into typed sales, regardless of each file's column order.

Headers are treated as data rather than schema: each becomes a row of field positions that is joined
to the file's lines. A single scan and query plan can therefore handle any number of files and layouts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions import csv
from tillmart.operators import manifest
from tillmart.operators.joins import join_lookup
from tillmart.schemas import MANDATORY_ARRAY_EXPR, MANDATORY_COLUMNS, SALE_TYPES

SOURCE_LINE_KEY = ("file_path", "line_no")
CONFORMED_COLUMNS = (*SOURCE_LINE_KEY, *MANDATORY_COLUMNS, "additional_columns")
REJECT_COLUMNS = (*SOURCE_LINE_KEY, "line_text", "reason", "bad_column")

# Possible line outcomes. NO_DATA covers the header and blank lines of an accepted file.
GOOD = "good"
REFUSED = "refused"
NO_DATA = "no_data"
IN_REJECTED_FILE = "in_rejected_file"


def build_layout_columns() -> list[Column]:
    """Derive ``width`` and the 1-based mandatory and extra column positions from ``column_names``.

    The position of a missing mandatory column is null.
    """
    position_fn = "name -> nullifzero(int(array_position(column_names, name)))"
    extra_position_fn = (
        f"(name, at) -> if(array_contains({MANDATORY_ARRAY_EXPR}, name), NULL, at + 1)"
    )
    return [
        F.expr("size(column_names) AS width"),
        F.expr(f"transform({MANDATORY_ARRAY_EXPR}, {position_fn}) AS positions"),
        F.expr(
            f"array_compact(transform(column_names, {extra_position_fn})) AS extra_positions"
        ),
    ]


def _is_data_line() -> Column:
    return ~csv.is_blank("line_text") & (F.col("line_no") > F.col("header_line_no"))


def get_data_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the non-blank lines after ``header_line_no``, joined to their file's layout."""
    return join_lookup(lines, layouts, "file_path").filter(_is_data_line())


def split_lines(classified: DataFrame, lines: DataFrame) -> DataFrame:
    """Return accepted files' data lines with their layout and ``fields`` (null if badly quoted)."""
    layouts = manifest.accepted(classified).select(
        "file_path", "header_line_no", *build_layout_columns()
    )
    return get_data_lines(lines, layouts).withColumn(
        "fields", csv.split_record("line_text")
    )


def get_mandatory_field(name: str) -> Column:
    """Return the raw string value of a mandatory column from a split line."""
    return csv.field_at("fields", f"positions[{MANDATORY_COLUMNS.index(name)}]")


def cast_fields(tokenized: DataFrame, **overrides: Column) -> DataFrame:
    """Add the conformed columns and the rejection ``reason``, if any, to split lines.

    Values that are missing or fail to cast become null, so a malformed line keeps its valid fields.
    For ``bad_value`` lines, ``bad_column`` names the first column that fails to cast. ``overrides``
    maps column names to string expressions to cast in place of the line's own fields.
    """
    raw_columns = {
        f"{name}_text": overrides.get(name, get_mandatory_field(name))
        for name in MANDATORY_COLUMNS
    }
    extras = F.when(
        F.size("extra_positions") > 0, csv.join_fields("fields", "extra_positions")
    )
    typed_columns = {
        name: csv.safe_cast(f"{name}_text", dtype) for name, dtype in SALE_TYPES.items()
    }
    failure_cases = (
        f"WHEN {name} IS NULL AND {name}_text IS NOT NULL THEN '{name}'"
        for name in typed_columns
    )
    first_failure = F.expr(f"CASE {' '.join(failure_cases)} END")
    format_error = F.expr("""CASE WHEN fields IS NULL THEN 'bad_quoting'
                WHEN size(fields) < width THEN 'too_few_fields'
                WHEN size(fields) > width THEN 'too_many_fields' END""")
    return (
        tokenized.withColumns(
            {**raw_columns, "additional_columns": extras, "reason": format_error}
        )
        .withColumns(typed_columns)
        .withColumn("bad_column", F.when(F.isnull("reason"), first_failure))
        .withColumn("reason", F.nvl2("bad_column", F.lit("bad_value"), "reason"))
        .drop(*raw_columns)
    )


def line_outcome() -> Column:
    return F.nvl2("reason", F.lit(REFUSED), F.lit(GOOD)).alias("outcome")


def parse_lines(classified: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse the data lines of accepted files into sales; rejected lines keep their ``line_text``.

    Materialize the result before calling `select_valid_sales` or `select_rejected_lines`. Otherwise
    the ``outcome`` filter is pushed down below the parsing and repeats it for every column.
    """
    return cast_fields(split_lines(classified, lines)).select(
        *CONFORMED_COLUMNS,
        F.when(F.isnotnull("reason"), F.col("line_text")).alias("line_text"),
        "reason",
        "bad_column",
        line_outcome(),
    )


def route_lines(
    classified: DataFrame, lines: DataFrame, keep_text: bool = False
) -> DataFrame:
    """Parse lines like `parse_lines`, but return every line of every file with its ``outcome``.

    This is the only join on raw text during a load. Valid lines keep their text only if
    ``keep_text`` is set.
    """
    is_accepted = F.col("accepted")
    layouts = classified.select(
        "file_path",
        (F.col("status") == manifest.ACCEPTED).alias("accepted"),
        "header_line_no",
        *build_layout_columns(),
    )
    tokenized = (
        join_lookup(lines, layouts, "file_path")
        .withColumn("is_data", is_accepted & _is_data_line())
        .withColumn("fields", F.when(F.col("is_data"), csv.split_record("line_text")))
    )
    outcome = F.when(F.col("is_data"), line_outcome()).when(is_accepted, NO_DATA)
    return cast_fields(tokenized).select(
        *CONFORMED_COLUMNS,
        F.when(F.isnotnull("reason") | keep_text, F.col("line_text")).alias(
            "line_text"
        ),
        F.when(F.col("is_data"), F.col("reason")).alias("reason"),
        "bad_column",
        outcome.otherwise(IN_REJECTED_FILE).alias("outcome"),
    )


def select_valid_sales(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    return parsed.filter(F.col("outcome") == GOOD).select(
        *CONFORMED_COLUMNS, *extra_cols
    )


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("outcome") == REFUSED).select(*REJECT_COLUMNS)


def parse_sales_permissive(classified: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse every correctly quoted data line, flagging it as ``damaged`` if strict parsing fails."""
    well_quoted_lines = lines.filter(csv.is_well_quoted("line_text"))
    return parse_lines(classified, well_quoted_lines).select(
        *CONFORMED_COLUMNS, F.isnotnull("reason").alias("damaged")
    )


def extract_extra_values(classified: DataFrame, lines: DataFrame) -> DataFrame:
    """Unpivot the extra fields of valid lines into one row per field, with its header name."""
    layouts = (
        manifest.accepted(classified)
        .filter(F.size("extra_columns") > 0)
        .select("file_path", "header_line_no", "extra_columns", *build_layout_columns())
    )
    tokenized = get_data_lines(lines, layouts).withColumn(
        "fields", csv.split_record("line_text")
    )
    extras = F.when(
        F.isnull("reason"), F.arrays_zip("extra_positions", "extra_columns")
    )
    return (
        cast_fields(tokenized)
        .select(
            *SOURCE_LINE_KEY,
            "fields",
            F.inline(extras).alias("column_position", "column_name"),
        )
        .withColumn("column_value", csv.field_at("fields", "column_position"))
        .drop("fields")
    )


def infer_column_types(classified: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each accepted file.

    A value's compatible types form a bitmask; a column's mask is the bitwise AND over its values.
    """
    bits = {"int": 1, "bigint": 2, "double": 4, "date": 8}
    value = F.col("value")
    numeric_mask = (
        F.when(value.contains("."), bits["double"])
        .when(
            value.try_cast("int").isNotNull(),
            bits["int"] | bits["bigint"] | bits["double"],
        )
        .when(value.try_cast("bigint").isNotNull(), bits["bigint"] | bits["double"])
        .otherwise(bits["double"])
    )
    type_mask = (
        F.when(value.rlike(csv.NUMBER_PATTERN), numeric_mask)
        .when(csv.safe_cast("value", "date").isNotNull(), bits["date"])
        .otherwise(0)
    )
    complete_record = F.when(F.size("fields") == F.col("width"), F.col("fields"))
    column_stats = (
        split_lines(classified, lines)
        .select("file_path", F.posexplode(complete_record).alias("at", "value"))
        .filter(value != "")
        .groupBy("file_path", "at")
        .agg(F.count("*").alias("filled_values"), F.bit_and(type_mask).alias("types"))
    )
    candidate_types = [
        F.when(F.col("types").bitwiseAND(bit) > 0, name) for name, bit in bits.items()
    ]
    return (
        manifest.accepted(classified)
        .select("file_path", F.posexplode("column_names").alias("at", "column_name"))
        .join(column_stats, ["file_path", "at"], "left")
        .select(
            "file_path",
            (F.col("at") + 1).alias("column_position"),
            "column_name",
            F.zeroifnull("filled_values").alias("filled_values"),
            F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
        )
    )
