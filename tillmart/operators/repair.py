"""Recover sales from rejected files that can be repaired without imputing amounts.

The ``repairs`` column lists the repairs applied:

- ``suffix``: the file name ends in ``.csv`` in a different letter case;
- ``delimiter``: fields are delimited by semicolons, tabs or pipes;
- ``header_names``: mandatory column names differ in case, spacing or punctuation, or have a typo;
- ``repeated_column``: a mandatory column is duplicated, and the line has the same value in both;
- ``store_from_seller``: the store column is missing, so the seller's latest home store is used;
- ``seller_list``: such a line lists several sellers. They determine the store, and the seller
  stays null;
- ``customers_store``: the listed sellers work in different stores, one of which is the customer's
  majority store. That store and its listed seller are used. This is a heuristic and may be wrong.

Any inferred store may be wrong, since sellers cover shifts at other stores. A file that is missing
any other mandatory column, or has no header, stays rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions import csv, paths
from tillmart.operators import conform, manifest
from tillmart.operators.joins import join_lookup
from tillmart.operators.stores import find_home_stores
from tillmart.schemas import MANDATORY_COLUMNS
from tillmart.workspace import materialize

DELIMITERS = (",", ";", "\t", "|")
_CSV_SUFFIX_PATTERN = r"(?i)\.csv\z"
_ID_LIST_PATTERN = r"\A *\[[0-9, ]*\] *\z"


def _split_fields(line_column: str) -> Column:
    """Split a line into fields using the row's ``delimiter``."""
    delimiter = F.col("delimiter")
    return F.coalesce(
        *(F.when(delimiter == d, csv.split_record(line_column, d)) for d in DELIMITERS)
    )


def _normalize_column_name(name: Column) -> Column:
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", "")


def _correct_header_names(column_names: Column, normalized_names: Column) -> Column:
    """Correct header names by fuzzy matching them to the mandatory columns.

    ``normalized_names`` holds the same names after `_normalize_column_name`. A typo (edit distance
    up to 1 for a short name, 2 for a long one) is only assumed when the mandatory column has no
    exact or normalized match in the header.
    """
    mandatory_columns = F.lit(list(MANDATORY_COLUMNS))

    def correct_name(name: Column, index: Column) -> Column:
        def is_match(candidate: Column) -> Column:
            normalized_candidate = F.replace(candidate, F.lit("_"))
            is_present = F.array_contains(normalized_names, normalized_candidate)
            max_edits = (
                F.when(is_present, 0).when(F.length(candidate) > 8, 2).otherwise(1)
            )
            is_similar = (
                F.levenshtein(F.get(normalized_names, index), normalized_candidate)
                <= max_edits
            )
            return is_similar & ~F.array_contains(column_names, candidate)

        return F.coalesce(F.get(F.filter(mandatory_columns, is_match), 0), name)

    return F.transform(column_names, correct_name)


def repair_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's repaired layout, its ``repairs`` and any missing columns (``lacking``)."""
    column_names = F.col("column_names")
    mandatory_columns = F.lit(list(MANDATORY_COLUMNS))
    delimiter_candidates = [
        F.struct(
            F.size(csv.split_record("header_text", d)).alias("n"),
            F.lit(d).alias("delimiter"),
        )
        for d in DELIMITERS
    ]
    matched_columns = F.filter(
        column_names, lambda name: F.array_contains(mandatory_columns, name)
    )
    repairs = F.array(
        F.when(~paths.is_csv(), "suffix"),
        F.when(F.col("delimiter") != ",", "delimiter"),
        F.when(column_names != F.col("given_names"), "header_names"),
        F.when(matched_columns != F.array_distinct(matched_columns), "repeated_column"),
        F.when(~F.array_contains(column_names, "store_id"), "store_from_seller"),
    )
    parsed_headers = materialize(
        manifest.headers(lines.filter(F.col("file_path").rlike(_CSV_SUFFIX_PATTERN)))
        .withColumn("delimiter", F.greatest(*delimiter_candidates)["delimiter"])
        .withColumn("given_names", _split_fields("header_text"))
        .withColumn("bare_names", F.transform("given_names", _normalize_column_name))
        .withColumn(
            "column_names",
            _correct_header_names(F.col("given_names"), F.col("bare_names")),
        )
    )
    missing_columns = F.array_remove(
        F.array_except(mandatory_columns, column_names), "store_id"
    )
    return parsed_headers.select(
        "file_path",
        missing_columns.alias("lacking"),
        "header_line_no",
        "delimiter",
        column_names,
        F.array_compact(repairs).alias("repairs"),
        *conform.build_layout_columns(),
    )


def find_unrepairable_files(rejected_files: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the rejected files that `repair_layouts` can't repair, each with a ``reason``."""
    missing_columns = F.col("lacking")
    reason = (
        F.when(~F.col("file_path").rlike(_CSV_SUFFIX_PATTERN), "not_a_csv_file")
        .when(missing_columns.isNull(), "empty")
        .when(F.size(missing_columns) == len(MANDATORY_COLUMNS) - 1, "no_header")
        .when(
            F.size(missing_columns) > 0,
            F.concat(F.lit("lacks "), F.array_join(missing_columns, ",")),
        )
    )
    rejected_layouts = rejected_files.select("file_path").join(
        layouts, "file_path", "left"
    )
    return rejected_layouts.select("file_path", reason.alias("reason")).dropna()


def is_store_inferred() -> Column:
    """Return whether a `repair_lines` row's store was inferred rather than read from the file."""
    return F.col("repairs").contains("store_from_seller")


def get_latest_home_stores(sales_history: DataFrame) -> DataFrame:
    """Return each seller's latest monthly home store, ignoring sales dated after they landed."""
    valid_sales = sales_history.filter("sales_date <= date(landed_at)")
    return (
        find_home_stores(valid_sales.dropna(subset=["store_id", "sales_person_id"]))
        .groupBy("sales_person_id")
        .agg(F.max_by("home_store_id", "sales_month").alias("home_store_id"))
    )


def _majority_value(column: str) -> Column:
    """Return the value with more than half of a group's total ``count``, or null if none."""
    return F.expr(f"if(2 * max(count) > sum(count), max_by({column}, count), NULL)")


def get_majority_stores(sales_history: DataFrame) -> DataFrame:
    """Return the store where each ``buyer`` made more than half of their purchases, if any."""
    return (
        sales_history.groupBy(F.col("customer_id").alias("buyer"), "store_id")
        .count()
        .groupBy("buyer")
        .agg(_majority_value("store_id").alias("usual_store"))
    )


def _infer_stores(inference_keys: DataFrame, sales_history: DataFrame) -> DataFrame:
    """Infer the store for each ``clue``, a composite key of ``sellers`` and ``buyer``.

    ``sellers_store`` is the majority home store among the known sellers listed. Without a majority,
    ``buyers_store`` is the buyer's majority store if a listed seller works there, and
    ``buyers_seller`` is that seller if exactly one does.
    """
    seller_ids_expr = (
        "explode(array_distinct(regexp_extract_all(sellers, '-?[0-9]+', 0))) AS id"
    )
    majority_store_filter = "FILTER (WHERE home_store_id = usual_store)"
    return (
        inference_keys.distinct()
        .selectExpr("clue", "buyer", seller_ids_expr)
        .withColumn("sales_person_id", F.col("id").try_cast("bigint"))
        .join(get_latest_home_stores(sales_history), "sales_person_id")
        .groupBy("clue", "buyer", "home_store_id")
        .agg(F.count("*").alias("count"), F.min("sales_person_id").alias("seller"))
        .join(get_majority_stores(sales_history), "buyer", "left")
        .groupBy("clue")
        .agg(
            _majority_value("home_store_id").alias("sellers_store"),
            F.expr(f"max(home_store_id) {majority_store_filter} AS store"),
            F.expr(
                f"max(if(count = 1, seller, NULL)) {majority_store_filter} AS seller"
            ),
        )
        .selectExpr(
            "clue",
            "sellers_store",
            "if(sellers_store IS NULL, store, NULL) AS buyers_store",
            "if(sellers_store IS NULL, seller, NULL) AS buyers_seller",
        )
    )


def repair_lines(
    rejected_lines: DataFrame, layouts: DataFrame, sales_history: DataFrame
) -> DataFrame:
    """Parse data lines of repairable files into the `conform.parse_lines` schema plus ``repairs``.

    In addition to the standard reasons, a line can be rejected for ``conflicting_values`` or
    ``unknown_store``.
    """
    is_store_missing = F.array_contains("repairs", "store_from_seller")
    raw_seller = conform.get_mandatory_field("sales_person_id")
    split_lines = materialize(
        conform.get_data_lines(rejected_lines, layouts.filter("size(lacking) = 0"))
        .withColumn("fields", _split_fields("line_text"))
        .withColumn("sellers", F.when(is_store_missing, raw_seller))
        .withColumn(
            "buyer", conform.get_mandatory_field("customer_id").try_cast("bigint")
        )
        .withColumn(
            "clue", F.when(is_store_missing, F.to_json(F.struct("sellers", "buyer")))
        )
    )
    inference_keys = split_lines.dropna(subset="sellers").select(
        "clue", "sellers", "buyer"
    )
    is_seller_list = F.col("sellers").rlike(_ID_LIST_PATTERN)
    single_seller = F.nullif(
        F.regexp_extract("sellers", r"\[ *([0-9]+) *\]", 1), F.lit("")
    )
    resolved_seller = F.coalesce(single_seller, F.col("buyers_seller").cast("string"))
    inferred_store = F.coalesce("sellers_store", "buyers_store").cast("string")
    typed_lines = conform.cast_fields(
        join_lookup(
            split_lines,
            materialize(_infer_stores(inference_keys, sales_history)),
            "clue",
            "left",
        ),
        store_id=F.coalesce(conform.get_mandatory_field("store_id"), inferred_store),
        sales_person_id=F.when(is_seller_list, resolved_seller).otherwise(raw_seller),
    )
    line_repairs = (
        F.when(is_seller_list, "seller_list"),
        F.when(F.isnotnull("buyers_store"), "customers_store"),
    )
    has_conflicting_values = F.expr(
        """array_contains(repairs, 'repeated_column') AND array_contains(
            transform(column_names, (name, at) -> NOT array_contains(extra_positions, at + 1)
                AND get(fields, at) != get(fields, int(array_position(column_names, name)) - 1)),
            true)"""
    )
    reason = F.coalesce(
        "reason",
        F.when(has_conflicting_values, "conflicting_values"),
        F.when(is_store_missing & F.isnull("store_id"), "unknown_store"),
    )
    return typed_lines.withColumn("reason", reason).select(
        *conform.CONFORMED_COLUMNS,
        F.when(F.isnotnull("reason"), F.col("line_text")).alias("line_text"),
        "reason",
        "bad_column",
        conform.line_outcome(),
        F.concat_ws(",", "repairs", *line_repairs).alias("repairs"),
    )
