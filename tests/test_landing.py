"""Tests for validating, conforming, quarantining and repairing landing files.

The malformed files are synthetic test data.
"""

import pytest
from pyspark.sql import functions as F

from tests import odd_chain
from tests.builders import HEADER, make_csv_line, rows, make_sale
from tests.compare import assert_same_rows
from tillmart.errors import NoInputFilesError
from tillmart.operators import conform, deliveries, repair
from tillmart.operators.enrich import SALE_JOIN_KEYS
from tillmart.plans import landing, landing_sql
from tillmart.sources.tables import TableReader
from tillmart.workspace import materialize


def test_first_failed_check_determines_file_status(spark, odd_tables):
    results_by_path = {
        path.removeprefix("sales_data/"): tuple(result)
        for path, *result in rows(landing.classify_landing_files(spark, odd_tables))
    }
    assert (
        results_by_path["upper.CSV"]
        == results_by_path["a/_SUCCESS"]
        == ("bad_suffix", None, None)
    )
    assert (
        results_by_path["zero.csv"]
        == results_by_path["blank.csv"]
        == ("empty", None, None)
    )
    assert results_by_path["twice.csv"] == ("missing_columns", "price", "")
    assert results_by_path["case.csv"] == (
        "missing_columns",
        "customer_id",
        "Customer_ID",
    )
    assert results_by_path["bad quote.csv"] == ("missing_columns", HEADER, "")
    assert (
        results_by_path["header only.csv"]
        == results_by_path["reordered.csv"]
        == ("accepted", "", "")
    )
    assert results_by_path["extras.csv"] == (
        "accepted",
        "",
        "mode,note, free text,mode",
    )
    assert "" not in results_by_path


def test_maps_fields_by_file_header_and_stores_rejected_lines(spark, tables, output):
    files = {
        "a.csv": [
            HEADER,
            make_csv_line("1.5", customer=2),
            make_csv_line("x"),
            make_csv_line() + ",",
            '"',
            "1",
        ],
        "b.csv": [
            "till,total_cost,quantity,price,sales_person_id,sales_date,product_name,store_id,"
            "customer_id,coupon",
            '07,3,1,3,1,2025-04-10,tea,1,4,"a,b"',
            ",4,1,4,1,2025-04-10,tea,1,,",
        ],
    }
    conformed = landing.conform_sales_files(spark, tables(files=files), output)
    assert rows(conformed, "total_cost", "customer_id", "additional_columns") == [
        ("1.50", 2, None),
        ("3.00", 4, "07,a,b"),
        ("4.00", None, ""),
    ]
    rejected = spark.read.parquet(f"{output}/conformed_sales/outcome=refused")
    assert rows(rejected, "file_path", "line_no", "reason", "bad_column") == [
        ("a.csv", 3, "bad_value", "total_cost"),
        ("a.csv", 4, "too_many_fields", None),
        ("a.csv", 5, "bad_quoting", None),
        ("a.csv", 6, "too_few_fields", None),
    ]


def test_unlisted_files_yield_empty_result_with_expected_schema(spark, tables):
    folder = tables(
        landing_lines=[
            ("unlisted.csv", 1, HEADER),
            ("unlisted.csv", 2, make_csv_line()),
        ]
    )
    conformed = landing.conform_sales_files(spark, folder)
    assert conformed.isEmpty()
    assert_same_rows(conformed, folder, landing_sql.CONFORMED_SALES)


@pytest.mark.parametrize(
    "files", [{}, {"sales_data/": []}, {"sales_data/notes.txt": ["x"]}]
)
def test_manifest_raises_without_csv_files(spark, tables, files):
    with pytest.raises(NoInputFilesError):
        landing.landing_manifest(spark, tables(files=files))


def test_finds_multiline_records_and_duplicate_files_across_blocks(spark, odd_tables):
    reader = TableReader(spark, odd_tables)
    records = deliveries.find_multiline_records(
        reader.listing, reader.lines, block_lines=1
    )
    assert_same_rows(records, odd_tables, landing_sql.MULTILINE_RECORDS)
    duplicates = deliveries.find_duplicate_files(
        reader.listing, reader.lines, block_lines=2
    )
    assert rows(duplicates) == [
        ("elsewhere.csv", "sales_data/header only.csv", 1, False),
        ("sales_data/b/plain.csv", "sales_data/a/plain.csv", 5, True),
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (landing.conform_sales_files_lenient, landing_sql.PERMISSIVE_SALES),
        (landing.rejoin_multiline_records, landing_sql.MULTILINE_RECORDS),
        (landing.duplicate_file_deliveries, landing_sql.DUPLICATE_FILES),
    ],
    ids=["sales", "records", "copies"],
)
def test_handles_non_contiguous_line_numbers(spark, tables, job, sql):
    renumbered_lines = [
        (path, (index - 2) * 40_000 + offset, text)
        for offset, (path, lines) in enumerate(odd_chain.FILES.items())
        for index, text in enumerate(lines)
    ]
    folder = tables(files=odd_chain.FILES, landing_lines=renumbered_lines)
    assert_same_rows(job(spark, folder), folder, sql)


def test_quarantine_is_lossless_and_idempotent(spark, odd_tables, output):
    landing.quarantine_rejected_files(spark, odd_tables, output)
    quarantined = landing.quarantine_rejected_files(spark, odd_tables, output)
    rebuilt_files = {}
    for path, line_no, text in rows(quarantined, "file_path", "line_no", "line_text"):
        rebuilt_files.setdefault(path, []).extend([text] if line_no else [])
    assert len(rebuilt_files) == 9
    assert rebuilt_files.items() <= odd_chain.FILES.items()


def test_repair_loads_recoverable_rows_and_reports_applied_repairs(
    spark, tables, output
):
    header_without_store = HEADER.replace("store_id,", "")
    files = {
        "fine.csv": [HEADER, make_csv_line("0")],
        "upper.CSV": [HEADER, make_csv_line("1")],
        "semicolons.csv": [
            HEADER.replace(",", ";"),
            make_csv_line("2").replace(",", ";"),
        ],
        "spelling.csv": [
            HEADER.replace("customer_id", " Custmer ID"),
            make_csv_line("3"),
        ],
        "twice.csv": [
            f"{HEADER},price",
            make_csv_line("4") + ",10.00",
            make_csv_line("0") + ",11.00",
        ],
        "no store.csv": [
            header_without_store,
            "1,tea,2025-04-10,2,10.00,1,5",
            '1,tea,2025-04-10,"[2, 3]",10.00,1,6',
            "1,tea,2025-04-10,7,10.00,1,0",
            '2,tea,2025-04-10,"[3, 4]",10.00,1,7',
            '3,tea,2025-04-10,"[3, 4]",10.00,1,0',
        ],
        "no total.csv": [
            HEADER.removesuffix(",total_cost"),
            "1,1,tea,2025-04-10,1,10.00,1",
        ],
        "no header.csv": [make_csv_line("0"), make_csv_line("0")],
        "empty.csv": [],
        "notes.txt": [HEADER, make_csv_line("0")],
    }
    historical_sales = [
        make_sale(seller=2, store=1, day="2025-01-05", landed="2025-01-06"),
        make_sale(seller=2, store=3, day="2025-02-05", landed="2025-02-06"),
        make_sale(seller=2, store=2, day="2042-01-01", landed="2025-02-06"),
        make_sale(seller=3, store=3, day="2025-02-05", landed="2025-02-06"),
        make_sale(seller=4, store=2, day="2025-02-05", landed="2025-02-06", customer=2),
    ]
    folder = tables(historical_sales, files)
    report = landing.repair_quarantined_files(spark, folder, output)
    assert rows(
        report.filter("reason IS NULL"),
        "total_cost",
        *SALE_JOIN_KEYS,
        "repairs",
        "outcome",
    ) == [
        ("1.00", 1, 1, 1, "suffix", "loaded"),
        ("2.00", 1, 1, 1, "delimiter", "loaded"),
        ("3.00", 1, 1, 1, "header_names", "loaded"),
        ("4.00", 1, 1, 1, "repeated_column", "loaded"),
        ("5.00", 1, 3, 2, "store_from_seller", "guessed"),
        ("6.00", 1, 3, None, "store_from_seller,seller_list", "guessed"),
        ("7.00", 2, 2, 4, "store_from_seller,seller_list,customers_store", "guessed"),
    ]
    assert rows(report.dropna(subset="reason"), "file_path", "outcome", "reason") == [
        ("empty.csv", "not_repaired", "empty"),
        ("no header.csv", "not_repaired", "no_header"),
        ("no store.csv", "refused", "unknown_store"),
        ("no store.csv", "refused", "unknown_store"),
        ("no total.csv", "not_repaired", "lacks total_cost"),
        ("notes.txt", "not_repaired", "not_a_csv_file"),
        ("twice.csv", "refused", "conflicting_values"),
    ]

    report = landing.repair_quarantined_files(spark, folder, output, load_guesses=True)
    assert rows(report.filter("outcome = 'unmatched'"), "total_cost") == [("6.00",)]
    for mart in ("customer_data_mart", "sales_data_mart"):
        stored_amounts = rows(
            spark.read.parquet(f"{output}/marts/{mart}"), "total_cost"
        )
        assert stored_amounts == [(f"{amount}.00",) for amount in (1, 2, 3, 4, 5, 7)]


def test_store_imputation_reaches_90_percent_coverage_and_accuracy(spark, data_dir):
    reader = TableReader(spark, str(data_dir / "sf0.01"))
    ground_truth = landing.conform_sales_files(spark, reader.folder).dropna(
        subset=list(SALE_JOIN_KEYS)
    )
    text = F.format_string(
        "%d,tea,2025-04-10,%d,1,1,1", "customer_id", "sales_person_id"
    )
    header = F.lit(HEADER.replace("store_id,", ""))
    lines = ground_truth.select("file_path", "line_no", text.alias("line_text")).union(
        ground_truth.select("file_path", F.lit(0), header).distinct()
    )
    imputed = materialize(
        repair.repair_lines(lines, repair.repair_layouts(lines), reader.sales)
    )
    imputed = conform.select_valid_sales(imputed).selectExpr(
        "file_path", "line_no", "store_id AS guess"
    )
    comparison = ground_truth.join(imputed, ["file_path", "line_no"], "left")
    coverage, accuracy = comparison.selectExpr(
        "count(guess) / count(*)", "avg(int(guess = store_id))"
    ).first()
    assert coverage >= 0.9 and accuracy >= 0.9
