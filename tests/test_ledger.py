"""Tests for opening and closing ledger runs and archiving files by ledger status."""

import pytest

from tests.builders import (
    HEADER,
    make_ledger_entry,
    make_csv_line,
    rows,
    get_parquet_mtimes,
)
from tillmart.errors import NoAcceptedFilesError
from tillmart.jobs.load import Locations
from tillmart.operators.ledger import LEDGER_COLUMNS
from tillmart.plans import ledger
from tillmart.sinks.ledger import RunLedger
from tillmart.sinks.shelf import FileShelf
from tillmart.sources.tables import TableReader

FILES = {
    "sales_data/a/l'été.csv": [HEADER, make_csv_line("1"), ""],
    "sales_data/b/l'été.csv": [HEADER],
    "sales_data/new.csv": [HEADER],
    "sales_data/empty.csv": [],
}
LEDGER = [
    make_ledger_entry(5, "l'été.csv", "A"),
    make_ledger_entry(7, "l'été.csv", "I"),
    make_ledger_entry(9, "empty.csv", "I"),
]


def test_open_run_adds_one_sequential_entry_per_accepted_file_idempotently(
    spark, tables, output
):
    folder = tables(files=FILES, ledger=LEDGER)
    ledger.ledger_open_run(spark, folder, output)
    new_entries = ledger.ledger_open_run(spark, folder, output)

    opened_at = "2025-06-02 02:00:00"
    assert rows(new_entries.drop("id")) == [
        ("sales_data/a/l'été.csv", "l'été.csv", "l'été.csv", opened_at, None, "A"),
        ("sales_data/b/l'été.csv", "l'été.csv", "l'été.csv", opened_at, None, "A"),
        ("sales_data/new.csv", "new.csv", "new.csv", opened_at, None, "A"),
    ]
    assert rows(new_entries, "id") == [(10,), (11,), (12,)]
    stored_entries = rows(
        RunLedger(spark, Locations.under(output).ledger).rows(), *LEDGER_COLUMNS
    )
    assert stored_entries == rows(TableReader(spark, folder).ledger) + rows(
        new_entries, *LEDGER_COLUMNS
    )


def test_open_run_raises_without_accepted_files(spark, tables, output):
    with pytest.raises(NoAcceptedFilesError):
        ledger.ledger_open_run(
            spark, tables(files={"a.csv": ["id"]}, ledger=LEDGER), output
        )
    assert RunLedger(spark, Locations.under(output).ledger).rows().count() == len(
        LEDGER
    )


def test_finalize_run_archives_only_loaded_files_and_is_idempotent(
    spark, tables, output
):
    folder = tables(files=FILES, ledger=LEDGER)
    first_result = rows(ledger.finalize_run(spark, folder, output))
    mtimes_before = get_parquet_mtimes(output)
    assert rows(ledger.finalize_run(spark, folder, output)) == first_result
    assert get_parquet_mtimes(output) == mtimes_before
    archive = FileShelf.archive(spark, Locations.under(output).processed)
    assert rows(archive.contents(), "stored_path", "line_no", "line_text") == [
        ("sales_data_processed/a/l'été.csv", 1, HEADER),
        ("sales_data_processed/a/l'été.csv", 2, make_csv_line("1")),
        ("sales_data_processed/a/l'été.csv", 3, ""),
        ("sales_data_processed/b/l'été.csv", 1, HEADER),
        ("sales_data_processed/new.csv", 1, HEADER),
    ]


def test_second_archive_run_moves_remaining_done_files(spark, tables, output):
    folder = tables(files=FILES, ledger=LEDGER)
    first_report = ledger.archive_done_files(
        spark, folder, output, file_name="empty.csv"
    )
    assert rows(first_report.filter("moved"), "file_path") == [
        ("sales_data/empty.csv",)
    ]
    assert rows(
        ledger.archive_done_files(spark, folder, output), "current_path", "line_count"
    ) == [
        ("sales_data/new.csv", 1),
        ("sales_data_processed/a/l'été.csv", 3),
        ("sales_data_processed/b/l'été.csv", 1),
        ("sales_data_processed/empty.csv", 0),
    ]


def test_warns_only_when_in_flight_file_is_in_landing(spark, tables, caplog):
    ledger.ledger_in_flight_files(
        spark, tables(files=FILES, ledger=[make_ledger_entry(1, "gone.csv", "A")])
    )
    assert "the last run failed" not in caplog.text
    ledger.ledger_in_flight_files(spark, tables(files=FILES, ledger=LEDGER))
    assert "the last run failed" in caplog.text
