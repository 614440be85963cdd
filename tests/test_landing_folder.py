"""Tests for listing, reading and moving landing files on disk. The malformed files are synthetic."""

import codecs
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest

from tests.builders import HEADER, make_csv_line, rows, write_text_files
from tillmart.plans import loads
from tillmart.plans.landing import scan_landing_folder
from tillmart.sources import file_tasks
from tillmart.sources.landing import LandingFolder
from tillmart.sources.tree import FileTree

CONTENTS = {
    "sales_data/a/till.csv": f"{HEADER}\r\n{make_csv_line('1')}\r\n".encode(),
    "sales_data/b/till.csv": codecs.BOM_UTF8
    + f"{HEADER}\n{make_csv_line('2')}".encode(),
    "sales_data/_50% l'été.bin": b"\r\n\xff\x00",
    "empty.csv": b"",
}


def write_landing_files(folder: Path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def list_relative_paths(folder: str) -> list[str]:
    return sorted(
        str(path.relative_to(folder))
        for path in Path(folder).rglob("*")
        if path.is_file()
    )


def test_scan_reports_every_file_regardless_of_name_or_size(spark, tmp_path, output):
    files = {
        "_SUCCESS": [],
        "a/.hidden.csv": [HEADER, make_csv_line("1")],
        "a/b=1/_50% [off] *: l'été.csv": [
            HEADER,
            make_csv_line("2"),
            make_csv_line("3"),
            "end of file",
        ],
        "a/empty.csv": [],
    }
    report = scan_landing_folder(
        spark, write_text_files(tmp_path / "in 100%", files), output
    )
    assert rows(report.drop("size_bytes")) == [
        ("_SUCCESS", "bad_suffix", 0, 0, "0.00"),
        ("a/.hidden.csv", "accepted", 1, 0, "1.00"),
        ("a/b=1/_50% [off] *: l'été.csv", "accepted", 2, 1, "5.00"),
        ("a/empty.csv", "empty", 0, 0, "0.00"),
    ]
    assert spark.read.parquet(f"{output}/conformed_sales/outcome=good").count() == 3


@pytest.mark.parametrize("range_bytes", [1, 7, 1000])
def test_lines_and_line_numbers_are_independent_of_byte_range_size(
    spark, tmp_path, range_bytes
):
    lines = ["first", "", "", "чай и сахар", "x" * 30, "last"]
    (tmp_path / "lf.csv").write_bytes("\n".join(lines).encode() + b"\n")
    (tmp_path / "crlf.csv").write_bytes("\r\n".join(lines).encode())
    landing_folder = LandingFolder(spark, str(tmp_path), range_bytes)
    assert rows(landing_folder.lines(landing_folder.listing())) == [
        (name, *numbered_line)
        for name in ("crlf.csv", "lf.csv")
        for numbered_line in enumerate(lines, 1)
    ]


def test_empty_folder_yields_empty_report(spark, tmp_path):
    assert scan_landing_folder(spark, str(tmp_path)).isEmpty()


def test_large_folder_listing_is_paginated(tmp_path):
    write_landing_files(tmp_path, {f"{index}.csv": b"" for index in range(25)})
    pages = file_tasks.list_folders(
        tmp_path.as_uri(), [pa.record_batch({"file_path": [""]})], 10
    )
    assert [len(page) for page in pages] == [10, 10, 5]


def test_file_moves_preserve_bytes_and_resume_after_failure(
    spark, tables, tmp_path, output, monkeypatch
):
    folder = tables()
    source_dir = write_landing_files(tmp_path / "in", CONTENTS)
    original_move = FileTree.move

    def move_one_then_fail(tree, files, to):
        original_move(tree, files.limit(1), to)
        raise OSError("storage is down")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(FileTree, "move", move_one_then_fail)
        loads.source_folder_load(spark, folder, source_dir, output)
    assert len(list_relative_paths(source_dir)) == 3

    report = loads.source_folder_load(spark, folder, source_dir, output)
    assert rows(report, "stored_path", "status", "published_total") == [
        ("sales_data_error/_50% l'été.bin", "bad_suffix", "0.00"),
        ("sales_data_error/empty.csv", "empty", "0.00"),
        ("sales_data_processed/a/till.csv", "accepted", "1.00"),
        ("sales_data_processed/b/till.csv", "accepted", "2.00"),
    ]
    for row in report.collect():
        content = CONTENTS[row.file_path]
        assert Path(output, row.stored_path).read_bytes() == content
        assert (row.stored_bytes, row.stored_sha256) == (
            len(content),
            sha256(content).hexdigest(),
        )
    assert list_relative_paths(source_dir) == []

    write_text_files(
        Path(source_dir), {"sales_data/a/till.csv": [HEADER, make_csv_line("3")]}
    )
    rerun_report = loads.source_folder_load(spark, folder, source_dir, output)
    assert (
        len(
            {
                Path(output, path).read_bytes()
                for (path,) in rows(rerun_report, "stored_path")
            }
        )
        == 5
    )
    mart = spark.read.parquet(f"{output}/marts/sales_data_mart")
    assert rows(mart, "total_cost") == [("1.00",), ("2.00",), ("3.00",)]


def test_single_mart_load_leaves_accepted_files_for_other_mart(
    spark, tables, tmp_path, output
):
    folder = tables()
    source_dir = write_landing_files(tmp_path / "in", CONTENTS)
    customer_mart = loads.files_to_customer_mart(
        spark, folder, output, source_dir=source_dir
    )
    assert rows(customer_mart, "total_cost") == [("1.00",), ("2.00",)]
    assert list_relative_paths(source_dir) == [
        "sales_data/a/till.csv",
        "sales_data/b/till.csv",
    ]
    sales_team_mart = loads.files_to_sales_team_mart(
        spark, folder, output, source_dir=source_dir, skip_bom=False
    )
    assert rows(sales_team_mart, "total_cost") == [("1.00",)]
    with pytest.raises(ValueError, match="needs an output_dir"):
        loads.files_to_customer_mart(spark, folder, source_dir=source_dir)
