"""Tests for tables derived from loads: incentives, month/store partitions and file withdrawals."""

import pytest

from tests.builders import (
    HEADER,
    make_csv_line,
    rows,
    make_sale,
    get_visible_parquet_mtimes,
)
from tillmart.errors import MissingLineageError
from tillmart.operators.marts import ROW_MARTS
from tillmart.plans import loads
from tillmart.sinks.totals import IncrementalTotalsTable


def test_incentive_mart_updates_incrementally_without_double_counting(
    spark, tables, output
):
    history = [
        make_sale("100.00", day="2025-04-01", seller=1),
        make_sale("90.00", day="2025-04-01", seller=2),
    ]
    files = {"a.csv": [HEADER, make_csv_line("-20", seller=1)]}
    columns = (
        "sales_person_id",
        "total_sales",
        "incentive",
        "landed_rows",
        "incentive_before",
    )
    incentives_df = loads.files_to_incentive_mart(spark, tables(history, files), output)
    assert rows(incentives_df, *columns) == [
        (1, "80.00", "0.00", 1, "1.00"),
        (2, "90.00", "0.90", 0, "0.00"),
    ]

    # Omit historical sales from the input so that a full rebuild would fail the assertion.
    next_tables_dir = tables(
        [], files | {"b.csv": [HEADER, make_csv_line("200", seller=3)]}
    )
    assert rows(
        loads.files_to_incentive_mart(spark, next_tables_dir, output), *columns
    ) == [
        (1, "80.00", "0.00", 1, "1.00"),
        (2, "90.00", "0.00", 0, "0.00"),
        (3, "200.00", "2.00", 1, None),
    ]


def test_incremental_export_writes_only_affected_partitions(spark, tables, output):
    files = {
        "a.csv": [
            HEADER,
            make_csv_line("1", seller=2),
            make_csv_line("2").replace("2025-04-10", ""),
        ]
    }
    loads.files_to_partitioned_export(spark, tables(files=files), output)
    mtimes_before = get_visible_parquet_mtimes(f"{output}/marts/sales_team_by_month")

    files["b.csv"] = [HEADER, make_csv_line("3", store=2)]
    export_df = loads.files_to_partitioned_export(spark, tables(files=files), output)
    assert rows(export_df, "total_cost", "sales_person_name", "sales_month") == [
        ("1.00", ' Jo, Jr O"Hare\n', "2025-04"),
        ("2.00", "Sam Head", None),
        ("3.00", "Sam Head", "2025-04"),
    ]
    changed_files = (
        get_visible_parquet_mtimes(f"{output}/marts/sales_team_by_month").items()
        ^ mtimes_before.items()
    )
    assert [path.rpartition("/")[0] for path, _ in changed_files] == [
        "sales_month=2025-04/store_id=2"
    ]


def test_withdrawal_rolls_back_files_from_all_tables(
    spark, tables, tmp_path, monkeypatch
):
    def collect_output_tables(output_dir: str) -> list:
        mart_dfs = [
            spark.read.parquet(f"{output_dir}/marts/{name}").drop("snapshot_ms")
            for name in ROW_MARTS
        ]
        rollup_dfs = [
            job(spark, output_dir)
            for job in (loads.roll_up_customer_months, loads.roll_up_seller_months)
        ]
        return [rows(df) for df in mart_dfs + rollup_dfs]

    retained_files = {
        "a/till.csv": [
            HEADER,
            make_csv_line("5"),
            make_csv_line("", customer=2, seller=2),
        ]
    }
    may_sale_line = make_csv_line("1", customer=3).replace("2025-04", "2025-05")
    erroneous_files = {
        "b/till.csv": [
            HEADER,
            make_csv_line("5"),
            make_csv_line("70", customer=2, seller=2),
            may_sale_line,
        ]
    }
    expected_dir = str(tmp_path / "right")
    actual_dir = str(tmp_path / "wrong")
    loads.daily_sales_load(
        spark, tables(files=retained_files), expected_dir, trace_files=True
    )
    loads.daily_sales_load(
        spark,
        tables(files=retained_files | erroneous_files),
        actual_dir,
        trace_files=True,
    )
    assert collect_output_tables(actual_dir) != (
        expected := collect_output_tables(expected_dir)
    )

    def raise_storage_error(*args):
        raise OSError("storage is down")

    paths_to_withdraw = ["b/till.csv", "till.csv", "never loaded.csv"]
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(IncrementalTotalsTable, "merge", raise_storage_error)
        loads.withdraw_files(spark, actual_dir, paths_to_withdraw)
    assert rows(loads.withdraw_files(spark, actual_dir, paths_to_withdraw)) == [
        (1, "2025-04", 2, 1, "10.00", "5.00"),
        (2, "2025-04", 2, 1, "70.00", None),
        (3, "2025-05", 1, 0, "1.00", None),
    ]
    mtimes_before = get_visible_parquet_mtimes(actual_dir)
    loads.withdraw_files(spark, actual_dir, paths_to_withdraw)
    assert (
        collect_output_tables(actual_dir),
        get_visible_parquet_mtimes(actual_dir),
    ) == (expected, mtimes_before)


def test_withdrawal_requires_source_file_lineage(spark, tables, output):
    loads.daily_sales_load(
        spark, tables(files={"a.csv": [HEADER, make_csv_line()]}), output
    )
    with pytest.raises(MissingLineageError):
        loads.withdraw_files(spark, output, ["a.csv"])
