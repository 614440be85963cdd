"""Tests for the marts: hand-calculated results, storage layout and rerun behavior."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests.builders import (
    UNKNOWN_ID,
    rows,
    make_sale,
    get_parquet_mtimes,
    get_visible_parquet_mtimes,
)
from tests.compare import assert_same_rows
from tillmart.jobs.parking import ParkingLoad
from tillmart.operators import audits
from tillmart.operators import marts as operators
from tillmart.plans import marts, marts_sql, reports
from tillmart.sinks.partitioned import PartitionedMart
from tillmart.sinks.snapshots import SnapshotStore
from tillmart.sources.tables import TableReader
from tillmart.sources.tree import FileTree

HISTORICAL_SALES = [
    make_sale("1.00", day="2025-01-05"),
    make_sale("2.00", day="2025-02-05", store=2),
    make_sale("3.00", day=None),
]
LATE_ARRIVING_SALES = [
    make_sale("4.00", day="2025-02-06", store=2, landed="2025-02-15")
] * 2


def test_monthly_totals_are_exact_and_overwritten_on_rerun(spark, tables, output):
    folder = tables(
        [make_sale("0.10")] * 3
        + [make_sale("-0.05"), make_sale(None, customer=4), make_sale("7.00", day=None)]
        + [
            make_sale(customer=UNKNOWN_ID),
            make_sale(store=None),
            make_sale(seller=UNKNOWN_ID),
        ]
    )
    marts.customer_monthly_mart(spark, folder, output)
    mart = marts.customer_monthly_mart(spark, folder, output)
    assert rows(
        mart, "customer_id", "sales_date_month", "full_name", "total_sales"
    ) == [
        (1, None, "Walk In", "7.00"),
        (1, "2025-02", "Walk In", "0.25"),
        (4, "2025-02", None, None),
    ]


def test_write_error_fails_job(spark, tables, output):
    Path(output).write_text("a file where the folder should be")
    with pytest.raises(Py4JJavaError):
        marts.customer_monthly_mart(spark, tables(HISTORICAL_SALES), output)


def test_incentive_pays_all_tied_sellers_and_rounds_half_away_from_zero(spark, tables):
    folder = tables(
        [
            make_sale("100.50", seller=1),
            make_sale("100.50", seller=2),
            make_sale("100.49", seller=3),
        ]
        + [
            make_sale("-0.50", store=2, seller=1),
            make_sale(None, store=2, seller=2),
            make_sale(None, store=3),
        ]
    )
    columns = ("store_id", "sales_person_id", "incentive")
    assert rows(marts.sales_team_incentive_mart(spark, folder), *columns) == [
        (1, 1, "1.01"),
        (1, 2, "1.01"),
        (1, 3, "0.00"),
        (2, 1, "-0.01"),
        (2, 2, "0.00"),
        (3, 1, "0.00"),
    ]
    top_three_mart = marts.sales_team_incentive_mart(
        spark, folder, rate=Decimal("0.025"), winning_ranks=3
    )
    assert rows(top_three_mart.filter("store_id = 1"), "incentive") == [("2.51",)] * 3


def test_sale_arriving_at_payroll_cutoff_restates_incentive(spark, tables):
    on_time_sale = make_sale("100.00", seller=1, landed="2025-03-02 23:59:59")
    folder = tables([on_time_sale, make_sale("200.00", seller=2, landed="2025-03-03")])
    corrections = marts.incentive_restatement(spark, folder)
    assert rows(corrections, "sales_person_id", "adjustment") == [
        (1, "-1.00"),
        (2, "2.00"),
    ]
    assert marts.incentive_restatement(spark, folder, closing_day=4).isEmpty()


def test_reconciliation_detects_missing_mart_rows(spark, tables):
    reader = TableReader(spark, tables([*HISTORICAL_SALES, make_sale(customer=None)]))
    reconciliation = audits.reconcile(
        audits.compute_source_totals(reader.sales, reader.dimensions),
        operators.customer_monthly(reader.sales, reader.dimensions).filter(
            "total_sales != 1"
        ),
        operators.aggregate_seller_monthly(reader.sales, reader.dimensions),
    )
    assert dict(rows(reconciliation, "sales_month", "balanced")) == {
        None: True,
        "2025-01": False,
        "2025-02": True,
    }


def test_statement_overwrites_mart_and_reads_only_target_month(spark, tables, output):
    marts.sales_team_partitioned_mart(spark, tables([make_sale(store=3)]), output)
    statement = marts.month_end_store_statement(spark, tables(HISTORICAL_SALES), output)
    assert {
        str(Path(name).parent)
        for name in get_visible_parquet_mtimes(f"{output}/sales_team_by_month")
    } == {
        "sales_month=2025-01/store_id=1",
        "sales_month=2025-02/store_id=2",
        "sales_month=__HIVE_DEFAULT_PARTITION__/store_id=1",
    }
    assert [Path(name).parts[-3] for name in statement.inputFiles()] == [
        "sales_month=2025-02"
    ]


@pytest.fixture
def stopped_half_way(monkeypatch):
    """Return a function that runs a job with a failure injected after its first file rename."""
    original_move = FileTree.move

    def move_one_then_fail(tree, files, to):
        original_move(tree, files.limit(1), to)
        raise OSError("storage is down")

    def run_with_failure(job, *args) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="storage is down"
        ):
            patch.setattr(FileTree, "move", move_one_then_fail)
            job(*args)

    return run_with_failure


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (marts.late_partition_refresh, marts_sql.REFRESHED_PARTITIONS),
        (marts.customer_monthly_upsert, marts_sql.MERGED_CUSTOMER_MONTHLY),
    ],
    ids=["folders", "totals"],
)
def test_incremental_runs_match_full_rebuild(spark, tables, output, job, sql):
    def get_january_mtimes() -> dict[str, int]:
        return {
            name: mtime
            for name, mtime in get_visible_parquet_mtimes(output).items()
            if "=2025-01" in name
        }

    sales = HISTORICAL_SALES + LATE_ARRIVING_SALES
    job(spark, tables(sales), output)
    january_mtimes = get_january_mtimes()
    for landed_at in ("2025-02-15 00:00:00.000001", "2025-04-01"):
        sales = [*sales, make_sale("100.00", landed=landed_at)]
        folder = tables(sales)
        assert_same_rows(job(spark, folder, output), folder, sql)
    assert january_mtimes and get_january_mtimes() == january_mtimes

    mtimes_before = get_parquet_mtimes(output)
    job(spark, folder, output, datetime(2025, 3, 1))
    assert get_parquet_mtimes(output) == mtimes_before

    backdated_folder = tables(
        [*sales, make_sale("7.00", landed="2025-02-15"), make_sale("8.00", landed=None)]
    )
    assert_same_rows(job(spark, backdated_folder, output), backdated_folder, sql)


def test_rerun_completes_interrupted_batch(spark, tables, output, stopped_half_way):
    folder = tables(
        [
            *HISTORICAL_SALES,
            *LATE_ARRIVING_SALES,
            make_sale(store=3, landed="2025-03-01"),
        ]
    )
    stopped_half_way(marts.late_partition_refresh, spark, folder, output)
    refreshed = marts.late_partition_refresh(spark, folder, output)
    assert_same_rows(refreshed, folder, marts_sql.REFRESHED_PARTITIONS)
    mart = spark.read.parquet(f"{output}/sales_team_by_month")
    assert (mart.count(), len(mart.columns)) == (6, 12)


def test_compaction_preserves_rows_and_rewrites_only_fragmented_partitions(
    spark, tables, output, stopped_half_way
):
    reader = TableReader(spark, tables(HISTORICAL_SALES + LATE_ARRIVING_SALES))
    mart = operators.sales_team_mart(reader.sales, reader.dimensions).coalesce(1)
    mart.write.partitionBy("sales_month", "store_id").parquet(output)
    append_writer = mart.filter("sales_month IS DISTINCT FROM '2025-01'").write.mode(
        "append"
    )
    for _ in range(3):
        append_writer.partitionBy("sales_month", "store_id").parquet(output)
    expected_rows = rows(PartitionedMart(spark, output).read())
    mtimes_before = get_visible_parquet_mtimes(output)
    target_file_bytes = 2 * max(
        Path(output, name).stat().st_size for name in mtimes_before
    )

    report = marts.compact_mart(spark, output, target_file_bytes)
    assert rows(report, "sales_month", "files_before", "files_after", "sale_rows") == [
        (None, 4, 2, 4),
        ("2025-01", 1, 1, 1),
        ("2025-02", 4, 2, 12),
    ]
    stopped_half_way(marts.compact_mart, spark, output)
    assert rows(marts.compact_mart(spark, output), "files_after") == [(1,)] * 3
    mtimes_after = get_visible_parquet_mtimes(output)
    assert [
        name.partition("/")[0]
        for name, _ in mtimes_before.items() & mtimes_after.items()
    ] == ["sales_month=2025-01"]
    marts.compact_mart(spark, output)
    assert (
        rows(PartitionedMart(spark, output).read()),
        get_visible_parquet_mtimes(output),
    ) == (expected_rows, mtimes_after)


def test_parked_sale_is_published_exactly_once_for_late_arriving_customer(
    spark, tables, output, monkeypatch
):
    reader = TableReader(
        spark,
        tables(
            [
                *[make_sale("1.00", customer=2)] * 2,
                make_sale("2.00"),
                make_sale(store=None),
            ]
        ),
    )
    initial_dimensions = replace(
        reader.dimensions, customers=reader.customers.filter("customer_id = 1")
    )
    load = ParkingLoad(spark, output)
    empty_sales = reader.sales.limit(0)
    original_publish = SnapshotStore.publish

    def fail_on_parked_sales(snapshots, *args):
        if "parked_sales" in snapshots.path(0):
            raise OSError("storage is down")
        original_publish(snapshots, *args)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(SnapshotStore, "publish", fail_on_parked_sales)
        load.run(1, reader.sales, reader.dimensions)
    for run_number, new_sales, dimensions in [
        (1, reader.sales, initial_dimensions),
        (2, empty_sales, reader.dimensions),
    ] * 2:
        load.run(run_number, new_sales, dimensions)
    assert rows(load.sales(), "total_cost", "received_run", "published_run") == [
        ("1.00", 1, 2),
        ("1.00", 1, 2),
        ("10.00", 1, None),
        ("2.00", 1, 1),
    ]
    assert spark.read.parquet(f"{output}/customer_data_mart").count() == 3


def test_parked_sales_preserve_nulls_and_duplicates_across_empty_runs(
    spark, tables, output
):
    unmatched_sales = [
        make_sale(customer=None, product=None),
        *[make_sale(None, seller=UNKNOWN_ID, mode=None)] * 2,
    ]
    id_only_customers = [(customer_id, *[None] * 6) for customer_id in (1, 2, 2)]
    undated_sale = make_sale(customer=2, day=None, landed="2025-02-01")
    folder = tables([*unmatched_sales, undated_sale], dim_customer=id_only_customers)
    report = marts.release_parked_sales(spark, folder, output)
    assert_same_rows(report, folder, marts_sql.DEFERRED_AND_RELEASED)
    parked = spark.read.parquet(f"{output}/parked_sales/run=4").drop("received_run")
    assert rows(parked) == rows(TableReader(spark, tables(unmatched_sales)).sales)
    assert spark.read.parquet(f"{output}/customer_data_mart/run=1").isEmpty()


def test_return_matches_latest_purchase_with_ties_broken_by_highest_price(
    spark, tables
):
    purchases = [
        make_sale(day="2025-01-01", price="50.00"),
        make_sale(day="2025-01-05", price=None),
        make_sale(day="2025-01-05", price="8.00", store=None),
        make_sale(day="2025-01-05", price="8.00", store=2, seller=3),
        make_sale(day="2025-01-05", price="7.00", store=1),
        make_sale(day="2025-01-09", price="9.00"),
        make_sale(day="2025-01-06", customer=2),
        make_sale(day="2025-01-06", product="Tea"),
        make_sale(day="2025-01-06", quantity=0),
    ]
    return_dates = [None, "2024-12-31", "2025-01-08", "2025-01-08", "2025-01-09"]
    folder = tables(
        purchases + [make_sale(day=day, quantity=-2) for day in return_dates]
    )
    report = reports.match_returns_to_purchases(spark, folder)
    assert rows(
        report, "sales_date", "purchase_date", "purchase_store_id", "excess_refund"
    ) == [
        (None, None, None, None),
        ("2024-12-31", None, None, None),
        *[("2025-01-08", "2025-01-05", 2, "4.00")] * 2,
        ("2025-01-09", "2025-01-09", 1, "2.00"),
    ]


def test_upsert_rewrites_only_affected_months_and_is_idempotent(spark, tables, output):
    folder = tables(
        [
            *HISTORICAL_SALES,
            *LATE_ARRIVING_SALES,
            make_sale(None, customer=2, landed="2025-03-01"),
        ]
    )
    marts.customer_monthly_upsert(spark, folder, output)
    mtimes_before = get_parquet_mtimes(output)
    mart = marts.customer_monthly_upsert(spark, folder, output)
    assert get_parquet_mtimes(output) == mtimes_before
    assert [
        sum(month in name for name in mtimes_before) for month in ("2025-01", "2025-02")
    ] == [1, 2]
    assert rows(
        mart, "customer_id", "sales_date_month", "total_sales", "merge_action"
    ) == [
        (1, None, "3.00", "unchanged"),
        (1, "2025-01", "1.00", "unchanged"),
        (1, "2025-02", "10.00", "updated"),
        (2, "2025-02", None, "inserted"),
    ]


def test_csv_export_round_trips_special_characters_in_names(spark, tables, output):
    names = [
        " a ",
        " ",
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\r",
        "#a",
        "null",
        "😀",
    ]
    sellers = [
        (seller_id, name, *[None] * 6)
        for seller_id, name in enumerate([*names, "", None])
    ]
    folder = tables(
        [make_sale(seller=seller[0]) for seller in sellers], dim_sales_team=sellers
    )
    marts.sales_person_csv_export(spark, tables(HISTORICAL_SALES), output)
    export = marts.sales_person_csv_export(spark, folder, output)
    assert [name for (name,) in rows(export, "sales_person_name")] == [
        None,
        None,
        *sorted(names),
    ]
    headers = {
        path.read_bytes().split(b"\n")[0] for path in Path(output).rglob("*.csv")
    }
    assert headers == {b"sales_person_name,store_id,sales_date,total_cost"}


def test_later_runs_do_not_modify_existing_snapshots(spark, tables, output):
    first_time, second_time, _ = marts.SNAPSHOT_TIMES
    marts.publish_mart_snapshots(
        spark, tables(LATE_ARRIVING_SALES), output, [first_time]
    )
    mtimes_before = get_parquet_mtimes(output)
    snapshots = marts.publish_mart_snapshots(
        spark,
        tables(HISTORICAL_SALES + LATE_ARRIVING_SALES),
        output,
        [first_time, second_time],
    )
    assert mtimes_before.items() <= get_parquet_mtimes(output).items()
    assert set(rows(snapshots.drop("mart"))) == {
        (1_738_368_000_000, 0, "0.00", False),
        (1_740_787_200_000, 5, "14.00", True),
    }
