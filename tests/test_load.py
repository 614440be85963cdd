"""End-to-end load tests: outputs and exactly-once publishing across failures, retries and concurrent runs."""

from dataclasses import asdict
from datetime import datetime, timedelta

import pytest

from tests.builders import (
    HEADER,
    UNKNOWN_ID,
    make_ledger_entry,
    make_csv_line,
    rows,
    get_parquet_mtimes,
    write_text_files,
)
from tillmart.errors import (
    DuplicateKeyError,
    FilesInFlightError,
    NoAcceptedFilesError,
    RunNotPublishedError,
    RunSupersededError,
)
from tillmart.functions.dates import epoch_ms
from tillmart.jobs.intake import ErrorLocation
from tillmart.jobs.load import LoadPolicy, Locations, SalesLoad, read_published_sales
from tillmart.jobs.rollup import MonthlyTable
from tillmart.operators import manifest
from tillmart.operators.marts import CUSTOMER_MART, SALES_TEAM_MART
from tillmart.plans import loads
from tillmart.plans.ledger import get_or_create_ledger
from tillmart.sinks.ledger import RunLedger
from tillmart.sinks.shelf import FileShelf
from tillmart.sinks.snapshots import SnapshotStore
from tillmart.sources.landing import LandingTables
from tillmart.sources.tables import TableReader

MONDAY = datetime(2025, 6, 2, 2)
TUESDAY = MONDAY + timedelta(days=1)
FILES = {
    "sales_data/x/new.csv": [
        HEADER,
        make_csv_line("1"),
        make_csv_line("9", store=UNKNOWN_ID),
        "end of file",
    ],
    "sales_data/open.csv": [HEADER, make_csv_line("2")],
    "sales_data/done.csv": [HEADER, make_csv_line("3")],
    "sales_data/notes.txt": ["call back"],
}
LEDGER = [make_ledger_entry(1, "open.csv", "A"), make_ledger_entry(2, "done.csv", "I")]


@pytest.fixture
def locations(output) -> Locations:
    return Locations.under(output)


@pytest.fixture
def new_load(spark, tables, locations):
    """Return a factory for loads over `FILES` and `LEDGER` that share only persisted state."""
    reader = TableReader(spark, tables(files=FILES, ledger=LEDGER))
    get_or_create_ledger(reader, locations)

    def make_load(run_time: datetime, **policy_kwargs) -> SalesLoad:
        source = LandingTables.at(spark, reader.folder)
        return SalesLoad(
            spark,
            source,
            reader.dimensions,
            locations,
            run_time,
            LoadPolicy(**policy_kwargs),
        )

    return make_load


@pytest.fixture
def fail_at(new_load, monkeypatch):
    """Return a function that runs Monday's load with a failure injected into the given method."""

    def run_with_failure(
        target_class: type, method_name: str, should_fail=lambda instance: True
    ) -> None:
        original_method = getattr(target_class, method_name)

        def failing_method(instance, *args, **kwargs):
            if should_fail(instance):
                raise OSError("storage is down")
            return original_method(instance, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="storage is down"
        ):
            patch.setattr(target_class, method_name, failing_method)
            new_load(MONDAY).run()

    return run_with_failure


def is_sales_team_mart(snapshots: SnapshotStore) -> bool:
    return SALES_TEAM_MART in snapshots.path(0)


def read_published_amounts(spark, locations: Locations) -> list[str]:
    """Return the published amounts, asserting that direct Parquet reads of both marts match them."""
    customer_amounts, sales_team_amounts = (
        rows(spark.read.parquet(f"{locations.marts}/{mart}"), "total_cost")
        for mart in (CUSTOMER_MART, SALES_TEAM_MART)
    )
    assert (
        customer_amounts
        == sales_team_amounts
        == rows(read_published_sales(spark, locations, CUSTOMER_MART), "total_cost")
    )
    return [amount for (amount,) in customer_amounts]


def test_daily_load_accounts_for_every_file_and_line(
    spark, tables, output, locations, caplog
):
    folder = tables(files=FILES, ledger=LEDGER)
    input_mtimes = get_parquet_mtimes(folder)
    location_kwargs = {f"{name}_dir": path for name, path in asdict(locations).items()}
    loads.daily_sales_load(spark, folder, run_time=MONDAY, **location_kwargs)

    assert "the last run failed" in caplog.text
    assert "4 input, 3 matched, 1 unmatched" in caplog.text
    assert read_published_amounts(spark, locations) == ["1.00", "2.00", "3.00"]
    assert SnapshotStore(spark, f"{locations.marts}/{CUSTOMER_MART}").numbers() == [
        1_748_829_600_000
    ]
    errors = ErrorLocation(spark, locations.error)
    assert rows(errors.files.contents(), "stored_path", "reason", "line_text") == [
        ("sales_data_error/notes.txt", "bad_suffix", "call back")
    ]
    assert rows(errors.rejected_lines(), "line_no", "reason") == [(4, "too_few_fields")]
    assert rows(errors.unmatched_sales(), "line_no", "store_id") == [(3, UNKNOWN_ID)]
    ledger = RunLedger(spark, locations.ledger)
    assert rows(ledger.run_rows(MONDAY), "status") == [("A",)] * 3
    assert rows(ledger.rows(), "id", "status") == [
        (entry_id, "I") for entry_id in range(1, 6)
    ]
    assert rows(
        FileShelf.archive(spark, locations.processed).files(), "stored_path"
    ) == [
        ("sales_data_processed/done.csv",),
        ("sales_data_processed/open.csv",),
        ("sales_data_processed/x/new.csv",),
    ]

    output_mtimes = get_parquet_mtimes(output)
    loads.daily_sales_load(spark, folder, output, MONDAY)
    assert (get_parquet_mtimes(output), get_parquet_mtimes(folder)) == (
        output_mtimes,
        input_mtimes,
    )


def test_daily_load_ingests_only_new_files_from_landing_folder(
    spark, tables, tmp_path, output
):
    folder = tables()
    landing_path = tmp_path / "landing"
    source_dir = write_text_files(
        landing_path, {"monday/till.csv": [HEADER, make_csv_line("1")], "notes.txt": []}
    )
    loads.daily_sales_load(spark, folder, output, MONDAY, source_dir)
    assert rows(loads.roll_up_customer_months(spark, output), "total_sales") == [
        ("1.00",)
    ]

    write_text_files(landing_path, {"tuesday/till.csv": [HEADER, make_csv_line("2")]})
    report = loads.daily_sales_load(spark, folder, output, TUESDAY, source_dir)
    assert rows(report, "file_path", "was_in_flight") == [("tuesday/till.csv", False)]
    assert read_published_amounts(spark, Locations.under(output)) == ["1.00", "2.00"]
    assert rows(loads.roll_up_customer_months(spark, output), "total_sales") == [
        ("3.00",)
    ]
    assert rows(loads.roll_up_seller_months(spark, output)) == [
        (1, 1, "Sam Head", "2025-04", "3.00", "0.03")
    ]


def test_load_without_accepted_files_quarantines_and_raises(
    spark, tables, output, locations
):
    with pytest.raises(NoAcceptedFilesError):
        loads.daily_sales_load(
            spark, tables(files={"notes.txt": ["call back"]}), output
        )
    assert ErrorLocation(spark, locations.error).files.files().count() == 1
    assert RunLedger(spark, locations.ledger).rows().isEmpty()


def test_load_raises_on_duplicate_dimension_key(spark, tables):
    duplicate_stores = [(1, None, None, None, None, None)] * 2
    with pytest.raises(DuplicateKeyError, match="store_id 1 occurs 2 times"):
        loads.daily_sales_load(spark, tables(files=FILES, dim_store=duplicate_stores))


def test_publishes_exactly_once_despite_repeated_failures(
    spark, new_load, fail_at, locations
):
    ledger = RunLedger(spark, locations.ledger)
    fail_at(SnapshotStore, "publish", is_sales_team_mart)
    with pytest.raises(RunNotPublishedError):
        new_load(MONDAY).finish()
    fail_at(RunLedger, "close_run")
    assert ledger.closed_runs() == []
    fail_at(FileShelf, "put")
    assert ledger.closed_runs() == [epoch_ms(MONDAY)]

    tuesday_report = new_load(TUESDAY).run()
    assert rows(tuesday_report, "file_name", "loaded") == [("done.csv", False)]
    assert read_published_amounts(spark, locations) == ["1.00", "2.00"]
    assert FileShelf.archive(spark, locations.processed).files().count() == 2


def test_later_run_supersedes_run_with_expired_lease(spark, new_load, locations):
    new_load(MONDAY).publish()
    new_load(TUESDAY, lease=timedelta(hours=12)).run()
    with pytest.raises(RunSupersededError):
        new_load(MONDAY).finish()
    assert read_published_amounts(spark, locations) == ["1.00", "2.00"]
    assert rows(
        MonthlyTable.of_customers(spark, locations).catch_up(), "total_sales"
    ) == [("3.00",)]


def test_partially_published_run_cannot_resume_once_superseded(
    spark, new_load, fail_at, locations
):
    fail_at(SnapshotStore, "publish", is_sales_team_mart)
    new_load(TUESDAY).run()
    with pytest.raises(RunSupersededError):
        new_load(MONDAY).run()
    assert read_published_amounts(spark, locations) == ["1.00", "2.00"]


def test_skips_files_completed_by_concurrent_run_after_listing(
    spark, new_load, locations, monkeypatch
):
    def complete_concurrent_run(files):
        monkeypatch.undo()
        new_load(MONDAY, reload_done=True).run()

    monkeypatch.setattr(manifest, "require_accepted", complete_concurrent_run)
    new_load(TUESDAY, reload_done=True).run()
    assert read_published_amounts(spark, locations) == ["1.00", "2.00", "3.00"]


def test_concurrent_run_skips_files_under_active_lease(spark, new_load, locations):
    lease = timedelta(hours=12)
    new_load(MONDAY, lease=lease).publish()
    concurrent_report = new_load(MONDAY + timedelta(minutes=5), lease=lease).run()
    assert concurrent_report.filter("loaded").isEmpty()
    new_load(MONDAY, lease=lease).finish()
    assert read_published_amounts(spark, locations) == ["1.00", "2.00"]


def test_in_flight_policy_fails_run_or_skips_files(spark, new_load, locations):
    with pytest.raises(FilesInFlightError):
        new_load(MONDAY, in_flight="fail").run()
    new_load(MONDAY, in_flight="skip").run()
    assert read_published_amounts(spark, locations) == ["1.00"]


def test_resume_is_idempotent(spark, tables, output):
    folder = tables(files=FILES, ledger=LEDGER)
    first_result = rows(loads.resume_interrupted_load(spark, folder, output))
    assert [row[1:3] for row in first_result] == [
        ("skip", 0),
        ("reprocess", 1),
        ("load", 1),
    ]
    assert rows(loads.resume_interrupted_load(spark, folder, output)) == first_result


def test_rejects_unknown_policy():
    with pytest.raises(ValueError, match="unknown policy"):
        LoadPolicy(in_flight="ignore")


def test_mart_supports_csv_format_and_append_mode(spark, tables, output):
    folder = tables(files={"a.csv": [HEADER, make_csv_line("1", customer=2)]})
    loads.files_to_customer_mart(spark, folder, output, MONDAY, "csv")
    mart = loads.files_to_customer_mart(spark, folder, output, TUESDAY, "csv", "append")
    assert rows(mart, "address", "pincode") == [('1 "Mill" Lane,\nEast', "000002")] * 2
