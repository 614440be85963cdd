"""Tests for the streaming jobs, covering restarts between deliveries and micro-batch replay."""

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    HEADER,
    UNKNOWN_ID,
    make_arrow_table,
    make_csv_line,
    rows,
    make_sale,
    write_text_files,
)
from tillmart.jobs.intake import ErrorLocation
from tillmart.plans import streams
from tillmart.schemas import TABLE_SCHEMAS
from tillmart.streaming.daily import StoreDailyStream
from tillmart.streaming.files import LandingStream
from tillmart.streaming.marts import CustomerMonthlyStream, IncentiveLeaderboardStream


@pytest.fixture
def deliver(spark, tmp_path_factory):
    """Return a function that writes sales to the source directory and returns its path."""
    source_dir = tmp_path_factory.mktemp("inbox")
    file_ids = count()

    def write_sales(*sales: tuple) -> str:
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS["sales_fact"], sales),
            source_dir / f"{next(file_ids)}.parquet",
        )
        return str(source_dir)

    return write_sales


@pytest.fixture
def replayed(monkeypatch):
    """Return a function that fails a job after a batch write and reruns it to replay the batch."""

    def run_with_replay(job_class: type, job, *args):
        original_store_batch = job_class.store_batch

        def store_then_fail(*batch_args):
            original_store_batch(*batch_args)
            raise OSError("stopped before saving progress")

        with monkeypatch.context() as patch:
            patch.setattr(job_class, "store_batch", store_then_fail)
            with pytest.raises(
                StreamingQueryException, match="stopped before saving progress"
            ):
                job(*args)
        return job(*args)

    return run_with_replay


def test_late_sales_update_past_months_exactly_once(
    spark, tables, deliver, replayed, output
):
    job = streams.stream_customer_monthly_mart
    tables_dir = tables()
    job(spark, tables_dir, deliver(make_sale(customer=UNKNOWN_ID)), output)
    job(
        spark,
        tables_dir,
        deliver(make_sale("1.00", day="2024-01-31"), make_sale(None, day=None)),
        output,
    )
    source_dir = deliver(
        make_sale("2.00", day="2024-01-01"),
        make_sale("4.00", day=None),
        make_sale(None),
    )
    result_df = replayed(
        CustomerMonthlyStream, job, spark, tables_dir, source_dir, output
    )
    assert rows(result_df, "sales_date_month", "total_sales") == [
        (None, "4.00"),
        ("2024-01", "3.00"),
        ("2025-02", None),
    ]


def test_refund_reranks_sellers_outside_the_batch(
    spark, tables, deliver, replayed, output
):
    job = streams.stream_incentive_leaders
    tables_dir = tables()
    source_dir = deliver(
        make_sale("300.00", seller=1),
        make_sale("200.00", seller=2),
        make_sale("200.00", seller=3),
    )
    assert rows(job(spark, tables_dir, source_dir, output), "sales_person_id") == [(1,)]
    deliver(make_sale("-150.00", seller=1))
    leaderboard_df = replayed(
        IncentiveLeaderboardStream, job, spark, tables_dir, source_dir, output
    )
    assert rows(leaderboard_df, "sales_person_id", "incentive") == [
        (2, "2.00"),
        (3, "2.00"),
    ]


def test_deduplicates_sales_and_quarantines_out_of_window_rows(
    spark, deliver, replayed, output
):
    job = streams.stream_store_daily_totals
    source_dir = deliver(
        *[make_sale("1.00", customer=None, landed="2025-02-10")] * 2,
        make_sale("8.00", day="2025-02-17", landed="2025-02-17"),
        make_sale("5.00", day="2042-01-01", landed="2025-02-17"),
    )
    job(spark, source_dir, output)
    deliver(make_sale("6.00", landed=None))
    job(spark, source_dir, output)
    deliver(
        make_sale("1.00", customer=None, landed="2025-02-17 23:59:59", mode="card"),
        make_sale("2.00", landed="2025-02-17 23:59:59"),
        make_sale("7.00", landed="2025-02-18"),
    )
    result_df = replayed(StoreDailyStream, job, spark, source_dir, output)
    assert rows(result_df) == [
        (1, "2025-02-10", 2, "3.00"),
        (1, "2025-02-17", 1, "8.00"),
    ]
    quarantined_df = StoreDailyStream(spark, output).set_aside()
    assert rows(quarantined_df, "total_cost") == [("5.00",), ("6.00",), ("7.00",)]


def test_keeps_on_time_sales_with_extreme_or_out_of_order_dates(
    spark, deliver, replayed, output
):
    job = streams.stream_store_daily_totals
    old_sale, recent_sale, future_sale = (
        make_sale("1.00", day=day, landed=day)
        for day in ("1970-01-01", "2025-03-10", "2042-01-01")
    )
    job(spark, deliver(future_sale), output)
    replayed(
        StoreDailyStream,
        job,
        spark,
        deliver(recent_sale, old_sale, future_sale),
        output,
    )
    result_df = job(
        spark,
        deliver(old_sale, make_sale("2.00", day="1970-01-01", landed="1970-01-08")),
        output,
    )
    assert rows(result_df) == [
        (1, "1970-01-01", 2, "3.00"),
        (1, "2025-03-10", 1, "1.00"),
        (1, "2042-01-01", 1, "1.00"),
    ]
    assert StoreDailyStream(spark, output).set_aside().isEmpty()


def test_batch_dates_and_row_count_are_computed_in_one_scan(spark, output):
    scan_count = spark.sparkContext.accumulator(0)
    sale = make_sale(landed="2025-02-11")

    def read(_):
        scan_count.add(1)
        return [sale]

    source_rdd = spark.sparkContext.parallelize([0], 1).flatMap(read)
    batch_df = spark.createDataFrame(source_rdd, TABLE_SCHEMAS["sales_fact"])
    StoreDailyStream(spark, output).store_batch(batch_df, 0)
    # The other two scans read the on-time rows and the rows to quarantine.
    assert scan_count.value == 3


def test_daily_totals_handle_empty_batches_and_duplicates_with_nulls(
    spark, deliver, output
):
    job = streams.stream_store_daily_totals
    null_sale = make_sale(
        None, customer=None, store=None, seller=None, product=None, landed="2025-02-10"
    )
    assert job(spark, deliver(), output).isEmpty()
    job(spark, deliver(null_sale, null_sale, make_sale(day=None)), output)
    result_df = job(spark, deliver(null_sale, make_sale(day=None)), output)
    assert rows(result_df) == [(None, "2025-02-10", 1, "0.00")]
    assert (
        rows(StoreDailyStream(spark, output).set_aside(), "sales_date") == [(None,)] * 2
    )


def test_landed_files_are_loaded_exactly_once(
    spark, tables, replayed, tmp_path, output
):
    job = streams.stream_landing_folder
    tables_dir = tables()
    landing_dir = tmp_path / "in box"
    source_dir = write_text_files(
        landing_dir,
        {"a/l'été 5%.csv": [HEADER, make_csv_line("1"), "end"], "b.csv": ["id"]},
    )
    job(spark, tables_dir, source_dir, output)
    write_text_files(
        landing_dir, {"b/l'été 5%.csv": [f"till,{HEADER}", f"7,{make_csv_line('2')}"]}
    )
    replayed(LandingStream, job, spark, tables_dir, source_dir, output)

    result_df = job(spark, tables_dir, source_dir, output)
    assert rows(result_df, "file_path", "total_cost", "additional_columns") == [
        ("a/l'été 5%.csv", "1.00", None),
        ("b/l'été 5%.csv", "2.00", "7"),
    ]
    errors = ErrorLocation(spark, f"{output}/errors")
    assert rows(errors.files.files(), "file_path", "reason") == [
        ("b.csv", "missing_columns")
    ]
    assert rows(errors.rejected_lines(), "line_text") == [("end",)]
