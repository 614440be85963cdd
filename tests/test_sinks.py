"""Tests for snapshots, incremental totals and the step commit log."""

from pathlib import Path

import pytest

from tests.builders import frame, rows
from tillmart.errors import MartExistsError
from tillmart.sinks.files import overwrite_table
from tillmart.sinks.snapshots import SnapshotStore
from tillmart.sinks.steps import StepCommitLog
from tillmart.sinks.totals import IncrementalTotalsTable, TotalsTableSpec


@pytest.mark.parametrize(
    ("mode", "expected"),
    [("overwrite", [(2,)]), ("append", [(1,), (2,)]), ("ignore", [(1,)])],
)
def test_save_modes_apply_to_latest_snapshot(spark, output, mode, expected):
    snapshots = SnapshotStore(spark, output)
    snapshots.publish(spark.range(1, 2), 10)
    snapshots.publish(spark.range(2, 3), 20, mode=mode)
    assert rows(snapshots.latest("id bigint")) == expected
    assert rows(snapshots.latest("id bigint", up_to=19)) == [(1,)]


def test_save_mode_error_raises_if_snapshot_exists(spark, output):
    snapshots = SnapshotStore(spark, output)
    snapshots.publish(spark.range(1), 10, mode="error")
    with pytest.raises(MartExistsError):
        snapshots.publish(spark.range(1), 20, mode="error")


def test_incomplete_snapshot_is_ignored_until_rewritten(spark, output):
    snapshots = SnapshotStore(spark, output)
    Path(snapshots.path(10)).mkdir(parents=True)
    Path(snapshots.path(10), "part-0.parquet").write_text("half a file")
    assert snapshots.read("id bigint").isEmpty()
    snapshots.publish(spark.range(1), 10)
    assert rows(snapshots.read("id bigint")) == [(0,)]


def test_snapshots_are_visible_when_session_disables_success_markers(
    spark, setting, output
):
    setting("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    snapshots = SnapshotStore(spark, output)
    snapshots.publish(spark.range(1), 10)
    assert snapshots.numbers() == [10]


def test_merge_reports_superseded_month_partitions(spark, output):
    spec = TotalsTableSpec(
        "month string, sales bigint", ("month",), "month", ("sales",)
    )
    totals = IncrementalTotalsTable(spark, output, spec)
    totals.merge(frame(spark, spec.schema, [("2025-01", 1), ("2025-02", 2)]), "first")
    totals.merge(frame(spark, spec.schema, [("2025-02", 3)]), "second")
    assert rows(totals.read()) == [("2025-01", 1), ("2025-02", 5)]
    [superseded_dir] = totals.superseded_folders()
    assert rows(spark.read.parquet(superseded_dir)) == [(2, "first", "first")]


def test_step_is_recomputed_after_commit_conflict(spark, output):
    log, seen = StepCommitLog(spark, output), []

    def commit_concurrent_step(prior_steps, path):
        seen.append([step.name for step in prior_steps])
        StepCommitLog(spark, output).apply(
            "rival @ 1/2", lambda prior_steps, path: None
        )

    log.apply("slow", commit_concurrent_step)
    log.apply("slow", commit_concurrent_step)
    assert seen == [[], ["rival @ 1/2"]]
    assert [step.name for step in log.steps()] == ["rival @ 1/2", "slow"]


def test_large_csv_export_is_split_into_files_with_headers(spark, output):
    notes_df = spark.range(0, 300_000, 1, 1).selectExpr("id", r"'two\nlines' AS note")
    stored_df = overwrite_table(notes_df, output, data_format="csv")
    headers = [
        path.read_text().partition("\n")[0] for path in Path(output).glob("*.csv")
    ]
    assert headers == ["id,note"] * 2
    totals_df = stored_df.groupBy("note").agg({"id": "sum"})
    assert (stored_df.count(), rows(totals_df)) == (
        300_000,
        [("two\nlines", sum(range(300_000)))],
    )
