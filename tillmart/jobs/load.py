"""Load landed sales files into both marts, tracking progress in the run ledger.

A run marks its files as in flight in the ledger, publishes one snapshot per mart, closes its ledger
entries and archives the files. Closing the entries is the commit. An interrupted run can be resumed
with the same run time, which executes only the missing steps, or superseded by a later run, which
first unpublishes the earlier run's snapshots. Readers never see a sale twice.
"""

import logging
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.errors import (
    FilesInFlightError,
    NoAcceptedFilesError,
    RunNotPublishedError,
    RunSupersededError,
)
from tillmart.functions import dates, paths
from tillmart.jobs.intake import (
    Delivery,
    ErrorLocation,
    MatchedSales,
    summarize_file_outcomes,
)
from tillmart.operators import conform, ledger, manifest
from tillmart.operators.enrich import Dimensions
from tillmart.operators.marts import ROW_MARTS
from tillmart.schemas import TABLE_SCHEMAS, TOTAL_TYPE
from tillmart.sinks.ledger import RunLedger
from tillmart.sinks.shelf import DELIVERY_KEY, FileShelf
from tillmart.sinks.snapshots import SnapshotStore
from tillmart.sources.landing import LandingZone
from tillmart.workspace import run_concurrently, materialize, staging_scope

log = logging.getLogger(__name__)

InFlightPolicy = Literal["reprocess", "skip", "fail"]

REPORT_SCHEMA = (
    f"{TABLE_SCHEMAS['landing_files']}, file_name string, status string, action string, "
    "was_in_flight boolean, loaded boolean, rejected_rows bigint, unmatched_rows bigint, "
    f"published_rows bigint, published_total {TOTAL_TYPE}"
)


@dataclass(frozen=True)
class Locations:
    """Output paths for rejected input, archived files, the run ledger and the marts."""

    error: str
    processed: str
    ledger: str
    marts: str

    @classmethod
    def under(cls, root: str, **overrides: str | None) -> "Locations":
        """Build the default paths under ``root``, applying any keyword overrides."""
        defaults = cls(
            error=f"{root}/{paths.ERROR_PREFIX}".rstrip("/"),
            processed=f"{root}/{paths.PROCESSED_PREFIX}".rstrip("/"),
            ledger=f"{root}/ledger",
            marts=f"{root}/marts",
        )
        return replace(
            defaults, **{name: path for name, path in overrides.items() if path}
        )


@dataclass(frozen=True)
class LoadPolicy:
    """Options that control which accepted files a run loads.

    Attributes:
        in_flight: how to handle files that an earlier run opened and never closed.
        reload_done: load files even if the ledger marks their name as done.
        lease: how long after its run time an open run is considered active and holds its files.
            If loads can overlap, set this longer than the duration of a run.
        require_files: raise `NoAcceptedFilesError` if no file is accepted.
        trace_files: add the source ``file_path`` to both marts for lineage. Required to
            withdraw a file later.
    """

    in_flight: InFlightPolicy = "reprocess"
    reload_done: bool = False
    lease: timedelta | None = None
    require_files: bool = True
    trace_files: bool = False

    def __post_init__(self):
        if self.in_flight not in get_args(InFlightPolicy):
            raise ValueError(f"unknown policy for files in flight: {self.in_flight!r}")


class SalesLoad:
    """A single load run, identified by its ``run_time``. All progress is persisted to storage."""

    def __init__(
        self,
        spark: SparkSession,
        source: LandingZone,
        dimensions: Dimensions,
        locations: Locations,
        run_time: datetime,
        policy: LoadPolicy = LoadPolicy(),
    ):
        self._spark = spark
        self._source = source
        self._dimensions = dimensions
        self._locations = locations
        self._policy = policy
        self._run_time = run_time
        self._run_id = dates.epoch_ms(run_time)
        self._ledger = RunLedger(spark, locations.ledger)
        self._errors = ErrorLocation(spark, locations.error)
        self._archive = FileShelf.archive(spark, locations.processed)
        self._marts = {
            name: SnapshotStore(spark, f"{locations.marts}/{name}")
            for name in ROW_MARTS
        }
        self._reports = SnapshotStore(spark, f"{locations.marts}/load_report")

    @staging_scope()
    def run(self) -> DataFrame:
        """Execute the remaining steps of this run and return its report."""
        self._finish(self._publish())
        return self.report()

    @staging_scope()
    def publish(self) -> None:
        """Validate the landed files, mark them as in flight and publish both marts."""
        self._publish()

    @staging_scope()
    def finish(self) -> None:
        """Commit the run in the ledger, then archive its files."""
        self._finish(None)

    def report(self) -> DataFrame:
        """Return one row per file discovered by the run, with its outcome."""
        return self._reports.read(REPORT_SCHEMA, [self._run_id])

    def _publish(self) -> DataFrame | None:
        """Publish the run and return the loaded files' lines, or None if already published."""
        if self._run_id in self._reports.numbers():
            return None
        archived_run_ids = self._archive_closed_runs()
        listing = self._new_files()
        delivery, _, _ = run_concurrently(
            self._spark,
            lambda: Delivery.fetch(self._source, listing),
            lambda: self._warn_of_failed_runs(listing),
            self._dimensions.require_unique_keys,
        )
        try:
            claimed_files = self._open(delivery.files, archived_run_ids)
        except NoAcceptedFilesError:
            self._errors.files.put(self._source, delivery.files, str(self._run_id))
            self._errors.files.move_files(self._source)
            raise
        unpublish_superseded_runs(self._spark, self._locations)
        return self._load(delivery, claimed_files)

    def _finish(self, lines: DataFrame | None) -> None:
        if self._run_id not in self._reports.numbers():
            raise RunNotPublishedError(f"run {self._run_id} hasn't published its marts")
        loaded_files = self.report().filter("loaded").select(*DELIVERY_KEY, "file_name")
        try:
            self._ledger.close_run(self._run_time, loaded_files)
        finally:
            # A run that was superseded while still active may have published in the meantime.
            unpublish_superseded_runs(self._spark, self._locations)
        self._archive.put(self._source, loaded_files, str(self._run_id), lines=lines)
        self._archive_closed_runs()
        self._errors.files.move_files(self._source)

    def _new_files(self) -> DataFrame:
        """List the landed files, excluding those archived or quarantined by another run."""
        listing = self._archive.still_landed(self._source.listing())
        return self._errors.files.still_landed(listing, ignore_batch=str(self._run_id))

    def _warn_of_failed_runs(self, listing: DataFrame) -> None:
        ledger_rows = self._ledger.rows_before(self._run_time)
        warn_if_in_flight(
            ledger.find_in_flight_files(
                ledger_rows, self._not_leased(listing, ledger_rows)
            )
        )

    def _open(self, files: DataFrame, archived_run_ids: set[int]) -> DataFrame:
        """Open the run in the ledger, unless resuming, and return the file paths it claimed."""
        is_resumed = self._ledger.has_run(self._run_time)
        if not is_resumed:
            if self._policy.require_files:
                manifest.require_accepted(files)
            self._ledger.open_run(
                self._run_time, partial(self._choose_files, files, archived_run_ids)
            )
        claimed_files = self._ledger.run_rows(self._run_time).select("file_path")
        if (
            is_resumed
            and not claimed_files.subtract(
                manifest.accepted(files).select("file_path")
            ).isEmpty()
        ):
            raise RunSupersededError(
                f"files of run {self._run_id} have left the landing zone"
            )
        return claimed_files

    def _load(self, delivery: Delivery, claimed_files: DataFrame) -> DataFrame:
        """Conform and publish the claimed files, write the report and return the files' lines."""
        loaded_flags = claimed_files.withColumn("loaded", F.lit(True))
        files = materialize(
            delivery.files.join(loaded_flags, "file_path", "left").fillna(
                {"loaded": False}
            )
        )
        files_to_route = files.filter(
            F.col("loaded") | (F.col("status") != manifest.ACCEPTED)
        )
        routed_lines = Delivery(files_to_route, delivery.lines).route(
            keep_text=not self._source.tree
        )
        lineage_columns = ["file_path"] if self._policy.trace_files else []

        def publish_sales() -> DataFrame:
            sales = MatchedSales(
                conform.select_valid_sales(routed_lines), self._dimensions
            )

            def publish_mart(name: str) -> None:
                self._marts[name].publish(
                    sales.mart(name, *lineage_columns), self._run_id
                )

            write_unmatched = partial(self._errors.keep_unmatched, sales, self._run_id)
            mart_writers = (partial(publish_mart, name) for name in ROW_MARTS)
            return run_concurrently(self._spark, write_unmatched, *mart_writers)[0]

        unmatched_sales, _ = run_concurrently(
            self._spark,
            publish_sales,
            lambda: self._errors.keep_rejects(
                self._source, files, routed_lines, self._run_id
            ),
        )
        files = files.select(*DELIVERY_KEY, "file_name", "status", "loaded")
        files = ledger.with_ledger_status(
            files, self._ledger.rows_before(self._run_time)
        )
        # Write the report last: it is the success marker for all the other writes.
        self._reports.publish(
            summarize_file_outcomes(files, routed_lines, unmatched_sales), self._run_id
        )
        return routed_lines.filter(F.col("outcome") != conform.IN_REJECTED_FILE)

    def _not_leased(self, files: DataFrame, ledger_rows: DataFrame) -> DataFrame:
        """Filter out files leased by an active run."""
        if self._policy.lease is None:
            return files
        lease_cutoff_ms = dates.epoch_ms(self._run_time - self._policy.lease)
        leased_files = ledger_rows.filter(
            (F.col("status") == ledger.IN_FLIGHT) & (F.col("run_id") > lease_cutoff_ms)
        )
        return files.join(leased_files, "file_path", "left_anti")

    def _choose_files(
        self, files: DataFrame, archived_run_ids: set[int], ledger_rows: DataFrame
    ) -> DataFrame:
        """Select the accepted files this run may load, based on the policy and the ledger.

        Files from ``archived_run_ids`` were archived before this run listed the landing zone. Files
        from runs committed since then are still in the listing, and no policy may reload them.
        """
        policy = self._policy
        available_files = self._not_leased(manifest.accepted(files), ledger_rows)
        if (
            newly_committed_run_ids := set(self._ledger.closed_runs())
            - archived_run_ids
        ):
            committed_files = ledger_rows.filter(
                F.col("run_id").isin(newly_committed_run_ids)
            )
            available_files = available_files.join(
                committed_files, "file_path", "left_anti"
            )
        if policy.in_flight == "reprocess" and policy.reload_done:
            return available_files
        files = ledger.with_ledger_status(available_files, ledger_rows)
        if (
            policy.in_flight == "fail"
            and not files.filter("action = 'reprocess'").isEmpty()
        ):
            raise FilesInFlightError("an earlier run left accepted files in flight")
        should_load = {
            "load": True,
            "reprocess": policy.in_flight != "skip",
            "skip": policy.reload_done,
        }
        return files.filter(
            F.col("action").isin(
                [action for action in should_load if should_load[action]]
            )
        )

    def _archive_closed_runs(self) -> set[int]:
        """Archive any remaining files loaded by committed runs and return all committed run ids."""
        committed_run_ids = set(self._ledger.closed_runs())
        archived_batches = self._archive.batches()
        for run_id in self._reports.numbers():
            if run_id in committed_run_ids and str(run_id) not in archived_batches:
                loaded_files = self._reports.read(REPORT_SCHEMA, [run_id]).filter(
                    "loaded"
                )
                self._archive.put(
                    self._source, loaded_files.select(*DELIVERY_KEY), str(run_id)
                )
        self._archive.move_files(self._source)
        return committed_run_ids


def unpublish_superseded_runs(spark: SparkSession, locations: Locations) -> None:
    """Remove the output of uncommitted runs whose files were claimed by a later run."""
    run_ledger = RunLedger(spark, locations.ledger)
    marts = [SnapshotStore(spark, f"{locations.marts}/{name}") for name in ROW_MARTS]
    uncommitted_run_ids = {run for mart in marts for run in mart.numbers()} - set(
        run_ledger.closed_runs()
    )
    superseded_run_ids = (
        run_ledger.superseded(uncommitted_run_ids) if uncommitted_run_ids else []
    )
    # Recheck for commits: one of these runs may have committed while the ledger was being read.
    for run_id in set(superseded_run_ids) - set(run_ledger.closed_runs()):
        ErrorLocation(spark, locations.error).retire_run(run_id)
        for mart in marts:
            mart.retire(run_id)


def read_loaded_files(spark: SparkSession, locations: Locations) -> DataFrame:
    """Read the report rows for all files loaded by committed runs."""
    committed_runs = list_committed_snapshots(spark, locations, "load_report")
    return (
        SnapshotStore(spark, f"{locations.marts}/load_report")
        .read(REPORT_SCHEMA, committed_runs)
        .filter("loaded")
    )


def warn_if_in_flight(in_flight_files: DataFrame) -> None:
    """Log a warning if `ledger.find_in_flight_files` returned any rows."""
    if file_count := in_flight_files.count():
        log.warning(
            "the last run failed: %d landed file name(s) are still in flight",
            file_count,
        )


def list_committed_snapshots(
    spark: SparkSession, locations: Locations, mart: str
) -> dict[int, str]:
    """Return the paths of a mart's committed snapshots, keyed by run id from oldest to newest."""
    snapshots = SnapshotStore(spark, f"{locations.marts}/{mart}")
    committed_run_ids = set(RunLedger(spark, locations.ledger).closed_runs())
    return {
        run_id: snapshots.path(run_id)
        for run_id in snapshots.numbers()
        if run_id in committed_run_ids
    }


def read_published_sales(
    spark: SparkSession, locations: Locations, mart: str
) -> DataFrame:
    """Read all committed rows of a mart. Requires at least one committed run."""
    return spark.read.parquet(
        *list_committed_snapshots(spark, locations, mart).values()
    )
