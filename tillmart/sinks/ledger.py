"""Persistent storage for the run ledger."""

from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.errors import RunSupersededError
from tillmart.functions import dates
from tillmart.operators import ledger
from tillmart.schemas import TABLE_SCHEMAS
from tillmart.sinks.files import read_files, write_files
from tillmart.sinks.steps import Step, StepCommitLog

_LEDGER_SCHEMA = (
    f"{TABLE_SCHEMAS['staging_ledger']}, file_path string, run_id bigint, version int"
)


class RunLedger:
    """Append-only ledger: each step stores new or changed rows, and reads use the latest version.

    A run is identified by its ``run_id``, the run time in epoch milliseconds. Rows added by
    `open_run` also record the full ``file_path`` and the ``run_id``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._log = StepCommitLog(spark, path)

    def import_rows(self, df: DataFrame) -> None:
        """Initialize from an external ledger. No-op if this ledger already has commits."""
        if not self._log.steps():
            self._append("import", lambda prior_steps: df)

    def rows(self) -> DataFrame:
        """Return the current ledger snapshot."""
        return self._state(self._log.steps())

    def rows_before(self, run_time: datetime) -> DataFrame:
        """Return the ledger snapshot from just before the run was opened."""
        steps = self._log.steps()
        return self._state(steps[: self._opening(steps, run_time)])

    def run_rows(self, run_time: datetime) -> DataFrame:
        """Return the rows added when the run was opened, or no rows if it was never opened."""
        steps = self._log.steps()
        open_index = self._opening(steps, run_time)
        return self._state(steps[open_index : open_index + 1])

    def has_run(self, run_time: datetime) -> bool:
        """Return whether the run has been opened."""
        steps = self._log.steps()
        return self._opening(steps, run_time) < len(steps)

    def closed_runs(self) -> list[int]:
        """Return the IDs of completed runs."""
        name_parts = (step.name.partition(" ") for step in self._log.steps())
        return [int(run_id) for action, _, run_id in name_parts if action == "close"]

    def superseded(self, run_ids: Collection[int]) -> list[int]:
        """Return the ``run_ids`` that can't close because a later run took one of their files."""
        opened_df = self._read(
            [step for step in self._log.steps() if step.name.startswith("open ")]
        )
        requested_df = opened_df.filter(F.col("run_id").isin(list(run_ids)))
        latest_df = opened_df.groupBy("file_path").agg(F.max("version").alias("latest"))
        superseded_df = requested_df.join(latest_df, "file_path").filter(
            "latest > version"
        )
        return [
            run_id for (run_id,) in superseded_df.select("run_id").distinct().collect()
        ]

    def open_run(
        self, run_time: datetime, select_files: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Add an in-flight row for each file that ``select_files`` returns, given the ledger.

        The selection is retried if another run modifies the ledger concurrently, so two runs
        never both see the same file as unclaimed. Reopening a run is a no-op.
        """
        run_id = dates.epoch_ms(run_time)

        def build_open_rows(prior_steps: list[Step]) -> DataFrame:
            snapshot_df = self._state(prior_steps)
            df = ledger.build_in_flight_rows(
                select_files(snapshot_df), snapshot_df, run_time
            )
            return df.withColumn("run_id", F.lit(run_id).cast("bigint"))

        self._append(f"open {run_id}", build_open_rows)

    def close_run(self, run_time: datetime, files_df: DataFrame) -> None:
        """Mark all ledger rows for the given files as done. Closing a run again is a no-op.

        Raises `RunSupersededError` if a later run has claimed one of the files.
        """
        run_id = dates.epoch_ms(run_time)

        def build_close_rows(prior_steps: list[Step]) -> DataFrame:
            steps_since_open = prior_steps[self._opening(prior_steps, run_time) + 1 :]
            later_opens = [
                step for step in steps_since_open if step.name.startswith("open ")
            ]
            if (
                later_opens
                and not files_df.join(
                    self._read(later_opens), "file_path", "left_semi"
                ).isEmpty()
            ):
                raise RunSupersededError(
                    f"a later run has taken over files of run {run_id}"
                )
            return ledger.build_completed_rows(
                files_df, self._state(prior_steps), run_time
            )

        self._append(f"close {run_id}", build_close_rows)

    @staticmethod
    def _opening(steps: list[Step], run_time: datetime) -> int:
        """Return the index of the run's open step, or ``len(steps)`` if there is none."""
        name = f"open {dates.epoch_ms(run_time)}"
        return next(
            (index for index, step in enumerate(steps) if step.name == name), len(steps)
        )

    def _append(self, name: str, build_rows: Callable[[list[Step]], DataFrame]) -> None:
        def write_step(prior_steps: list[Step], path: str) -> None:
            write_files(
                build_rows(prior_steps).withColumn("version", F.lit(len(prior_steps))),
                path,
            )

        self._log.apply(name, write_step)

    def _read(self, steps: list[Step]) -> DataFrame:
        return read_files(self._spark, [step.path for step in steps], _LEDGER_SCHEMA)

    def _state(self, steps: list[Step]) -> DataFrame:
        df = self._read(steps)
        if any(step.name.startswith("close ") for step in steps):
            version_rank = F.row_number().over(
                Window.partitionBy("id").orderBy(F.desc("version"))
            )
            df = df.withColumn("age", version_rank).filter("age = 1")
        return df.drop("age", "version")
