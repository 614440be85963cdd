"""The error and processed locations, which store whole files moved out of the landing zone."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.functions import paths
from tillmart.operators.joins import join_lookup
from tillmart.schemas import TABLE_SCHEMAS
from tillmart.sinks.files import read_files, overwrite_table, write_files
from tillmart.sinks.steps import Step, StepCommitLog
from tillmart.sources.landing import LandingZone
from tillmart.sources.tree import FileTree
from tillmart.storage import Folder

log = logging.getLogger(__name__)

# A path redelivered with a different modification time or size counts as a new file.
DELIVERY_KEY = ["file_path", "size_bytes", "modified_at"]

_FILES_SCHEMA = (
    f"{TABLE_SCHEMAS['landing_files']}, stored_path string, reason string, batch string"
)
_LINES_SCHEMA = f"{TABLE_SCHEMAS['landing_lines']}, batch string"
_CHECKSUMS_SCHEMA = "stored_path string, stored_bytes bigint, stored_sha256 string"


class FileShelf:
    """Archived or quarantined files, stored under a new prefix with a manifest in ``_shelf``.

    Each batch is recorded in a single commit, after which `still_landed` excludes its files.
    `move_files` then renames physical files into the destination folder, preserving their contents
    and subfolders. For a table-backed landing zone, the lines are stored as part of the commit.
    """

    def __init__(self, spark: SparkSession, path: str, prefix: str):
        self._spark = spark
        self._path = path
        self._log = StepCommitLog(spark, f"{path}/_shelf")
        self._prefix = prefix

    @classmethod
    def quarantine(cls, spark: SparkSession, error_path: str) -> "FileShelf":
        return cls(spark, error_path, paths.ERROR_PREFIX)

    @classmethod
    def archive(cls, spark: SparkSession, processed_path: str) -> "FileShelf":
        return cls(spark, processed_path, paths.PROCESSED_PREFIX)

    def put(
        self,
        zone: LandingZone,
        files: DataFrame,
        batch: str,
        *,
        lines: DataFrame | None = None,
        file_name: str | None = None,
    ) -> None:
        """Add unrecorded files to the manifest, optionally filtered by ``file_name``.

        The ``status`` column, if present, is stored as the reason. Pass the ``lines`` of exactly
        these files, if already available, to avoid another join with the landing zone's lines.
        """
        reason = (
            F.col("status") if "status" in files.columns else F.lit(None).cast("string")
        )
        selected = (
            files if file_name is None else files.filter(paths.file_name() == file_name)
        )

        def write_batch(prior_steps: list[Step], path: str) -> None:
            new_files = self._without(selected, prior_steps).select(
                *DELIVERY_KEY,
                paths.replace_source_prefix(self._prefix).alias("stored_path"),
                reason.alias("reason"),
                F.lit(batch).alias("batch"),
            )
            if zone.tree:
                write_files(
                    self._with_free_paths(new_files, prior_steps), f"{path}/files"
                )
                return
            new_files = overwrite_table(new_files, f"{path}/files")
            new_lines = lines
            if new_lines is None or (
                (prior_steps or file_name) and new_files.count() < files.count()
            ):
                new_lines = zone.own_lines(new_files)
            new_lines = new_lines.select(
                "file_path", "line_no", "line_text", F.lit(batch).alias("batch")
            )
            write_files(new_lines, f"{path}/lines")

        self._log.apply(batch, write_batch)

    def move_files(self, zone: LandingZone) -> None:
        """Move recorded files that are still in the landing zone. No-op for table-backed zones."""
        if not zone.tree:
            return
        for step in self._steps_without("{moved,lines}"):
            files = self._read([step], "files", _FILES_SCHEMA).withColumn(
                "target", self._inside()
            )
            if missing := zone.tree.move(files, FileTree(self._spark, self._path)):
                log.warning(
                    "%d file(s) were changed or taken before they could be moved",
                    missing,
                )
            Folder(self._spark, f"{step.path}/moved").create()

    def checksums(self) -> DataFrame:
        """Return the size and SHA-256 of each moved file, computed and stored on first request."""
        for step in self._steps_without("{checksums,lines}"):
            files = self._read([step], "files", _FILES_SCHEMA).withColumn(
                "file_path", self._inside()
            )
            file_checksums = (
                FileTree(self._spark, self._path)
                .checksums(files)
                .select(
                    F.concat(F.lit(self._prefix), "file_path").alias("stored_path"),
                    F.col("size_bytes").alias("stored_bytes"),
                    F.col("sha256").alias("stored_sha256"),
                )
            )
            write_files(file_checksums, f"{step.path}/checksums")
        return self._read(self._steps_without("lines"), "checksums", _CHECKSUMS_SCHEMA)

    def batches(self) -> list[str]:
        return [step.name for step in self._log.steps()]

    def files(self) -> DataFrame:
        """Return one row per stored file with its source, ``stored_path``, reason and batch."""
        return self._read(self._log.steps(), "files", _FILES_SCHEMA)

    def lines(self) -> DataFrame:
        """Return the lines of the stored files, keyed by their original landing paths."""
        return self._read(self._log.steps(), "lines", _LINES_SCHEMA)

    def contents(self) -> DataFrame:
        """Return stored lines with file metadata. A file with no lines gets a single null line."""
        files, lines = self.files(), self.lines()
        join_keys = ["file_path", "batch"]
        empty_files = files.join(
            lines.select(*join_keys).distinct(), join_keys, "left_anti"
        )
        return (
            join_lookup(
                lines.withColumnRenamed("batch", "line_batch"), files, "file_path"
            )
            .filter("batch = line_batch")
            .drop("line_batch")
            .unionByName(empty_files, allowMissingColumns=True)
        )

    def still_landed(
        self, listing: DataFrame, *, ignore_batch: str | None = None
    ) -> DataFrame:
        """Filter recorded files out of the listing, except those recorded by ``ignore_batch``."""
        return self._without(
            listing, [s for s in self._log.steps() if s.name != ignore_batch]
        )

    def _inside(self) -> Column:
        """Return a file's path relative to the destination folder."""
        return F.substr("stored_path", F.lit(len(self._prefix) + 1))

    def _with_free_paths(
        self, new_files: DataFrame, prior_steps: list[Step]
    ) -> DataFrame:
        """Resolve ``stored_path`` collisions by appending the batch name and a sequence number."""
        used_paths = self._read(prior_steps, "files", _FILES_SCHEMA).selectExpr(
            "stored_path", "true AS taken"
        )
        rank = F.row_number().over(
            Window.partitionBy("stored_path").orderBy("file_path")
        )
        suffix = F.when(F.col("taken") | (rank > 1), F.concat_ws("-", "batch", rank))
        return (
            new_files.join(used_paths, "stored_path", "left")
            .withColumn("stored_path", F.concat_ws("~", "stored_path", suffix))
            .drop("taken")
        )

    def _steps_without(self, pattern: str) -> list[Step]:
        data_dir = Folder(self._spark, self._log.data_path)
        matched = {
            f"{data_dir.path}/{write_dir}"
            for write_dir, _ in data_dir.find(f"*/{pattern}")
        }
        return [step for step in self._log.steps() if step.path not in matched]

    def _without(self, files: DataFrame, steps: list[Step]) -> DataFrame:
        if not steps:
            return files
        return files.join(
            self._read(steps, "files", _FILES_SCHEMA), DELIVERY_KEY, "left_anti"
        )

    def _read(self, steps: list[Step], table: str, schema: str) -> DataFrame:
        return read_files(
            self._spark, [f"{step.path}/{table}" for step in steps], schema
        )
