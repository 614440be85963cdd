"""Exactly-once file additions and replacements for a plain Parquet table."""

from collections.abc import Callable
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.sinks.files import read_files, write_files
from tillmart.sources.tree import FileTree
from tillmart.storage import Folder

_CHANGES_DIR = "_changes"


class FileSwapCommitter:
    """Commits named file changes to a table.

    A change stages its files under ``_changes/``, which readers ignore, then writes a manifest of
    the renames that move new files in and replaced files out. At that point it is committed, and
    the next caller completes any pending renames. Replaced files are retained in the change's
    ``old`` folder. A reader that lists the table during the renames may see a partial change.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Folder(spark, path)

    def names(self) -> list[str]:
        """Return the sorted names of the committed changes."""
        return sorted(
            unquote(name)
            for _, name, _ in self._table.find(f"{_CHANGES_DIR}/*/renames")
        )

    def folder(self, name: str) -> Folder:
        """Return the folder for a change's files and any extra data the caller stores with it."""
        return self._table.child(self._relative(name))

    def apply(
        self,
        name: str,
        write_fn: Callable[[str], None],
        replaced_files: DataFrame | None = None,
    ) -> None:
        """Swap in the output of ``write_fn(folder)`` for any ``replaced_files``.

        ``replaced_files`` comes from `list_data_files`. Skips the write if ``name`` is committed.
        """
        if name not in self.names():
            change_dir = self.folder(name)
            file_path = F.col("file_path")
            write_fn(change_dir.child("new").path)
            staged_path, backup_path = (
                F.concat(F.lit(f"{self._relative(name)}/{subdir}/"), file_path)
                for subdir in ("new", "old")
            )
            renames = list_data_files(change_dir.child("new")).select(
                staged_path, file_path
            )
            if replaced_files is not None:
                renames = renames.union(replaced_files.select(file_path, backup_path))
            write_files(
                renames.toDF("file_path", "target"), change_dir.child("renames").path
            )
        self.finish()

    def note(self, name: str) -> None:
        """Mark a change as applied when its rows are already in the table."""
        self.folder(name).child("done").create()
        self.folder(name).child("renames").create()

    def finish(self) -> None:
        """Complete the pending renames of committed changes, including interrupted ones."""
        done = {
            unquote(name) for _, name, _ in self._table.find(f"{_CHANGES_DIR}/*/done")
        }
        tree = FileTree(self._table.spark, self._table.path)
        for change_dir in (
            self.folder(name) for name in self.names() if name not in done
        ):
            schema = "file_path string, target string"
            if missing := tree.move(
                read_files(tree.spark, change_dir.child("renames").path, schema), tree
            ):
                raise FileNotFoundError(
                    f"{missing} file(s) of {change_dir.path} are gone"
                )
            change_dir.child("done").create()

    @staticmethod
    def _relative(name: str) -> str:
        return f"{_CHANGES_DIR}/{quote(name, safe='')}"


def list_data_files(folder: Folder) -> DataFrame:
    """List the files visible to table readers: relative ``file_path``, ``size_bytes`` and ``uri``.

    ``uri`` matches the value that readers see in ``_metadata.file_path``.
    """
    return (
        folder.spark.read.load(
            folder.path, "binaryFile", recursiveFileLookup=True
        ).select(
            F.substr("path", F.lit(len(folder.uri()) + 2)).alias("file_path"),
            F.col("length").alias("size_bytes"),
            F.col("_metadata.file_path").alias("uri"),
        )
        # Only metadata is read, so partitions don't need to be based on file size.
        .coalesce(folder.spark.sparkContext.defaultParallelism)
    )
