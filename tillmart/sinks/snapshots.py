"""Tables published as immutable, versioned snapshot folders."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmart.errors import MartExistsError
from tillmart.sinks.files import read_files, write_files
from tillmart.storage import Folder

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


class SnapshotStore:
    """Snapshots at ``<path>/<key>=<version>``, versioned by default by a run's epoch milliseconds.

    A snapshot becomes visible once Spark has committed it and written its ``_SUCCESS`` file.
    Partial output from a failed write is never read, and the next attempt overwrites it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str = "snapshot_ms",
        data_format: str = "parquet",
    ):
        self._folder = Folder(spark, path)
        self._key = key
        self._format = data_format

    def path(self, version: int) -> str:
        return f"{self._folder.path}/{self._key}={version}"

    def numbers(self) -> list[int]:
        """Return the committed snapshot versions, oldest first."""
        markers = self._folder.find(f"{self._key}=*/_SUCCESS")
        return sorted(int(name.partition("=")[2]) for name, _ in markers)

    def publish(
        self,
        df: DataFrame,
        version: int,
        *,
        mode: str = "overwrite",
        folders: Sequence[str] = (),
    ) -> None:
        """Write snapshot ``version``, unless it is already committed.

        ``mode`` is the save mode for the table that the latest snapshot represents. With
        ``overwrite`` the new snapshot contains only ``df``; with ``append`` it also contains the
        previous snapshot's rows. ``ignore`` and ``error`` publish only a table's first snapshot.
        """
        if mode not in SAVE_MODES:
            raise ValueError(f"save mode must be one of {SAVE_MODES}, not {mode!r}")
        published = self.numbers()
        if version in published or (published and mode == "ignore"):
            return
        if published and mode.startswith("error"):
            raise MartExistsError(f"{self._folder.path} has been published before")
        if mode == "append":
            previous = [v for v in published if v < version][-1:]
            df = self.read(df.schema, previous).unionByName(df)
        write_files(df, self.path(version), data_format=self._format, folders=folders)

    def retire(self, version: int) -> None:
        """Soft-delete a snapshot if it exists, hiding it from all readers of the folder."""
        if (folder := Folder(self._folder.spark, self.path(version))).exists():
            folder.retire()

    def read(
        self, schema: StructType | str, versions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the given snapshots, or all committed snapshots by default."""
        selected = self.numbers() if versions is None else versions
        return read_files(
            self._folder.spark,
            [self.path(version) for version in selected],
            schema,
            data_format=self._format,
            base_path=self._folder.path,
        )

    def latest(self, schema: StructType | str, up_to: int | None = None) -> DataFrame:
        """Read the latest committed snapshot, optionally at or before version ``up_to``."""
        eligible = [
            version for version in self.numbers() if up_to is None or version <= up_to
        ]
        return self.read(schema, eligible[-1:])
