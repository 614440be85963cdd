"""Folder operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder whose file system is resolved from its path: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def sibling(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.uri().rpartition('/')[0]}/{name}")

    def uri(self) -> str:
        """Return the path with its scheme and authority, not percent-encoded."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def find(self, pattern: str) -> list[list[str]]:
        """Return the glob matches under this folder, each as a list of relative path components."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus(self.child(pattern)._location) or []
        return [match.getPath().toString().split("/")[-depth:] for match in matches]

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def rename(self, target: "Folder") -> bool:
        return self._file_system.rename(self._location, target._location)

    def move_to(self, target: "Folder") -> None:
        if not self.rename(target):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def retire(self) -> None:
        """Soft-delete the folder by moving it under a ``_replaced`` sibling that readers ignore."""
        backup_dir = self.sibling(f"_replaced/{uuid.uuid4().hex}")
        backup_dir.create()
        self.move_to(backup_dir.child(self._location.getName()))


class TemporaryFolder(Folder):
    """A new folder that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
