"""Distributed listing, reading and moving of files in a folder tree."""

import re
from functools import partial, reduce
from urllib.parse import quote

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tillmart.functions import paths
from tillmart.sources import file_tasks
from tillmart.storage import Folder
from tillmart.workspace import materialize

cloudpickle.register_pickle_by_value(file_tasks)

TASK_BYTES, TASK_FILES = 256 * 2**20, 1000


class FileTree:
    """The files under a root folder, each identified by its relative ``file_path``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.root = Folder(spark, folder).uri()
        # Hadoop calls the scheme s3a, and Arrow calls it s3.
        self._arrow_uri = quote(re.sub(r"\As3a:", "s3:", self.root), safe="/:@")

    def listing(self) -> DataFrame:
        """List all files and subfolders recursively, using one Spark job per level."""
        levels = []
        folders = self.spark.sql("SELECT '' AS file_path")
        pending = 1
        while pending:
            entries = self.run(
                file_tasks.list_folders, file_tasks.FILE_ENTRY_SCHEMA, folders, pending
            )
            levels.append(materialize(entries))
            folders = levels[-1].filter(paths.is_folder_marker()).select("file_path")
            pending = folders.count()
        return reduce(DataFrame.union, levels)

    def move(self, files: DataFrame, target_tree: "FileTree") -> int:
        """Rename each file to its ``target`` in a tree on the same file system.

        Already moved files are skipped, so task retries and repeated calls are idempotent. If
        ``size_bytes`` and ``modified_at`` are given, a file that no longer matches is treated as
        a different file and left in place. Returns the number of files missing from both paths.
        """
        task = partial(file_tasks.move_files, target_uri=target_tree._arrow_uri)
        return self.run(task, "file_path string", files, files.count()).count()

    def checksums(self, files: DataFrame) -> DataFrame:
        """Return each file's current ``size_bytes`` and ``sha256``, or nulls if it is missing."""
        count, total_bytes = files.selectExpr(
            "count(*)", "zeroifnull(sum(size_bytes))"
        ).first()
        return self.run(
            file_tasks.checksums, file_tasks.CHECKSUM_SCHEMA, files, count, total_bytes
        )

    def run(
        self, task, schema: str, df: DataFrame, row_count: int, total_bytes: int = 0
    ) -> DataFrame:
        """Run ``task`` across the cluster. Rows are small but represent ``total_bytes`` of I/O."""
        parallelism = self.spark.sparkContext.defaultParallelism
        target_partitions = max(
            parallelism, total_bytes // TASK_BYTES, row_count // TASK_FILES
        )
        repartitioned = df.repartition(max(min(target_partitions, row_count), 1))
        return repartitioned.mapInArrow(partial(task, self._arrow_uri), schema)
