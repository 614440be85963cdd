"""The row-level sales-team mart, partitioned by month and store."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.operators.joins import join_lookup
from tillmart.operators.sizing import estimate_num_partitions
from tillmart.schemas import MONEY_TYPE
from tillmart.sinks.files import read_files, write_files
from tillmart.sinks.swaps import FileSwapCommitter, list_data_files
from tillmart.storage import Folder
from tillmart.workspace import materialize

PARTITION_COLUMNS = ("sales_month", "store_id")
SALES_TEAM_SCHEMA = (
    "store_id bigint, sales_person_id bigint, sales_person_first_name string, "
    "sales_person_last_name string, store_manager_name string, manager_id bigint, "
    "is_manager string, sales_person_address string, sales_person_pincode string, "
    f"sales_date date, total_cost {MONEY_TYPE}, sales_month string"
)
TARGET_FILE_BYTES = 128 * 2**20


class PartitionedMart:
    """Plain Parquet under ``<path>/sales_month=<m>/store_id=<s>/``, readable by any reporting tool.

    Writes do not repartition their input, so apply `repartition_for_write` first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._changes = FileSwapCommitter(spark, path)

    def replace(self, df: DataFrame, batch: str = "full build") -> None:
        """Rebuild the entire mart in a staging directory, then swap it into place."""
        self._write(df, self._folder.path)
        self._changes.note(batch)

    def add_batch(self, df: DataFrame, batch: str) -> None:
        """Idempotently append a batch as new files, without reading or rewriting existing ones."""
        self._changes.apply(batch, partial(self._write, df))

    def batches(self) -> list[str]:
        """Complete any interrupted commits and return the names of all committed changes."""
        self._changes.finish()
        return self._changes.names()

    def read(self, month: str = "*") -> DataFrame:
        """Read the whole mart, or one ``yyyy-MM`` month without listing other partitions."""
        root = self._folder.path
        month_glob = f"sales_month={month}"
        # Passing store-level directories lets Spark list them in one job instead of one per month.
        paths = (
            [f"{root}/{month_glob}/store_id=*"] if self._folder.find(month_glob) else []
        )
        return read_files(self._spark, paths, SALES_TEAM_SCHEMA, base_path=root)

    def files(self) -> DataFrame:
        """Return `list_data_files` for the mart, with each file's partition path in ``folder``."""
        self._changes.finish()
        return list_data_files(self._folder).withColumn(
            "folder", F.substring_index("file_path", "/", 2)
        )

    def compact(
        self, files_df: DataFrame, target_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Compact partitions that have more files than their size requires at ``target_bytes``.

        ``files_df`` is a listing from `files`. Within each such partition, files are sorted largest
        first and assigned to bins of ``target_bytes`` by cumulative start offset. Files in the same
        bin are merged into one; single-file bins are left unchanged.
        """
        window = Window.partitionBy("folder")
        size = F.col("size_bytes")
        start_offset = F.sum(size).over(window.orderBy(size.desc(), "file_path")) - size
        needs_compaction = F.count("*").over(window) > F.ceil(
            F.sum(size).over(window) / target_bytes
        )
        merge_files_df = materialize(
            files_df.withColumns(
                {
                    "stretch": F.floor(start_offset / target_bytes),
                    "crowded": needs_compaction,
                }
            )
            .withColumn(
                "sharers", F.count("*").over(Window.partitionBy("folder", "stretch"))
            )
            .filter("crowded AND sharers > 1")
        )
        partition_dirs, total_bytes, max_file_bytes, max_bin_index = merge_files_df.agg(
            F.collect_set("folder"), F.sum(size), F.max(size), F.max("stretch")
        ).first()
        if not partition_dirs:
            return

        paths = [self._folder.child(name).path for name in partition_dirs]
        existing_df = (
            read_files(
                self._spark, paths, SALES_TEAM_SCHEMA, base_path=self._folder.path
            )
            .filter(F.col("_metadata.file_size") <= max_file_bytes)
            .withColumn("uri", F.col("_metadata.file_path"))
        )
        # Assign a partition's bins to different tasks so that each bin is written as one file.
        num_tasks = max(
            estimate_num_partitions(existing_df),
            total_bytes // target_bytes,
            max_bin_index + 1,
        )
        task_id = (
            F.pmod(F.hash("folder") + F.col("stretch"), num_tasks)
            .cast("int")
            .alias("task")
        )
        assigned_df = join_lookup(
            existing_df, merge_files_df.select("uri", task_id), "uri"
        ).drop("uri")
        compacted_df = assigned_df.repartitionById(num_tasks, "task").drop("task")
        self._changes.apply(
            f"compaction {uuid.uuid4().hex}",
            partial(self._write, compacted_df),
            merge_files_df,
        )

    @staticmethod
    def _write(df: DataFrame, path: str) -> None:
        write_files(df, path, folders=PARTITION_COLUMNS, clustered=True)
