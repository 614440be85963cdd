"""Write tables to files and read them back, preserving values and types."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmart.operators.sizing import cluster_for_write
from tillmart.storage import Folder

# RFC 4180 with a header, and no trimming, so that text survives the round trip.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FORMAT_OPTIONS = {"csv": _CSV_OPTIONS}
# Write a _SUCCESS marker regardless of the cluster default.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Multiline CSV is not splittable, so each file is read by a single task.
CSV_FILE_ROWS = 250_000


def write_files(
    frame: DataFrame,
    path: str,
    *,
    data_format: str = "parquet",
    folders: Sequence[str] = (),
    clustered: bool = False,
) -> None:
    """Write a DataFrame, partitioned by the ``folders`` columns if given. Raises on failure.

    Data is staged in a sibling directory and then renamed to ``path``, so a failed write leaves any
    existing table intact. A replaced table is archived, not deleted. Set ``clustered`` if
    `cluster_for_write` or `repartition_for_write` has already been applied.
    """
    if folders and not clustered:
        frame = cluster_for_write(frame, folders)
    target_dir = Folder(frame.sparkSession, path)
    staging_dir = target_dir.sibling(f"_draft-{uuid.uuid4().hex}")
    size_options = {"maxRecordsPerFile": CSV_FILE_ROWS} if data_format == "csv" else {}
    (
        frame.write.format(data_format)
        .options(
            **_WRITE_OPTIONS, **_FORMAT_OPTIONS.get(data_format, {}), **size_options
        )
        .partitionBy(*folders)
        .save(staging_dir.path)
    )
    if target_dir.exists():
        target_dir.retire()
    staging_dir.move_to(target_dir)


def read_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str,
    *,
    data_format: str = "parquet",
    base_path: str | None = None,
) -> DataFrame:
    """Read `write_files` output with exactly the columns in ``schema``. ``paths`` may be empty."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    reader = spark.read.schema(schema).options(**_FORMAT_OPTIONS.get(data_format, {}))
    if base_path and paths:
        reader = reader.option("basePath", base_path)
    return reader.load(
        paths if isinstance(paths, str) else list(paths), data_format
    ).selectExpr(*(f"`{name}`" for name in schema.names))


def overwrite_table(
    frame: DataFrame, path: str, *, data_format: str = "parquet", **write_kwargs
) -> DataFrame:
    """Overwrite the table at ``path`` using `write_files` and return the stored table."""
    write_files(frame, path, data_format=data_format, **write_kwargs)
    return read_files(frame.sparkSession, path, frame.schema, data_format=data_format)
