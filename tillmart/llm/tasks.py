"""Helpers for running this package's Arrow code on executors in batches of bounded size."""

import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmart.storage import Folder, TemporaryFolder
from tillmart.workspace import new_scratch_path

Batches = Iterable[pa.RecordBatch]

# Process text in slices of about this size, because intermediate arrays are many times larger.
SLICE_BYTES = 2 * 2**20


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors that don't have it installed."""
    _ship_library_once(spark.sparkContext)


@cache
def _ship_library_once(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Running from an archive that spark-submit has already distributed.
    spark = SparkSession.builder.getOrCreate()
    temp_dir = TemporaryFolder(spark, new_scratch_path(spark, "library"))
    name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    with create_file(f"{temp_dir.uri()}/{name}") as file, zipfile.ZipFile(
        file, "w"
    ) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    context.addPyFile(f"{temp_dir.path}/{name}")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping the library first and releasing memory after."""
    ship_library(df.sparkSession)

    def run_with_cleanup(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(run_with_cleanup, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of its inputs. The first must be text.

    Null texts are passed as empty strings. The UDF is marked non-deterministic only to stop the
    optimizer from evaluating it once for a filter and again for the rows that pass.
    """
    ship_library(spark)

    def apply_in_slices(texts: pa.Array, *args: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy())
        results = [
            func(texts[s].fill_null(""), *(arg[s] for arg in args)) for s in slices
        ]
        release_memory()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system.

    Python workers outlive their tasks and may sit idle. Their allocators would otherwise retain
    their peak memory, leaving less for later stages on the same executor.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Split rows into contiguous slices whose total size is at most ``limit`` plus one row."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return [
        slice(*bounds)
        for bounds in zip(starts, [*starts[1:], len(sizes)], strict=False)
    ]


def split_text_batches(
    batches: Batches, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the string columns of each total about ``limit`` bytes."""
    for batch in batches:
        texts = [c for c in batch.columns if c.type in (pa.string(), pa.large_string())]
        sizes = sum(pc.binary_length(text).fill_null(0).to_numpy() for text in texts)
        for row_slice in slice_by_size(sizes, limit):
            yield batch[row_slice]


def iter_rows(batches: Batches, chunk_size: int = 256) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create a task output directory and return its URI. Raise if it already has a manifest."""
    folder = Folder(spark, path)
    if folder.find("manifest/*.parquet"):
        raise FileExistsError(f"{path} has been written before")
    folder.create()
    return folder.uri()


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for range reads. ``uri`` must be in the format returned by `Folder.uri`."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def create_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return file_system.open_output_stream(path, compression=None, buffer_size=2**20)


def read_subfolder(uri: str, name: str) -> Iterator[pa.Table]:
    """Yield a table per Parquet file in a subdirectory, if present. The parent ``uri`` must exist."""
    file_system, path = _resolve_uri(uri)
    if file_system.get_file_info(path).type == fs.FileType.NotFound:
        raise FileNotFoundError(uri)
    for file_info in file_system.get_file_info(
        fs.FileSelector(f"{path}/{name}", allow_not_found=True)
    ):
        if file_info.extension == "parquet":
            with pq.ParquetFile(file_info.path, filesystem=file_system) as file:
                yield file.read(use_threads=False)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    authority, _, path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest[1:])
    )
    file_system, root = _file_system({"s3a": "s3"}.get(scheme, scheme), authority)
    return file_system, f"{root.rstrip('/')}/{path}"


@cache
def _file_system(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{authority}/")
