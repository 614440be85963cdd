"""Utilities for staging data in shared cluster storage and running Spark actions concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillmart.errors import MissingCheckpointDirError
from tillmart.storage import TemporaryFolder

_cleanups: ContextVar[ExitStack | None] = ContextVar("cleanups", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back to a temporary folder, which is
    removed when the application ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise MissingCheckpointDirError(
                "set spark.checkpoint.dir to a folder all executors share"
            )
        shared_dir = TemporaryFolder(
            spark, f"{tempfile.gettempdir()}/tillmart-{uuid.uuid4().hex}"
        ).path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/tillmart/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch path."""
    return (
        str(output_dir).rstrip("/") if output_dir else new_scratch_path(spark, "output")
    )


def materialize(df: DataFrame, folders: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to a Parquet staging table in the shared directory and read it back.

    The table survives executor loss, supports column pruning, and gives joins accurate size
    statistics. It is removed when the enclosing `staging_scope` exits or, without one, when the
    application ends. It is partitioned by the ``folders`` columns to allow partition pruning.
    """
    spark = df.sparkSession
    staging_dir = create_staging_dir(spark)
    df.write.mode("append").partitionBy(*folders).parquet(staging_dir.path)
    return spark.read.schema(df.schema).parquet(staging_dir.path)


def create_staging_dir(spark: SparkSession) -> TemporaryFolder:
    """Create a shared staging directory, removed when its `staging_scope` or the application ends."""
    staging_dir = TemporaryFolder(spark, new_scratch_path(spark, "stage"))
    if cleanup_stack := _cleanups.get():
        cleanup_stack.callback(staging_dir.remove)
    return staging_dir


@contextmanager
def staging_scope() -> Iterator[None]:
    """Remove the tables staged inside this block on exit, so they don't accumulate across runs."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanups.reset, _cleanups.set(cleanup_stack))
        yield


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared directory; cheaper than `materialize` if size statistics aren't needed."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results. Exceptions propagate."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
