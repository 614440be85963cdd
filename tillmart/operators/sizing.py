"""Size-based heuristics for broadcast joins and partitioning."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

# Spark's broadcast threshold applies to compressed size. Allow this multiple of it in memory.
DECOMPRESSION_FACTOR = 4
# Files this small fit in memory even at a 1000x compression ratio, so skip measuring them.
TINY_BYTES = 64 * 2**10
# Target row count for tasks that buffer rows in memory, as Spark sizes tasks by compressed bytes.
TASK_ROWS = 500_000


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``.

    The optimizer's estimate rules out large tables without a job. It rests on compressed bytes,
    though, so the rows of a table that passes are measured as well.
    """
    threshold = _get_conf_bytes(df, "spark.sql.autoBroadcastJoinThreshold")
    plan_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if plan_bytes > threshold:
        return False
    return (
        plan_bytes <= TINY_BYTES
        or estimate_in_memory_bytes(df) <= DECOMPRESSION_FACTOR * threshold
    )


def estimate_in_memory_bytes(df: DataFrame) -> int:
    """Estimate the DataFrame's in-memory size in bytes."""
    row_bytes = sum(map(_estimate_field_bytes, df.schema), F.lit(8).cast("bigint"))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def cluster_for_write(df: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Rebalance by partition columns so small partitions get one file and skewed ones are split."""
    return df.hint("rebalance", *folders)


def repartition_for_write(
    df: DataFrame, folders: Sequence[Column | str], source: DataFrame | None = None
) -> DataFrame:
    """Like `cluster_for_write`, but use one task per `TASK_ROWS` rows, regardless of compression.

    Larger output partitions are salted across tasks. Counting rows requires an extra scan of the
    partition columns. If ``df`` is expensive to compute, pass its ``source`` to count that instead.
    """
    partition_hash = F.xxhash64(*folders).alias("_folder")
    row_count = F.col("count")
    split_spec = F.when(
        row_count > TASK_ROWS, F.struct("_folder", F.ceil(row_count / TASK_ROWS))
    )
    partition_counts = (
        (df if source is None else source).groupBy(partition_hash).count()
    )
    # Safe to collect: there are fewer skewed partitions than tasks.
    total_rows, skewed = partition_counts.agg(
        F.sum(row_count), F.collect_list(split_spec)
    ).first()
    spark = df.sparkSession
    num_tasks = _num_partitions_for_rows(spark, total_rows or 0)

    keyed = df.select("*", partition_hash)
    salt = F.lit(0)
    if skewed:
        salt_buckets = spark.createDataFrame(skewed, "_folder bigint, _pieces bigint")
        keyed = keyed.join(F.broadcast(salt_buckets), "_folder", "left")
        # Hashing the input partition ID spreads duplicate rows and is stable across task retries.
        row_hash = F.xxhash64(F.spark_partition_id(), *df.columns)
        salt = F.zeroifnull(F.pmod(row_hash, F.col("_pieces")))
    task_id = ((F.pmod("_folder", num_tasks) + salt) % num_tasks).cast("int")
    return (
        keyed.withColumn("_task", task_id)
        .repartitionById(num_tasks, "_task")
        .select(*df.columns)
    )


def sort_for_write(df: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Sort each task by partition columns so a write after broadcast joins can skip its sort."""
    # The non-deterministic filter stops the optimizer from eliminating a sort below a join.
    return df.sortWithinPartitions(*folders).filter(F.spark_partition_id() >= 0)


def estimate_num_partitions(df: DataFrame, more_rows: int = 0) -> int:
    """Return a partition count that uses all cores, with at most about `TASK_ROWS` rows each.

    ``more_rows`` is a precomputed count of additional rows that will share these partitions.
    """
    return _num_partitions_for_rows(df.sparkSession, df.count() + more_rows)


def _num_partitions_for_rows(spark: SparkSession, row_count: int) -> int:
    return max(spark.sparkContext.defaultParallelism, math.ceil(row_count / TASK_ROWS))


def _estimate_field_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, StringType | BinaryType):
        return 8 + F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, AtomicType):
        return 8
    return 8 + F.zeroifnull(F.octet_length(F.to_json(field.name)))


def _get_conf_bytes(df: DataFrame, key: str) -> int:
    """Parse a Spark size setting, such as ``10MB`` or ``-1``, into bytes."""
    value = df.sparkSession.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
