"""Running totals over groups too large for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(
    df: DataFrame,
    output_column: str,
    value: Column,
    *,
    groups: Sequence[str],
    order: str,
    block: Column,
) -> DataFrame:
    """Add ``output_column``, the running total of ``value`` per group, including the current row.

    Rows are ordered by ``block`` and then by ``order``, which must be unique within a block. Group
    columns and blocks must not be null. A plain window would send a whole group to one task, so
    each block is summed independently and the group-level window sees only one subtotal per block.
    """
    block_keys = [*groups, "_block"]
    df = df.withColumns({"_block": block, "_value": value})
    offset_window = (
        Window.partitionBy(*groups)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*block_keys)
        .agg(F.sum("_value").alias("_subtotal"))
        .select(
            *block_keys,
            F.zeroifnull(F.sum("_subtotal").over(offset_window)).alias("_offset"),
        )
    )
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.join(offsets, block_keys)
        .withColumn(
            output_column, F.col("_offset") + F.sum("_value").over(block_window)
        )
        .drop("_block", "_value", "_offset")
    )
