"""Lookup joins that handle skewed join keys and lookup tables of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.operators.sizing import fits_broadcast

# Keys above this fraction of rows are salted. Adaptive query execution handles remaining skew.
HOT_KEY_SHARE = 0.01


def find_frequent_values(
    df: DataFrame, columns: list[str], min_support: float
) -> dict[str, list]:
    """Return up to ``1 / min_support`` candidate frequent values per column.

    Includes every non-null value that occurs in more than a ``min_support`` fraction of rows.
    Runs in one pass with a fixed number of counters per task, without shuffling rows.
    """
    frequent_items = df.freqItems(columns, min_support).first()
    return {
        column: [value for value in values if value is not None]
        for column, values in zip(columns, frequent_items, strict=True)
    }


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table on a single key. See `join_lookups`."""
    return join_lookups(df, {key: lookup}, how)


def join_lookups(
    df: DataFrame, lookups: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to several lookup tables, given as a mapping from join key to table.

    Tables that pass the size check are broadcast to avoid shuffling ``df``. The rest use a shuffle
    join with salted hot keys. Detecting hot keys takes an extra pass over the key columns, so
    materialize ``df`` first if it is expensive to compute. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.
    """
    shuffle_keys = [
        key for key, lookup in lookups.items() if not fits_broadcast(lookup)
    ]
    hot_keys = (
        find_frequent_values(df, shuffle_keys, HOT_KEY_SHARE) if shuffle_keys else {}
    )
    # Run shuffle joins first, before the broadcast joins widen the rows.
    for key in shuffle_keys:
        df = _salted_join(df, lookups[key], key, hot_keys[key], how)
    for key, lookup in lookups.items():
        if key not in shuffle_keys:
            df = df.join(F.broadcast(lookup), key, how)
    return df


def join_lookup_preaggregated(
    df: DataFrame, lookup: DataFrame, key: str, how: str, measures: Sequence[str]
) -> DataFrame:
    """Join like `join_lookup`, for rows whose ``measures`` are only summed downstream.

    If the lookup table is too large to broadcast, ``df`` is pre-aggregated by all other columns.
    This shuffles fewer rows and reduces each hot key to one row per group before the join.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)
    group_columns = [name for name in df.columns if name not in measures]
    preaggregated = df.groupBy(*group_columns).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return preaggregated.join(lookup, key, how)


def _salted_join(
    df: DataFrame, lookup: DataFrame, key: str, hot_keys: list, how: str
) -> DataFrame:
    """Run a shuffle join, salting hot and null keys into one bucket per shuffle partition.

    The salt is derived from the input partition ID. This spreads even identical rows, and a task
    retried after an executor loss sends every row to the same partition as its first attempt.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot: Column = F.col(key).isin(hot_keys)
    row_salt = F.when(
        is_hot | F.isnull(key), F.spark_partition_id() % num_salts
    ).otherwise(0)
    lookup_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return (
        df.withColumn("_salt", row_salt)
        .join(lookup.withColumn("_salt", lookup_salt), [key, "_salt"], how)
        .drop("_salt")
    )
