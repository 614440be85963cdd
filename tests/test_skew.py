"""Tests for joins, writes and running totals with skewed keys and large tables."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.builders import rows, get_parquet_mtimes
from tillmart.operators.joins import join_lookup, join_lookup_preaggregated
from tillmart.operators.running import with_running_total
from tillmart.operators.sizing import fits_broadcast
from tillmart.sinks.files import write_files
from tillmart.workspace import materialize


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    return spark.range(0, 3000, 1, 8).selectExpr(
        "decode(id % 3, 0, 0L, 1, id) AS key", "1L AS n"
    )


@pytest.fixture
def table(spark):
    return spark.range(2000).selectExpr("id div 2 AS key", "id AS detail")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, table, no_broadcast, how):
    assert rows(join_lookup(skewed, table, "key", how)) == rows(
        skewed.join(table, "key", how)
    )


def test_hot_and_null_keys_are_spread_across_partitions(
    skewed, table, no_broadcast, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined_df = join_lookup(skewed, table, "key", "left").select(
        "key", F.spark_partition_id()
    )
    partitions_per_key = dict(joined_df.distinct().groupBy("key").count().collect())
    assert min(partitions_per_key[0], partitions_per_key[None]) >= 4


def test_preaggregated_lookup_preserves_totals(skewed, table, no_broadcast):
    preaggregated_df = join_lookup_preaggregated(
        skewed, table, "key", "left_semi", ["n"]
    )
    plain_join_df = skewed.join(table, "key", "left_semi")
    assert rows(preaggregated_df) == rows(plain_join_df.groupBy("key").sum("n"))


def test_fits_broadcast_uses_uncompressed_size(spark):
    assert fits_broadcast(spark.range(10)) and not fits_broadcast(spark.range(10**12))
    paths_df = materialize(
        spark.range(100_000).selectExpr(
            "id", "repeat('folder/', 100) || id % 9 AS path"
        )
    )
    assert fits_broadcast(paths_df.select("id")) and not fits_broadcast(paths_df)


def test_write_splits_only_skewed_partitions_into_multiple_files(
    spark, setting, output
):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16KB")
    sales = spark.range(0, 100_000, 1, 8).selectExpr(
        "id", "if(id % 1000 = 0, 2, 1) AS store_id"
    )
    write_files(sales, output, folders=["store_id"])
    file_counts = Counter(name.partition("/")[0] for name in get_parquet_mtimes(output))
    assert file_counts["store_id=1"] >= 4 and file_counts["store_id=2"] == 1


def test_running_total_accumulates_across_blocks(spark):
    input_df = spark.range(100).withColumn("parity", F.expr("id % 2"))
    result_df = with_running_total(
        input_df,
        "total",
        F.col("id"),
        groups=["parity"],
        order="id",
        block=F.expr("id div 7"),
    )
    assert rows(result_df, "parity", "total") == [
        (parity, total)
        for parity in (0, 1)
        for total in accumulate(range(parity, 100, 2))
    ]
