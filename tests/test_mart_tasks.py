"""Tests that rows per write task stay bounded for the mart partitioned by month and store."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import make_sale, get_visible_parquet_mtimes
from tests.compare import assert_same_rows
from tillmart.plans import marts, marts_sql

TASK_ROWS = 100


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr("tillmart.operators.sizing.TASK_ROWS", TASK_ROWS)


def make_skewed_sales(**kwargs) -> list[tuple]:
    """Build sales for one skewed partition of `10 * TASK_ROWS` rows and a few small partitions."""
    large_partition = [
        make_sale(f"{amount}.00", **kwargs) for amount in range(10 * TASK_ROWS)
    ]
    small_partition = [
        make_sale(f"{amount}.00", store=2, **kwargs) for amount in range(20)
    ]
    return [
        *large_partition,
        *small_partition,
        *[make_sale(day=None, **kwargs)] * 2,
        make_sale(store=None, **kwargs),
    ]


def rows_per_task(mart_dir: str) -> list[int]:
    """Count the rows written by each task. A task uses the same file name in every partition."""
    row_counts = Counter()
    for name in get_visible_parquet_mtimes(mart_dir):
        path = Path(mart_dir, name)
        row_counts[path.name] += pq.read_metadata(path).num_rows
    return list(row_counts.values())


def test_refresh_bounds_rows_per_task_for_initial_and_incremental_writes(
    spark, tables, output
):
    folder = tables(make_skewed_sales() + make_skewed_sales(landed="2025-03-01"))
    refreshed = marts.late_partition_refresh(spark, folder, output)
    assert_same_rows(refreshed, folder, marts_sql.REFRESHED_PARTITIONS)
    assert max(rows_per_task(f"{output}/sales_team_by_month")) <= 2 * TASK_ROWS


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_statement_splits_only_skewed_partition(
    spark, tables, output, setting, broadcast_limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    folder = tables(make_skewed_sales())
    mart_dir = f"{output}/sales_team_by_month"
    statement = marts.month_end_store_statement(spark, folder, output)
    assert_same_rows(statement, folder, marts_sql.MONTH_END_STATEMENT)
    assert max(rows_per_task(mart_dir)) <= 2 * TASK_ROWS
    assert Counter(
        str(Path(name).parent) for name in get_visible_parquet_mtimes(mart_dir)
    ) == {
        "sales_month=2025-02/store_id=1": 10,
        "sales_month=2025-02/store_id=2": 1,
        "sales_month=__HIVE_DEFAULT_PARTITION__/store_id=1": 1,
    }
