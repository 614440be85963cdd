"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import make_sale
from tillmart.operators import audits, enrich, marts
from tillmart.plans import landing, loads, reports
from tillmart.plans.marts import (
    compact_mart,
    late_partition_refresh,
    month_end_store_statement,
    release_parked_sales,
    sales_team_partitioned_mart,
)
from tillmart.sources.landing import LandingTables
from tillmart.sources.tables import TableReader
from tillmart.streaming.daily import StoreDailyStream
from tillmart.streaming.files import LandingStream


@pytest.fixture
def given(spark, data_dir, setting) -> TableReader:
    setting("spark.sql.maxMetadataStringLength", "2000")
    return TableReader(spark, str(data_dir / "sf0.1"))


@pytest.fixture
def plan(capsys):
    """Return a function that renders a DataFrame's physical plan as text."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written(monkeypatch) -> list[list[tuple[str, str]]]:
    """Capture the plan nodes and their output columns for each write during a test."""
    plans = []

    def flatten_plan(node) -> list[tuple[str, str]]:
        children = (node.children().apply(i) for i in range(node.children().size()))
        current = node.simpleString(1000), node.output().mkString(" ")
        return [
            current,
            *(descendant for child in children for descendant in flatten_plan(child)),
        ]

    def with_plan_capture(write):
        def wrapper(writer, *args):
            executed_plan = writer._df._jdf.queryExecution().executedPlan()
            is_adaptive = executed_plan.nodeName() == "AdaptiveSparkPlan"
            plans.append(
                flatten_plan(
                    executed_plan.initialPlan() if is_adaptive else executed_plan
                )
            )
            write(writer, *args)

        return wrapper

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


def find_raw_text_nodes(plans: list, pattern: str) -> list[str]:
    """Return the plan nodes that match `pattern` and output the raw ``line_text`` column."""
    nodes = (node for plan in plans for node in plan)
    return [
        text
        for text, columns in nodes
        if re.match(pattern, text) and "line_text" in columns
    ]


def test_header_detection_does_not_sort_or_shuffle_lines(
    spark, given, written, no_broadcast
):
    landing.inspect_landing_tables(given)
    assert not find_raw_text_nodes(written, "Sort|Exchange")
    full_scan, header_scan = find_raw_text_nodes(written, "FileScan")
    assert not re.search(r"line_no#\w+ (IN|=)", full_scan)
    assert re.search(r"line_no#\w+ (IN|=)", header_scan)


def test_lines_are_conformed_in_one_write_without_shuffle_or_python_udfs(
    spark, given, written
):
    landing.conform_sales_files(spark, given.folder)
    [parse_plan] = [plan for plan in written if "total_cost" in plan[0][1]]
    assert not any(
        re.match(r"Exchange|\w*(Python|Arrow)", text) for text, _ in parse_plan
    )


def test_load_shuffles_raw_text_once_without_broadcast(
    spark, given, written, no_broadcast
):
    loads.daily_sales_load(spark, given.folder)
    assert len(find_raw_text_nodes(written, "Exchange")) == 1


def test_micro_batch_scans_lines_once_with_path_range_filter(
    spark, given, written, output
):
    stream = LandingStream(
        spark, output, LandingTables.at(spark, given.folder), given.dimensions
    )
    stream.store_batch(given.listing.filter("size_bytes > 0").limit(3), 0)
    [scan] = [
        text
        for text in find_raw_text_nodes(written, "FileScan")
        if "landing_lines" in text
    ]
    assert re.search(r"file_path#\d+ >= ", scan)


def test_monthly_mart_prunes_columns_and_shuffles_only_aggregates(given, plan):
    text = plan(marts.customer_monthly(given.sales, given.dimensions))
    assert not re.search("product_name|payment_mode|landed_at|reviews", text)
    assert re.findall(r"Exchange hashpartitioning.*\n\W*(\w+)", text) == [
        "HashAggregate"
    ]


def test_sales_are_preaggregated_before_joining_large_customer_table(
    spark, given, plan
):
    customers = spark.range(10**10).toDF("customer_id")
    dimensions = enrich.Dimensions(customers, given.stores, given.sellers)
    after_scan = plan(
        marts.aggregate_seller_monthly(given.sales, dimensions)
    ).partition("FileScan")[0]
    assert "SortMergeJoin [customer_id" in after_scan
    assert "partial_sum" in after_scan.rpartition("Exchange hashpartitioning")[2]


def test_top_customers_applies_group_limit_before_shuffle(spark, given, plan):
    text = plan(reports.top_customers_per_store_month(spark, given.folder))
    assert re.search(r"WindowGroupLimit.*Partial", text)


def test_cutoff_date_filter_is_pushed_down(spark, given, plan):
    text = plan(reports.dormant_customers(spark, given.folder))
    assert "LessThanOrEqual(sales_date,2025-03-31)" in text


def test_compaction_parses_paths_per_file_not_per_row(spark, odd_tables, plan, output):
    sales_team_partitioned_mart(spark, odd_tables, output)
    text = plan(compact_mart(spark, f"{output}/sales_team_by_month"))
    after_scan = re.split(r"FileScan.*total_cost", text)[0]
    before_shuffle = after_scan.rpartition("Exchange hashpartitioning")[2]
    assert (
        "partial_sum(total_cost" in before_shuffle
        and "regexp_extract" not in before_shuffle
    )


def assert_sorted_before_enrichment(plans: list, writes: int) -> None:
    enriched_plans = [plan for plan in plans if "sales_person_address" in plan[0][1]]
    assert len(enriched_plans) == writes
    for nodes in enriched_plans:
        [sorted_columns] = [
            columns for text, columns in nodes if text.startswith("Sort ")
        ]
        assert not re.search("name|address", sorted_columns)


def test_partitioned_write_avoids_sorting_names_and_addresses(given, plan):
    mart = marts.sales_team_mart(
        given.sales, given.dimensions, ["sales_month", "store_id"]
    )
    after_sort, before_sort = plan(
        mart.sortWithinPartitions("sales_month", "store_id")
    ).split("Sort [")
    assert "sales_person_address" in after_sort
    assert "sales_person_address" not in before_sort.partition("FileScan")[0]


def test_partitioned_mart_sorts_before_enrichment(spark, odd_tables, written):
    sales_team_partitioned_mart(spark, odd_tables)
    assert_sorted_before_enrichment(written, writes=1)


def test_refresh_sorts_mart_and_batch_before_enrichment(spark, tables, written):
    late_partition_refresh(spark, tables([make_sale(), make_sale(landed="2025-03-01")]))
    assert_sorted_before_enrichment(written, writes=2)


def test_statement_mart_sorts_before_enrichment(spark, odd_tables, written):
    month_end_store_statement(spark, odd_tables)
    assert_sorted_before_enrichment(written, writes=1)


def test_release_parked_sales_never_sorts_enriched_rows(
    spark, odd_tables, written, no_broadcast, monkeypatch
):
    partition_columns = []
    partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(writer, *columns):
        partition_columns.extend(columns)
        return partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    release_parked_sales(spark, odd_tables, cutoffs=[])
    sorts = [
        columns
        for nodes in written
        for text, columns in nodes
        if text.startswith("Sort ")
    ]
    assert sorts and not any(
        "total_cost" in c and "sales_person_address" in c for c in sorts
    )
    # A partitioned write adds an implicit sort that doesn't appear in the DataFrame's plan.
    assert not partition_columns


def test_streamed_sales_are_repartitioned_before_deduplication(
    spark, tables, written, output
):
    sales = TableReader(spark, tables([make_sale(landed="2025-02-11")] * 2)).sales
    StoreDailyStream(spark, output).store_batch(sales, 0)
    plan_text = "\n".join(text for text, _ in written[0])
    after_shuffle, before_shuffle = plan_text.split("Exchange")
    assert "Aggregate" in after_shuffle and "Aggregate" not in before_shuffle


def test_partition_count_scales_with_on_time_and_stored_sales(
    spark, tables, written, output, monkeypatch
):
    monkeypatch.setattr("tillmart.operators.sizing.TASK_ROWS", 1)
    cores = spark.sparkContext.defaultParallelism
    stream = StoreDailyStream(spark, output)
    duplicate = make_sale(landed="2025-02-11")
    next_day_sale = make_sale(day="2025-02-11", landed="2025-02-11")
    stream.store_batch(TableReader(spark, tables([duplicate])).sales, 0)
    written.clear()
    stream.store_batch(
        TableReader(
            spark, tables([*[duplicate] * cores, next_day_sale, make_sale()])
        ).sales,
        1,
    )
    [num_partitions] = re.findall(
        r"Exchange.*, (\d+)\)", "\n".join(text for text, _ in written[0])
    )
    assert int(num_partitions) == cores + 2


def test_purchases_are_repartitioned_before_aggregation(spark, odd_tables, written):
    reports.basket_product_pairs(spark, odd_tables)
    assert len(written) == 2
    for nodes in written:
        after_scan = "\n".join(text for text, _ in nodes).partition("FileScan")[0]
        assert "Aggregate" not in after_scan.rpartition("Exchange hashpartitioning")[2]


def test_deduplication_uses_one_shuffle_sized_by_row_count(given, plan, monkeypatch):
    assert plan(audits.deduplicate_sales(given.sales)).count("Exchange") == 1
    monkeypatch.setattr("tillmart.operators.sizing.TASK_ROWS", 1000)
    [num_partitions] = re.findall(
        r"Exchange.*, (\d+)\)", plan(audits.deduplicate_sales(given.sales))
    )
    assert int(num_partitions) * 1000 >= given.sales.count()
