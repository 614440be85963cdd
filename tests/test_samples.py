"""Tests for synthetic sample data generation."""

from dataclasses import replace
from datetime import date

import pytest

from tests.builders import rows, get_parquet_mtimes
from tillmart.operators import audits, enrich
from tillmart.plans import landing, samples
from tillmart.sources.synthetic import SampleDataGenerator
from tillmart.sources.tables import TableReader

MARCH = (date(2025, 3, 1), date(2025, 3, 31))


def test_generated_sales_are_consistent_with_dimensions(spark):
    generator = SampleDataGenerator(spark)
    sales = generator.sales(2000, *MARCH)
    dimensions = enrich.Dimensions(
        generator.customers(), generator.stores(), generator.sellers()
    )
    assert enrich.count_matches(sales, dimensions) == enrich.MatchCounts(2000, 2000)
    assert audits.find_invalid_line_totals(sales).isEmpty()
    assert set(
        rows(audits.compute_price_deviations(sales, generator.products()), "price_gap")
    ) == {("0.00",)}
    assert len(set(rows(sales, "sales_person_id", "store_id"))) == 9
    assert len(set(rows(sales, "sales_date"))) == 31


def test_generated_rows_depend_only_on_seed(spark):
    generator = SampleDataGenerator(spark)
    small_sample = set(rows(generator.sales(50, *MARCH)))
    assert small_sample <= set(rows(generator.sales(200, *MARCH)))
    assert small_sample != set(rows(replace(generator, seed=2).sales(50, *MARCH)))


def test_sample_files_cover_accepted_and_rejected_cases(spark, output):
    samples.write_sample_data(spark, output, history_rows=100, daily_rows=50)
    assert TableReader(spark, f"{output}/tables").sales.count() == 100
    report = landing.scan_landing_folder(spark, f"{output}/landing")
    assert rows(report.groupBy("status").sum("good_rows")) == [
        ("accepted", 50 + samples.NONSTANDARD_FILE_ROWS),
        ("bad_suffix", 0),
        ("missing_columns", 0),
    ]


def test_sample_data_does_not_overwrite_existing_tables(spark, output):
    spark.range(1).write.parquet(f"{output}/tables/sales_fact.parquet")
    mtimes_before = get_parquet_mtimes(output)
    with pytest.raises(FileExistsError):
        samples.write_sample_data(spark, output, history_rows=100, daily_rows=50)
    assert get_parquet_mtimes(output) == mtimes_before
