"""Synthetic input data for trying out the jobs."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillmart.functions import paths
from tillmart.operators import manifest
from tillmart.schemas import MANDATORY_COLUMNS
from tillmart.sinks.files import write_files
from tillmart.sources.landing import LandingFolder
from tillmart.sources.synthetic import SampleDataGenerator
from tillmart.sources.tables import TableReader
from tillmart.storage import Folder
from tillmart.workspace import run_concurrently

HISTORY_DAYS = 456
NONSTANDARD_FILE_ROWS = 200


def write_sample_data(
    spark: SparkSession,
    output_dir: str,
    history_rows: int = 500_000,
    daily_rows: int = 10_000,
    customers: int = 20,
    stores: int = 3,
    day: date = date(2025, 4, 1),
    seed: int = 1,
) -> DataFrame:
    """Generate sample input tables in ``tables/`` and one day of CSV files in ``landing/``.

    The sales history ends the day before ``day``. In addition to the standard files, one file has
    an extra column and one is missing ``store_id``; Spark's marker and checksum files cover the
    invalid-extension case. Existing data is never overwritten. Returns the landing file manifest.
    """
    generator = SampleDataGenerator(spark, customers, stores, seed=seed)
    tables = {
        "dim_customer": generator.customers(),
        "dim_store": generator.stores(),
        "dim_sales_team": generator.sellers(),
        "dim_product": generator.products(),
        "sales_fact": generator.sales(
            history_rows, day - timedelta(HISTORY_DAYS), day - timedelta(1)
        ),
    }
    extra_column_df = (
        generator.sales(NONSTANDARD_FILE_ROWS, day - timedelta(1), day)
        .drop("landed_at")
        .coalesce(1)
    )
    landing_dfs = {
        "standard": generator.sales(daily_rows, day, day).select(*MANDATORY_COLUMNS),
        "extra_column": extra_column_df,
        "missing_column": extra_column_df.drop("store_id"),
    }
    table_reader = TableReader(spark, f"{output_dir}/tables")
    landing_dir = f"{output_dir}/landing"
    writes = [
        (df, table_reader.path(name), "parquet") for name, df in tables.items()
    ] + [
        (df, f"{landing_dir}/{paths.SOURCE_PREFIX}{day}/{variant}", "csv")
        for variant, df in landing_dfs.items()
    ]
    for _, path, _ in writes:
        if Folder(spark, path).exists():
            raise FileExistsError(path)
    run_concurrently(
        spark,
        *(partial(write_files, df, path, data_format=fmt) for df, path, fmt in writes),
    )
    return manifest.manifest(LandingFolder(spark, landing_dir).listing())
