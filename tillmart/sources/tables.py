"""Input tables, stored as ``<name>.parquet`` in a single folder."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators.enrich import Dimensions
from tillmart.schemas import TABLE_SCHEMAS
from tillmart.storage import Folder


class TableReader:
    """Reads each table with its declared schema, avoiding a Spark job for schema inference."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def has(self, name: str) -> bool:
        return Folder(self.spark, self.path(name)).exists()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def listing(self) -> DataFrame:
        return self.read("landing_files")

    @property
    def lines(self) -> DataFrame:
        return self.read("landing_lines")

    @property
    def ledger(self) -> DataFrame:
        return self.read("staging_ledger")

    @property
    def sales(self) -> DataFrame:
        return self.read("sales_fact")

    @property
    def customers(self) -> DataFrame:
        return self.read("dim_customer")

    @property
    def stores(self) -> DataFrame:
        return self.read("dim_store")

    @property
    def sellers(self) -> DataFrame:
        return self.read("dim_sales_team")

    @property
    def products(self) -> DataFrame:
        return self.read("dim_product")

    @property
    def dimensions(self) -> Dimensions:
        return Dimensions(self.customers, self.stores, self.sellers)
