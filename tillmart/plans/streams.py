"""On-demand streaming jobs: each call processes the data that arrived since the previous call.

``inbox_dir`` is the directory that receives an input table's Parquet files. ``output_dir`` holds a
job's tables and checkpoint, so it must stay the same across calls. To run a job continuously, use
the ``start`` method of its class in `tillmart.streaming`.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators.marts import INCENTIVE_RATE
from tillmart.sources.landing import LandingFolder, LandingTables
from tillmart.sources.tables import TableReader
from tillmart.streaming.base import read_table_stream
from tillmart.streaming.daily import StoreDailyStream
from tillmart.streaming.files import LandingStream
from tillmart.streaming.marts import CustomerMonthlyStream, IncentiveLeaderboardStream


def stream_landing_files(
    spark: SparkSession, tables_dir: str, inbox_dir: str, output_dir: str
) -> DataFrame:
    """Validate, conform and enrich newly listed files, and append their sales exactly once."""
    landing_zone = LandingTables.at(spark, tables_dir)
    job = LandingStream(
        spark, output_dir, landing_zone, TableReader(spark, tables_dir).dimensions
    )
    job.catch_up(read_table_stream(spark, inbox_dir, "landing_files"))
    return job.table()


def stream_landing_folder(
    spark: SparkSession, tables_dir: str, source_dir: str, output_dir: str
) -> DataFrame:
    """Validate, conform and enrich new files in ``source_dir``, appending sales exactly once."""
    landing_zone = LandingFolder(spark, source_dir)
    job = LandingStream(
        spark, output_dir, landing_zone, TableReader(spark, tables_dir).dimensions
    )
    job.catch_up(landing_zone.arrivals())
    return job.table()


def stream_customer_monthly_mart(
    spark: SparkSession, tables_dir: str, inbox_dir: str, output_dir: str
) -> DataFrame:
    """Incrementally update monthly customer totals, including past months for late sales."""
    job = CustomerMonthlyStream(
        spark, output_dir, TableReader(spark, tables_dir).dimensions
    )
    job.catch_up(read_table_stream(spark, inbox_dir, "sales_fact"))
    return job.table()


def stream_incentive_leaders(
    spark: SparkSession,
    tables_dir: str,
    inbox_dir: str,
    output_dir: str,
    rate: Decimal = INCENTIVE_RATE,
) -> DataFrame:
    """Update the leaderboard of top sellers and projected incentives per store and month."""
    job = IncentiveLeaderboardStream(
        spark, output_dir, TableReader(spark, tables_dir).dimensions, rate
    )
    job.catch_up(read_table_stream(spark, inbox_dir, "sales_fact"))
    return job.table()


def stream_store_daily_totals(
    spark: SparkSession, inbox_dir: str, output_dir: str, grace_days: int = 7
) -> DataFrame:
    """Update daily store totals, deduplicating resent sales and quarantining very late ones."""
    job = StoreDailyStream(spark, output_dir, grace_days)
    job.catch_up(read_table_stream(spark, inbox_dir, "sales_fact"))
    return job.table()
