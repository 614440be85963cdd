"""Base class and source reader shared by the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillmart.schemas import TABLE_SCHEMAS
from tillmart.workspace import staging_scope


def read_table_stream(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Stream an input table from Parquet files in ``input_dir`` and its subdirectories."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``path``.

    Spark may replay a micro-batch after a restart. Each job makes its writes idempotent by keying
    them on the batch ID, which gives exactly-once results.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables. Replaying a batch must be a no-op."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, source_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query, with an optional trigger such as ``processingTime="5 minutes"``."""
        writer = source_df.writeStream.option(
            "checkpointLocation", f"{self.path}/progress"
        )
        writer = writer.foreachBatch(staging_scope()(self.store_batch))
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, source_df: DataFrame) -> StreamingQuery:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(source_df, availableNow=True)
        query.awaitTermination()
        return query
