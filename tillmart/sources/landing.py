"""Landing zones for incoming sales files. Each provides a file listing and the files' lines."""

from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.functions import paths
from tillmart.operators.joins import join_lookup
from tillmart.sources import file_tasks
from tillmart.sources.tables import TableReader
from tillmart.sources.tree import FileTree
from tillmart.workspace import materialize


class LandingZone(Protocol):
    # The physical files, or None for a table-backed zone, where only the lines can be archived.
    tree: FileTree | None

    def listing(self) -> DataFrame:
        """Return ``file_path``, ``size_bytes`` and ``modified_at`` for every entry in the zone."""

    def lines(self, files: DataFrame) -> DataFrame:
        """Return ``file_path``, ``line_no`` and ``line_text`` for the given listing rows.

        May include lines from other files, since a load joins lines to their files anyway.
        """

    def own_lines(self, files: DataFrame) -> DataFrame:
        """Return `lines` filtered to exactly the given files."""


class LandingTables:
    """A landing zone backed by listing and line tables that an upstream collector maintains."""

    tree = None

    def __init__(self, listing: DataFrame, lines: DataFrame):
        self._listing = listing
        self._lines = lines

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "LandingTables":
        reader = TableReader(spark, folder)
        return cls(reader.listing, reader.lines)

    def listing(self) -> DataFrame:
        return self._listing

    def lines(self, files: DataFrame) -> DataFrame:
        """Filter lines to the files' min/max path range, which enables data skipping."""
        min_path, max_path = files.agg(F.min("file_path"), F.max("file_path")).first()
        return self._lines.filter(F.col("file_path").between(min_path, max_path))

    def own_lines(self, files: DataFrame) -> DataFrame:
        return join_lookup(
            self.lines(files), files.select("file_path"), "file_path", "left_semi"
        )


class LandingFolder:
    """A landing zone backed by a tree of UTF-8 files, which executors list and read in byte ranges.

    With ``skip_bom``, a leading byte-order mark is stripped from each file's first line.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        range_bytes: int = 32 * 2**20,
        skip_bom: bool = False,
    ):
        self.tree = FileTree(spark, folder)
        self._range_bytes = range_bytes
        self._skip_bom = skip_bom

    def listing(self) -> DataFrame:
        return self.tree.listing()

    def lines(self, files: DataFrame) -> DataFrame:
        """Read the CSV files once and materialize their lines, with LF or CRLF endings stripped."""
        starts = F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(self._range_bytes))
        ranges = (
            files.filter(paths.is_csv() & (F.col("size_bytes") > 0))
            .select("file_path", "size_bytes", F.explode(starts).alias("start"))
            .withColumn(
                "stop", F.least(F.col("start") + self._range_bytes, "size_bytes")
            )
        )
        range_count, total_bytes, nonfinal_count = ranges.selectExpr(
            "count(*)", "zeroifnull(sum(stop - start))", "count_if(stop < size_bytes)"
        ).first()
        splits = self._with_lines_before(ranges, nonfinal_count)
        task = partial(file_tasks.read_lines, skip_bom=self._skip_bom)
        raw = self.tree.run(
            task, file_tasks.RAW_LINE_SCHEMA, splits, range_count, total_bytes
        )
        return materialize(
            raw.withColumn("line_text", F.col("line_text").cast("string"))
        )

    own_lines = lines

    def arrivals(self) -> DataFrame:
        """Return the listing as a stream. Spark's file stream skips empty and hidden files."""
        return (
            self.tree.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .option("recursiveFileLookup", True)
            .load(self.tree.root)
            .select(
                F.substr("path", F.lit(len(self.tree.root) + 2)).alias("file_path"),
                F.col("length").alias("size_bytes"),
                F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias(
                    "modified_at"
                ),
            )
        )

    def _with_lines_before(self, ranges: DataFrame, nonfinal_count: int) -> DataFrame:
        """Add each range's line offset as ``lines_before``. A file's final range is not read."""
        if not nonfinal_count:
            return ranges.withColumn("lines_before", F.lit(0))
        nonfinal = ranges.filter("stop < size_bytes")
        size = nonfinal_count * self._range_bytes
        counts = self.tree.run(
            file_tasks.count_lines,
            file_tasks.LINE_COUNT_SCHEMA,
            nonfinal,
            nonfinal_count,
            size,
        )
        running_total = F.sum("line_count").over(
            Window.partitionBy("file_path").orderBy("start")
        )
        next_start = (F.col("start") + self._range_bytes).alias("start")
        offsets = counts.select(
            "file_path", next_start, running_total.alias("lines_before")
        )
        return ranges.join(offsets, ["file_path", "start"], "left").fillna(
            {"lines_before": 0}
        )
