"""Aggregate tables that merge batches incrementally and without double counting."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillmart.schemas import TOTAL_TYPE
from tillmart.sinks.files import read_files, write_files
from tillmart.sinks.steps import Step, StepCommitLog
from tillmart.storage import Folder
from tillmart.workspace import materialize, staging_scope

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TotalsTableSpec:
    """A table's schema, key, month partition column (part of the key) and additive measures.

    Any other column is an attribute of the key and takes its latest non-null value.
    """

    schema: str
    key: tuple[str, ...]
    month: str
    figures: tuple[str, ...]


CUSTOMER_MONTHLY_SPEC = TotalsTableSpec(
    schema=(
        "customer_id bigint, full_name string, address string, phone_number string, "
        f"sales_date_month string, total_sales {TOTAL_TYPE}"
    ),
    key=("customer_id", "sales_date_month"),
    month="sales_date_month",
    figures=("total_sales",),
)


class IncrementalTotalsTable:
    """A table of totals partitioned by month.

    A merge reads and rewrites only the partitions in its batch. New versions are written alongside
    the old ones and committed together, so each batch is applied atomically and exactly once. Each
    row records the ``first_batch`` and ``last_batch`` that contributed to it. ``post_merge``
    transforms the merged rows before the write, to compute values that depend on a whole month.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TotalsTableSpec,
        post_merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.layout = spec
        self._log = StepCommitLog(spark, path)
        self._settle = post_merge
        self._schema = StructType.fromDDL(
            f"{spec.schema}, first_batch string, last_batch string"
        )

    @staging_scope()
    def merge(self, totals: DataFrame, batch: str) -> None:
        """Add a batch's totals (one row per key), unless that batch name is already committed."""
        month_col = self.layout.month

        def write_batch(prior_steps: list[Step], path: str) -> None:
            df, months = self._labelled(totals, batch), []
            if prior_steps:
                df = materialize(df)
                months = [row[0] for row in df.select(month_col).distinct().collect()]
                df = self._combine(
                    self._read(prior_steps).filter(_isin_null_safe(month_col, months)),
                    df,
                )
            self._write(
                df,
                path,
                [f"{month_col}={value or _NULL_PARTITION}" for value in months],
            )

        self._log.apply(batch, write_batch)

    def replace(self, totals: DataFrame, batch: str) -> None:
        """Overwrite the table with a batch's totals, unless that batch is already committed."""

        def write_batch(prior_steps: list[Step], path: str) -> None:
            months = [
                paths[-1].rpartition("/")[2]
                for paths in self._month_folders(prior_steps)
            ]
            self._write(self._labelled(totals, batch), path, months)

        self._log.apply(batch, write_batch)

    def batches(self) -> list[str]:
        """Return the names of the batches merged so far."""
        return [step.name for step in self._log.steps()]

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._read(self._log.steps()).drop("first_batch", "last_batch")

    def read_with_actions(self, is_new: Callable[[str], Column]) -> DataFrame:
        """Read the table with the ``merge_action`` that the latest batches applied to each row.

        ``is_new`` takes the name of a batch column and returns a predicate matching those batches.
        """
        action = (
            F.when(is_new("first_batch"), "inserted")
            .when(is_new("last_batch"), "updated")
            .otherwise("unchanged")
        )
        stored = self._read(self._log.steps())
        return stored.withColumn("merge_action", action).drop(
            "first_batch", "last_batch"
        )

    def superseded_folders(self) -> list[str]:
        """Return the partition folders replaced by later merges, for a retention job to expire."""
        return [
            old
            for paths in self._month_folders(self._log.steps())
            for old in paths[:-1]
        ]

    def _labelled(self, totals: DataFrame, batch: str) -> DataFrame:
        """Add the batch columns and cast to the table schema, filling missing columns with null."""
        columns = {name: F.col(name) for name in totals.columns}
        columns |= {"first_batch": F.lit(batch), "last_batch": F.lit(batch)}
        return totals.select(
            *(
                columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                for f in self._schema
            )
        )

    def _write(self, df: DataFrame, path: str, replaced_months: list[str]) -> None:
        write_files(self._settle(df), path, folders=[self.layout.month])
        # An empty partition still needs a folder to supersede its earlier versions.
        for month in replaced_months:
            Folder(self.spark, f"{path}/{month}").create()

    def _combine(self, stored: DataFrame, updates: DataFrame) -> DataFrame:
        def build_merge_expr(field: StructField) -> str:
            old = f"old.{field.name}"
            new = f"new.{field.name}"
            if field.name in self.layout.figures:
                args = f"CAST({old} + {new} AS {field.dataType.simpleString()}), {old}, {new}"
            else:
                args = (
                    f"{old}, {new}" if field.name == "first_batch" else f"{new}, {old}"
                )
            return f"coalesce({args}) AS {field.name}"

        join_cond = F.expr(
            " AND ".join(f"old.{name} <=> new.{name}" for name in self.layout.key)
        )
        joined = stored.alias("old").join(updates.alias("new"), join_cond, "full")
        return joined.selectExpr(*map(build_merge_expr, self._schema))

    def _month_folders(self, steps: list[Step]) -> list[list[str]]:
        """Return each month's committed partition folders, oldest first."""
        order = {step.path: index for index, step in enumerate(steps)}
        root = self._log.data_path
        folders = [
            (f"{root}/{w}", month)
            for w, month in Folder(self.spark, root).find("*/*=*")
        ]
        by_month: dict[str, list[str]] = {}
        for path, month in sorted(
            (f for f in folders if f[0] in order), key=lambda f: order[f[0]]
        ):
            by_month.setdefault(month, []).append(f"{path}/{month}")
        return list(by_month.values())

    def _read(self, steps: list[Step]) -> DataFrame:
        latest_paths = [paths[-1] for paths in self._month_folders(steps)]
        return read_files(
            self.spark, latest_paths, self._schema, base_path=self._log.data_path
        )


def _isin_null_safe(column: str, values: Collection[str | None]) -> Column:
    """Build a null-safe ``isin`` predicate that supports partition pruning."""
    predicate = F.col(column).isin([value for value in values if value is not None])
    return predicate | F.isnull(column) if None in values else predicate
