"""Filter a large table by row address without shuffling it.

Documents are selected using a narrow table of digests. Joining the result back would shuffle the
full text. Instead, as with deletion vectors, the selected row addresses are partitioned by source
file, and each task in the next scan reads only the addresses for its own file.
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.llm import tasks
from tillmart.operators.sizing import cluster_for_write
from tillmart.workspace import materialize, create_staging_dir

# A task loads the selected addresses for this many consecutive rows of a file at a time.
STRETCH_ROWS = 2**20

_ROW_WISE_PLAN_NODES = {"Project", "Filter", "SubqueryAlias", "View"}


class AddressSet(NamedTuple):
    """A set of row addresses in shared storage that tasks can query for membership."""

    uri: str

    def holds(self, addresses: pa.StructArray) -> pa.Array:
        stretches, positions = (field.to_numpy() for field in addresses.flatten())
        is_member = np.zeros(len(addresses), bool)
        for stretch in np.unique(stretches).tolist():
            mask = stretches == stretch
            is_member[mask] = np.isin(
                positions[mask], _read_positions(self.uri, stretch)
            )
        return pa.array(is_member)


class AddressableRows:
    """A DataFrame (``frame``) with a unique ``address`` per row, based on its file and row index.

    Duplicate rows get distinct addresses, and addresses are stable across input splits and task
    retries. A DataFrame that isn't a simple Parquet scan is materialized first.
    """

    def __init__(self, df: DataFrame):
        self.frame = df if _is_parquet_scan(df) else materialize(df)
        metadata = self.frame.metadataColumn("_metadata")
        stretch = F.xxhash64(
            metadata.file_path, F.floor(metadata.row_index / STRETCH_ROWS)
        )
        self.address = F.struct(
            stretch.alias("stretch"), metadata.row_index.alias("position")
        )

    def is_among(self, addresses: DataFrame) -> Column:
        """Return a predicate for rows of ``frame`` listed in the single-column ``addresses``.

        This requires a Python worker. If the rows are already sent to one downstream, pass it the
        result of `stage_address_set` instead.
        """
        address_set = stage_address_set(addresses)
        tasks.ship_library(addresses.sparkSession)

        def is_selected(row_addresses: pa.Array) -> pa.Array:
            return address_set.holds(row_addresses)

        return F.arrow_udf(is_selected, "boolean")(self.address)


def stage_address_set(addresses: DataFrame) -> AddressSet:
    """Write the single-column ``addresses`` as an `AddressSet` with a staged table's lifetime."""
    staging_dir = create_staging_dir(addresses.sparkSession)
    clustered_df = cluster_for_write(
        addresses.toDF("address").select("address.*"), ["stretch"]
    )
    clustered_df.write.mode("append").partitionBy("stretch").parquet(staging_dir.path)
    return AddressSet(staging_dir.uri())


@lru_cache(maxsize=2)
def _read_positions(uri: str, stretch: int) -> np.ndarray:
    tables = tasks.read_subfolder(uri, f"stretch={stretch}")
    return np.concatenate(
        [np.empty(0, np.int64), *(t["position"].to_numpy() for t in tables)]
    )


def _is_parquet_scan(df: DataFrame) -> bool:
    """Return whether every row maps to a distinct row in a Parquet file."""
    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in _ROW_WISE_PLAN_NODES:
        node = node.child()
    is_parquet = (
        node.nodeName() == "LogicalRelation" and node.relation().toString() == "parquet"
    )
    return (
        is_parquet and df._jdf.queryExecution().analyzed().metadataOutput().nonEmpty()
    )
