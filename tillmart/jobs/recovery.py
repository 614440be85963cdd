"""Load sales recovered from rejected files, skipping source lines that are already published."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillmart.functions import dates, paths
from tillmart.jobs.intake import MatchedSales
from tillmart.jobs.load import Locations, unpublish_superseded_runs
from tillmart.operators.conform import SOURCE_LINE_KEY
from tillmart.operators.enrich import Dimensions, filter_matched_sales
from tillmart.operators.marts import ROW_MARTS
from tillmart.sinks.ledger import RunLedger
from tillmart.sinks.snapshots import SnapshotStore
from tillmart.workspace import run_concurrently, materialize, staging_scope

_LINE_KEY_SCHEMA = "file_path string, line_no bigint"


@staging_scope()
def load_recovered(
    sales: DataFrame, dimensions: Dimensions, locations: Locations, run_time: datetime
) -> DataFrame:
    """Publish matched sales not yet recovered, and return the keys of all recovered lines.

    The ledger and mart readers treat this as a regular load run, so it is merged into the monthly
    tables, and a later call supersedes an interrupted one.
    """
    spark = sales.sparkSession
    run_id = dates.epoch_ms(run_time)
    ledger = RunLedger(spark, locations.ledger)
    line_key_store = SnapshotStore(spark, f"{locations.marts}/recovered_lines")

    def read_published_line_keys() -> DataFrame:
        return line_key_store.read(
            _LINE_KEY_SCHEMA, set(line_key_store.numbers()) & set(ledger.closed_runs())
        )

    new_sales = sales.join(
        read_published_line_keys(), list(SOURCE_LINE_KEY), "left_anti"
    )
    new_sales = materialize(filter_matched_sales(new_sales, dimensions))
    if not new_sales.isEmpty():
        files = new_sales.select(
            "file_path", paths.file_name().alias("file_name")
        ).distinct()
        matched_sales = MatchedSales(new_sales, dimensions)
        ledger.open_run(run_time, lambda ledger_rows: files)
        unpublish_superseded_runs(spark, locations)
        marts = {
            name: SnapshotStore(spark, f"{locations.marts}/{name}")
            for name in ROW_MARTS
        }
        run_concurrently(
            spark,
            *(
                partial(
                    marts[name].publish, matched_sales.mart(name, "file_path"), run_id
                )
                for name in marts
            ),
            partial(line_key_store.publish, new_sales.select(*SOURCE_LINE_KEY), run_id),
        )
        ledger.close_run(run_time, files)
    return read_published_line_keys()
