"""Roll back files that were loaded by mistake."""

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.errors import MissingLineageError
from tillmart.jobs.load import list_committed_snapshots
from tillmart.jobs.rollup import MonthlyTable
from tillmart.operators.joins import join_lookup
from tillmart.sinks.files import write_files
from tillmart.sinks.ledger import RunLedger
from tillmart.sinks.swaps import FileSwapCommitter, list_data_files
from tillmart.storage import Folder
from tillmart.workspace import run_concurrently, materialize, staging_scope


@staging_scope()
def withdraw(table: MonthlyTable, files: DataFrame) -> None:
    """Remove the sales of the listed ``file_path``s from a mart and from its monthly table.

    The ledger identifies candidate snapshots, and only data files with matching sales are
    rewritten. Removed rows are stored with the commit and subtracted from the totals exactly once.
    An interrupted call is completed by the next one. Files with no rows in the mart have no effect.
    """
    spark = files.sparkSession
    locations = table.locations
    # A snapshot must be merged into the totals before any of its rows are subtracted.
    table.catch_up()
    files = materialize(files.select("file_path").distinct())
    load_attempts = (
        RunLedger(spark, locations.ledger).rows().join(files, "file_path", "left_semi")
    )
    candidate_run_ids = {
        run_id for (run_id,) in load_attempts.select("run_id").distinct().collect()
    }
    for run_id, path in list_committed_snapshots(spark, locations, table.mart).items():
        if run_id in candidate_run_ids:
            committer = FileSwapCommitter(spark, path)
            committer.finish()
            _remove_rows(Folder(spark, path), committer, files)
            _subtract_removed_rows(table, committer)


def _remove_rows(
    snapshot: Folder, committer: FileSwapCommitter, files: DataFrame
) -> None:
    snapshot_df = snapshot.spark.read.parquet(snapshot.path)
    if "file_path" not in snapshot_df.columns:
        raise MissingLineageError(f"{snapshot.path} was loaded without trace_files")
    matched_df = join_lookup(
        snapshot_df.selectExpr("file_path", "_metadata.file_path AS uri"),
        files,
        "file_path",
    )
    files_to_rewrite = materialize(
        list_data_files(snapshot).join(matched_df.select("uri").distinct(), "uri")
    )
    paths = [
        f"{snapshot.path}/{path}"
        for (path,) in files_to_rewrite.select("file_path").collect()
    ]
    if not paths:
        return

    affected_df = snapshot.spark.read.schema(snapshot_df.schema).parquet(*paths)
    removed_df, retained_df = (
        join_lookup(affected_df, files, "file_path", how)
        for how in ("left_semi", "left_anti")
    )
    commit_name = f"withdrawal {uuid.uuid4().hex}"

    def write_outputs(output_path: str) -> None:
        run_concurrently(
            snapshot.spark,
            partial(write_files, retained_df.select(*snapshot_df.columns), output_path),
            partial(
                write_files,
                removed_df,
                committer.folder(commit_name).child("removed").path,
            ),
        )

    committer.apply(commit_name, write_outputs, files_to_rewrite)


def _subtract_removed_rows(table: MonthlyTable, committer: FileSwapCommitter) -> None:
    totals, spec = table.totals, table.totals.layout
    for commit_name in sorted(set(committer.names()) - set(totals.batches())):
        removed_df = totals.spark.read.parquet(
            committer.folder(commit_name).child("removed").path
        )
        negated_sums = ((-F.sum(measure)).alias(measure) for measure in spec.figures)
        totals.merge(
            table.roll_up(removed_df).groupBy(*spec.key).agg(*negated_sums), commit_name
        )
