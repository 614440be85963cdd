"""A commit log that applies named state changes exactly once, even with concurrent writers."""

import uuid
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from tillmart.storage import Folder


class Step(NamedTuple):
    name: str
    path: str


class StepCommitLog:
    """Tracks the outputs of named steps in commit order.

    A step writes to a new folder under ``data/`` and commits by renaming an empty marker to
    ``log/<n>``. Where renames are atomic (HDFS, POSIX and hierarchical object stores), only one job
    can commit each ``n``; elsewhere, run one writer at a time. Uncommitted output is ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = Folder(spark, f"{path}/log")
        self.data_path = f"{path}/data"

    def steps(self) -> list[Step]:
        markers = sorted(self._log.find("[0-9]*/*@*"), key=lambda parts: int(parts[0]))
        entries = (marker.split("@") for _, marker in markers)
        return [
            Step(unquote(name), f"{self.data_path}/write={write_id}")
            for name, write_id in entries
        ]

    def apply(self, name: str, write_fn: Callable[[list[Step], str], None]) -> None:
        """Call ``write_fn(prior_steps, folder)`` and commit, unless ``name`` is already committed.

        Uses optimistic concurrency: if another job commits first, retries on top of that commit.
        """
        committed_steps = self.steps()
        while all(step.name != name for step in committed_steps):
            write_id = uuid.uuid4().hex
            write_fn(committed_steps, f"{self.data_path}/write={write_id}")
            marker = self._log.child(f"_{write_id}")
            marker.child(f"{quote(name, safe='')}@{write_id}").create()
            # If the log entry exists, the rename fails or nests the marker where it is ignored.
            marker.rename(self._log.child(str(len(committed_steps))))
            prior_steps, committed_steps = committed_steps, self.steps()
            if committed_steps == prior_steps:
                raise OSError(f"could not commit {name!r} to {self._log.path}")
