"""Tests for the staging workspace in the shared directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from tillmart.errors import MissingCheckpointDirError
from tillmart.storage import TemporaryFolder
from tillmart.workspace import (
    get_shared_dir,
    run_concurrently,
    materialize,
    staging_scope,
)


def get_table_dir(df) -> Path:
    return Path(urlsplit(df.inputFiles()[0]).path).parent


def test_staging_scope_removes_only_its_own_tables(spark):
    before_dir = get_table_dir(materialize(spark.range(1)))
    with staging_scope():
        [scoped_dir] = run_concurrently(
            spark, lambda: get_table_dir(materialize(spark.range(1)))
        )
        assert scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    after_dir = get_table_dir(materialize(spark.range(1)))
    assert [path.exists() for path in (before_dir, scoped_dir, after_dir)] == [
        True,
        False,
        True,
    ]


def test_temporary_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, str(tmp_path))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(MissingCheckpointDirError):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
