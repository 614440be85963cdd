"""Tests for filtering rows by their position in the source files."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.builders import rows
from tillmart.llm import stored_rows
from tillmart.llm.stored_rows import AddressableRows
from tillmart.workspace import staging_scope


@pytest.fixture
def numbers(spark, tmp_path):
    """Return 0-599 from two multi-row-group files, with a column that shadows Spark's ``_metadata``."""
    for start in (0, 300):
        table = pa.table({"n": range(start, start + 300), "_metadata": ["extra"] * 300})
        pq.write_table(table, tmp_path / f"from {start}.parquet", row_group_size=50)
    return spark.read.parquet(str(tmp_path))


def test_filters_rows_without_shuffle_regardless_of_input_splits(
    numbers, setting, monkeypatch
):
    monkeypatch.setattr(stored_rows, "STRETCH_ROWS", 64)
    input_df = numbers.filter("n >= 100")
    addressable = AddressableRows(input_df)
    assert addressable.frame is input_df
    is_selected = addressable.is_among(
        input_df.filter("n % 7 = 0 AND n < 400").select(addressable.address)
    )

    setting("spark.sql.files.maxPartitionBytes", "1k")
    selected_df = input_df.filter(is_selected)
    assert rows(selected_df) == [(n, "extra") for n in range(105, 400, 7)]
    assert "Exchange" not in selected_df._jdf.queryExecution().executedPlan().toString()


def test_distinguishes_duplicates_of_same_source_row(numbers):
    addressable = AddressableRows(
        numbers.filter("n = 5").select(F.explode(F.array_repeat("n", 3)))
    )
    is_first = addressable.is_among(addressable.frame.agg(F.min(addressable.address)))
    assert rows(addressable.frame.filter(~is_first)) == [(5,), (5,)]


def test_missing_staging_files_raise_instead_of_matching_no_rows(numbers):
    addressable = AddressableRows(numbers)
    with staging_scope():
        is_selected = addressable.is_among(numbers.select(addressable.address))
    with pytest.raises(PythonException, match="FileNotFoundError"):
        numbers.filter(~is_selected).count()
