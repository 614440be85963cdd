"""Round-trip tests for Simple-8b encoding and the token file format."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    sort_rows,
    generate_text,
    table,
)
from tillmart.llm import simple8b
from tillmart.llm.token_files import ShardReader, read_token_files, write_token_files

run_specs_strategy = st.lists(
    st.tuples(st.integers(0, 64), st.integers(-1, 1), st.integers(1, 700)), max_size=12
)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    run_specs_strategy,
    st.sampled_from([np.uint16, np.uint32, np.uint64]),
    st.booleans(),
)
def test_round_trips_values_at_bit_width_boundaries(run_specs, dtype, shuffle):
    boundary_values = [
        min(2**bits + delta, np.iinfo(dtype).max) for bits, delta, _ in run_specs
    ]
    values = np.repeat(
        np.array(boundary_values, dtype), [count for _, _, count in run_specs]
    )
    if shuffle:
        values = np.random.default_rng(0).permutation(values)
    assert simple8b.decode(simple8b.encode(values)).tolist() == values.tolist()


@pytest.mark.parametrize(
    ("value", "per_word"), [(0, 240), (2, 30), (100, 8), (30_000, 4)]
)
def test_smaller_values_pack_more_densely(value, per_word):
    encoded = simple8b.encode(np.full(960, value, np.uint32))
    assert (len(encoded.words), len(encoded.escapes)) == (960 // per_word, 0)


def test_escapes_outlier_without_increasing_bit_width():
    encoded = simple8b.encode(np.array([2] * 15 + [49_000] + [2] * 14, np.uint16))
    assert (len(encoded.words), encoded.escapes.tolist()) == (1, [49_000])


def test_round_trip_preserves_document_order_across_shards(
    spark, word_vocabulary, word_ids, setting, tmp_path
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = EDGE_CASE_DOCS + [(100 - n, generate_text(n)) for n in range(40)]
    output_dir = str(tmp_path / "ids 100%")
    docs_df = table(spark, DOCS_SCHEMA, docs, "start", "ids", "shard")
    manifest_df = write_token_files(
        docs_df, output_dir, word_vocabulary, end_id=2, shard_tokens=200
    )
    assert manifest_df.count() > 8
    Path(output_dir, "ids-0000000-000000-leftover.s8b").write_bytes(b"half a shard")

    sorted_docs = sort_rows(docs)
    token_arrays = [np.array([*word_ids(text), 2], "<u4") for _, text in sorted_docs]
    offsets = accumulate(map(len, token_arrays), initial=0)
    assert rows(read_token_files(spark, output_dir)) == [
        (doc_id, offset, len(token_ids), token_ids.tobytes())
        for (doc_id, _), token_ids, offset in zip(
            sorted_docs, token_arrays, offsets, strict=False
        )
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, word_vocabulary, end_id=2)


def test_shard_reader_supports_range_reads(spark, word_vocabulary, word_ids, output):
    text = generate_text(1, 3000)
    write_token_files(
        table(spark, DOCS_SCHEMA, [(1, text)]), output, word_vocabulary, end_id=70_000
    )
    [path], expected_ids = Path(output).glob("*.s8b"), [*word_ids(text), 70_000]
    reader = ShardReader(pa.BufferReader(path.read_bytes()))
    for start, stop in [
        (0, 1),
        (1023, 1025),
        (1024, 2048),
        (len(expected_ids) - 3, len(expected_ids)),
    ]:
        assert reader.ids(start, stop).tolist() == expected_ids[start:stop]
    with pytest.raises(ValueError, match="not a complete token shard"):
        ShardReader(pa.BufferReader(path.read_bytes()[:-1]))


def test_empty_input_writes_no_shards(spark, word_vocabulary, output):
    assert write_token_files(
        table(spark, DOCS_SCHEMA, []), output, word_vocabulary, end_id=2
    ).isEmpty()
    assert read_token_files(spark, output).isEmpty()
