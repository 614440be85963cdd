"""Tests for corpus queries on full tables against reference SQL or tokenizer output."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import rows
from tests.compare import assert_same_rows
from tillmart.llm import queries, queries_sql


@pytest.fixture(scope="module")
def tables_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(tables_dir) -> dict[int, str]:
    docs = pq.read_table(f"{tables_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist(), strict=True))


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_archived_pages(spark, tables_dir):
    result_df = queries.archived_pages(spark, tables_dir)
    assert_same_rows(result_df, tables_dir, queries_sql.ARCHIVED_PAGES)


def test_benchmark_overlap(spark, tables_dir):
    result_df = queries.benchmark_overlap(spark, tables_dir)
    assert_same_rows(result_df, tables_dir, queries_sql.BENCHMARK_OVERLAP)


def test_page_verdicts(spark, tables_dir):
    result_df = queries.page_verdicts(queries.read_table(spark, tables_dir, "pages"))
    assert_same_rows(result_df, tables_dir, queries_sql.RULED_PAGES)


def test_token_id_files(spark, tables_dir, texts, word_ids):
    token_ids = [[*word_ids(text), 2] for text in texts.values()]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = zip(
        texts, offsets, map(len, token_ids), map(checksum, token_ids), strict=False
    )
    assert rows(queries.token_id_files(spark, tables_dir)) == list(expected)


def test_cached_token_counts(spark, tables_dir, texts, byte_ids):
    counts = {doc_id: len(byte_ids(text)) for doc_id, text in texts.items()}
    assert rows(queries.cached_token_counts(spark, tables_dir)) == [
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in counts.items()
    ]


def test_packed_sequences_contain_all_tokens_with_under_one_percent_padding(
    spark, tables_dir, texts, byte_ids
):
    token_ids = {doc_id: [*byte_ids(text), 1] for doc_id, text in texts.items()}
    pieces = queries.packed_sequences(spark, tables_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == checksum(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    capacity = 2048 * len({piece.sequence_id for piece in pieces})
    assert (
        capacity
        >= sum(piece.length for piece in pieces)
        == sum(map(len, token_ids.values()))
        > 0.99 * capacity
    )
