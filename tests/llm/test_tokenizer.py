"""Tests that the word-caching encoder returns the same token IDs as the reference tokenizer."""

import json
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text
from tillmart.llm import tokenizer
from tillmart.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from tillmart.llm.tokenizer import Encoder, resolve_vocabulary_path

FRAGMENTS = [
    *" \n\t\r.,!?'1aBéßΣяİ😀\u00a0\u0085\u2003\u3000\u0301\x1c",
    *["  ", "'s", "'re", "word", "<|endoftext|>", "<|", "|>"],
]
text_strategy = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
    "".join
)


def read_tokenizer_json(name: str) -> str:
    return Path(resolve_vocabulary_path(name)).read_text(encoding="utf-8")


def assert_same_ids(encoder: Encoder, batch: list[str | None]) -> None:
    token_ids, offsets = encoder.encode(pa.array(batch, pa.string()), end_id=7)
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in batch
    ]
    assert [token_ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        [*ids, 7] for ids in expected
    ]


@pytest.fixture(scope="module", params=[BYTE_VOCABULARY, WORD_VOCABULARY])
def encoder(request) -> Encoder:
    return Encoder(read_tokenizer_json(request.param))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(batch=st.lists(st.none() | text_strategy, max_size=5))
def test_token_ids_match_reference_tokenizer(encoder, batch):
    assert_same_ids(encoder, batch)


def test_cache_eviction_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizer, "MEMORY_BYTES", 500)
    for seed in range(4):
        assert_same_ids(encoder, [generate_text(seed, 300), generate_text(0)])


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(read_tokenizer_json(BYTE_VOCABULARY))
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert_same_ids(
        Encoder(json.dumps(config)), ["One, two.\nThree", "", "One, two.\nThree"]
    )
