"""Shared vocabulary fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from tillmart.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from tillmart.llm.tokenizer import Vocabulary, resolve_vocabulary_path


def make_reference_encoder(vocabulary_name: str):
    """Return a function that encodes text directly with `tokenizers`, treating null as empty."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary_name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def byte_vocabulary(spark) -> Vocabulary:
    return Vocabulary(spark, resolve_vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def word_vocabulary(spark) -> Vocabulary:
    return Vocabulary(spark, resolve_vocabulary_path(WORD_VOCABULARY))


@pytest.fixture(scope="session")
def byte_ids():
    return make_reference_encoder(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def word_ids():
    return make_reference_encoder(WORD_VOCABULARY)
