"""Encode texts with a ``tokenizers`` vocabulary file, caching the ids of each distinct word."""

import codecs
import json
import os
from collections.abc import Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from tillmart.llm.tasks import slice_by_size
from tillmart.llm.words import (
    isin_bytes,
    to_list_array,
    lengths_to_offsets,
    to_string_array,
    unpack,
)

# Each lookup scans the whole piece cache, so encode texts in batches this large to amortise it.
ENCODE_BATCH_BYTES = 8 * 2**20
# Size limit for an encoder's cache of pieces and their token ids.
MEMORY_BYTES = 24 * 2**20

COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
LOWERCASE = {"type": "Lowercase"}
NFC = {"type": "NFC"}
# The split pattern of word-level BPE vocabularies, which drops whitespace.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# In UTF-8, all whitespace starts with an ASCII control or space, or with one of these four bytes.
_NON_WHITESPACE_BYTES = bytes(range(0x21, 256)).translate(None, b"\xc2\xe1\xe2\xe3")
# A single word whose letters are unchanged by normalisation, apart from ASCII lowercasing.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zß-öø-ÿα-ωа-я]+$"
# Byte-level vocabularies map unprintable bytes to characters starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = "".join(
    chr(256 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b) for b in range(256)
)


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A tokenizer file, loaded once on the driver and broadcast to the executors.

    ``reserved`` lists special tokens to add to those defined in the file.
    """

    def __init__(self, spark: SparkSession, path: str, reserved: Sequence[str] = ()):
        tokenizer = tokenizers.Tokenizer.from_file(str(path))
        tokenizer.add_special_tokens(list(reserved))
        tokenizer_json = tokenizer.to_str()
        self._definition = spark.sparkContext.broadcast(tokenizer_json)
        config = json.loads(tokenizer_json)
        self.normalizers = _get_pipeline_steps(config["normalizer"], "normalizers")
        self.added_tokens = [token["content"] for token in config["added_tokens"]]
        # Hash both the library version and the tokenizer definition, as either can change the ids.
        self.version = sha256(
            f"{tokenizers.__version__}\n{tokenizer_json}".encode()
        ).hexdigest()

    def encoder(self, specials_as_text: bool = False) -> "Encoder":
        """Return the per-process encoder, whose cache is reused across tasks."""
        return _get_cached_encoder(self._definition.value, specials_as_text)


class Encoder:
    """Caching encoder that matches ``tokenizers`` without added tokens, truncation or padding.

    Most words in a corpus repeat, so texts are split into pieces at boundaries where the tokenizer
    is guaranteed to split too, and only cache misses are tokenized. If the tokenizer's splitting
    rules aren't recognised, each text is treated as a single piece.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False):
        # Spark gives a task one core; the library's own threads would compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = specials_as_text
        config = json.loads(tokenizer_json)
        self.largest_id = max(self.tokenizer.get_vocab().values())
        self._by_word = _splits_at_word_boundaries(config)
        self._folds_case = LOWERCASE in _get_pipeline_steps(
            config["normalizer"], "normalizers"
        )
        self._drops_blanks = _WORD_SPLIT in _get_pipeline_steps(
            config["pre_tokenizer"], "pretokenizers"
        )
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        data, text_offsets = unpack(texts)
        is_boundary = (
            _word_boundary_mask(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids_by_piece = self._look_up(to_string_array(data, boundaries))
        ids = ids_by_piece.flatten().to_numpy()
        offsets = ids_by_piece.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ].astype(np.int64)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        dict_encoded = pieces.dictionary_encode()
        match_indices = pc.index_in(self._pieces, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[match_indices.drop_null()] = pc.indices_nonzero(
            match_indices.is_valid()
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._pieces) + np.arange(len(miss_indices))

        new_pieces = dict_encoded.dictionary.take(miss_indices)
        batch_slices = slice_by_size(pc.binary_length(new_pieces).to_numpy(), 2**14)
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._ids = pa.concat_arrays(
            [self._ids, *(self._ask_library(new_pieces[s]) for s in batch_slices)]
        )
        ids_by_piece = self._ids.take(cache_indices[dict_encoded.indices.to_numpy()])

        # Frequent pieces tend to be cached early, so evict the newest entries first.
        keep_fraction = MEMORY_BYTES / max(
            self._pieces.nbytes + self._ids.nbytes, MEMORY_BYTES
        )
        n_retained = int(len(self._pieces) * keep_fraction)
        self._pieces, self._ids = self._pieces[:n_retained], self._ids[:n_retained]
        return ids_by_piece

    def _ask_library(self, pieces: pa.Array) -> pa.ListArray:
        """Tokenize pieces. Plain words skip pre-tokenization, which cuts their cost to a third."""
        is_word = pc.and_(
            pc.match_substring_regex(pieces, _PLAIN_WORD_PATTERN), self._by_word
        )
        other_pieces = pieces.filter(pc.invert(is_word)).to_pylist()
        ids = [
            e.ids
            for e in self.tokenizer.encode_batch_fast(
                other_pieces, add_special_tokens=False
            )
        ]
        tokenize = self.tokenizer.model.tokenize
        ids += [
            [t.id for t in tokenize(word)]
            for word in self._spell(pieces.filter(is_word))
        ]
        lengths = np.fromiter(map(len, ids), np.int64)
        ids_by_piece = to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(lengths)
        )
        return ids_by_piece.take(pc.sort_indices(pc.sort_indices(is_word)))

    def _spell(self, words: pa.Array) -> list[str]:
        """Convert plain words to the normalised byte-level form the tokenizer's model expects."""
        if self._drops_blanks:
            words = pc.ascii_ltrim(words, " ")
        if self._folds_case:
            words = pc.ascii_lower(words)
        joined_bytes, _ = unpack(pc.binary_join_element_wise(words, "", ","))
        return codecs.charmap_decode(joined_bytes, "strict", _BYTE_CHARACTERS)[0].split(
            ","
        )[:-1]


_get_cached_encoder = lru_cache(maxsize=1)(Encoder)


def serialize_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between consecutive offsets into binary values of little-endian uint32."""
    return to_string_array(ids.astype("<u4").view(np.uint8), offsets * 4, pa.binary())


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark the last space or newline before each word, and punctuation that follows a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    current_bytes, next_bytes = data[:-1], data[1:]
    is_boundary[:-2] = isin_bytes(current_bytes, b" \n") & isin_bytes(
        next_bytes, _NON_WHITESPACE_BYTES
    )
    is_boundary[1:-1] |= isin_bytes(current_bytes, ascii_letters.encode()) & isin_bytes(
        next_bytes, b".,;:!?"
    )
    return is_boundary


def _get_pipeline_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _splits_at_word_boundaries(config: dict) -> bool:
    """Check for a byte-level or word-level BPE tokenizer whose tokens never span word boundaries."""
    for token in config["added_tokens"]:
        spans_boundary = _word_boundary_mask(
            np.frombuffer(token["content"].encode(), np.uint8)
        ).any()
        has_whitespace = any(character.isspace() for character in token["content"])
        if (
            spans_boundary
            or has_whitespace
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
        ):
            return False
    normalizers = _get_pipeline_steps(config["normalizer"], "normalizers")
    match _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return not normalizers
        case [split, {"type": "ByteLevel", "add_prefix_space": False}] if (
            split == _WORD_SPLIT
        ):
            return all(step in (NFC, COLLAPSE_SPACE, LOWERCASE) for step in normalizers)
    return False
