"""Word tokenisation, as a column expression and over the bytes of an Arrow batch.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are
lowercased, so normalisation preserves a word's length in bytes.
"""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPACE_BYTE = ord(" ")

_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE_BYTE for b in range(256)
).lower()


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def words_of(text: Column | str) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD_PATTERN), 0)


def isin_bytes(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``values``."""
    table = bytes(value in values for value in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``, starting at zero and ending with the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def unpack(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType | None = None
) -> pa.Array:
    """Slice ``data`` at byte offsets into an array of strings, or of ``dtype``, without copying."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype or pa.string(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_by_offsets(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the strings between each pair of consecutive offsets."""
    data, byte_offsets = unpack(strings)
    return to_string_array(data, byte_offsets[offsets])


class Words(NamedTuple):
    """A batch of texts tokenised into words."""

    stream: np.ndarray  # the bytes of all words, each followed by one space
    offsets: (
        np.ndarray
    )  # start offset of each word in the stream, then the stream length
    firsts: np.ndarray  # index of each text's first word, then the total word count
    origins: (
        np.ndarray
    )  # start offset of each word in the texts joined with a one-byte separator

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        padded = pc.binary_join_element_wise(
            texts.fill_null("").cast(pa.string()), "", " "
        )
        data, text_starts = unpack(padded)
        normalized = np.frombuffer(
            data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        word_mask = normalized != SPACE_BYTE
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        word_mask[ends] = True
        first_word_indices = np.searchsorted(starts, text_starts)
        return cls(
            normalized[word_mask],
            lengths_to_offsets(ends - starts + 1),
            first_word_indices,
            starts,
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words, with trailing spaces, and each word's index among them."""
        encoded = to_string_array(self.stream, self.offsets).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))
