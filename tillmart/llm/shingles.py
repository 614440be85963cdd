"""Word n-gram shingling, MinHash sketches and exact Jaccard similarity."""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tillmart.llm.words import Words

SKETCH_TYPE = "struct<digest: string, size: long, buckets: array<long>>"

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048


class Banding(NamedTuple):
    """LSH banding: two sets are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at similarity ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall(threshold) >= recall:
                log_miss_prob = (
                    math.log1p(-(threshold**rows)) if threshold < 1 else -math.inf
                )
                return cls(max(math.ceil(math.log1p(-recall) / log_miss_prob), 1), rows)
        raise ValueError(f"{max_hashes} hashes are too few for a recall of {recall}")

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer words yields a single shingle. A text with only punctuation or whitespace is
    hashed verbatim as a single shingle. An empty or null text yields none.
    """
    words = Words.split(texts)
    vocabulary, word_indices = words.distinct()
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[word_indices]
    shingle_hashes = word_hashes[: max(len(word_hashes) - width + 1, 0)]
    for offset in range(1, width):
        shingle_hashes = (
            shingle_hashes * _GOLDEN_RATIO_64
            + word_hashes[offset:][: len(shingle_hashes)]
        )

    sets = []
    for row, (start, end) in enumerate(pairwise(words.firsts.tolist())):
        if end - start >= width:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            sets.append(
                sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            )
        else:
            full_text = words.stream[
                words.offsets[start] : words.offsets[end]
            ].tobytes()
            full_text = full_text or texts[row].as_py()
            sets.append(
                np.array(
                    [xxhash.xxh3_64_intdigest(full_text)] if full_text else [],
                    np.uint64,
                )
            )
    return sets


def sketch(width: int, banding: Banding, texts: pa.Array) -> pa.StructArray:
    """Return the digest, size and LSH band hashes of each text's shingle set, or null if empty."""
    seeds = [
        xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(math.prod(banding))
    ]
    seeds = np.array(seeds, np.uint64)
    # Shingles are already hashed, so multiplying by an odd number is a good enough permutation.
    permutations = seeds.astype(np.uint32)[:, None]

    sets = shingle_sets(texts, width)
    signatures = np.full((len(sets), len(seeds)), 2**32 - 1, np.uint32)
    for signature, shingles in zip(signatures, sets, strict=True):
        values = (shingles >> 32).astype(np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = permutations * values[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(signature, permuted.min(axis=1), out=signature)

    buckets = (signatures * seeds).reshape(-1, banding.rows).sum(axis=1).view(np.int64)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    fields = {
        "digest": pa.array(map(xxhash.xxh3_128_hexdigest, sets), pa.string()),
        "size": sizes,
        "buckets": pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * banding.bands, buckets
        ),
    }
    return pa.StructArray.from_arrays(
        fields.values(), list(fields), mask=pa.array(sizes == 0)
    )


def pairwise_jaccard(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute the exact Jaccard similarity for every pair of sets from ``left`` and ``right``.

    Intersection sizes are the product of two indicator matrices with one column per shingle present
    on both sides. When a list is compared with itself, the diagonal is not meaningful.
    """
    sides = [left] if left is right else [left, right]
    sizes = [np.fromiter(map(len, sets), np.int64) for sets in sides]
    rows = np.repeat(np.arange(sum(map(len, sides))), np.concatenate(sizes))
    _, columns = np.unique(
        np.concatenate([s for sets in sides for s in sets]), return_inverse=True
    )
    total_counts = np.bincount(columns)
    left_counts = np.bincount(columns, rows < len(left))
    is_shared = (
        total_counts > 1
        if left is right
        else (left_counts > 0) & (left_counts < total_counts)
    )

    rows = rows[is_shared[columns]]
    columns = is_shared.cumsum()[columns[is_shared[columns]]] - 1
    order = np.argsort(columns)
    rows, (chunks, columns) = rows[order], np.divmod(
        columns[order], _SHINGLE_BATCH_SIZE
    )
    intersection_sizes = np.zeros((len(left), len(right)))
    for start, end in pairwise(np.flatnonzero(np.diff(chunks, prepend=-1, append=-1))):
        indicators = np.zeros((sum(map(len, sides)), columns[end - 1] + 1), np.float32)
        indicators[rows[start:end], columns[start:end]] = 1
        intersection_sizes += indicators[: len(left)] @ indicators[-len(right) :].T
    return intersection_sizes / (sizes[0][:, None] + sizes[-1] - intersection_sizes)
