"""Simple-8b codec for bit-packing small integers into 64-bit words (Anh and Moffat, 2010).

The top four bits of a word select how the remaining 60 are divided into equal slots. An all-ones
slot is an escape marker: its value is the next entry in a separate list, so a rare large id doesn't
widen the adjacent slots. Blocks are word-aligned and can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from tillmart.llm.words import lengths_to_offsets

# For each selector, the number of slots and their width in bits.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8)
BLOCK_VALUES = 1024

_MASKS = (1 << BITS.astype(np.uint64)) - 1


class EncodedBlocks(NamedTuple):
    words: np.ndarray
    escapes: np.ndarray
    # The (value, word, escape) start offsets of each block, plus a final row of end offsets.
    blocks: np.ndarray


def encode(values: np.ndarray) -> EncodedBlocks:
    """Encode unsigned integers. Escaped values keep the input dtype, so prefer a narrow one."""
    selectors = _choose_selectors(values)
    block_starts = np.append(np.arange(0, len(values), BLOCK_VALUES), len(values))
    starts = _find_word_starts(selectors, block_starts)
    selectors = selectors[starts]
    counts = np.diff(starts, append=len(values))

    shifts, masks = _slot_shifts_and_masks(selectors, counts)
    escaped = np.flatnonzero((values >= masks) & (masks > 0))
    payloads = np.bitwise_or.reduceat(np.minimum(values, masks) << shifts, starts)
    offsets = [
        block_starts,
        starts.searchsorted(block_starts),
        escaped.searchsorted(block_starts),
    ]
    return EncodedBlocks(
        payloads | selectors.astype(np.uint64) << 60,
        values[escaped],
        np.stack(offsets, 1),
    )


def decode(encoded: EncodedBlocks) -> np.ndarray:
    """Decode consecutive blocks. ``encoded`` must contain only those blocks' words and escapes."""
    value_offsets, word_offsets, _ = (encoded.blocks - encoded.blocks[0]).T
    selectors = (encoded.words >> 60).astype(np.intp)
    counts = SLOTS[selectors]
    # Only the last word of a block can have unused slots.
    counts[word_offsets[1:] - 1] -= np.diff(
        lengths_to_offsets(counts)[word_offsets] - value_offsets
    )

    shifts, masks = _slot_shifts_and_masks(selectors, counts)
    values = (np.repeat(encoded.words, counts) >> shifts) & masks
    escaped = np.flatnonzero((values == masks) & (masks > 0))
    values = values.astype(encoded.escapes.dtype)
    values[escaped] = encoded.escapes
    return values


def _slot_shifts_and_masks(
    selectors: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit shift and mask of each value's slot."""
    starts = lengths_to_offsets(counts)
    # Every word has fewer than 256 slots, so positions can safely wrap around as uint8.
    positions = np.resize(np.arange(256, dtype=np.uint8), starts[-1])
    slot_indices = positions - np.repeat(starts[:-1].astype(np.uint8), counts)
    return slot_indices * np.repeat(BITS[selectors], counts), np.repeat(
        _MASKS[selectors], counts
    )


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """Choose the selector that minimizes bits per value for a word starting at each position."""
    # Each cost packs bits per value (in 1/16-bit units) above a four-bit selector.
    min_costs = np.full(len(values), 0xFFFF, np.uint16)
    for selector, (slots, mask) in enumerate(
        zip(SLOTS.tolist(), _MASKS.tolist(), strict=True)
    ):
        overflow_counts = _window_counts(values >= max(mask, 1), slots)
        if mask:
            penalty = overflow_counts * np.uint16(
                round(16 * 8 * values.itemsize / slots) << 4
            )
        else:
            penalty = (overflow_counts > 0) * np.uint16(0xF000)
        np.minimum(
            min_costs,
            penalty + np.uint16(round(16 * 64 / slots) << 4 | selector),
            out=min_costs,
        )
    return (min_costs & 15).astype(np.uint8)


def _window_counts(flags: np.ndarray, width: int) -> np.ndarray:
    """Count set flags in the window of size ``width`` starting at each position, using doubling.

    Positions past the end count as set, so the cost of unused slots isn't underestimated.
    """
    counts, offset = np.zeros(len(flags), np.uint8), 0
    partial_sums = np.concatenate([flags.view(np.uint8), np.ones(2 * width, np.uint8)])
    for step in (1 << bit for bit in range(width.bit_length())):
        if width & step:
            counts += partial_sums[offset:][: len(flags)]
            offset += step
        partial_sums = partial_sums[:-step] + partial_sums[step:]
    return counts


def _find_word_starts(selectors: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Find word start indices by advancing all blocks in parallel, one word at a time."""
    is_start = np.zeros(len(selectors), bool)
    positions = block_starts[:-1]
    ends = block_starts[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + SLOTS[selectors[positions]]
        has_remaining = positions < ends
        positions = positions[has_remaining]
        ends = ends[has_remaining]
    return np.flatnonzero(is_start)
