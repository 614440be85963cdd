"""Normalise leetspeak, spaced-out letters and repeated letters with a noisy-channel model.

Each character of a word can be kept, replaced by a letter it resembles, or deleted. These
candidates form a lattice, and the Viterbi algorithm finds the path that minimises the channel cost
plus the cost under a character language model trained on the corpus. All costs are negative log
probabilities in nats.
"""

from functools import partial
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.llm import tasks
from tillmart.llm.words import (
    isin_bytes,
    lengths_to_offsets,
    concat_by_offsets,
    to_string_array,
    unpack,
)

# The letters that each digit or special character may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}
# Characters that may be inserted between the letters of a word.
SEPARATORS = " .-_*"

HOMOGLYPH_COST = 2.5
# Low deletion cost inside a clear obfuscation pattern: an elongated or spaced-out word.
PATTERN_COST = 0.7
# High deletion cost where the spelling is usually correct: double letters or hyphenated words.
DOUBT_COST = 7.0

# Language model vocabulary: a word break, a to z, any digit, three special characters, and seven
# buckets for all other letters. Each symbol depends on the previous three, so model size is fixed.
_BREAK = 0
_DIGIT = 27
_OTHER = 31
_SYMBOLS = 38
_ORDER = 4
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)
_NO_CHARACTER = -1
# Longer runs without whitespace are decoded in chunks of this many characters.
_STRETCH = 48


def train_character_model(docs: DataFrame) -> Broadcast:
    """Train on ``text`` and broadcast each symbol's cost per context (uniform if there is no text)."""
    partial_counts = tasks.map_batches(
        docs.select("text"), _count_ngrams, "gram long, n long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS, np.float32)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    costs = -np.log(
        _witten_bell(counts.reshape([_SYMBOLS] * _ORDER)).ravel().clip(1e-30)
    )
    costs[_BREAK] = 0  # Consecutive word breaks count as one.
    return docs.sparkSession.sparkContext.broadcast(costs)


def deobfuscate_text(
    spark: SparkSession, text: Column | str, model: Broadcast
) -> Column:
    """Return the most probable plain spelling of ``text``. Null becomes an empty string."""
    return tasks.make_text_udf(spark, partial(restore, model), "string")(text)


def restore(model: Broadcast, texts: pa.Array) -> pa.Array:
    """Process one batch for `deobfuscate_text`, decoding each distinct ambiguous token once."""
    tokens, token_offsets = _pieces(texts)
    code_points, offsets = _to_code_points(tokens.dictionary)
    candidates, costs = _build_lattice(code_points, offsets)

    lengths = np.diff(offsets)
    is_ambiguous = _any_per_segment(np.isfinite(costs[1:]).any(axis=0), offsets)
    positions = np.flatnonzero(np.repeat(is_ambiguous, lengths))
    is_last = (np.repeat(offsets[1:], lengths)[positions] - positions) % _STRETCH == 1
    choices = viterbi(
        _to_symbols(candidates[:, positions]), costs[:, positions], is_last, model.value
    )
    code_points = code_points.copy()
    code_points[positions] = candidates[choices, positions]

    byte_lengths = sum(
        (code_points > limit).view(np.int8)
        for limit in (_NO_CHARACTER, 0x7F, 0x7FF, 0xFFFF)
    )
    data = (
        code_points[code_points != _NO_CHARACTER].tobytes().decode("utf-32-le").encode()
    )
    decoded = to_string_array(
        np.frombuffer(data, np.uint8), lengths_to_offsets(byte_lengths)[offsets]
    )
    return concat_by_offsets(decoded.take(tokens.indices), token_offsets)


def viterbi(
    symbols: np.ndarray, costs: np.ndarray, is_last: np.ndarray, model: np.ndarray
) -> np.ndarray:
    """Return the candidate index at each position on the minimum-cost path through its lattice.

    ``symbols`` and ``costs`` have one row per candidate and one column per position; an infinite
    cost marks a missing candidate. The lattices are concatenated and decoded in lockstep, keeping
    the minimum-cost path for each language model context.
    """
    pos = np.flatnonzero(np.roll(is_last, 1))
    paths = np.arange(len(pos))
    contexts = np.zeros(len(pos), np.int64)
    path_costs = np.zeros(len(pos))
    backpointers = []
    while len(pos):
        parent, choice = np.nonzero(np.isfinite(costs[:, pos]).T)
        pos, contexts = pos[parent], contexts[parent]
        symbol = symbols[choice, pos]
        is_end = is_last[pos]
        ngrams = contexts * _SYMBOLS + symbol
        is_emitted = symbol != _NO_CHARACTER
        contexts = np.where(
            is_emitted, ngrams % _NUM_CONTEXTS * (symbol != _BREAK), contexts
        )
        path_costs = (
            path_costs[parent] + costs[choice, pos] + is_emitted * model[ngrams]
        )
        path_costs[is_end] += model[contexts[is_end] * _SYMBOLS + _BREAK]

        states = pos * _NUM_CONTEXTS + contexts * ~is_end
        order = np.lexsort((path_costs, states))
        best = order[np.diff(states[order], prepend=-1) != 0]
        backpointers.append(
            (paths[parent[best]], pos[best], choice[best], np.flatnonzero(is_end[best]))
        )
        paths = np.flatnonzero(~is_end[best])
        pos = pos[best[paths]] + 1
        contexts = contexts[best[paths]]
        path_costs = path_costs[best[paths]]

    best_choices = np.zeros(len(is_last), np.intp)
    for parents, positions, choices, finished in reversed(backpointers):
        paths = np.concatenate([paths, finished])
        best_choices[positions[paths]] = choices[paths]
        paths = parents[paths]
    return best_choices


def _build_lattice(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per character, with costs: itself, two homoglyphs and deletion."""
    symbols = _to_symbols(code_points)
    is_letter = (symbols != _BREAK) & ((symbols < _DIGIT) | (symbols >= _OTHER))
    # Tokens without letters, such as numbers, dates and punctuation, are left unchanged.
    in_word = np.repeat(_any_per_segment(is_letter, offsets), np.diff(offsets))
    has_prev = np.ones(len(code_points), bool)
    has_prev[offsets[:-1]] = False

    def lag(flags: np.ndarray) -> np.ndarray:
        return np.roll(flags, 1) & has_prev

    def lead(flags: np.ndarray) -> np.ndarray:
        return np.roll(flags & has_prev, -1)

    candidates = np.full((4, len(code_points)), _NO_CHARACTER, np.int32)
    costs = np.full((4, len(code_points)), np.inf, np.float32)
    candidates[0], costs[0] = code_points, (symbols == _DIGIT) * np.float32(np.log(10))
    for glyph, letters in HOMOGLYPHS.items():
        positions = np.flatnonzero((code_points == ord(glyph)) & in_word)
        for row, letter in enumerate(letters, start=1):
            candidates[row, positions], costs[row, positions] = (
                ord(letter),
                HOMOGLYPH_COST,
            )

    is_word_char = (symbols != _BREAK) & in_word
    case_folded = np.where(symbols < _DIGIT, symbols, code_points)
    is_repeat = is_word_char & has_prev & (case_folded == np.roll(case_folded, 1))
    is_isolated = is_word_char & ~lag(is_word_char) & ~lead(is_word_char)
    is_separator = (
        np.isin(code_points, [*map(ord, SEPARATORS)], kind="sort")
        & lag(is_word_char)
        & lead(is_word_char)
    )
    is_elongated = is_repeat & (lag(is_repeat) | lead(is_repeat))
    costs[3, is_repeat | is_separator] = DOUBT_COST
    costs[3, is_elongated | is_separator & lag(is_isolated) & lead(is_isolated)] = (
        PATTERN_COST
    )
    return candidates, costs


def _pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts after whitespace and return the tokens and the index of each text's first token.

    Three or more consecutive single characters may be a spaced-out word, so they stay one token.
    """
    data, text_offsets = unpack(texts)
    is_whitespace = isin_bytes(data, whitespace.encode())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[:-1] & ~is_whitespace[1:]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    is_char_start = isin_bytes(
        data, f"{ascii_letters}{digits}@$".encode() + bytes(range(0xC0, 256))
    )
    is_single_char = (
        np.add.reduceat(is_char_start, boundaries[:-1], dtype=np.int32) == 1
    )
    middle = (
        np.flatnonzero(is_single_char[:-2] & is_single_char[1:-1] & is_single_char[2:])
        + 1
    )
    is_boundary[boundaries[middle]] = is_boundary[boundaries[middle + 1]] = False
    is_boundary[text_offsets] = True
    boundaries = boundaries[is_boundary[boundaries]]
    return to_string_array(
        data, boundaries
    ).dictionary_encode(), boundaries.searchsorted(text_offsets)


def _to_code_points(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(
        str(unpack(tokens)[0], "utf-8").encode("utf-32-le"), "<i4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(tokens).to_numpy())


def _any_per_segment(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.logical_or.reduceat(flags, offsets[:-1])


def _build_symbol_table() -> np.ndarray:
    """Build the symbol lookup table, indexed by code point plus one.

    Code points beyond the Basic Multilingual Plane, notably emoji, are treated as word breaks.
    """
    table = np.array(
        [_OTHER + p % 7 if chr(p).isalpha() else _BREAK for p in range(2**16)], np.int8
    )
    for alphabet in (ascii_lowercase, ascii_uppercase):
        table[[*map(ord, alphabet)]] = range(1, _DIGIT)
    table[[*map(ord, digits)]] = _DIGIT
    table[[*map(ord, "@$!")]] = range(_DIGIT + 1, _OTHER)
    return np.insert(table, 0, _NO_CHARACTER)


_SYMBOL_TABLE = _build_symbol_table()


def _to_symbols(code_points: np.ndarray) -> np.ndarray:
    return _SYMBOL_TABLE.take(code_points + 1, mode="clip")


def _count_ngrams(batches: tasks.Batches) -> tasks.Batches:
    """Pre-aggregate counts over a whole task, so it shuffles only one row per distinct n-gram."""
    counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS, np.int64)
    for batch in tasks.split_text_batches(batches):
        tokens, _ = _pieces(batch["text"])
        code_points, offsets = _to_code_points(
            pc.binary_join_element_wise(tokens.dictionary, "", " ")
        )
        symbols = _to_symbols(code_points).astype(np.int32)
        ngrams, in_word = symbols.copy(), True
        for distance in range(1, _ORDER):
            prev_symbols = np.roll(symbols, distance) * in_word
            ngrams += prev_symbols * _SYMBOLS**distance
            in_word = prev_symbols != _BREAK
        np.add.at(
            counts, ngrams, np.repeat(np.bincount(tokens.indices), np.diff(offsets))
        )
    counts[_BREAK] = 0
    seen = np.flatnonzero(counts)
    yield pa.record_batch({"gram": seen, "n": counts[seen]})


def _witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return Witten-Bell smoothed probabilities along the last axis.

    Contexts with more distinct successors give more weight to the lower-order model.
    """
    lower_order = (
        _witten_bell(counts.sum(axis=0))
        if counts.ndim > 1
        else np.float32(1 / _SYMBOLS)
    )
    num_distinct = np.maximum(
        (counts > 0).sum(axis=-1, keepdims=True, dtype=np.float32), 1
    )
    return (counts + num_distinct * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + num_distinct
    )
