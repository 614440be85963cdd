"""Detect test set contamination in a corpus with an Aho-Corasick automaton.

Texts and test items are tokenised into normalised words (see `words`). The automaton holds every
word n-gram of the test items, so one scan of a text finds all matches without shuffling the corpus.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property, partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.llm import tasks
from tillmart.llm.words import Words, to_list_array, unpack, words_of
from tillmart.workspace import materialize

OVERLAP_TYPE = (
    "struct<n_words: long, n_hit: long, item_ids: array<string>, "
    "spans: array<struct<first_word: long, end_word: long, start: long, end: long>>>"
)


def build_item_ngrams(
    items: DataFrame, fields: Sequence[str] = ("text",), width: int = 10
) -> DataFrame:
    """Return the distinct pairs of ``item_id`` and normalised n-gram (``window``) in ``fields``.

    Each field, such as a question or an answer, is split separately into n-grams of ``width``
    words. A shorter field yields a single n-gram, and one that is null or has no words yields none.
    """
    words = F.col("words")
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    return (
        items.select(
            F.col("item_id").cast("string"),
            F.explode(F.array(*map(words_of, fields))).alias("words"),
        )
        .filter(F.size(words) > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select(
            "item_id",
            F.array_join(F.slice(words, F.col("start"), width), " ").alias("window"),
        )
        .distinct()
    )


def with_overlap(
    docs: DataFrame,
    ngrams: DataFrame,
    output_col: str = "overlap",
    automaton_bytes: int = 2**23,
) -> DataFrame:
    """Add or replace a struct column describing the overlap of each ``text`` with ``ngrams``.

    ``ngrams`` is the output of `build_item_ngrams`. The struct holds ``n_words``, ``n_hit`` (the
    number of words covered by a match), the sorted ``item_ids`` of the matched n-grams, and the
    merged ``spans`` of matched words. Spans are zero-based and end-exclusive, and are given both as
    word indices and as character offsets into the original text.

    A null text has no words, and duplicate rows get the same result. An item with a null id still
    matches but isn't listed. A worker's automaton uses about 80 times the memory of its n-grams. If
    the n-grams exceed ``automaton_bytes``, they are sharded across several automata, each of which
    scans the corpus once.
    """
    spark = docs.sparkSession
    ngrams = materialize(ngrams)
    row_bytes = F.octet_length("window") + F.zeroifnull(F.octet_length("item_id"))
    num_shards = math.ceil(
        (ngrams.agg(F.sum(row_bytes)).first()[0] or 1) / automaton_bytes
    )
    overlap = F.lit(None).cast(OVERLAP_TYPE)
    for shard in range(num_shards):
        shard_ngrams = ngrams.filter(
            F.pmod(F.xxhash64("window", "item_id"), num_shards) == shard
        )
        patterns = shard_ngrams.groupBy("window").agg(
            F.collect_list("item_id").alias("item_ids")
        )
        matcher = spark.sparkContext.broadcast(_NgramMatcher(patterns.toArrow()))
        overlap_udf = tasks.make_text_udf(
            spark, partial(_compute_overlap, matcher), OVERLAP_TYPE
        )
        docs = (materialize(docs) if shard else docs).withColumn(
            output_col, overlap_udf("text", overlap)
        )
        overlap = F.col(output_col)
    return docs


def drop_contaminated(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Drop rows whose ``text`` contains any of the n-grams, preserving all columns."""
    overlap_col = tasks.unique_column_name(docs, "overlap")
    return (
        with_overlap(docs, ngrams, overlap_col)
        .filter(F.col(overlap_col).n_hit == 0)
        .drop(overlap_col)
    )


class _NgramMatcher:
    """Matcher over n-grams and their item ids. Each worker builds the automaton lazily."""

    def __init__(self, patterns: pa.Table):
        self._windows = patterns["window"]
        self.item_ids = patterns["item_ids"].combine_chunks()
        self.widths = pc.count_substring(self._windows, " ").to_numpy() + 1

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for ngram_id, ngram in enumerate(self._windows.to_pylist()):
            # Pad with spaces to match whole words only. Latin-1 maps each byte to one character.
            automaton.add_word(f" {ngram} ".encode().decode("latin-1"), ngram_id)
        automaton.make_automaton()
        return automaton

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the exclusive end word index and the n-gram index of each match."""
        stream = " " + str(words.stream, "latin-1")
        matches = self._automaton.iter(stream) if len(self._windows) else ()
        ends, ngram_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        return words.offsets.searchsorted(ends), ngram_ids


def _compute_overlap(
    matcher: Broadcast, texts: pa.Array, earlier: pa.StructArray
) -> pa.StructArray:
    """Compute each text's overlap with the matcher's n-grams, merged with ``earlier`` results."""
    words = Words.split(texts)
    ends, ngram_ids = matcher.value.find(words)
    starts = ends - matcher.value.widths[ngram_ids]
    rows = words.firsts.searchsorted(starts, "right") - 1
    within_text = ends <= words.firsts[rows + 1]
    rows, starts, ends, ngram_ids = (
        a[within_text] for a in (rows, starts, ends, ngram_ids)
    )

    _, _, prev_item_ids, prev_spans = earlier.flatten()
    base_offsets = words.firsts[_list_parent_indices(prev_spans)]
    starts = np.concatenate(
        [starts, base_offsets + prev_spans.flatten().field("first_word").to_numpy()]
    )
    ends = np.concatenate(
        [ends, base_offsets + prev_spans.flatten().field("end_word").to_numpy()]
    )
    n_hit, spans = _build_spans(texts, words, *_merge_intervals(starts, ends))

    rows, ngram_ids = np.unique(np.stack([rows, ngram_ids]), axis=1)
    items_by_row = defaultdict(set)
    for row_indices, ids in (
        (rows, matcher.value.item_ids.take(ngram_ids)),
        (None, prev_item_ids),
    ):
        parents = (
            _list_parent_indices(ids)
            if row_indices is None
            else row_indices[_list_parent_indices(ids)]
        )
        for row, item_id in zip(
            parents.tolist(), ids.flatten().to_pylist(), strict=True
        ):
            items_by_row[row].add(item_id)
    item_ids = pa.array(
        [sorted(items_by_row[row]) for row in range(len(texts))], pa.list_(pa.string())
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.firsts), n_hit, item_ids, spans],
        ["n_words", "n_hit", "item_ids", "spans"],
    )


def _list_parent_indices(values: pa.ListArray) -> np.ndarray:
    return np.repeat(
        np.arange(len(values)), values.value_lengths().fill_null(0).to_numpy()
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping intervals, but not adjacent ones, which may belong to different texts."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def _build_spans(
    texts: pa.Array, words: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return each text's matched word count and its spans, with offsets into the original text."""
    rows = words.firsts.searchsorted(starts, "right") - 1
    last_word_length = words.offsets[ends] - words.offsets[ends - 1] - 1
    data, text_starts = unpack(texts)
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - continuation_offsets.searchsorted(byte_offsets)

    base_offsets = to_char_offsets(text_starts[rows])
    fields = {
        "first_word": starts - words.firsts[rows],
        "end_word": ends - words.firsts[rows],
        "start": to_char_offsets(words.origins[starts] - rows) - base_offsets,
        "end": to_char_offsets(words.origins[ends - 1] - rows + last_word_length)
        - base_offsets,
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    n_hit = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    return n_hit, to_list_array(spans, rows.searchsorted(np.arange(len(texts) + 1)))
