"""Pack examples into training sequences subject to multiple capacity limits.

This is vector bin packing with the dot-product heuristic (Panigrahy et al., 2011). Each task packs
its own partition one batch at a time, so there is no shuffle and memory use stays bounded.
"""

from bisect import bisect_right
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.llm import tasks
from tillmart.llm.tokenizer import (
    ENCODE_BATCH_BYTES,
    Encoder,
    Vocabulary,
    serialize_ids,
)
from tillmart.llm.words import lengths_to_offsets

PIECE_SCHEMA = (
    "doc_id long, start long, length long, loss_tokens long, doc_tokens long, ids binary, "
    "sequence_id long, offset long"
)

# A sequence below this fill ratio on every limit is repacked with the next batch's pieces.
_TARGET_FILL_RATIO = 0.99
_MAX_REPACKED_SEQUENCES = 256


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


def pack_examples(
    examples: DataFrame,
    vocabulary: Vocabulary,
    limits: SequenceLimits,
    *,
    end_id: int,
    prompt_column: str | None = None,
) -> DataFrame:
    """Assign every token of every example to exactly one sequence and return one row per piece.

    An example is an optional prompt followed by ``text`` and ``end_id``. Only the prompt is masked
    from the loss. An example is split only if it exceeds a limit on its own. Each piece has:

    - the example's ``doc_id`` and ``doc_tokens``
    - its ``start`` within the example, its ``length`` and its count of trailing ``loss_tokens``
    - its token ``ids`` (little-endian uint32)
    - its ``sequence_id`` and its ``offset`` within that sequence

    Null texts and prompts are treated as empty. Rows with a null or duplicate ``doc_id`` are packed
    normally, ties are broken by row content, empty input yields no pieces, and other columns are
    ignored. Sequence ids are unique but not consecutive.
    """
    if min(limits) < 1:
        raise ValueError(f"every limit must be positive: {limits}")
    columns = [F.col("doc_id").cast("long"), "text"]
    if prompt_column:
        columns.append(F.col(prompt_column).alias("prompt"))
    input_df = examples.select(*columns)
    # Sorting by hash interleaves long and short rows and keeps task retries deterministic.
    sorted_df = input_df.sortWithinPartitions(F.xxhash64(*input_df.columns))
    return tasks.map_batches(
        sorted_df, partial(_pack_batches, vocabulary, limits, end_id), PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Return padded ``ids``, ``segment_lengths`` and ``segment_loss_tokens`` per ``sequence_id``.

    A sequence is padded to ``length``, unless its own length is a power of two.
    """
    segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "loss_tokens", "ids"))
    )
    used_tokens = F.col("used")
    padded_bytes = 4 * F.when(F.bit_count(used_tokens) == 1, used_tokens).otherwise(
        length
    ).cast("int")
    ids = F.aggregate("segments.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        pieces.groupBy("sequence_id")
        .agg(segments.alias("segments"), F.sum("length").alias("used"))
        .select(
            "sequence_id",
            F.rpad(ids, padded_bytes, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
            F.col("segments.length").alias("segment_lengths"),
            F.col("segments.loss_tokens").alias("segment_loss_tokens"),
        )
    )


def assign_sequences(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> np.ndarray:
    """Return the sequence index assigned to each piece.

    Sequences are filled greedily, one at a time. Among the pieces that still fit, pick the one
    whose demand has the largest dot product with the remaining capacity, both normalized by the
    limits. Each dimension is weighted by its mean demand, so the most constrained one dominates.
    """
    order = np.argsort(lengths, kind="stable")
    sorted_lengths = lengths[order].tolist()
    loss_tokens = loss_tokens[order]
    demands = np.stack([lengths[order], np.ones(len(order)), loss_tokens], axis=1)
    demand_ratios = demands / limits
    weighted_demands = demand_ratios * demand_ratios.mean(axis=0) / limits

    sequence_ids = np.empty(len(order), np.int64)
    sequence_id = 0
    capacity = np.array(limits, float)
    n_unassigned = len(order)
    while n_unassigned:
        n_candidates = bisect_right(sorted_lengths, capacity[0]) if capacity[1] else 0
        scores = (weighted_demands[:n_candidates] @ capacity) * (
            loss_tokens[:n_candidates] <= capacity[2]
        )
        if not n_candidates or scores[best := scores.argmax()] == 0:
            sequence_id = sequence_id + 1
            capacity = np.array(limits, float)
            continue
        sequence_ids[order[best]], weighted_demands[best] = sequence_id, 0
        capacity -= demands[best]
        n_unassigned -= 1
    return sequence_ids


def _pack_batches(
    vocabulary: Vocabulary, limits: SequenceLimits, end_id: int, batches: tasks.Batches
) -> tasks.Batches:
    next_id = TaskContext.get().partitionId() << 32
    piece_batches = (
        _split_examples(batch, vocabulary.encoder(), limits, end_id)
        for batch in tasks.split_text_batches(batches, ENCODE_BATCH_BYTES)
    )
    pieces = next(piece_batches, None)
    while pieces is not None:
        next_pieces = next(piece_batches, None)
        lengths = pieces["length"].to_numpy()
        loss_tokens = pieces["loss_tokens"].to_numpy()
        sequence_ids = assign_sequences(lengths, loss_tokens, limits)
        underfilled = (
            []
            if next_pieces is None
            else _find_underfilled_sequences(sequence_ids, lengths, loss_tokens, limits)
        )
        repack_mask = np.isin(sequence_ids, underfilled)
        yield _with_sequence_positions(
            pieces, np.flatnonzero(~repack_mask), next_id + sequence_ids
        )
        next_id += int(sequence_ids.max()) + 1
        pieces = (
            None
            if next_pieces is None
            else pa.concat_batches([pieces.filter(repack_mask), next_pieces])
        )


def _split_examples(
    batch: pa.RecordBatch, encoder: Encoder, limits: SequenceLimits, end_id: int
) -> pa.RecordBatch:
    """Tokenize a batch and split its examples into the fewest pieces that each fit the limits."""
    ids, offsets = encoder.encode(batch["text"], end_id)
    loss_starts = offsets[:-1]
    if "prompt" in batch.column_names:
        prompt_ids, prompt_offsets = encoder.encode(batch["prompt"])
        ids = np.insert(
            ids, np.repeat(offsets[:-1], np.diff(prompt_offsets)), prompt_ids
        )
        offsets, loss_starts = (
            offsets + prompt_offsets,
            offsets[:-1] + prompt_offsets[1:],
        )

    piece_starts = []
    rows = np.arange(len(batch))
    positions = offsets[:-1]
    while len(rows):
        piece_starts.append(positions)
        positions = np.minimum(
            positions + limits.tokens,
            np.maximum(positions, loss_starts[rows]) + limits.loss_tokens,
        )
        has_remaining = positions < offsets[rows + 1]
        rows = rows[has_remaining]
        positions = positions[has_remaining]

    boundaries = np.sort(np.concatenate([*piece_starts, offsets[-1:]]))
    starts, ends = boundaries[:-1], boundaries[1:]
    rows = offsets.searchsorted(starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "start": starts - offsets[rows],
            "length": ends - starts,
            "loss_tokens": np.clip(ends - loss_starts[rows], 0, ends - starts),
            "doc_tokens": np.diff(offsets)[rows],
            "ids": serialize_ids(ids, boundaries),
        }
    )


def _find_underfilled_sequences(
    sequence_ids: np.ndarray,
    lengths: np.ndarray,
    loss_tokens: np.ndarray,
    limits: SequenceLimits,
) -> np.ndarray:
    usage = np.stack(
        [np.bincount(sequence_ids, demand) for demand in (lengths, None, loss_tokens)],
        axis=1,
    )
    fill_ratios = (usage / limits).max(axis=1)
    least_filled = np.argsort(fill_ratios, kind="stable")[:_MAX_REPACKED_SEQUENCES]
    return least_filled[fill_ratios[least_filled] < _TARGET_FILL_RATIO]


def _with_sequence_positions(
    pieces: pa.RecordBatch, rows: np.ndarray, sequence_ids: np.ndarray
) -> pa.RecordBatch:
    """Select the given rows, sort them by sequence and add ``sequence_id`` and ``offset``."""
    rows = rows[np.argsort(sequence_ids[rows], kind="stable")]
    pieces = pieces.take(rows)
    sequence_ids = sequence_ids[rows]
    batch_offsets = lengths_to_offsets(pieces["length"].to_numpy())[:-1]
    offsets = batch_offsets - batch_offsets[sequence_ids.searchsorted(sequence_ids)]
    return pieces.append_column("sequence_id", pa.array(sequence_ids)).append_column(
        "offset", pa.array(offsets)
    )
