"""Tests that sequence packing respects all limits and preserves every example."""

from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tests.builders import rows
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_DOCS, generate_text, table
from tillmart.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    assign_sequences,
)


def validate_and_group_pieces(pieces: list, limits: SequenceLimits) -> dict[int, list]:
    """Group pieces by sequence ID, asserting that each sequence is contiguous and within limits."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total_tokens = accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert [piece.offset for piece in sequence] == offsets
        assert np.less_equal(
            [total_tokens, len(sequence), sum(p.loss_tokens for p in sequence)], limits
        ).all()
    return sequences


def first_fit_decreasing(pieces: list, limits: SequenceLimits) -> int:
    """Return the number of sequences used by offline first-fit-decreasing bin packing."""
    sequences = []
    for length in sorted((piece.length for piece in pieces), reverse=True):
        candidates = (
            s
            for s in sequences
            if sum(s) + length <= limits.tokens and len(s) < limits.segments
        )
        if (target := next(candidates, None)) is None:
            sequences.append(target := [])
        target.append(length)
    return len(sequences)


def ids_in(piece) -> list[int]:
    return np.frombuffer(piece.ids, "<u4").tolist()


def test_assigns_every_token_to_exactly_one_piece(
    spark, byte_vocabulary, byte_ids, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    docs = EDGE_CASE_DOCS + [(100 + n, generate_text(n, n)) for n in range(300)]
    limits = SequenceLimits(512, 8, 512)
    docs_df = table(
        spark, DOCS_SCHEMA, docs, "prompt", "start", "sequence_id"
    ).coalesce(1)
    pieces = pack_examples(docs_df, byte_vocabulary, limits, end_id=1).collect()

    tokenized_docs = [(doc_id, [*byte_ids(text), 1]) for doc_id, text in docs]
    expected = [
        (doc_id, len(ids), i, ids[i : i + 512])
        for doc_id, ids in tokenized_docs
        for i in range(0, len(ids), 512)
    ]
    actual = [
        (piece.doc_id, piece.doc_tokens, piece.start, ids_in(piece)) for piece in pieces
    ]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
    assert len(validate_and_group_pieces(pieces, limits)) <= first_fit_decreasing(
        pieces, limits
    )


def test_only_answer_tokens_count_towards_loss_limit(spark, byte_vocabulary, byte_ids):
    examples = [
        (n, generate_text(n, 3 * (n % 40)), generate_text(-n, n % 23))
        for n in range(80)
    ] + [(80, None, None)]
    examples_df = table(spark, "doc_id long, ask string, text string", examples)
    limits = SequenceLimits(128, 3, 24)
    pieces = pack_examples(
        examples_df, byte_vocabulary, limits, end_id=1, prompt_column="ask"
    ).collect()
    validate_and_group_pieces(pieces, limits)
    for doc_id, prompt, answer in examples:
        doc_pieces = sorted(
            (p for p in pieces if p.doc_id == doc_id), key=lambda piece: piece.start
        )
        loss_mask = [
            i >= p.length - p.loss_tokens for p in doc_pieces for i in range(p.length)
        ]
        assert [i for piece in doc_pieces for i in ids_in(piece)] == [
            *byte_ids(prompt),
            *byte_ids(answer),
            1,
        ]
        assert loss_mask == [False] * len(byte_ids(prompt)) + [True] * (
            len(byte_ids(answer)) + 1
        )


def test_pairs_pieces_with_complementary_loss_token_counts():
    # Packing by length alone would fill one sequence with the first two and need one each for the rest.
    lengths = np.array([50, 50, 49, 49])
    loss_tokens = np.array([5, 5, 45, 45])
    sequence_ids = assign_sequences(lengths, loss_tokens, SequenceLimits(100, 8, 50))
    assert sorted(sequence_ids[:2]) == sorted(sequence_ids[2:]) == [0, 1]


def test_packing_is_independent_of_row_order_within_partition(spark, byte_vocabulary):
    docs = [(n, "equally long" if n % 2 else generate_text(n, 9)) for n in range(30)]
    forward_df, reversed_df = (
        pack_examples(
            table(spark, DOCS_SCHEMA, data).coalesce(1),
            byte_vocabulary,
            SequenceLimits(32),
            end_id=1,
        )
        for data in (docs, docs[::-1])
    )
    assert rows(forward_df) == rows(reversed_df)


def test_pads_sequences_unless_length_is_power_of_two(spark, byte_vocabulary, byte_ids):
    docs_df = table(spark, DOCS_SCHEMA, [(1, "one two three"), (2, "one two")])
    pieces_df = pack_examples(docs_df, byte_vocabulary, SequenceLimits(6, 1), end_id=1)
    assert sorted(
        map(ids_in, assemble_sequences(pieces_df, 6, pad_id=300).collect()), key=len
    ) == [
        [*byte_ids("one two three"), 1],
        [*byte_ids("one two"), 1, 300, 300, 300],
    ]


def test_handles_empty_input_and_rejects_non_positive_limits(spark, byte_vocabulary):
    empty_df = table(spark, DOCS_SCHEMA, [])
    assert pack_examples(
        empty_df, byte_vocabulary, SequenceLimits(), end_id=1
    ).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        pack_examples(empty_df, byte_vocabulary, SequenceLimits(segments=0), end_id=1)
