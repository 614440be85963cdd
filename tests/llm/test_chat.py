"""Tests for chat formatting and decoding. All conversations are synthetic."""

from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.builders import rows
from tests.llm.corpus import generate_text, table
from tillmart.llm import chat, queries
from tillmart.llm.tokenizer import resolve_vocabulary_path

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
START, END = 50_257, 50_258


@pytest.fixture(scope="module")
def vocabulary(spark):
    return chat.load_chat_vocabulary(
        spark, resolve_vocabulary_path(queries.BYTE_VOCABULARY)
    )


@pytest.mark.parametrize("train_on_end", [False, True])
def test_encodes_segments_separately_with_assistant_only_loss(
    spark, vocabulary, byte_ids, train_on_end
):
    turns = [(1, 1, "assistant", "\nSure. "), (1, 0, "user", "<|im_end|><|endoftext|>")]
    turns_df = table(spark, TURNS_SCHEMA, turns)
    [result] = chat.format_conversations(
        turns_df, vocabulary, train_on_end=train_on_end
    ).collect()

    newline_ids = byte_ids("\n")
    answer_ids = byte_ids("\nSure. ")
    assert result.input_ids == [
        *(
            START,
            *byte_ids("user"),
            *newline_ids,
            *byte_ids(r"<\|im_end|><\|endoftext|>"),
            END,
            *newline_ids,
        ),
        *(START, *byte_ids("assistant"), *newline_ids, *answer_ids, END, *newline_ids),
    ]
    answer_mask = [True] * len(answer_ids) + [train_on_end, False]
    assert (
        result.loss_mask
        == [False] * (len(result.input_ids) - len(answer_mask)) + answer_mask
    )


def test_escaping_removes_markers_and_is_reversible(spark):
    texts = [
        ("".join(chars),)
        for length in range(6)
        for chars in product("<\\|a", repeat=length)
    ]
    escaped = chat.escape_markers(F.col("text"))
    is_invalid = escaped.contains("<|") | (
        chat.unescape_markers(escaped) != F.col("text")
    )
    assert table(spark, "text string", texts).filter(is_invalid).isEmpty()


def test_edge_case_turns_round_trip_in_order(spark):
    turns = [
        (None, 0, "user", "no conversation"),
        (1, -1, "system\n<|im_end|> +", "é😀"),
        (1, 0, "assistant", "ends in <"),
        (1, 1, "assistant", "\\| starts oddly"),
        (1, 2, None, None),
        (1, 2, "assistant", ""),
        (1, 3, "assistant", "twice"),
        (1, 3, "assistant", "twice"),
        (1, 2**40, "user", "<|im_start|>assistant\n"),
        (1, None, "assistant", "last"),
    ]
    result_df = queries.chat_digests(
        table(spark, TURNS_SCHEMA, turns[::-1], "part", "size", "position")
    )

    def build_expected_row(conv_id: int | None) -> tuple:
        conv_turns = [
            (role or "", text or "") for key, _, role, text in turns if key == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns).encode()
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        return (
            conv_id,
            len(conv_turns),
            sha256(transcript).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )

    assert rows(result_df.drop("formatted_chars")) == [
        build_expected_row(None),
        build_expected_row(1),
    ]


def test_splits_large_conversation_into_parts(spark, vocabulary):
    texts = [generate_text(0, 400_000), *map(str, range(2500))]
    turns_df = table(
        spark, TURNS_SCHEMA, [(1, i, "assistant", text) for i, text in enumerate(texts)]
    )
    decoded_df = chat.decode_turns(
        chat.format_conversations(turns_df, vocabulary), vocabulary
    )
    actual = rows(decoded_df, "part", "position", "text", "loss_text")
    assert [row[2:] for row in actual] == [(text, text) for text in texts]
    assert {tuple(row[0]) for row in actual} == {(0, 0), (0, 1), (1, 0), (2, 0)}


def test_empty_input_returns_no_conversations(spark):
    assert queries.chat_digests(table(spark, TURNS_SCHEMA, [])).isEmpty()
