r"""Apply a chat template at the token level to produce token ids and a loss mask.

A turn is ``<|im_start|>role\ntext<|im_end|>\n``. Roles and texts are tokenized separately and the
markers are inserted as special token ids, so no token spans a boundary and no content can produce
a marker. Content is also escaped, ``<|`` as ``<\|``, so it doesn't resemble a marker when decoded.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.llm import tasks
from tillmart.llm.tokenizer import ENCODE_BATCH_BYTES, Encoder, Vocabulary
from tillmart.llm.words import to_list_array, lengths_to_offsets

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_CHUNK_KEY_SCHEMA = "conv_id long, part struct<section: long, chunk: long>"
FORMATTED_SCHEMA = (
    f"{_CHUNK_KEY_SCHEMA}, input_ids array<int>, loss_mask array<boolean>"
)

# Conversations are split into sections by turn number, then into chunks by byte size.
SECTION_TURNS, PART_BYTES = 1024, 2**21
_TURN_OVERHEAD = len(TURN_START + TURN_END) + 2


def load_chat_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a vocabulary with both turn markers, giving any missing marker the next free id."""
    return Vocabulary(spark, path, reserved=[TURN_START, TURN_END])


def escape_markers(text: Column) -> Column:
    """Insert a backslash between each ``<`` and ``|`` separated by zero or more backslashes."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    *,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
) -> DataFrame:
    """Build ``input_ids`` and ``loss_mask`` from ``conv_id``, ``turn``, ``role`` and ``text``.

    The mask is true for the texts of ``trained_roles``, and their end markers if ``train_on_end``.
    A typical conversation produces one row. A very large one is split at turn boundaries into
    several rows, sequenced by ``part``, so that separate tasks can build them.

    Null roles and texts are treated as empty. Null turn numbers sort last, and turns with duplicate
    numbers are all kept, ordered by role and text. Rows with a null ``conv_id`` form a single
    conversation. Empty input produces empty output, and extra columns are ignored.
    """
    role = F.coalesce("role", F.lit(""))
    text = F.coalesce("text", F.lit(""))
    turn = F.col("turn")
    normalized_turns = turns.select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.expr(f"turn div {SECTION_TURNS}"), F.lit(2**63 - 1)).alias(
            "section"
        ),
        turn,
        role.alias("role"),
        text.alias("text"),
        (F.octet_length(role) + F.octet_length(text) + _TURN_OVERHEAD).alias("size"),
    )
    preceding_window = (
        Window.partitionBy("conv_id", "section")
        .orderBy(turn, "role", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    turn_struct = F.struct(
        "position",
        F.url_encode("role").alias("role"),
        escape_markers(F.col("text")).alias("text"),
        F.col("role").isin(list(trained_roles)).alias("trained"),
    )
    chunks = (
        normalized_turns.withColumn(
            "position", F.zeroifnull(F.sum("size").over(preceding_window))
        )
        .groupBy(
            "conv_id", "section", F.expr(f"position div {PART_BYTES}").alias("chunk")
        )
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
            F.sum("size").alias("size"),
        )
        .select("conv_id", F.struct("section", "chunk").alias("part"), "turns", "size")
    )
    return tasks.map_batches(
        chunks, partial(_format, vocabulary, train_on_end), FORMATTED_SCHEMA
    )


def decode_turns(formatted_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids and masks into one row per turn, sequenced by ``part`` and ``position``.

    Each row has ``conv_id``, the unescaped ``role``, ``text`` and ``loss_text`` (the text selected
    by the loss mask), and ``rendered``: the turn as the model sees it.
    """
    decoded_df = tasks.map_batches(
        formatted_df.select("conv_id", "part", "input_ids", "loss_mask"),
        partial(_decode_batches, vocabulary),
        f"{_CHUNK_KEY_SCHEMA}, position long, rendered string, loss_text string",
    )
    rendered = F.col("rendered")
    newline_pos = F.instr("rendered", "\n")
    role = F.substr(
        rendered, F.lit(len(TURN_START) + 1), newline_pos - len(TURN_START) - 1
    )
    text = F.substr(
        rendered, newline_pos + 1, F.length(rendered) - newline_pos - len(TURN_END) - 1
    )
    return decoded_df.withColumns(
        {
            "role": F.url_decode(role),
            "text": unescape_markers(text),
            "loss_text": unescape_markers(F.col("loss_text")),
        }
    )


def _format(
    vocabulary: Vocabulary, train_on_end: bool, batches: tasks.Batches
) -> tasks.Batches:
    for batch in batches:
        for row_slice in tasks.slice_by_size(
            batch["size"].to_numpy(), ENCODE_BATCH_BYTES // 2
        ):
            chunks = batch[row_slice]
            encoder = vocabulary.encoder(specials_as_text=True)
            ids, mask, turn_offsets = _encode_turns(
                chunks["turns"].flatten(), encoder, train_on_end
            )
            offsets = turn_offsets[
                lengths_to_offsets(chunks["turns"].value_lengths().to_numpy())
            ]
            columns = [
                chunks["conv_id"],
                chunks["part"],
                to_list_array(ids, offsets),
                to_list_array(mask, offsets),
            ]
            yield pa.record_batch(
                columns, ["conv_id", "part", "input_ids", "loss_mask"]
            )


def _encode_turns(
    turns: pa.StructArray, encoder: Encoder, train_on_end: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token ids and loss mask of all turns, and the turn offsets."""

    def repeat_per_turn(ids: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        return np.tile(ids, len(turns)), np.arange(len(turns) + 1) * len(ids)

    start_marker, end_marker = (
        repeat_per_turn([_get_special_token_id(encoder, marker)])
        for marker in (TURN_START, TURN_END)
    )
    newline = repeat_per_turn(encoder.encode(pa.array(["\n"]))[0])
    roles = encoder.encode(turns.field("role"))
    texts = encoder.encode(turns.field("text"))
    template = [start_marker, roles, newline, texts, end_marker, newline]
    text_index = 3

    # Prefix sums of the segment lengths give each segment's offset in the output.
    segment_offsets = lengths_to_offsets(
        np.stack([np.diff(offsets) for _, offsets in template], axis=1).ravel()
    )
    starts_by_turn = segment_offsets[:-1].reshape(len(turns), len(template))
    ids = np.empty(segment_offsets[-1], np.int32)
    for output_starts, (segment_tokens, offsets) in zip(
        starts_by_turn.T, template, strict=True
    ):
        ids[
            np.arange(len(segment_tokens))
            + np.repeat(output_starts - offsets[:-1], np.diff(offsets))
        ] = segment_tokens

    # Build the mask as the prefix sum of +1 at the start of each trained span and -1 at its end.
    trained_starts = starts_by_turn[np.asarray(turns.field("trained"))]
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[trained_starts[:, text_index]] += 1
    mask_deltas[trained_starts[:, text_index + 1 + train_on_end]] -= 1
    return (
        ids,
        mask_deltas[:-1].cumsum(dtype=np.int8) > 0,
        segment_offsets[:: len(template)],
    )


def _get_special_token_id(encoder: Encoder, marker: str) -> int:
    if (token_id := encoder.tokenizer.token_to_id(marker)) is None:
        raise ValueError(f"the vocabulary lacks {marker}; open it with chat_vocabulary")
    return token_id


def _decode_batches(vocabulary: Vocabulary, batches: tasks.Batches) -> tasks.Batches:
    for batch in batches:
        encoder = vocabulary.encoder(specials_as_text=True)
        decode = partial(encoder.tokenizer.decode, skip_special_tokens=False)
        for row_slice in tasks.slice_by_size(
            batch["input_ids"].value_lengths().to_numpy(), 2**18
        ):
            chunks = batch[row_slice]
            ids, mask = (
                np.asarray(chunks[name].flatten())
                for name in ("input_ids", "loss_mask")
            )
            chunk_offsets = lengths_to_offsets(
                chunks["input_ids"].value_lengths().to_numpy()
            )
            turn_starts = np.flatnonzero(
                ids == _get_special_token_id(encoder, TURN_START)
            )
            chunk_indices = chunk_offsets.searchsorted(turn_starts, "right") - 1
            turns = list(
                zip(
                    np.split(ids, turn_starts)[1:],
                    np.split(mask, turn_starts)[1:],
                    strict=True,
                )
            )
            yield pa.record_batch(
                {
                    "conv_id": chunks["conv_id"].take(chunk_indices),
                    "part": chunks["part"].take(chunk_indices),
                    "position": turn_starts - chunk_offsets[chunk_indices],
                    "rendered": [decode(token_ids.tolist()) for token_ids, _ in turns],
                    "loss_text": [
                        decode(token_ids[loss_mask].tolist())
                        for token_ids, loss_mask in turns
                    ],
                }
            )
