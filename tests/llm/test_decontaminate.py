"""Tests for benchmark decontamination against a brute-force n-gram search."""

import re

import pytest

from tests.builders import rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    sort_rows,
    generate_text,
    table,
)
from tillmart.llm.decontaminate import (
    drop_contaminated,
    build_item_ngrams,
    with_overlap,
)

ITEMS_SCHEMA = "item_id long, text string, answer string"
# The questions and answers are synthetic.
QUESTION = "Which café on Lake Vörd sells 12 kinds of tea to its early guests?"
BENCHMARK_ITEMS = [
    (10, QUESTION, "the blue one"),
    (10, QUESTION, "the blue one"),
    (9, "sells 12 kinds", None),
    (None, "without an id", "?!"),
    (3, generate_text(0, 25), ""),
]
CORPUS = [
    *EDGE_CASE_DOCS,
    (20, "Ärger! WHICH café, on\nLake Vörd -- sells 12 kinds of tea; bye."),
    (21, "which CAFÉ on Lake Vörd resells 12 kinds of tea to its early guests"),
    (22, "it is the blue"),
    (23, "one; the blue one the blue one"),
    (24, "the blue ones"),
]


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlap(text: str | None) -> tuple[int, int, list[str]]:
    doc_words = words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, *fields in BENCHMARK_ITEMS:
        for item_words in filter(None, map(words, fields)):
            n = min(len(item_words), 10)
            ngrams = [item_words[i : i + n] for i in range(len(item_words) - n + 1)]
            for i in range(len(doc_words)):
                if doc_words[i : i + n] in ngrams:
                    matched_positions.update(range(i, i + n))
                    matched_item_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.fixture
def windows(spark):
    return build_item_ngrams(
        table(spark, ITEMS_SCHEMA, BENCHMARK_ITEMS, "words", "window"),
        ["text", "answer"],
    )


@pytest.mark.parametrize("automaton_bytes", [2**20, 500])
def test_overlap_matches_brute_force_and_spans_index_original_text(
    spark, windows, automaton_bytes
):
    docs_df = table(spark, DOCS_SCHEMA, CORPUS, "overlap")
    actual = with_overlap(docs_df, windows, automaton_bytes=automaton_bytes).collect()
    assert sort_rows((row.doc_id, *row.overlap[:3]) for row in actual) == sort_rows(
        (doc_id, *brute_force_overlap(text)) for doc_id, text in CORPUS
    )
    span_texts = {
        row.doc_id: [row.text[s.start : s.end] for s in row.overlap.spans]
        for row in actual
    }
    assert span_texts[20] == ["WHICH café, on\nLake Vörd -- sells 12 kinds of tea"]
    assert span_texts[23] == ["the blue one"] * 2


def test_drop_contaminated_preserves_clean_rows(spark, windows):
    docs_df = table(spark, DOCS_SCHEMA, CORPUS, "overlap", "_overlap")
    expected = [
        (*doc, *["extra"] * 3) for doc in CORPUS if not brute_force_overlap(doc[1])[1]
    ]
    clean_df = drop_contaminated(docs_df, windows)
    assert (clean_df.columns, rows(clean_df)) == (docs_df.columns, sort_rows(expected))


def test_handles_empty_corpus_or_benchmark(spark, windows):
    assert drop_contaminated(table(spark, DOCS_SCHEMA, []), windows).isEmpty()
    empty_ngrams = build_item_ngrams(table(spark, ITEMS_SCHEMA, []))
    assert drop_contaminated(
        table(spark, DOCS_SCHEMA, CORPUS), empty_ngrams
    ).count() == len(CORPUS)
