"""Tests for cached token counts against direct tokenization."""

from tests.builders import frame, rows
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_DOCS, sort_rows, table
from tillmart.llm.token_counts import CACHE_ENTRY_SCHEMA, TokenCountCache, count_tokens


def expected_token_counts(docs, encode) -> list[tuple]:
    return sort_rows(
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in docs
    )


def test_counts_tokens_for_every_row_and_caches_each_text_once(
    spark, byte_vocabulary, byte_ids, output, no_broadcast
):
    docs = EDGE_CASE_DOCS + [(100 + n, "a much copied text") for n in range(50)]
    cache = TokenCountCache(spark, output, byte_vocabulary)
    counts_df = count_tokens(
        table(spark, DOCS_SCHEMA, docs, "digest", "row", "n_tokens"), cache
    )
    assert rows(counts_df) == expected_token_counts(docs, byte_ids)
    assert cache.entries().count() == len({text or "" for _, text in docs})


def test_subsequent_run_tokenizes_only_cache_misses(spark, byte_vocabulary, tmp_path):
    first_cache, second_cache = (
        TokenCountCache(spark, str(tmp_path / name), byte_vocabulary) for name in "ab"
    )
    count_tokens(table(spark, DOCS_SCHEMA, [(1, "known")]), first_cache)
    [(digest, _)] = first_cache.entries().collect()
    # Seed a deliberately wrong count to prove that the result comes from the cache.
    for _ in range(2):
        second_cache.append(frame(spark, CACHE_ENTRY_SCHEMA, [(digest, 99)]))

    counts_df = count_tokens(
        table(spark, DOCS_SCHEMA, [(2, "known"), (3, "new")]), second_cache
    )
    assert rows(counts_df, "doc_id", "n_tokens") == [(2, 99), (3, 1)]
    assert rows(second_cache.entries(), "n_tokens") == [(1,), (99,), (99,)]


def test_text_variants_share_cache_entry_only_when_tokenized_identically(
    spark, byte_vocabulary, byte_ids, word_vocabulary, word_ids, output
):
    texts = [
        "Two  Words",
        "two\nwords",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "J\u030c",
        "j\u030c",
    ]
    docs = list(enumerate(texts))
    cases = (byte_vocabulary, byte_ids, 6), (word_vocabulary, word_ids, 5)
    for vocabulary, encode, expected_entry_count in cases:
        cache = TokenCountCache(spark, output, vocabulary)
        assert rows(
            count_tokens(table(spark, DOCS_SCHEMA, docs), cache)
        ) == expected_token_counts(docs, encode)
        assert cache.entries().count() == expected_entry_count


def test_empty_input_returns_no_counts(spark, byte_vocabulary, output):
    cache = TokenCountCache(spark, output, byte_vocabulary)
    assert count_tokens(table(spark, DOCS_SCHEMA, []), cache).isEmpty()
