"""Cached token counting, so that each text is encoded once per tokenizer version."""

import uuid
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.llm import tasks
from tillmart.llm.stored_rows import AddressSet, AddressableRows, stage_address_set
from tillmart.llm.tokenizer import (
    COLLAPSE_SPACE,
    ENCODE_BATCH_BYTES,
    LOWERCASE,
    NFC,
    Vocabulary,
)
from tillmart.llm.words import ascii_lower
from tillmart.operators.joins import join_lookup
from tillmart.storage import Folder
from tillmart.workspace import materialize, staging_scope

CACHE_ENTRY_SCHEMA = "digest string, n_tokens long"


class TokenCountCache:
    """A cache of token counts keyed by content digest, with one directory per tokenizer version.

    Each append writes to its own subdirectory. Entries are valid regardless of which job wrote
    them, so concurrent jobs can share a cache and reuse the output of interrupted jobs.
    """

    def __init__(self, spark: SparkSession, cache_dir: str, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._folder = Folder(
            spark, f"{cache_dir}/tokenizer_version={vocabulary.version}"
        )
        self._folder.create()

    def entries(self) -> DataFrame:
        """Return all cached counts. Concurrent jobs may have written duplicate digests."""
        reader = self._folder.spark.read.schema(CACHE_ENTRY_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self._folder.path)

    def append(self, entries: DataFrame) -> None:
        entries.write.parquet(self._folder.child(f"batch-{uuid.uuid4().hex}").path)


def count_tokens(docs: DataFrame, cache: TokenCountCache) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row's full ``text``.

    Only digests are shuffled and looked up in the cache. For each cache miss, one representative
    row is tokenized without shuffling its text, and the count is appended to the cache. Null text
    is treated as empty. Rows with a null or duplicate id are all kept; other columns are ignored.
    """
    source = AddressableRows(docs.select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(normalise_text(text, cache.vocabulary), 256).alias("digest")
    n_bytes = F.octet_length(text).cast("long").alias("n_bytes")
    address = source.address.alias("address")
    digests = materialize(source.frame.select("doc_id", digest, n_bytes, address))

    with staging_scope():
        unique_digests = digests.groupBy("digest").agg(
            F.min("address").alias("address")
        )
        misses = materialize(
            unique_digests.join(cache.entries(), "digest", "left_anti").drop("digest")
        )
        if not misses.isEmpty():
            count_uncached = partial(
                _count_uncached_tokens, cache.vocabulary, stage_address_set(misses)
            )
            texts = source.frame.select(address, digest, "text")
            cache.append(tasks.map_batches(texts, count_uncached, CACHE_ENTRY_SCHEMA))

    return join_lookup(
        digests.drop("address"), cache.entries().distinct(), "digest"
    ).drop("digest")


def normalise_text(text: Column, vocabulary: Vocabulary) -> Column:
    """Remove differences that the tokenizer ignores, so equivalent texts share a cache entry.

    Collapse whitespace and lowercase ASCII-only text if the tokenizer's normalizer does the same.
    Added tokens are matched before normalization, so text that may contain one is left unchanged.
    """
    steps, normalised = vocabulary.normalizers, text
    if not steps or any(step not in (NFC, COLLAPSE_SPACE, LOWERCASE) for step in steps):
        return text
    if COLLAPSE_SPACE in steps:
        normalised = F.regexp_replace(normalised, r"[ \t\r\n]+", " ")
    if LOWERCASE in steps:
        is_ascii = F.length(text) == F.octet_length(text)
        normalised = F.when(is_ascii, ascii_lower(normalised)).otherwise(normalised)
    token_matches = (
        text.contains(token) | normalised.contains(token)
        for token in vocabulary.added_tokens
    )
    return F.when(reduce(or_, token_matches, F.lit(False)), text).otherwise(normalised)


def _count_uncached_tokens(
    vocabulary: Vocabulary, misses: AddressSet, batches: tasks.Batches
) -> tasks.Batches:
    for batch in tasks.split_text_batches(batches, ENCODE_BATCH_BYTES):
        if len(uncached := batch.filter(misses.holds(batch["address"]))):
            _, offsets = vocabulary.encoder().encode(uncached["text"])
            yield pa.record_batch(
                {"digest": uncached["digest"], "n_tokens": np.diff(offsets)}
            )
