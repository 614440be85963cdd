"""Queries that run the operators on a directory of tables with production settings.

Each query returns a compact summary of its operator's output, with checksums in place of bulk
data, so that two runs or two copies of a corpus can be compared.
"""

import hashlib
from collections.abc import Iterable
from datetime import UTC, datetime
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillmart.llm import (
    chat,
    decontaminate,
    packing,
    tasks,
    token_counts,
    token_files,
    toxicity,
    url_filter,
    web_archive,
)
from tillmart.llm.jaccard import JaccardJoin
from tillmart.llm.neighbours import LearnedIndex
from tillmart.llm.tokenizer import Vocabulary, resolve_vocabulary_path
from tillmart.llm.url_filter import ALLOW, BLOCK
from tillmart.workspace import resolve_output_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)

_CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index ``embeddings`` and find the five nearest neighbours for each id divisible by 50."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return LearnedIndex(vectors, k=5).search(vectors.where(F.col("vec_id") % 50 == 0))


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the classifier."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_model(docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs``, excluding the held-out ``labels``."""
    labels = read_table(docs.sparkSession, tables_dir, "labels")
    return toxicity.train_toxicity(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents`` for toxicity, accounting for obfuscated spellings."""
    docs = read_table(spark, tables_dir, "documents")
    score = toxicity.toxicity_score(spark, "text", toxicity_model(docs, tables_dir))
    scored_df = docs.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster ``documents`` at 0.8 word 5-gram Jaccard similarity and count each one's matches."""
    return JaccardJoin(read_table(spark, tables_dir, "documents")).classes()


def archived_pages(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``pages`` as ZIP-packaged web archives, read them back and summarize each record."""
    output_path = f"{resolve_output_dir(spark, output_dir)}/web_archive"
    web_archive.write_packages(
        read_table(spark, tables_dir, "pages"), output_path, datetime.now(UTC)
    )
    index = web_archive.read_index(web_archive.list_packages(spark, output_path))
    return web_archive.read_records(index).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def token_id_files(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write ``documents`` as Simple-8b token files, read them back and summarize each document."""
    output_path = f"{resolve_output_dir(spark, output_dir)}/token_ids"
    vocabulary = Vocabulary(
        spark, resolve_vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    )
    docs = read_table(spark, tables_dir, "documents")
    token_files.write_token_files(docs, output_path, vocabulary, end_id=2)
    return token_files.read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_verdicts(pages: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Apply `URL_RULES` to pages, resolving aliases from page links and a crawler redirect log."""
    aliases = url_filter.extract_aliases(pages)
    if redirects is not None:
        aliases = aliases.union(redirects.select("url", "target"))
    rules = url_filter.build_rule_table(pages.sparkSession, URL_RULES)
    return url_filter.apply_url_rules(pages, rules, aliases)


def chat_digests(
    turns: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write conversations as token ids and loss masks, then decode and summarize each one."""
    spark = turns.sparkSession
    output_path = f"{resolve_output_dir(spark, output_dir)}/chats"
    vocabulary = chat.load_chat_vocabulary(
        spark, resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    chat.format_conversations(turns, vocabulary).write.parquet(output_path)
    decoded_df = (
        chat.decode_turns(
            spark.read.schema(chat.FORMATTED_SCHEMA).parquet(output_path), vocabulary
        )
        .withColumn("chars", F.length("rendered"))
        .drop("rendered")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "position")
        .drop("part", "position")
    )
    return tasks.map_batches(
        decoded_df, _digest_chats, from_arrow_schema(_CHAT_DIGEST_SCHEMA)
    )


def _digest_chats(batches: tasks.Batches) -> tasks.Batches:
    """Hash each conversation by streaming its turns in order, as partial hashes can't be merged."""

    def digest_conversation(conv_id: int | None, turns: Iterable[dict]) -> list:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for turn in turns:
            turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
            loss_hash.update(turn["loss_text"].encode())
            n_turns += 1
            loss_chars += len(turn["loss_text"])
            formatted_chars += turn["chars"]
        return [
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        ]

    digests = (
        digest_conversation(*group)
        for group in groupby(tasks.iter_rows(batches), itemgetter("conv_id"))
    )
    while rows := list(islice(digests, 4096)):
        yield pa.record_batch(
            [*map(list, zip(*rows, strict=True))], schema=_CHAT_DIGEST_SCHEMA
        )


def cached_token_counts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count the tokens in ``documents`` and flag documents that exceed ``limit``.

    The cache is stored in ``output_dir``, so reruns with the same directory encode only new texts.
    """
    cache_dir = f"{resolve_output_dir(spark, output_dir)}/token_counts"
    vocabulary = Vocabulary(
        spark, resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    cache = token_counts.TokenCountCache(spark, cache_dir, vocabulary)
    counts = token_counts.count_tokens(
        read_table(spark, tables_dir, "documents"), cache
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def packed_sequences(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``documents`` into sequences of 2,048 tokens and return each piece's position."""
    return packed_pieces(
        read_table(spark, tables_dir, "documents"), tokenizer_dir
    ).drop("ids")


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents without loss masking and return each piece with its ids and their checksum."""
    vocabulary = Vocabulary(
        docs.sparkSession, resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return packing.pack_examples(
        docs, vocabulary, packing.SequenceLimits(), end_id=1
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        "ids",
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the word 10-gram overlap between each row of ``documents`` and ``benchmark``."""
    ngrams = decontaminate.build_item_ngrams(read_table(spark, tables_dir, "benchmark"))
    overlap_df = decontaminate.with_overlap(
        read_table(spark, tables_dir, "documents"), ngrams
    )
    return overlap_df.select("doc_id", "overlap.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
