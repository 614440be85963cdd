"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame

DOCS_SCHEMA = "doc_id long, text string"
_SYLLABLES = [
    "an",
    "be",
    "cor",
    "da",
    "el",
    "fin",
    "go",
    "ha",
    "lu",
    "me",
    "né",
    "pa",
    "ri",
    "ve",
]


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate text from random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_DOCS = [
    (5, None),
    (3, ""),
    (4, " \n\t "),
    (None, "A text without an id."),
    (-7, "It's  naïve,\n\nisn't it?  <|endoftext|> 😀 чай\u00a0! \x00"),
    (9, "twice the same row"),
    (9, "twice the same row"),
    (9, "another text under that id"),
    (2**62, generate_text(0, 30_000)),
]


def table(
    spark: SparkSession, schema: str, data: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame of up to two partitions, with extra columns to expose name collisions."""
    df = frame(spark, schema, data).coalesce(2)
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in (*extra_columns, "a.b c"))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching `tests.builders.rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
