"""Helpers for building small synthetic test corpora."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "\ufeffnul\0 inside\x1c and\xa0no\u2003break\x85 ",
    "  Zoë ÉTÉ 北京 🎵🎵  it's  they'll\r\n\r\nwe've 12345 <|endoftext|>  <|endoftext|>x",
    "x" * 70_000,
    "ab " * 30_000,
]


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate synthetic words mixed with frequent stop words to mimic natural language."""
    syllables = "ka lo mi ren tu sha vel on di por est na qui bre um".split()
    return [
        (
            rng.choice(["the", "of", "and", "to", "in"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    edited = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        edited[position] = f"new{rng.randrange(10**9)}"
    return edited


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts, partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from strings or word lists, with ids starting at 0."""
    joined_texts = (
        " ".join(text) if isinstance(text, list) else text for text in texts
    )
    return create_df(spark, DOCS_SCHEMA, enumerate(joined_texts)).repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns(
        {name: F.lit(name) for name in (*names, "fields", "key", "a.b")}
    )
