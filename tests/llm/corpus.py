"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

_SYLLABLES = (
    "ka",
    "lo",
    "mer",
    "tun",
    "sa",
    "vi",
    "ro",
    "den",
    "pa",
    "li",
    "mo",
    "né",
    "gu",
    "ter",
    "shi",
    "wa",
)
_FUNCTION_WORDS = ("the", "of", "and", "to", "in", "is")

# Texts that tokenizers and word splitters tend to get wrong.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two  WORDS\n",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}here\x1c\x85",
    "İSTANBUL ΟΔΟΣ Straße \N{KELVIN SIGN} 日本語 \N{DESERT ISLAND}\x00",
    "<s> </s> <unk> <|endoftext|><|endoftext|> <0x41> \N{LOWER ONE EIGHTH BLOCK}",
    "it's we'll 'tis ''s O'RE 12'345",
)


def generate_words(count: int, seed: object) -> list[str]:
    """Generate synthetic words, replacing about a quarter with common function words."""
    rng = random.Random(str(seed))
    synthetic_words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)
    ]
    return [
        rng.choice(_FUNCTION_WORDS) if rng.random() < 0.25 else word
        for word in synthetic_words
    ]


def generate_prose(count: int, seed: object) -> str:
    """Generate synthetic text of ``count`` words with punctuation and occasional line breaks."""
    separators = random.Random(f"{seed} marks").choices(
        [" ", ", ", ". ", ".\n"], [80, 7, 10, 3], k=count
    )
    return "".join(
        word + separator
        for word, separator in zip(generate_words(count, seed), separators)
    ).rstrip()


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def make_labels_df(spark: SparkSession, labels: Sequence[int | None]) -> DataFrame:
    """Create a labels DataFrame with sequential ``doc_id`` values starting at 0."""
    return make_df(spark, "doc_id bigint, label int", enumerate(labels))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect columns ordered by ``doc_id``, as values for one column or tuples for several."""
    table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(values) == 1 else list(zip(*values))
