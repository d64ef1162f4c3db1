"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "ve",
    "né",
    "dor",
    "pi",
    "zu",
    "ßa",
    "or",
    "en",
    "fa",
    "gu",
]
# Column names that the operators also use, included to expose name collisions.
CONFLICTING_COLUMNS = [
    "id",
    "key",
    "count",
    "row",
    "number",
    "words",
    "path",
    "kept",
    "start",
    "removed",
    "rejected_id",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "one",
    "One",
    "one two",
    "😀 é\u00a0中文 \u2003x\x00y",
    "a" * 300,
    "ab " * 200,
]


def generate_prose(seed: int, n_words: int, words_per_line: int = 10**9) -> str:
    """Generate sentences of synthetic words. Texts with different seeds share no phrases."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    punctuated = [
        f"{word}." if index % 10 == 9 else word for index, word in enumerate(words)
    ]
    return "\n".join(
        " ".join(punctuated[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def replace_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"new{rng.getrandbits(30)}"
    return " ".join(words)


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text, lang, source) rows in random order, plus ``CONFLICTING_COLUMNS``."""
    rows = random.Random(0).sample(rows, len(rows))
    docs = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )
    return docs.coalesce(3).withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("own")))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
