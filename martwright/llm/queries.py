"""Queries that run each corpus operator with its production parameters on the tables in a folder.

The folder contains ``documents.parquet``; two queries also need ``benchmark.parquet`` or ``labels.parquet``. When an
operator returns large texts or id arrays, its query reports counts and checksums so that runs can be compared.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_position,
    col,
    concat_ws,
    crc32,
    get,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from martwright.llm.contamination import find_contamination
from martwright.llm.mixing import MixLevel, MixConfig, mix_sources
from martwright.llm.near_duplicates import group_near_duplicates
from martwright.llm.paragraphs import remove_repeated_paragraphs
from martwright.llm.pseudonyms import pseudonymize
from martwright.llm.quality import score_quality
from martwright.llm.repeated_windows import remove_repeated_windows
from martwright.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from martwright.llm.token_files import read_token_files, write_token_files
from martwright.llm.toxicity import score_toxicity, train_toxicity
from martwright.storage.scratch import scratch_folder

log = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.martwright.pseudonym.secret"
DEMO_KEY = "public key for trial runs"

TOKENIZER_FILE = "byte_bpe_50k.json"
DOCUMENT_SHINGLE_WORDS = 4
TOXICITY_THRESHOLD = 0.7

# The sources are numbered: the first ten are web crawls, the next five are books, and the rest are articles.
DOMAIN_EXPR = "if(source RLIKE '^src[0-9]$', 'web', if(source RLIKE '^src1[0-4]$', 'books', 'articles'))"
TRAINING_MIX = MixConfig(
    levels=[
        MixLevel("domain", DOMAIN_EXPR, {"web": 5, "books": 3, "articles": 2}),
        MixLevel("lang", "lang", {"en": 4, "de": 2, "fr": 2, "es": 2}),
        MixLevel("source", "source"),
    ],
    budget_share=0.8,
    max_epochs=2,
)


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the key from the session config ``SECRET_CONFIG_KEY``."""
    key = spark.conf.get(SECRET_CONFIG_KEY, DEMO_KEY)
    if key == DEMO_KEY:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONFIG_KEY
        )
    masked_df = pseudonymize(read_table(spark, folder), key.encode())
    return masked_df.withColumns(
        {"n_replaced": _count_elements(col("spans")), "spans": _format_spans("spans")}
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main quality metrics, its filter decision, and the reasons for that decision."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    decision_cols = [
        "base_failed",
        "kept",
        "p_quality",
        array_join("objections", ",").alias("objections"),
    ]
    return score_quality(read_table(spark, folder)).select(
        "doc_id", *count_cols, *decision_cols
    )


def training_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document and epoch sampled for ``TRAINING_MIX``."""
    level_cols = [
        col("path")[depth].alias(level.name)
        for depth, level in enumerate(TRAINING_MIX.levels)
    ]
    return mix_sources(read_table(spark, folder), TRAINING_MIX).select(
        "doc_id", "epoch", *level_cols, "n_tokens"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match count per secret pattern, a checksum of those matches, and all finding spans."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(read_table(spark, folder)).select(
        "doc_id",
        *(_count_elements(filter_findings(kind)).alias(f"n_{kind}") for kind in kinds),
        sha2(_format_spans(filter_findings(*kinds)), 256).alias("base_sha256"),
        _format_spans("findings").alias("spans"),
    )


def paragraph_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text with duplicate paragraphs and passages removed, along with removal counts."""
    deduped_df = remove_repeated_paragraphs(read_table(spark, folder))
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _count_elements(col("removed")).alias("n_spans"),
        "text",
    )


def window_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte windows seen in earlier documents; return removal counts and a checksum of the remaining text."""
    deduped_df = remove_repeated_windows(read_table(spark, folder))
    summary_cols = [
        _count_elements(col("removed")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    ]
    return deduped_df.select("doc_id", "n_bytes", "n_removed", *summary_cols)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's benchmark contamination: overlap size, matched items, and longest match."""
    longest = get(
        "matches",
        array_position("matches.length", array_max("matches.length")).cast("int") - 1,
    )
    item_ids = sort_array(array_distinct(array_compact("matches.item_id")))
    return find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count_elements(item_ids).alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        zeroifnull(longest["length"]).alias("longest_words"),
        longest["start"].alias("longest_start"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files to a scratch folder and return each document's position and token id checksum."""
    return write_and_audit_tokens(
        read_table(spark, folder), scratch_folder(spark, "tokens")
    )


def write_and_audit_tokens(docs: DataFrame, output_folder: str) -> DataFrame:
    """Write token files using ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``, then read them back and summarize them."""
    write_token_files(
        docs, output_folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return (
        read_token_files(docs.sparkSession, output_folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. A third of the labels are ``held_out`` of training for evaluation."""
    docs = read_table(spark, folder)
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    scores_df = score_toxicity(
        docs, train_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's retained document."""
    return group_near_duplicates(read_table(spark, folder), DOCUMENT_SHINGLE_WORDS)


def _count_elements(elements: Column) -> Column:
    return size(elements).cast("long")


def _format_spans(spans: Column | str) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
