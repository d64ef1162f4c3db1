"""Corpus pipeline that turns raw documents into token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the output of the previous stage, and the input table directory. Every stage but
the last returns documents with an unchanged schema; the last returns a report of what it wrote.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from martwright.llm.contamination import drop_contaminated
from martwright.llm.mixing import get_mixed_documents
from martwright.llm.near_duplicates import drop_near_duplicates
from martwright.llm.quality import drop_low_quality
from martwright.llm.queries import TRAINING_MIX, read_table, write_and_audit_tokens
from martwright.storage.scratch import ScratchTable, scratch_folder

# Output path for the token files. If unset, they are written to scratch storage and last only until the application exits.
OUTPUT_CONFIG_KEY = "spark.martwright.corpus.output"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the training mix, capped at one epoch to avoid reintroducing duplicates."""
    return get_mixed_documents(docs, replace(TRAINING_MIX, max_epochs=1))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return write_and_audit_tokens(
        docs, spark.conf.get(OUTPUT_CONFIG_KEY, None) or scratch_folder(spark, "tokens")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is written as Parquet, replacing the previous one."""
    docs = read_table(spark, sf_dir)
    checkpoint = ScratchTable(spark)
    for _, stage in STAGES:
        docs = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs
