"""Preparation of a corpus for training: filter, de-duplicate, redact and pack documents.

Every stage is a function ``(spark, docs, base)``.  Its result is written as Parquet
and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.bpe import tokenizer_file
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.packing import packed
from tillbook.llm.personal_data import redacted
from tillbook.llm.quality_rules import drop_low_quality
from tillbook.llm.toxicity import drop_toxic
from tillbook.session import materialized


def without_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop toxic documents; the classifier is fitted on the labelled ones."""
    return drop_toxic(docs, spark.read.parquet(f"{base}/labels.parquet"))


def without_low_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data in the texts."""
    return redacted(docs)


def into_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Give every document its place in training sequences of 2048 tokens."""
    return packed(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", without_low_quality),
    ("near-duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("packing", into_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``base``; the places of what is kept."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialized(stage(spark, docs, base), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base)
