"""Turns raw documents into packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; `run` writes every stage's
result under the shared checkpoint folder and reads it back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cleanslate.llm.common import saved
from cleanslate.llm.exact_dedup import first_copies
from cleanslate.llm.jobs import SEQUENCE, documents, tokenizer_file
from cleanslate.llm.mixing import mixed_documents
from cleanslate.llm.near_dedup import distinct_documents
from cleanslate.llm.packing import pack_documents
from cleanslate.llm.quality import kept_documents


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return kept_documents(docs)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first of documents whose texts are equal but for white space."""
    return first_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first of each group of documents that share at least 80% of their shingles."""
    return distinct_documents(docs, percent=80)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their target weights."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places all documents in token sequences for training."""
    return pack_documents(docs, tokenizer_file(), SEQUENCE)


STAGES = [
    ("quality rules", good_quality),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the `documents` table; returns the packed sequences."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
