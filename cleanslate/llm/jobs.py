"""The corpus operators applied to the `documents` table of a folder, with production settings.

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanslate.llm.exact_dedup import find_copies
from cleanslate.llm.lm_scoring import score_texts
from cleanslate.llm.mixing import mix_sources
from cleanslate.llm.near_dedup import near_duplicates
from cleanslate.llm.packing import pack_documents
from cleanslate.llm.quality import judge_quality
from cleanslate.llm.quality_votes import held_out, score_quality
from cleanslate.llm.secrets import scan_secrets
from cleanslate.llm.sharding import shard_documents
from cleanslate.llm.substring_dedup import remove_repeats
from cleanslate.llm.token_alignment import align_tokens

SHARDS, SEQUENCE = 24, 2048


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 1, 2, 3 in turn takes from each document."""
    mix = mix_sources(documents(spark, tables_dir))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, white space aside, and which one stays."""
    return find_copies(documents(spark, tables_dir))


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, told apart into live ones and copied examples."""
    return scan_secrets(documents(spark, tables_dir))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document under a model of the corpus; a seventh is held out."""
    docs = documents(spark, tables_dir)
    return score_texts(docs, held_out(F.col("doc_id"), 7, 2))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return near_duplicates(documents(spark, tables_dir), percent=85)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences of at most 2,048 ids."""
    return pack_documents(documents(spark, tables_dir), tokenizer_file(), SEQUENCE)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards whose row counts differ by one at most."""
    shards = shard_documents(documents(spark, tables_dir), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text without passages of 50 bytes that an earlier document holds."""
    return remove_repeats(documents(spark, tables_dir), least=50)


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics, perplexity and verdict for every document."""
    return judge_quality(documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by its nearest labelled ones; labels of a third aren't used."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    known = labels.where(~held_out(F.col("doc_id"), 3, 1))
    scored = score_quality(docs, known.select("doc_id", F.col("quality").alias("label")))
    return scored.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and a SentencePiece model align in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_tokens(documents(spark, tables_dir), tokenizer_file(), pieces)
