"""Token totals by source, language and tokenizer version, kept up to date by signed changes."""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanslate.llm.common import word_count
from cleanslate.llm.tokens import encoder

KEYS = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, source, lang, tokenizer (the file's name) and tokens; a null text has none."""
    name = os.path.basename(tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(ids) // 4 for ids in encoder(tokenizer_path)(batch["text"].to_pylist())]
            yield pa.record_batch([batch["doc_id"], batch["source"], batch["lang"],
                                   pa.array([name] * len(sizes)), pa.array(sizes, pa.int64())],
                                  names=["doc_id", *KEYS, "tokens"])

    rows = docs.select("doc_id", "source", "lang", "text")
    types = dict(rows.dtypes)
    return rows.mapInArrow(count, f"doc_id {types['doc_id']}, source string, lang string, "
                                  "tokenizer string, tokens long")


def count_words(docs: DataFrame) -> DataFrame:
    """As `count_tokens`, with white-space separated words as tokens."""
    return docs.select("doc_id", "source", "lang", F.lit("words").alias("tokenizer"),
                       word_count(F.col("text")).alias("tokens"))


def changes(old: DataFrame | None, new: DataFrame | None) -> DataFrame:
    """Signed changes that turn the counts `old` into `new`; either may be missing.

    An inserted document adds its tokens, a deleted one takes them away, and a revised one does
    both.
    """
    signed = [df.select(*KEYS, F.lit(sign).alias("documents"), (F.lit(sign) * F.col("tokens"))
                        .alias("tokens")) for df, sign in ((old, -1), (new, 1)) if df is not None]
    return signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])


class TokenTotals:
    """Additive totals in a folder: one small rollup for each committed batch of changes."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def commit(self, batch: str, signed: DataFrame) -> None:
        """Adds a batch.  Committing it again replaces it, so retries never count twice."""
        rollup = signed.groupBy(*KEYS).agg(F.sum("documents").cast("long").alias("documents"),
                                           F.sum("tokens").cast("long").alias("tokens"))
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        (rollup.withColumn("batch", F.lit(batch)).withColumn("attempt", F.lit(attempt))
         .write.mode("append").parquet(self.folder))

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents and tokens; keys whose totals are zero are left out.

        Null sources and languages are keys of their own.
        """
        rows = self.spark.read.parquet(self.folder)
        last = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))
        return (rows.join(last, ["batch", "attempt"]).groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents != 0 or tokens != 0"))
