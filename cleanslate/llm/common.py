"""Helpers shared by the corpus operators: saved tables, numbering and document bundles."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanslate.session import work_folder

#: A run of white space, and a word: ASCII white space separates words, nothing else does.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes `df` under the shared checkpoint folder and reads it back.

    This cuts the lineage: later jobs survive lost executors by reading the files again.
    """
    spark = df.sparkSession
    folder = work_folder(spark, name)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


class Steps:
    """Saves the state of an algorithm that runs in turns; only the newest one stays on disk."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.folder = spark, name, None

    def save(self, df: DataFrame) -> DataFrame:
        """Writes and reads `df` as `saved` does, then removes the state that this object wrote before.

        Shuffle files stay until Spark's driver collects what refers to them, so it is asked to, after
        `df` is let go."""
        old, self.folder = self.folder, work_folder(self.spark, self.name)
        schema = df.schema
        df.write.option("compression", "zstd").parquet(self.folder)
        del df
        jvm = self.spark.sparkContext._jvm
        if old:
            path = jvm.org.apache.hadoop.fs.Path(old)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        jvm.System.gc()
        return self.spark.read.schema(schema).parquet(self.folder)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def numbered(df: DataFrame, order: list[Column], column: str) -> DataFrame:
    """Adds the row's place from 0 in the given order, without sorting in one task.

    Rows are range-partitioned and sorted there; a table with one row per partition holds how
    many rows lie before each partition.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(partitions(spark), *order).sortWithinPartitions(*order)
    kept = saved(ranged.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_at", 33)
    sizes = kept.groupBy(part.alias("_part")).count().collect()  # one row per partition
    before, starts = 0, []
    for row in sorted(sizes):
        starts.append((row["_part"], before))
        before += row["count"]
    offsets = spark.createDataFrame(starts, "_part long, _before long")
    return (kept.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(column, F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1))
            .drop("_part", "_before", "_at"))


def in_pieces(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `size` bytes, or of one row.

    Python objects made of a text's words take many times its bytes, so a task handles few at once.
    """
    for batch in batches:
        left = [batch]
        while left:
            piece = left.pop()
            half = piece.num_rows // 2
            if half and piece.nbytes > size:
                left += piece.slice(half), piece.slice(0, half)
            else:
                yield piece


def in_bundles(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[pa.RecordBatch]]:
    """The same rows in lists of batches that hold about `size` bytes together."""
    held, held_bytes = [], 0
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            share = max(1, batch.num_rows * size // max(1, batch.nbytes))
            piece = batch.slice(start, share)
            start += share
            held.append(piece)
            held_bytes += piece.nbytes
            if held_bytes >= size:
                yield held
                held, held_bytes = [], 0
    if held:
        yield held


def bundled(docs: DataFrame, size: int = 8 << 20) -> DataFrame:
    """Packs documents into rows (bundle, payload) of about `size` bytes and saves them.

    Operators that look up facts about a document's many words or passages do so once per
    bundle instead of once per document.  A row's place in its bundle identifies it, so null
    and repeated ids need no special care.  Bundles are never cut inside a document.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(packed, in_bundles(batches, size))

    rows = docs.mapInArrow(pack, "payload binary")
    return saved(rows.withColumn("bundle", F.monotonically_increasing_id()), "bundles")


def packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row holding the batches as compressed Arrow data."""
    sink = pa.BufferOutputStream()
    table = pa.Table.from_batches(batches).combine_chunks()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return pa.record_batch({"payload": pa.array([sink.getvalue().to_pybytes()], pa.binary())})


def unpacked(payload: bytes) -> dict[str, list]:
    """The columns of a bundle as lists."""
    return pa.ipc.open_stream(payload).read_all().to_pydict()
