"""Reading tables to profile, with their stored types and a file-order key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanslate.model import Table

ROW_ID = "_row_id"

# The staff export table: its key gives file order, its export column names the upload a
# row came from, and its nested contact and skills columns are profiled separately.
STAFF_KEY = "record_id"
STAFF_GROUP = "export_id"


def read_parquet(spark: SparkSession, path: str, order_key: str | None = None) -> DataFrame:
    """Parquet with its stored types.  Without an order key the reader attaches `_row_id`,
    the (file, row position) pair, which is file order and is never profiled."""
    df = spark.read.parquet(path)
    if order_key:
        return df
    return df.withColumn(ROW_ID, F.struct(F.col("_metadata.file_path").alias("file"),
                                          F.col("_metadata.row_index").alias("row")))


def table_version(spark: SparkSession, path: str) -> tuple:
    """Identifies a table's present files in this session by their paths, sizes and times.

    Results computed from the table may be reused while this stays the same."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    found = listed.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    return spark.sparkContext.applicationId, path, *found.first()


def flat_columns(df: DataFrame, skip=()) -> list:
    """Top-level columns that are not structs, arrays or maps, minus `skip`."""
    nested = (T.StructType, T.ArrayType, T.MapType)
    return [f.name for f in df.schema.fields
            if f.name not in skip and not isinstance(f.dataType, nested)]


def flatten_nested(df: DataFrame, sep: str = ".") -> DataFrame:
    """Struct columns become one column per leaf field named `a.b.c` (null when any parent
    is null); arrays and maps stay whole.  One `select`, no data movement."""
    cols = []

    def walk(prefix, dt, col):
        if isinstance(dt, T.StructType):
            for f in dt.fields:
                walk(f"{prefix}{sep}{f.name}", f.dataType, col.getField(f.name))
        else:
            cols.append(col.alias(prefix))

    for f in df.schema.fields:
        walk(f.name, f.dataType, F.col("`" + f.name.replace("`", "``") + "`"))
    return df.select(*cols)


def staff_records(spark: SparkSession, path: str) -> DataFrame:
    """The staff export table exactly as stored (all columns, all rows)."""
    return spark.read.parquet(path)


def staff_table(spark: SparkSession, path: str, by=(), df: DataFrame | None = None) -> Table:
    """The staff table as profiled: its flat columns in stored order, ordered by record_id,
    optionally split into one table per export."""
    df = df if df is not None else staff_records(spark, path)
    cols = flat_columns(df, skip=(STAFF_KEY, STAFF_GROUP))
    return Table.of(df, cols, STAFF_KEY, by)


def parquet_table(spark: SparkSession, path: str, order_key: str | None = None) -> Table:
    """Any Parquet table profiled whole: every column but the order key."""
    df = read_parquet(spark, path, order_key)
    key = order_key or ROW_ID
    return Table.of(df, [c for c in df.columns if c != key], key)
