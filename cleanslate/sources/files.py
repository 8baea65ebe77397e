"""Loading a table from a path by its extension, as users hand files to the profiler.

Delimited text, JSON and Parquet go through Spark's own readers (splittable, pushdown,
schema on read).  Workbooks and files with an unknown extension are read as bytes and go
through the upload path (format detection, decoding, splitting), then pivoted to columns.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cleanslate.config import NULL_TOKENS
from cleanslate.functions import strip
from cleanslate.jobs import uploads as J
from cleanslate.sources.tables import ROW_ID, flatten_nested
from cleanslate.sources.uploads import detect_delimiter


def extension_of(path: str) -> str:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return ("." + name.rsplit(".", 1)[-1].lower()) if "." in name else ""


def _text_row_id(df: DataFrame) -> DataFrame:
    """File order for text sources: file path, block start, then position in the scan."""
    return df.withColumn(ROW_ID, F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row")))


def _nulls(df: DataFrame) -> DataFrame:
    tokens = list(NULL_TOKENS)
    return df.select(*[F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c)
                       if c != ROW_ID else F.col(ROW_ID) for c in df.columns])


def _json_layout(lines: DataFrame) -> str:
    """How a .json path holds its records: 'lines', 'array', or 'object' for anything else."""
    head = [r.value.strip() for r in lines.where(F.trim("value") != "").limit(2).collect()]
    if head and head[0].startswith("["):
        return "array"
    whole = head and all(h.startswith("{") and h.endswith("}") for h in head)
    return "lines" if whole and len(head) == 2 else "object"


def load_path(spark: SparkSession, path: str, sep: str | None = None,
              encoding: str | None = None) -> tuple[DataFrame, str]:
    """(table, format label) for a file or folder.  Text columns stay strings; the
    profiler infers semantic types itself.  Headers are trimmed.

    Unless given, the separator is found from the first lines and the encoding from all.
    Delimited files are split over tasks unless a quoted field may span lines.  A JSON object
    is unwrapped like an uploaded one."""
    ext = extension_of(path)
    if ext == ".parquet":
        df = spark.read.parquet(path)
        return df.withColumn(ROW_ID, F.struct(F.col("_metadata.file_path").alias("file"),
                                              F.col("_metadata.row_index").alias("row"))), \
            "Parquet"
    if ext in (".csv", ".tsv"):
        lines = spark.read.text(path)
        facts = lines.agg(
            F.coalesce(F.bool_and(F.is_valid_utf8("value")), F.lit(True)).alias("utf8"),
            F.coalesce(F.bool_or(F.regexp_count("value", F.lit('"')) % 2 == 1), F.lit(False))
            .alias("spans")).first()
        encoding = encoding or ("UTF-8" if facts.utf8 else "ISO-8859-1")
        head = lines.limit(100).agg(F.concat_ws("\n", F.collect_list("value")).alias("text"))
        delim = sep or head.select(detect_delimiter(F.col("text"), F.lit(ext))).first()[0]
        df = (spark.read.option("header", "true").option("sep", delim)
              .option("quote", '"').option("escape", '"').option("multiLine", str(facts.spans).lower())
              .option("encoding", encoding).option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false").csv(path))
        df = df.toDF(*[c.strip() for c in df.columns])
        return _nulls(_text_row_id(df)), ext[1:].upper()
    held = "lines" if ext == ".jsonl" else ext == ".json" and _json_layout(spark.read.text(path))
    if held in ("lines", "array"):
        multi = held == "array"
        df = flatten_nested(spark.read.option("multiLine", str(multi).lower()).json(path))
        return _text_row_id(df), "JSON"
    return load_bytes(spark, path)


def load_bytes(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """Any file, or a folder of mixed ones, read as bytes, detected by content and merged by name."""
    raw = spark.read.format("binaryFile").load(path).select(
        F.xxhash64("path").alias("file_id"), F.col("path").alias("file_name"), "content")
    run = J.UploadRun(spark, files=raw)
    fmt = J.classified(spark, run).select("format").distinct().collect()
    return merged_files(spark, run)[0], ",".join(sorted(r.format for r in fmt))


def apart(names: list[str]) -> list[str]:
    """The names with a suffix on those that differ from an earlier one in case only.

    Spark takes such columns of one table for the same."""
    taken, out = {n.lower() for n in names} | {ROW_ID}, []
    seen = set()
    for name in names:
        stored = name
        if name.lower() in seen:
            stored = next(s for s in (f"{name}.{i}" for i in count(1)) if s.lower() not in taken)
        seen.add(name.lower())
        taken.add(stored.lower())
        out.append(stored)
    return out


def named_columns(columns: DataFrame) -> DataFrame:
    """file_id, ordinal and column_name: trimmed, repeats of a file with a suffix."""
    same = Window.partitionBy("file_id", "name").orderBy("ordinal")
    repeat = F.row_number().over(same) - 1
    return columns.withColumn("name", strip("column_name")).select(
        "file_id", "ordinal", F.when(repeat == 0, F.col("name")).otherwise(
            F.concat_ws(".", "name", repeat.cast("string"))).alias("column_name"))


def merged_files(spark: SparkSession, run: J.UploadRun) -> tuple[DataFrame, DataFrame]:
    """All rows of a run's accepted files in one table, and the columns it has.

    The table has a text column for each distinct name, null where a file lacks it, and `ROW_ID`:
    the file and the row in it.  The second result has column_name, stored_name (see `apart`) and
    n_files, the number of files that have the column."""
    tables = J.long_tables(spark, run)
    columns = run.saved("merged-columns", lambda: named_columns(tables.columns))
    found = columns.groupBy("column_name").agg(
        F.count("*").alias("n_files"), F.min("ordinal").alias("first")).orderBy(
        "first", "column_name").collect()  # one row per column of the merged table
    names = [r.column_name for r in found]
    stored = apart(names)
    wide = (tables.cells.join(columns, ["file_id", "ordinal"]).groupBy("file_id", "row_no")
            .pivot("column_name", names).agg(F.first("value", ignorenulls=True)))
    places = [f"_{i}" for i in range(len(names))]
    wide = tables.rows.join(wide.toDF("file_id", "row_no", *places), ["file_id", "row_no"], "left")
    merged = wide.select(*(F.col(c).alias(n) for c, n in zip(places, stored)),
                         F.struct("file_id", "row_no").alias(ROW_ID))
    return merged, spark.createDataFrame(
        [(n, s, r.n_files) for n, s, r in zip(names, stored, found)],
        "column_name STRING, stored_name STRING, n_files LONG")
