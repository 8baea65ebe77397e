"""Profiles uploads whose format stores types, so that dates arrive as dates.

Workbooks and Parquet files are decoded to cells that keep what each value is stored as; one
aggregation over the cells of all files gives one row per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanslate.functions import strip
from cleanslate.jobs import uploads
from cleanslate.sources.uploads import null_token


def nearest_second(text: Column) -> Column:
    """A stored date or time as `yyyy-MM-dd HH:mm:ss`; null for a time without a date."""
    at = F.when(text.rlike(r"^\d{4,}-"), text.try_cast("timestamp_ntz"))
    return F.date_format(F.date_trunc("second", at + F.expr("interval 500 milliseconds")),
                         "yyyy-MM-dd HH:mm:ss")


def stored_cells(spark: SparkSession, run: uploads.UploadRun) -> DataFrame:
    """Cells of all workbooks and Parquet files of a run: file_id, r, c, stored and value.

    hr is the row of the names and n_rows the number of rows after it.  Null tokens in workbooks
    are null; what Parquet stores stays."""
    books = uploads._workbook_cells(spark, run)
    shape = books.groupBy("file_id").agg(F.min("r").alias("hr"),
                                         (F.max("r") - F.min("r")).alias("n_rows"))
    value = F.when((F.col("stored") == "text") & (F.col("r") > F.col("hr")),
                   null_token(F.col("value"))).otherwise(F.col("value"))
    books = books.join(shape, "file_id").withColumn("value", value)
    parts = uploads.parquet_upload_parts(spark, run)
    rows = parts.where("part = 'rows'").select("file_id", F.lit(1).cast("long").alias("hr"),
                                               F.col("r").alias("n_rows"))
    return books.unionByName(parts.where("part = 'cell'").drop("part").join(rows, "file_id"))


def profile_stored(cells: DataFrame) -> DataFrame:
    """One row per file and column: name, rows, nulls, stored type and first and last time."""
    data = (F.col("r") > F.col("hr")) & F.col("value").isNotNull()
    time = F.when(data & (F.col("stored") == "datetime"), nearest_second(F.col("value")))
    held = F.when(data, F.col("stored"))
    found = cells.where("n_rows > 0").groupBy("file_id", F.col("c").cast("int").alias("col_no")).agg(
        F.coalesce(strip(F.max(F.when(F.col("r") == F.col("hr"), F.col("value")))), F.lit(""))
        .alias("column_name"),
        F.max("n_rows").alias("n_rows"),
        (F.max("n_rows") - F.count_if(data)).alias("missing"),
        F.min(held).alias("least"), F.max(held).alias("most"),
        F.min(time).alias("first_time"), F.max(time).alias("last_time"))
    kind = (F.when(F.col("least").isNull(), "empty").when(F.col("least") == F.col("most"), F.col("most"))
            .otherwise("mixed"))
    times = [F.when(kind == "datetime", F.col(c)).alias(c) for c in ("first_time", "last_time")]
    return found.select("file_id", "col_no", "column_name", "n_rows", "missing",
                        kind.alias("col_type"), *times)


def profile_typed_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of every Parquet or workbook upload in `typed_files` by its stored values."""
    files = spark.read.parquet(f"{tables_dir.rstrip('/')}/typed_files.parquet")
    run = uploads.UploadRun(spark, files=files)
    return profile_stored(stored_cells(spark, run))
