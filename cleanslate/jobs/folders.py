"""Jobs over folders of mixed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanslate.jobs import uploads as J
from cleanslate.model import Table
from cleanslate.plans.report import QualityReport, Workspace
from cleanslate.sinks.bodies import write_bodies
from cleanslate.sources.files import merged_files
from cleanslate.sources.tables import ROW_ID
from cleanslate.sources.uploads import extension


def profile_folder(spark: SparkSession, folder: str, workspace: Workspace) -> DataFrame:
    """Merges the files of a folder by column name, writes the merged table and profiles it.

    Files are named by number, which orders their rows.  One row per merged column: column_name,
    n_files, missing, missing_pct, unique_count and inferred_type."""
    number = F.regexp_extract("path", r"([0-9]+)[^/]*$", 1).cast("long")
    files = spark.read.format("binaryFile").load(folder).select(
        number.alias("file_id"), F.col("path").alias("file_name"), "content")
    merged, columns = merged_files(spark, J.UploadRun(spark, files=files))
    merged = workspace.save(merged, "merged")
    table = Table.of(merged, [c for c in merged.columns if c != ROW_ID], ROW_ID)
    profile = QualityReport(table, spark, workspace=workspace).profile
    return (profile.withColumnRenamed("column_name", "stored_name").join(columns, "stored_name")
            .select("column_name", "n_files", F.col("missing").cast("long").alias("missing"),
                    "missing_pct", F.col("unique_count").cast("long").alias("unique_count"),
                    "inferred_type"))


def profile_upload_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves all uploads as files of one folder, then loads, merges and profiles them by path."""
    workspace = Workspace(spark, "folder")
    name = F.concat(F.col("file_id").cast("string"), extension(F.col("file_name")))
    write_bodies(J.load(spark, tables_dir).select(name.alias("name"), "content"),
                 f"{workspace.folder}/files")
    return profile_folder(spark, f"{workspace.folder}/files", workspace)
