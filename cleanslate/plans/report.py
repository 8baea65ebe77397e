"""The quality report of a table (or of every group of a table) as a bundle of DataFrames.

The profile is the only expensive piece: it is built in one plan and written once to the
shared work folder, which cuts its lineage.  Summary, scores, issues and suggestions are
expressions over that small table.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanslate.config import DEFAULT, QualityConfig
from cleanslate.model import STRING, Table
from cleanslate.operators import advice, issues, profile as prof, reports, scoring
from cleanslate.session import work_folder


class Workspace:
    """A fresh folder under the shared checkpoint root for one run's result tables."""

    def __init__(self, spark: SparkSession, name: str = "report", folder: str | None = None):
        self.spark = spark
        self.folder = folder or work_folder(spark, name)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Writes under a new name each time: earlier results may still be read."""
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)


class EmptyTableError(ValueError):
    """The table has no rows or no columns, so there is nothing to judge."""


class QualityReport:
    def __init__(self, table: Table, spark: SparkSession, cfg: QualityConfig = DEFAULT,
                 workspace: Workspace | None = None, require_rows: bool = True,
                 parts: prof.ProfileParts | None = None):
        if not table.columns and parts is None:
            raise EmptyTableError("the table has no columns")
        self.table, self.spark, self.cfg = table, spark, cfg
        self.by = tuple(table.by)
        self._ws = workspace
        self.require_rows = require_rows
        if parts is not None:
            self.__dict__["parts"] = parts

    @classmethod
    def from_cells(cls, spark: SparkSession, cells: DataFrame, by="file_id",
                   cfg: QualityConfig = DEFAULT, workspace: Workspace | None = None
                   ) -> "QualityReport":
        """Profile tables given as long cells (by..., row_no, col_no, column_name, value),
        one table per value of `by`; every value is text."""
        by = (by,) if isinstance(by, str) else tuple(by)
        long = cells.select(*by, F.col("col_no").alias("ordinal"),
                            F.col("row_no").alias("_order"), F.lit(STRING).alias("kind"),
                            F.col("value").alias("sval"))
        rows = cells.groupBy(*by, "row_no").agg(F.array_sort(F.collect_list(
            F.struct("col_no", "value"))).alias("c_vals")).select(
            *by, F.col("row_no").alias("_order"), "c_vals")
        meta = cells.groupBy(*by, "col_no").agg(F.min("column_name").alias("column_name")) \
            .select(*by, F.col("col_no").alias("ordinal"), "column_name",
                    F.lit("string").alias("dtype"), F.lit(STRING).alias("kind"))
        table = Table(cells, (), "row_no", by)
        vc = prof.value_counts(long, by)
        sample = prof.head_sample(long, by, max(cfg.variation_sample, cfg.date_sample))
        sets = prof.duplicate_sets(rows, by)
        parts = prof.ProfileParts(table, long, vc, prof.column_stats(vc, by, cfg), sample,
                                  prof.sample_flags(sample, by, cfg), sets,
                                  prof.group_rows(sets, by), meta)
        return cls(table, spark, cfg, workspace, require_rows=False, parts=parts)

    @property
    def workspace(self) -> Workspace:
        if self._ws is None:
            self._ws = Workspace(self.spark)
        return self._ws

    @cached_property
    def parts(self) -> prof.ProfileParts:
        table = self.table.spread(self.spark.sparkContext.defaultParallelism)
        return prof.parts(table, self.spark, self.cfg)

    @cached_property
    def profile(self) -> DataFrame:
        """The persisted per-column profile (groups' row counts included)."""
        self.parts.vc.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            built = prof.profile_columns(self.parts, self.cfg, save=self.workspace.save)
            df = self.workspace.save(built, "profile")
        finally:
            self.parts.vc.unpersist()
        if self.require_rows and not self.by:
            if df.where(F.col("n_rows") > 0).limit(1).count() == 0:
                raise EmptyTableError("the table has no rows")
        return df

    @cached_property
    def groups(self) -> DataFrame:
        return self.profile.select(*self.by, "n_rows", "n_distinct_rows",
                                   "duplicate_count").distinct()

    @cached_property
    def summary(self) -> DataFrame:
        return scoring.summarize(self.profile, self.groups, self.by)

    @cached_property
    def score(self) -> DataFrame:
        return scoring.score(self.summary, self.by, self.cfg)

    @cached_property
    def issues(self) -> DataFrame:
        return issues.list_issues(self.profile, self.by)

    @cached_property
    def suggestions(self) -> DataFrame:
        return advice.suggestions(self.profile, self.summary, self.score, self.by, self.cfg)

    def report(self) -> DataFrame:
        """One row per group: summary, dimensions, overall, label, n_suggestions."""
        by = list(self.by)
        n_sug = self.suggestions.groupBy(*by).agg(
            F.count(F.lit(1)).cast("int").alias("n_suggestions"))
        df = self.summary.join(self.score, by) if by else self.summary.crossJoin(self.score)
        return df.join(n_sug, by) if by else df.crossJoin(n_sug)

    def persist_all(self) -> DataFrame:
        """Write issues, suggestions and the report as tables; return the report."""
        ws = self.workspace
        ws.save(self.issues, "issues")
        ws.save(self.suggestions, "suggestions")
        return ws.save(self.report(), "report")

    # report tables ------------------------------------------------------------------
    def heatmap(self) -> DataFrame:
        return reports.missing_heatmap(self.profile, self.by)

    def top_issue_columns(self) -> DataFrame:
        return reports.top_issue_columns(self.profile, self.by, self.cfg.top_issue_columns)

    def digest(self) -> DataFrame:
        return reports.quality_digest(self.profile, self.summary, self.score, self.by, self.cfg)

    def headline(self) -> DataFrame:
        return reports.headline_stats(self.summary, self.by)

    def issue_type_counts(self) -> DataFrame:
        return issues.issue_type_counts(self.issues, self.by)
