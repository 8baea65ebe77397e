"""Cleaning a table in safe or strict mode, and the log of what cleaning does.

Decisions come from the profile of the input (types, missing counts, empty and constant
flags); medians, modes and the title-case gate of strict mode come from the de-duplicated
rows.  The profile has one row per column, so the plan is built on the driver from it; the
data rows never leave the executors.  Both modes end in one lazy `select` (strict mode adds
the de-duplication, which reuses the duplicate sets of the profile, and a forward fill
in ranges for date columns).
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanslate.config import DEFAULT, QualityConfig
from cleanslate.functions import float_text, half_even_round, strip, title
from cleanslate.model import BOOLEAN, NESTED, NUMBER, Table, quote
from cleanslate.operators.fill import forward_fill
from cleanslate.operators.profile import parse_number, trimmed_distinct
from cleanslate.operators.quantiles import exact_quantiles

MODES = ("safe", "strict")


class UnknownModeError(ValueError):
    """Cleaning mode other than 'safe' or 'strict'."""


def check_mode(mode) -> str:
    if mode not in MODES:
        raise UnknownModeError(f"unknown cleaning mode {mode!r}; use 'safe' or 'strict'")
    return mode


@dataclass(frozen=True)
class ColumnFacts:
    ordinal: int
    name: str
    dtype: str
    kind: int
    inferred_type: str
    missing: int
    is_empty: bool
    is_constant: bool

    @property
    def degenerate(self) -> bool:
        return self.is_empty or self.is_constant

    @property
    def textual(self) -> bool:
        return (self.inferred_type in ("text", "categorical") and not self.degenerate
                and self.kind != NESTED)

    @property
    def fill_kind(self):
        """How strict mode fills this column's gaps, or None.  Arrays, maps, structs and
        binary values are left as they are."""
        if self.degenerate or self.missing <= 0 or self.kind == NESTED:
            return None
        t = self.inferred_type
        if t == "numeric":
            return "median"
        if t in ("text", "categorical", "boolean"):
            return "mode"
        if t == "datetime":
            return "datetime"
        return None


def trimmed(c):
    """Strip white space; the text 'nan' left after stripping becomes null."""
    s = strip(c)
    return F.when(s != F.lit("nan"), s)


class Cleaner:
    """Builds safe and strict cleaning of one profiled table."""

    def __init__(self, report, cfg: QualityConfig = DEFAULT):
        self.report, self.cfg = report, cfg
        self.table: Table = report.table
        self.spark = report.spark
        kinds = {c.ordinal: c.kind for c in self.table.columns}
        rows = report.profile.select(
            "ordinal", "column_name", "dtype", "inferred_type", "missing", "is_empty",
            "is_constant", "n_rows", "duplicate_count", "n_trimmed").orderBy("ordinal").collect()
        self.n_trimmed = {r.ordinal: r.n_trimmed or 0 for r in rows}
        self.facts = [ColumnFacts(r.ordinal, r.column_name, r.dtype, kinds[r.ordinal],
                                  r.inferred_type, int(r.missing), bool(r.is_empty),
                                  bool(r.is_constant)) for r in rows]
        self.n_rows = int(rows[0].n_rows) if rows else 0
        self.duplicate_count = int(rows[0].duplicate_count) if rows else 0
        self._fills = None
        self._u_trimmed = {}
        self._unique = None

    @contextmanager
    def hold(self):
        """Persist the de-duplicated rows while a strict clean is computed and written, so
        the de-duplication shuffle runs once for the fill values and the output."""
        if self._unique is not None:
            yield
            return
        self._unique = self.unique_rows().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield
        finally:
            self._unique.unpersist()
            self._unique = None

    # -- rows ----------------------------------------------------------------------
    def input_rows(self) -> DataFrame:
        t = self.table
        return t.df.select(quote(t.order_key), *[quote(f.name) for f in self.facts])

    def unique_rows(self) -> DataFrame:
        """The first row of every set of identical rows, built from the duplicate sets
        (kept while `hold()` is active)."""
        if self._unique is not None:
            return self._unique
        t = self.table
        sets = self.report.parts.sets
        return sets.select(F.col("first_order").alias(t.order_key),
                           *[F.col(f"c{f.ordinal}").alias(f.name) for f in self.facts])

    # -- gates and fill values -------------------------------------------------------
    def _title_gate(self, counts: dict) -> set:
        """Categorical columns with 1..19 distinct trimmed values, given those counts."""
        if not self.cfg.title_case:
            return set()
        top = self.cfg.title_case_max_distinct
        return {f.name for f in self.facts
                if f.textual and f.inferred_type == "categorical"
                and 1 <= counts.get(f.ordinal, 0) <= top}

    def title_columns(self) -> set:
        """Title-cased columns in safe mode: counted over all rows (from the profile)."""
        return self._title_gate(self.n_trimmed)

    def fill_values(self) -> dict:
        """ordinal -> median (float) or mode (str, None when there is no value), over the
        de-duplicated rows; also counts their distinct trimmed values for the title gate."""
        if self._fills is not None:
            return self._fills
        need = [f for f in self.facts if f.fill_kind in ("median", "mode")]
        cats = [f for f in self.facts if f.textual and f.inferred_type == "categorical"]
        fills, self._u_trimmed = {}, {}
        if need or cats:
            spec = self.table.restrict({f.name for f in need + cats})
            cells = Table(self.unique_rows(), spec.columns, spec.order_key).cells()
            vc = cells.where(F.col("sval").isNotNull()).groupBy("ordinal", "kind", "sval").agg(
                F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
            medians = [f.ordinal for f in need if f.fill_kind == "median"]
            modes = [f.ordinal for f in need if f.fill_kind == "mode"]
            if cats:
                counted = trimmed_distinct(vc.where(F.col("ordinal").isin(
                    [f.ordinal for f in cats])), ["ordinal"])
                self._u_trimmed = {r.ordinal: r.n_trimmed for r in counted.collect()}
            if medians:
                freq = vc.where(F.col("ordinal").isin(medians)).select(
                    "ordinal", parse_number(F.col("sval"), F.col("kind")).alias("dval"), "n")
                for r in exact_quantiles(freq, ["ordinal"], (0.5,)).collect():
                    fills[r.ordinal] = r.q[0]
            if modes:
                best = vc.where(F.col("ordinal").isin(modes)).groupBy("ordinal").agg(
                    F.min(F.struct((-F.col("n")).alias("neg"), F.col("sval"))).alias("b"))
                for r in best.collect():
                    fills[r.ordinal] = r.b.sval
            vc.unpersist()
        self._fills = fills
        return fills

    # -- modes ---------------------------------------------------------------------
    def trim_text(self) -> DataFrame:
        """All rows; text and categorical columns stripped, the text nan made null."""
        return self._finish(self.input_rows(), keep=self.facts, title_cols=set())

    def clean_safe(self) -> DataFrame:
        return self._finish(self.input_rows(), keep=self.facts, title_cols=self.title_columns())

    def clean_strict(self) -> DataFrame:
        rows = self.unique_rows()
        keep = [f for f in self.facts if not f.degenerate]
        fills = self.fill_values()
        cols = [F.col(quote(self.table.order_key))]
        for f in keep:
            c = F.col(quote(f.name))
            if f.fill_kind == "median":
                num = parse_number(c.cast("string"), F.lit(f.kind)) if f.kind != NUMBER else \
                    F.when(~F.isnan(c.cast("double")), c.cast("double"))
                med = fills.get(f.ordinal)
                c = F.coalesce(num, F.lit(med).cast("double")) if med is not None else num
            elif f.fill_kind == "mode":
                mode = fills.get(f.ordinal)
                if f.kind == BOOLEAN:
                    c = F.coalesce(c, F.lit(mode == "True") if mode is not None else F.lit(None))
                else:
                    c = F.coalesce(c, F.lit(mode if mode is not None else "Unknown"))
            cols.append(c.alias(f.name))
        rows = rows.select(*cols)
        dates = [f.name for f in keep if f.fill_kind == "datetime"]
        rows = forward_fill(rows, self.table.order_key, dates)
        return self._finish(rows, keep=keep, title_cols=self._title_gate(self._u_trimmed))

    def clean(self, mode: str) -> DataFrame:
        return self.clean_strict() if check_mode(mode) == "strict" else self.clean_safe()

    def _finish(self, rows: DataFrame, keep, title_cols: set) -> DataFrame:
        out = [F.col(quote(self.table.order_key))]
        for f in keep:
            c = F.col(quote(f.name))
            if f.textual:
                c = trimmed(c)
                if f.name in title_cols:
                    c = title(c)
            out.append(c.alias(f.name))
        return rows.select(*out)

    # -- fix log -------------------------------------------------------------------
    def fix_log(self, mode: str) -> DataFrame:
        """seq, column_name, action, n_affected, fill_value, message for one mode."""
        strict = check_mode(mode) == "strict"
        fills = self.fill_values() if strict else {}
        entries = []
        if self.duplicate_count > 0:
            act = "removed_duplicates" if strict else "ignored_duplicates"
            entries.append((None, act, self.duplicate_count, None,
                            f"{'Removed' if strict else 'Kept'} {self.duplicate_count} "
                            f"duplicate row(s)"))
        for f in self.facts:
            if f.is_empty:
                act = "dropped_empty" if strict else "kept_empty"
                entries.append((f.name, act, None, None,
                                f"{'Dropped' if strict else 'Kept'} empty column {f.name}"))
            elif f.is_constant:
                act = "dropped_constant" if strict else "kept_constant"
                entries.append((f.name, act, None, None,
                                f"{'Dropped' if strict else 'Kept'} constant column {f.name}"))
            elif f.fill_kind == "median":
                med = fills.get(f.ordinal)
                entries.append((f.name, "filled_median" if strict else "left_numeric",
                                f.missing, ("median", med) if strict and med is not None else None,
                                f"{f.missing} missing value(s) in {f.name}"))
            elif f.fill_kind == "mode":
                mode_v = fills.get(f.ordinal)
                act = ("filled_mode" if mode_v is not None else "filled_unknown") if strict \
                    else "left_string"
                fv = (mode_v if mode_v is not None else "Unknown") if strict else None
                entries.append((f.name, act, f.missing, fv,
                                f"{f.missing} missing value(s) in {f.name}"))
            elif f.fill_kind == "datetime":
                entries.append((f.name, "filled_datetime" if strict else "left_datetime",
                                f.missing, None, f"{f.missing} missing date(s) in {f.name}"))
        rows = []
        for i, (name, act, n, fv, msg) in enumerate(entries, 1):
            rows.append((mode, i, name, act, n, fv if not isinstance(fv, tuple) else None,
                         fv[1] if isinstance(fv, tuple) else None, msg))
        schema = ("mode STRING, seq INT, column_name STRING, action STRING, n_affected BIGINT, "
                  "fill_text STRING, fill_number DOUBLE, message STRING")
        df = self.spark.createDataFrame(rows, schema)
        rounded = half_even_round(F.col("fill_number"), 4)
        return df.select("mode", "seq", "column_name", "action", "n_affected",
                         F.coalesce("fill_text", float_text(rounded)).alias("fill_value"),
                         "message")
