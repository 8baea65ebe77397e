"""The profiled table: a DataFrame, the columns to judge, the file-order key and the groups.

A `Table` is profiled as one table (`by=()`) or as many independent tables at once, one per
value of the `by` columns (for instance every export of a staff load).  All result
DataFrames are keyed by the `by` columns, so one set of jobs serves both cases.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Kinds of stored column; the code is carried on every cell of the long view.
STRING, NUMBER, DATETIME, BOOLEAN, NESTED = 0, 1, 2, 3, 4


def kind_of(dt: T.DataType) -> int:
    if isinstance(dt, (T.StringType, T.VarcharType, T.CharType)):
        return STRING
    if isinstance(dt, T.NumericType):
        return NUMBER
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return DATETIME
    if isinstance(dt, T.BooleanType):
        return BOOLEAN
    return NESTED


def dtype_name(dt: T.DataType) -> str:
    """Stored type as users read it: bigint, double, string, timestamp, date, ..."""
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return dt.simpleString().lower()


@dataclass(frozen=True)
class ColumnSpec:
    ordinal: int
    name: str
    dtype: str
    kind: int
    data_type: T.DataType = field(compare=False, repr=False, default=None)


def value_text(c: Column, spec: ColumnSpec) -> Column:
    """A cell as the text the profiler compares: floats fold NaN to null and -0.0 to 0.0,
    booleans print as True/False, nested values as JSON and binary as hex."""
    dt = spec.data_type
    if spec.kind == STRING:
        return c
    if spec.kind == NUMBER:
        if isinstance(dt, (T.FloatType, T.DoubleType)):
            d = c.cast("double")
            return (F.when(F.isnan(d), F.lit(None).cast("string"))
                    .when(d == 0.0, F.lit("0.0"))
                    .otherwise(d.cast("string")))
        return c.cast("string")
    if spec.kind == BOOLEAN:
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    if spec.kind == DATETIME:
        return c.cast("string")
    if isinstance(dt, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(c)
    if isinstance(dt, T.BinaryType):
        return F.hex(c)
    return c.cast("string")


@dataclass(frozen=True)
class Table:
    """A wide table to profile.

    df        the rows; must hold the profiled columns, the order key and the `by` columns
    columns   the profiled columns, ordinal 1..n in report order
    order_key column giving file order (never profiled)
    by        group columns; each group is profiled as a table of its own
    """

    df: DataFrame
    columns: tuple
    order_key: str
    by: tuple = ()

    @staticmethod
    def of(df: DataFrame, columns=None, order_key: str = "_row_id", by=()) -> "Table":
        schema = {f.name: f.dataType for f in df.schema.fields}
        names = list(columns) if columns is not None else [
            n for n in df.columns if n != order_key and n not in by]
        specs = tuple(
            ColumnSpec(i + 1, n, dtype_name(schema[n]), kind_of(schema[n]), schema[n])
            for i, n in enumerate(names))
        return Table(df, specs, order_key, tuple(by))

    @property
    def names(self) -> list:
        return [c.name for c in self.columns]

    def restrict(self, names) -> "Table":
        """The same table with fewer profiled columns, ordinals kept."""
        keep = set(names)
        return Table(self.df, tuple(c for c in self.columns if c.name in keep),
                     self.order_key, self.by)

    def spread(self, parallelism: int) -> "Table":
        """The same table spread over at least `parallelism` partitions.

        A small file read as a handful of splits would leave most cores idle through the
        heavy per-cell work; large inputs already have many splits and are left alone."""
        if self.df.rdd.getNumPartitions() >= parallelism:
            return self
        return Table(self.df.repartition(parallelism), self.columns, self.order_key, self.by)

    def grouped(self, by) -> "Table":
        return Table(self.df, self.columns, self.order_key, tuple(by))

    def column_meta(self, spark) -> DataFrame:
        """One row per profiled column: ordinal, column_name, dtype, kind."""
        rows = [(c.ordinal, c.name, c.dtype, c.kind) for c in self.columns]
        schema = "ordinal INT, column_name STRING, dtype STRING, kind INT"
        return spark.createDataFrame(rows, schema)

    def cells(self) -> DataFrame:
        """The long view: one row per cell with its group, ordinal, order and text."""
        structs = [
            F.struct(F.lit(c.ordinal).alias("ordinal"), F.lit(c.kind).alias("kind"),
                     value_text(F.col(_q(c.name)), c).alias("sval"))
            for c in self.columns
        ]
        return self.df.select(*[F.col(_q(b)) for b in self.by],
                              F.col(_q(self.order_key)).alias("_order"),
                              F.inline(F.array(*structs)))

    def row_values(self) -> DataFrame:
        """Rows as compared for duplicates: the group, the order key and every column."""
        return self.df.select(*[F.col(_q(b)) for b in self.by],
                              F.col(_q(self.order_key)).alias("_order"),
                              *[F.col(_q(c.name)).alias(f"c{c.ordinal}") for c in self.columns])


def _q(name: str) -> str:
    """Quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


quote = _q


def without_nan(df: DataFrame) -> DataFrame:
    """The same rows with null for NaN."""
    floats = [f.name for f in df.schema if isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    return df.withColumns({n: F.when(~F.isnan(quote(n)), F.col(quote(n))) for n in floats})
