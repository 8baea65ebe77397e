"""Jobs against reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from cleanslate.jobs import cleaning, profiling, uploads
from cleanslate.jobs import profiling_sql as PS

CASES = [
    ("table_shape", profiling.table_shape, PS.TABLE_SHAPE_SQL),
    ("missing_by_column", profiling.missing_by_column, PS.MISSING_BY_COLUMN_SQL),
    ("distinct_by_column", profiling.distinct_by_column, PS.DISTINCT_BY_COLUMN_SQL),
    ("degenerate_columns", profiling.degenerate_columns, PS.DEGENERATE_COLUMNS_SQL),
    ("missing_total", profiling.missing_total, PS.MISSING_TOTAL_SQL),
    ("duplicate_rows", profiling.duplicate_rows, PS.DUPLICATE_ROWS_SQL),
    ("duplicate_groups", profiling.duplicate_groups, PS.DUPLICATE_GROUPS_SQL),
    ("numeric_ratio", profiling.numeric_ratio, PS.NUMERIC_RATIO_SQL),
    ("cardinality_ratio", profiling.cardinality_ratio, PS.CARDINALITY_RATIO_SQL),
    ("detect_boolean", profiling.detect_boolean, PS.DETECT_BOOLEAN_SQL),
    ("expects_positive", profiling.expects_positive, PS.EXPECTS_POSITIVE_SQL),
    ("iqr_bounds", profiling.iqr_bounds, PS.IQR_BOUNDS_SQL),
    ("outliers", profiling.outliers, PS.OUTLIERS_SQL),
    ("negative_values", profiling.negative_values, PS.NEGATIVE_VALUES_SQL),
    ("drop_duplicate_rows", cleaning.drop_duplicate_rows, PS.DROP_DUPLICATE_ROWS_SQL),
    ("read_parquet", profiling.read_parquet, PS.READ_PARQUET_SQL),
    ("read_auto", uploads.read_auto, PS.READ_AUTO_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck(folder, sql):
    con = duckdb.connect()
    for t in ("staff_records", "raw_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, name, job, sql):
    folder = f"{data_dir}/{scale}"
    got = job(spark, folder)
    if name == "read_parquet":
        got = got.drop("contact", "skills")
        sql = sql.replace("SELECT *", "SELECT * EXCLUDE (contact, skills)")
    want = duck(folder, sql)
    assert _rows(got.collect()) == _rows(want)
