"""Per-export jobs equal the whole-table jobs run on each export alone."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cleanslate.jobs import profiling
from cleanslate.plans.report import QualityReport
from cleanslate.sources.tables import staff_records, staff_table


def _alone(spark, folder, export_id):
    df = staff_records(spark, f"{folder}/staff_records.parquet").where(
        F.col("export_id") == export_id)
    return QualityReport(staff_table(spark, None, df=df), spark)


def _norm(rows):
    return sorted(tuple(None if isinstance(v, float) and v != v else v for v in r)
                  for r in rows)


def test_approx_outliers_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    approx = {r.column_name: r for r in profiling.approx_outliers(spark, folder).collect()}
    exact = {r.column_name: r for r in profiling.iqr_bounds(spark, folder).collect()}
    assert set(approx) == set(exact)
    df = staff_records(spark, f"{folder}/staff_records.parquet").toPandas()
    for name, a in approx.items():
        xs = df[name].dropna()
        xs = xs.str.strip().pipe(lambda s: s[s.str.match(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")]
                                 ).astype(float) if xs.dtype == object else xs.astype(float)
        xs = np.sort(xs.to_numpy())
        lo1, hi1 = np.percentile(xs, [24.9, 25.1])
        lo3, hi3 = np.percentile(xs, [74.9, 75.1])
        assert lo1 <= a.q1 <= hi1 and lo3 <= a.q3 <= hi3
        iqr = a.q3 - a.q1
        n = int(((xs < a.q1 - 1.5 * iqr) | (xs > a.q3 + 1.5 * iqr)).sum()) if iqr > 0 else 0
        assert a.outlier_count == n
