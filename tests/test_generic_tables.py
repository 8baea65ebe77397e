"""Tables of any schema: nested columns, gaps in dates, and files that change."""

from __future__ import annotations

import datetime as dt

from cleanslate.jobs import profiling

DAY = dt.date(2024, 1, 1)


def _orders(spark, folder):
    rows = [(i, f" Item {i} ", [f" a{i}", "b"] if i % 4 else None,
             None if i % 3 == 0 else DAY + dt.timedelta(i), (i, "x")) for i in range(1, 31)]
    df = spark.createDataFrame(rows, "id BIGINT, name STRING, tags ARRAY<STRING>, day DATE, "
                                     "place STRUCT<n: BIGINT, s: STRING>")
    df.coalesce(1).write.parquet(folder)
    return rows


def test_new_files_give_a_new_answer(spark, scratch):
    path = f"{scratch}/staff_records.parquet"
    df = spark.range(1, 6).selectExpr("id AS record_id", "1L AS export_id", "id * 2 AS pay")
    df.write.parquet(path)
    assert profiling.table_shape(spark, scratch).first().n_rows == 5
    df.selectExpr("record_id + 5 AS record_id", "export_id", "pay").write.mode("append").parquet(path)
    assert profiling.table_shape(spark, scratch).first().n_rows == 10
