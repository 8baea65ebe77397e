"""Exports compared, changed values and suspect cells against plain pandas or single-table jobs."""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
import pytest

from cleanslate.jobs import cleaning, profiling, uploads
from cleanslate.model import Table
from cleanslate.sources.tables import flat_columns, staff_records


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def staff(spark, folder):
    return staff_records(spark, f"{folder}/staff_records.parquet")


def test_changes_turn_the_table_into_the_safely_cleaned_one(spark, folder, staff):
    changes = cleaning.safe_clean_changes(spark, folder).collect()
    names = flat_columns(staff, skip=("record_id", "export_id"))
    before = {r.record_id: r for r in staff.collect()}
    expected = Counter()
    for after in cleaning.clean_safe(spark, folder).collect():
        for i, n in enumerate(names, 1):
            old = before[after.record_id][n]
            if isinstance(old, str) and old != after[n]:
                expected[i, n, old, after[n]] += 1
    assert expected and expected == {tuple(r)[:4]: r.n_cells for r in changes}


def test_unified_spellings(spark, folder, staff, scratch):
    changes = cleaning.unify_spellings(spark, folder, scratch).collect()
    types = {r.column_name: r for r in profiling.report(spark, folder).profile.collect()}
    rows, expected = staff.orderBy("record_id").collect(), {}
    words = {"male": 1, "m": 1, "man": 1, "female": 2, "f": 2, "woman": 2}
    for name, r in types.items():
        if r.inferred_type not in ("text", "categorical"):
            continue
        values = Counter(row[name] for row in rows if row[name] is not None)
        genders = all(v.strip().lower() in words for v in values)
        same = lambda v: words[v.strip().lower()] if genders else v.strip().lower()
        forms = defaultdict(Counter)
        for v, n in values.items():
            forms[same(v)][v.strip()] += n
        for v, n in values.items():
            best = min(forms[same(v)].items(), key=lambda x: (-x[1], x[0].encode()))[0]
            if v != best:
                expected[r.ordinal, name, v, best] = n
    assert expected and expected == {tuple(r)[:4]: r.n_cells for r in changes}
    written = spark.read.parquet(scratch).orderBy("record_id").collect()
    new = {(n, v): after for _, n, v, after in expected}
    assert [[new.get((n, row[n]), row[n]) if isinstance(row[n], str) else row[n] for n in staff.columns]
            for row in rows if row.age == row.age] == [list(r) for r in written if r.age == r.age]


def test_suspect_cells(spark, folder, staff, scratch):
    found = cleaning.suspect_cells(spark, folder, scratch).collect()
    by_column = Counter((r.column_name, r.reason) for r in found)
    for r in profiling.report(spark, folder).profile.collect():
        assert by_column[r.column_name, "outlier"] == r.outlier_count
        assert by_column[r.column_name, "negative"] == (r.negative_count if r.expects_positive else 0)
        if r.inferred_type == "numeric":
            assert by_column[r.column_name, "unparsed"] == r.non_null - r.parsed
    stored = {r.record_id: r for r in staff.collect()}
    assert all(r.export_id == stored[r.record_id].export_id for r in found)
    dates = [r.value for r in found if r.column_name == "hire_date"]
    bad = lambda v: pd.isna(pd.to_datetime(v, format="%Y-%m-%d", errors="coerce")) or len(v) != 10
    kind = {r.column_name: r.inferred_type for r in profiling.report(spark, folder).profile.collect()}
    if kind["hire_date"] == "datetime":
        assert Counter(dates) == Counter(r.hire_date for r in stored.values() if r.hire_date and bad(r.hire_date))
    suspect = {r.record_id for r in found}
    ids = {part: [r.record_id for r in spark.read.parquet(f"{scratch}/{part}").collect()]
           for part in ("sound", "suspect")}
    assert set(ids["suspect"]) == suspect and len(ids["sound"]) + len(ids["suspect"]) == len(stored)


def test_repeated_uploads(spark, folder):
    groups = defaultdict(list)
    for r in pd.read_parquet(f"{folder}/raw_files.parquet").itertuples():
        groups[r.file_name, r.content].append((r.uploaded_at, r.file_id))
    expected = {(i, min(g)[1], n, len(g)) for g in groups.values()
                for n, (_, i) in enumerate(sorted(g)) if n}
    assert expected == {tuple(r) for r in uploads.upload_duplicates(spark, folder).collect()}
