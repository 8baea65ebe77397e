"""Both sides of every threshold of typing, issues, scoring and cleaning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cleanslate.operators.scoring import grade
from tests.helpers import cleaner, profile, report


def _col(spark, values, name="v", ddl="STRING"):
    p, r = profile(spark, None, [(v,) for v in values], [f"{name} {ddl}"])
    return p[name], r


@pytest.mark.parametrize("n_numbers,expected", [(10, "numeric"), (9, "text"), (5, "mixed"),
                                                (1, "text")])
def test_numeric_share(spark, n_numbers, expected):
    values = [str(i) for i in range(n_numbers)] + [f"w{i}" for i in range(10 - n_numbers)]
    assert _col(spark, values)[0].inferred_type == expected


@pytest.mark.parametrize("k,expected", [(2, "categorical"), (3, "text")])
def test_cardinality(spark, k, expected):
    values = [f"w{i % k}" for i in range(10)]
    assert _col(spark, values)[0].inferred_type == expected


@pytest.mark.parametrize("junk_at,expected", [(50, "text"), (51, "datetime")])
def test_date_sample(spark, junk_at, expected):
    values = [f"2024-{(i % 12) + 1:02d}-{(i % 28) + 1:02d}" for i in range(60)]
    values[junk_at - 1] = "junk"
    assert _col(spark, values)[0].inferred_type == expected


@pytest.mark.parametrize("padded_at,flagged", [(500, True), (501, False)])
def test_variation_sample(spark, padded_at, flagged):
    values = [f"w{i}" for i in range(520)]
    values[padded_at - 1] = " padded "
    p = _col(spark, values)[0]
    assert (p.inconsistency_count == 1) == flagged


@pytest.mark.parametrize("n,expected", [(10, 0), (11, 1)])
def test_outlier_gate(spark, n, expected):
    values = [float(i) for i in range(1, n)] + [1000.0]
    assert _col(spark, values, ddl="DOUBLE")[0].outlier_count == expected


def test_zero_iqr(spark):
    assert _col(spark, [5.0] * 11 + [1000.0], ddl="DOUBLE")[0].outlier_count == 0


@pytest.mark.parametrize("k,severity", [(9, "medium"), (10, "high")])
def test_outlier_severity(spark, k, severity):
    values = [float(i % 7) for i in range(100)] + [1000.0 + i for i in range(k)]
    p, r = profile(spark, None, [(v,) for v in values], ["x DOUBLE"])
    issues = {i.issue_type: i.severity for i in r.issues.collect()}
    assert p["x"].outlier_count == k and issues["Outliers"] == severity


@pytest.mark.parametrize("missing,severity", [(10, "low"), (11, "medium"), (30, "medium"),
                                              (31, "high")])
def test_missing_severity(spark, missing, severity):
    values = [None] * missing + [f"w{i % 3}" for i in range(100 - missing)]
    _, r = _col(spark, values)
    issues = {i.issue_type: i.severity for i in r.issues.collect()}
    assert issues["Missing Values"] == severity


@pytest.mark.parametrize("n,flagged", [(10, False), (11, True)])
def test_high_cardinality(spark, n, flagged):
    _, r = _col(spark, [f"word{i}" for i in range(n)])
    types = [i.issue_type for i in r.issues.collect()]
    assert ("High Cardinality" in types) == flagged


def test_null_duplicates(spark):
    r = report(spark, None, [(1, None), (1, None), (None, 1)], ["a BIGINT", "b BIGINT"])
    assert r.summary.first().duplicate_count == 1


def test_mode_tie(spark):
    c = cleaner(spark, None, [("b",), ("a",), ("b",), ("a",), (None,)], ["v STRING"])
    assert c.fill_values() == {1: "a"}


def test_date_fill(spark):
    rows = [(None, "x1"), ("2024-01-01", "x2"), (None, "x3"), ("2024-02-01", "x4"),
            (None, "x5")] + [("2024-03-0" + str(i), f"y{i}") for i in range(1, 10)]
    c = cleaner(spark, None, rows, ["d STRING", "k STRING"])
    out = {r._row_id: r.d for r in c.clean_strict().collect()}
    assert [out[i] for i in range(1, 6)] == ["2024-01-01", "2024-01-01", "2024-01-01",
                                             "2024-02-01", "2024-02-01"]


@pytest.mark.parametrize("k,cased", [(19, True), (20, False)])
def test_title_gate(spark, k, cased):
    values = [f"cat{i % k}" for i in range(200)]
    c = cleaner(spark, None, [(v,) for v in values], ["v STRING"])
    out = {r.v for r in c.clean_safe().collect()}
    assert ("Cat0" in out) == cased


@pytest.mark.parametrize("score,label", [(92.0, "Excellent"), (91.9, "Good"), (78.0, "Good"),
                                         (55.0, "Fair"), (35.0, "Poor"), (34.9, "Critical")])
def test_grades(spark, score, label):
    df = spark.createDataFrame([(score,)], "s double")
    assert df.select(grade(F.col("s")).alias("g")).first().g == label


def test_nan_counts_as_null_among_duplicates_and_first_values_stay_as_stored(spark):
    rows = [(float("nan"), "a"), (None, "a"), (-0.0, "b"), (0.0, "b"), (0.0, "a")]
    c = cleaner(spark, None, rows, schema=["x DOUBLE", "t STRING"])
    assert c.duplicate_count == 2
    kept = {r._row_id: repr(r.x) for r in c.unique_rows().collect()}
    assert kept == {1: "nan", 3: "-0.0", 5: "0.0"}
