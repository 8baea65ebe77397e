"""The 11-row employee sample: profile, score, advice and both cleaning modes."""

from __future__ import annotations

import pytest

from tests.helpers import report
from cleanslate.operators.clean import Cleaner

SCHEMA = ["EmployeeID BIGINT", "Name STRING", "Age DOUBLE", "Gender STRING", "Salary DOUBLE",
          "Department STRING", "Notes STRING"]
# Names are made up for the test.
NAMES = ["Alice Moreau", "Bilal Khan", "Chen Wei", "Dana Ortiz", "Emeka Obi", "Farah Aziz",
         "Gustav Berg", "Hana Sato", "Ivan Petrov", "Julia Costa"]
AGES = [28, 34, None, 45, 52, None, 39, 41, 65, 31, 28]
GENDERS = ["Female", "Male", "male", "Female", "M", "Female", "MALE", "Female", "Male",
           "Female", "Female"]
SALARIES = [55000, 62000, 75000, -8000, 92000, 48000, 120000, None, 85000, 95000, 55000]
DEPTS = ["HR", "IT", "IT", "Marketing", "Sales", "HR", "IT", "Sales", "Marketing", "IT", "HR"]


def _rows():
    ids = list(range(101, 111)) + [101]
    names = NAMES + [NAMES[0]]
    return [(ids[i], names[i], None if AGES[i] is None else float(AGES[i]), GENDERS[i],
             None if SALARIES[i] is None else float(SALARIES[i]), DEPTS[i], "Active")
            for i in range(11)]


@pytest.fixture(scope="module")
def emp(spark):
    return report(spark, None, _rows(), SCHEMA)


def test_profile(emp):
    p = {r.column_name: r for r in emp.profile.collect()}
    types = {k: v.inferred_type for k, v in p.items()}
    assert types == {"EmployeeID": "numeric", "Name": "text", "Age": "numeric",
                     "Gender": "text", "Salary": "numeric", "Department": "text",
                     "Notes": "categorical"}
    assert (p["Age"].missing, p["Age"].missing_pct, p["Age"].unique_count) == (2, 18.18, 8)
    assert (p["Salary"].missing, p["Salary"].missing_pct) == (1, 9.09)
    assert p["EmployeeID"].lo == 95.0 and p["EmployeeID"].hi == 115.0
    assert p["Salary"].q1 is None  # ten values are too few for quartiles
    assert p["Notes"].is_constant and p["Notes"].constant_value == "Active"
    assert p["Gender"].labels == ('gender format (M/Male/male), '
                                  'case inconsistency (e.g. "yes" vs "Yes")')
    assert p["Salary"].negative_count == 1


def test_summary_and_score(emp):
    s = emp.summary.first()
    assert (s.total_cells, s.missing_count, s.missing_pct) == (77, 3, 3.9)
    assert (s.duplicate_count, s.duplicate_pct, s.total_issues) == (1, 9.09, 5)
    sc = emp.score.first()
    assert (sc.completeness, sc.uniqueness, sc.validity, sc.consistency, sc.accuracy) == (
        80.5, 63.6, 100.0, 88.6, 100.0)
    assert (sc.overall, sc.label) == (79.7, "Good")


def test_suggestions(emp):
    cats = [r.category for r in emp.suggestions.orderBy("seq").collect()]
    assert cats == ["Duplicates", "Consistency"]


def test_safe_clean_keeps_table(emp):
    c = Cleaner(emp)
    before = sorted(map(tuple, c.input_rows().collect()))
    after = sorted(map(tuple, c.clean_safe().collect()))
    assert before == after
    assert c.fix_log("safe").count() == 4


def test_strict_clean(emp):
    c = Cleaner(emp)
    out = c.clean_strict()
    assert out.count() == 10
    assert out.columns == ["_row_id", "EmployeeID", "Name", "Age", "Gender", "Salary",
                           "Department"]
    fills = {r.column_name: r.fill_value for r in c.fix_log("strict").collect()}
    assert fills["Age"] == "40.0" and fills["Salary"] == "75000.0"
    ages = {r._row_id: r.Age for r in out.collect()}
    assert ages[3] == 40.0 and ages[6] == 40.0
    assert c.fix_log("strict").count() == 4
