"""Properties over random small tables: score range, safe-mode shape, partition independence."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cleanslate.model import Table
from cleanslate.operators.clean import Cleaner
from cleanslate.plans.report import QualityReport

WORDS = st.sampled_from(["a", "A", " a", "b", "12", "3.5", "-1", "x1", "", "nan", "yes",
                         "No", "2024-01-05", "M", "female", None])
NUMS = st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False), st.sampled_from([0.0, 1.0]))
ROWS = st.lists(st.tuples(WORDS, NUMS, WORDS), min_size=1, max_size=40)
SCHEMA = "_row_id BIGINT, s STRING, x DOUBLE, t STRING"


def _table(spark, rows, parts):
    df = spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], SCHEMA)
    return Table.of(df.repartition(parts), ["s", "x", "t"], "_row_id")


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS)
def test_report_properties(spark, rows):
    one = QualityReport(_table(spark, rows, 1), spark)
    many = QualityReport(_table(spark, rows, 5), spark)
    sc = one.score.first()
    for d in ("completeness", "uniqueness", "validity", "consistency", "accuracy", "overall"):
        assert 0.0 <= sc[d] <= 100.0
    cols = [c for c in one.profile.columns if c != "issues"]
    assert sorted(map(tuple, one.profile.select(*cols).collect())) == sorted(
        map(tuple, many.profile.select(*cols).collect()))
    safe = Cleaner(one).clean_safe()
    assert safe.count() == len(rows) and safe.columns == ["_row_id", "s", "x", "t"]
