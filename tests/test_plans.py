"""Plan shapes that matter at scale."""

from __future__ import annotations

from cleanslate.operators import profile as prof
from cleanslate.operators.fill import forward_fill
from cleanslate.operators.quantiles import exact_quantiles
from cleanslate.sources.tables import staff_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_has_no_python_and_prunes_columns(spark, data_dir):
    t = staff_table(spark, f"{data_dir}/sf0.01/staff_records.parquet")
    p = prof.parts(t, spark)
    plan = _plan(prof.typed_columns(p))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "contact" not in plan and "skills" not in plan


def test_head_sample_limits_before_shuffle(spark, data_dir):
    t = staff_table(spark, f"{data_dir}/sf0.01/staff_records.parquet")
    plan = _plan(prof.parts(t, spark).sample)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_forward_fill_windows_are_partitioned(spark):
    df = spark.createDataFrame([(i, None if i % 2 else "x") for i in range(10)],
                               "k BIGINT, v STRING")
    plan = _plan(forward_fill(df, "k", ["v"]))
    for line in plan.splitlines():
        if "Window [" in line and "last(" in line:
            assert "_part" in line


def test_quantiles_of_small_columns_need_no_join(spark):
    df = spark.createDataFrame([(1, 2.0, 1), (2, 3.0, 4)], "ordinal INT, dval DOUBLE, n BIGINT")
    assert "Join" not in _plan(exact_quantiles(df, ["ordinal"], (0.5,)))


def test_values_of_groups_are_shuffled_once(spark):
    """Constants are found without a join, and samples are counted where they were taken."""
    df = spark.createDataFrame([(1, 1, 0, "a", 1, 1)], "g INT, ordinal INT, kind INT, sval STRING, n BIGINT, rn INT")
    assert "Join" not in _plan(prof.constant_values(df, df, ("g",)))
    assert _plan(prof.sample_flags(df, ("g",))).count("Exchange") == 1
