"""Ranged forward fill and exact quantiles against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cleanslate.operators.fill import fill_groups, forward_fill
from cleanslate.operators.quantiles import exact_quantiles


def _brute_fill(values):
    out, last = [], None
    for v in values:
        last = v if v is not None else last
        out.append(last)
    first = next((v for v in values if v is not None), None)
    return [first if v is None else v for v in out]


@pytest.mark.parametrize("parts", [1, 7, 100])
def test_forward_fill_matches_brute_force(spark, parts):
    rng = random.Random(7)
    rows = []
    for g in (1, 2):
        keys = sorted(rng.sample(range(10_000), 300))
        for k in keys:
            v = None if rng.random() < 0.4 else f"d{rng.randint(0, 50)}"
            rows.append((g, k, v))
    rows.append((3, 5, None))  # a group with no value at all stays null
    df = spark.createDataFrame(rows, "g INT, k BIGINT, v STRING")
    got = {(r.g, r.k): r.v for r in forward_fill(df, "k", ["v"], ["g"], parts).collect()}
    for g in (1, 2):
        mine = sorted((k, v) for gg, k, v in rows if gg == g)
        want = _brute_fill([v for _, v in mine])
        assert [got[(g, k)] for k, _ in mine] == want
    assert got[(3, 5)] is None


@pytest.mark.parametrize("largest", [2_000_000, 50])
def test_small_groups_are_filled_whole(spark, largest):
    rng = random.Random(8)
    rows = [(g, k, None if rng.random() < 0.5 else f"d{k}") for g, n in ((1, 30), (None, 40), (2, 200))
            for k in range(n)]
    out = fill_groups(spark.createDataFrame(rows, "g INT, k BIGINT, v STRING"), "k", ["v"], ["g"], largest)
    got = sorted(((r.g or 0, r.k), r.v) for r in out.collect())
    assert [v for _, v in got] == [v for g in (None, 1, 2) for v in _brute_fill([v for h, _, v in rows if h == g])]
    assert bool(out.inputFiles()) == (largest == 50)  # only ranges are written


def test_forward_fill_whole_table(spark):
    rows = [(i, None if i % 3 else f"x{i}") for i in range(1, 40)]
    df = spark.createDataFrame(rows, "k BIGINT, v STRING")
    got = [r.v for r in forward_fill(df, "k", ["v"]).orderBy("k").collect()]
    assert got == _brute_fill([v for _, v in rows])


def test_one_far_key_leaves_parts_even(spark):
    rows = [(i, f"x{i}" if i % 5 == 0 else None) for i in range(1000)] + [(10**15, None)]
    out = forward_fill(spark.createDataFrame(rows, "k BIGINT, v STRING"), "k", ["v"], parts=8)
    assert [r.v for r in out.orderBy("k").collect()] == _brute_fill([v for _, v in rows])
    parts = spark.read.parquet(*out.inputFiles()).groupBy("_part").count().collect()
    assert len(parts) == 8 and max(r["count"] for r in parts) < 300


def test_quantiles_of_few_and_infinite_values(spark):
    inf = float("inf")
    rows = [(1, 5.0, 1), (2, 1.0, 1), (2, 2.0, 1), (3, inf, 4), (3, 1.0, 1), (4, None, 3)]
    freq = spark.createDataFrame(rows, "key INT, dval DOUBLE, n BIGINT")
    got = {r.key: r.q for r in exact_quantiles(freq, ["key"], (0.25, 0.5)).collect()}
    assert got == {1: [5.0, 5.0], 2: [1.25, 1.5], 3: [inf, inf]}


@pytest.mark.parametrize("largest", [2_000_000, 20])
def test_quantiles_match_numpy(spark, largest):
    """With a low limit, ranges are cut several times."""
    rng = np.random.default_rng(3)
    rows = []
    for key in range(3):
        xs = np.round(rng.lognormal(3, 1, 2000 + 500 * key), 1)
        xs[:50] = 7.0  # a heavy tie
        rows += [(key, float(x)) for x in xs]
    raw = spark.createDataFrame(rows, "key INT, dval DOUBLE")
    freq = raw.groupBy("key", "dval").count().withColumnRenamed("count", "n")
    out = exact_quantiles(freq, ["key"], (0.25, 0.5, 0.75), largest)
    got = {r.key: r.q for r in out.collect()}
    for key in range(3):
        xs = np.array([x for k, x in rows if k == key])
        want = np.percentile(xs, [25, 50, 75])
        assert np.allclose(got[key], want, rtol=0, atol=1e-9)
