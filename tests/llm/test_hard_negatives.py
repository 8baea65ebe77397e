"""Hard negatives against a brute-force search."""

from __future__ import annotations

from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from cleanslate.llm import hard_negatives
from cleanslate.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, row string"


def brute(rows, positives=5, negatives=10):
    """Every score by plain Python integers."""
    rows = [(i, [floor(256 * x) for x in v], label) for i, v, label, _ in rows
            if None not in (i, v, label) and all(x is not None and isfinite(x) for x in v)]
    found = []
    for n, (anchor, a, label) in enumerate(rows):
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other == label)
                        for m, (i, v, other) in enumerate(rows) if m != n)
        for p, positive, _ in [x for x in scored if x[2]][:positives]:
            inside = [x for x in scored if not x[2] and 30 * -p <= 100 * -x[0] <= 90 * -p]
            found += [(anchor, positive, k, i, -p, -s)
                      for k, (s, i, _) in enumerate(inside[:negatives], 1)]
    return sorted(found)


def mined(spark, rows, **options):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 10 == 0, **options).collect()))


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 4000)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 1000)


def test_equals_brute_force(spark, small_blocks):
    draw = np.random.default_rng(5)
    fades = 0.8 ** np.arange(24)  # short tails, which the lists leave out
    vectors = [*(draw.normal(size=(150, 24)) * fades), *draw.normal(size=(100, 24)),
               *(np.ones((60, 24)) + draw.normal(size=(60, 24)) / 50)]
    rows = [(i, v.tolist(), int(draw.integers(3)), "r") for i, v in enumerate(vectors)]
    expected = brute(rows)
    assert len(expected) > 500
    assert mined(spark, rows) == expected


def test_ties_and_odd_rows(spark, small_blocks):
    """Ties, rows without values, a zero vector, other lengths and scores beyond 2^53."""
    rows = [(i, [float(i % 3), 1.0, float(-(i % 2))], i % 2, "r") for i in range(60)]
    rows += [(100, None, 1, "r"), (110, [nan, 1.0, 1.0], 1, "r"), (120, [inf, 1.0, 1.0], 1, "r"),
             (130, [None, 1.0, 1.0], 1, "r"), (140, [1.0, 1.0, 1.0], None, "r"),
             (150, [0.0, 0.0, 0.0], 1, "r"), (160, [], 1, "r"), (170, [1.0, 1.0], 0, "r"),
             (180, [3e5, 1.0, 7.0], 0, "r"), (181, [3e5, 1.0, 3.0], 0, "r"), (182, [2e5, 1.0, 3.0], 1, "r")]
    assert mined(spark, rows) == brute(rows)


def test_empty_and_repeated(spark):
    assert mined(spark, []) == []
    rows = [(10, [1.0, 0.0], 1, "r")] * 2 + [(11, [0.5, 1.0], 2, "r")]
    assert mined(spark, rows) == [(10, 10, 1, 11, 65536, 32768)] * 2
    assert mined(spark, [(None, [1.0], 1, "r")]) == []
