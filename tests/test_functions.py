"""Scalar expressions: each case where the obvious built-in answers differently."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cleanslate.functions import float_text, half_even_round, strip, title, to_number


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first().o


@pytest.mark.parametrize("text,number", [
    ("12", 12.0), (" 12 ", 12.0), ("-3", -3.0), ("+.5", 0.5), ("5.", 5.0), ("1e3", 1000.0),
    ("2E-2", 0.02), ("inf", float("inf")), ("-Infinity", float("-inf")), ("INF", float("inf")),
    ("1d", None), ("1f", None), ("0x1p3", None), ("NaN", None), ("1_000", None), ("", None),
    ("abc", None), ("1 2", None),
])
def test_to_number(spark, text, number):
    assert _one(spark, to_number, text) == number


@pytest.mark.parametrize("text,out", [
    ("  a b  ", "a b"), (" x ", "x"), ("\x1cid\x1f", "id"), ("\tv\n", "v"),
    ("nan", "nan"), ("", ""),
])
def test_strip_removes_unicode_space(spark, text, out):
    assert _one(spark, strip, text) == out


@pytest.mark.parametrize("text,out", [
    ("o'neil unit", "O'Neil Unit"), ("HR", "Hr"), ("r&d", "R&D"), ("1-urgent", "1-Urgent"),
    ("sALES team", "Sales Team"), ("ünïcode wörds", "Ünïcode Wörds"), ("", ""),
])
def test_title(spark, text, out):
    assert _one(spark, title, text) == out


@pytest.mark.parametrize("x,places", [
    (2.675, 2), (0.125, 2), (1.005, 2), (33.333333, 2), (18.18181818, 2), (79.65, 1),
    (0.05, 1), (2.5, 0), (100.0, 2), (43.00005, 4),
])
def test_round_matches_python(spark, x, places):
    got = _one(spark, lambda c: half_even_round(c, places), x, "v double")
    assert got == round(x, places)


@pytest.mark.parametrize("x,text", [
    (43.0, "43.0"), (0.1, "0.1"), (1e7, "10000000.0"), (12345678.5, "12345678.5"),
    (-2.5, "-2.5"), (251149.77, "251149.77"),
])
def test_float_text(spark, x, text):
    assert _one(spark, float_text, x, "v double") == text
