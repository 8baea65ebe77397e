"""Quotes, long fields and infinities that plain parsing and rounding stumble over."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cleanslate.functions import exprs
from cleanslate.sources import uploads as U


def rows(spark, text, sep=","):
    df = spark.createDataFrame([(text,)], "t string")
    recs = df.select(F.explode(U.split_records(F.col("t"), F.lit(sep))).alias("r"))
    return [r[0] for r in recs.select(U.split_fields(F.col("r"), F.lit(sep))).collect()]


@pytest.mark.parametrize("text, expected", [
    ('id,size\n1,5" pipe\n2,6" pipe\n3,x', [["id", "size"], ["1", '5" pipe'], ["2", '6" pipe'], ["3", "x"]]),
    ('a,b\r\n"x\ny","say ""hi"""\r\n', [["a", "b"], ["x\ny", 'say "hi"']]),
    ('a,b\n\n,2\n"",3\n', [["a", "b"], ["", "2"], ["", "3"]]),
])
def test_quotes_open_only_at_the_start_of_a_field(spark, text, expected):
    assert rows(spark, text) == expected


def test_a_very_long_quoted_field_is_one_field(spark):
    long = 'x""' * 300_000
    assert rows(spark, f'a;b\n"{long}";2', ";")[1] == [long.replace('""', '"'), "2"]
    df = spark.createDataFrame([(f'a;b\n"{long}";2',)], "t string")
    assert df.select(U.detect_delimiter(F.col("t"))).first()[0] == ";"


def test_rounding_keeps_infinities(spark):
    df = spark.createDataFrame([(float("inf"),), (float("-inf"),), (2.675,), (None,)], "x double")
    got = [r[0] for r in df.select(exprs.half_even_round("x", 2)).collect()]
    assert got == [float("inf"), float("-inf"), 2.67, None]
