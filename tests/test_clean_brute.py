"""Strict and safe cleaning of the staff table against a row-by-row pandas version."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest

from cleanslate.jobs import cleaning, profiling

NUMBER = re.compile(r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))\s*$")
STRIP = re.compile(r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$")


def _num(v):
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return np.nan
    if isinstance(v, str):
        return float(v.strip()) if NUMBER.match(v) else np.nan
    return float(v)


def _text(s, categorical):
    s = s.map(lambda v: None if v is None else STRIP.sub("", v))
    s = s.map(lambda v: None if v == "nan" else v)
    if categorical and 1 <= s.dropna().nunique() <= 19:
        s = s.map(lambda v: None if v is None else v.title())
    return s


def _brute(folder, prof, mode):
    df = pd.read_parquet(f"{folder}/staff_records.parquet").sort_values("record_id")
    cols = [c for c in df.columns if c not in ("record_id", "export_id", "contact", "skills")]
    if mode == "strict":
        df = df.drop_duplicates(subset=cols, keep="first")
        cols = [c for c in cols if not (prof[c].is_empty or prof[c].is_constant)]
    out = df[["record_id"] + cols].reset_index(drop=True).copy()
    for c in cols:
        p, t = prof[c], prof[c].inferred_type
        degenerate = p.is_empty or p.is_constant
        if mode == "strict" and p.missing > 0 and t == "numeric":
            x = out[c].map(_num)
            out[c] = x.fillna(x.median())
        elif mode == "strict" and p.missing > 0 and t in ("text", "categorical", "boolean"):
            vc = out[c].dropna().value_counts()
            fill = sorted(vc[vc == vc.max()].index)[0] if len(vc) else "Unknown"
            out[c] = out[c].where(out[c].notna(), fill)
        elif mode == "strict" and p.missing > 0 and t == "datetime":
            out[c] = out[c].ffill().bfill()
        if t in ("text", "categorical") and not degenerate:
            out[c] = _text(out[c], t == "categorical")
    return out


def _same(a, b):
    return (a is None or a != a) and (b is None or b != b) or a == b


@pytest.mark.parametrize("mode", ["strict", "safe"])
def test_cleaning_matches_pandas(spark, data_dir, mode):
    folder = f"{data_dir}/odd"
    prof = {r.column_name: r for r in profiling.report(spark, folder).profile.collect()}
    c = cleaning.cleaner(spark, folder)
    got = (c.clean_strict() if mode == "strict" else c.clean_safe()).toPandas()
    got = got.sort_values("record_id").reset_index(drop=True)
    want = _brute(folder, prof, mode)
    assert list(got.columns) == list(want.columns) and len(got) == len(want)
    for col in want.columns:
        bad = [i for i, (x, y) in enumerate(zip(want[col], got[col])) if not _same(x, y)]
        assert not bad, (col, bad[:3])
