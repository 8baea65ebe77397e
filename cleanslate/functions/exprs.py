"""Column expressions shared by profiling, scoring and cleaning.

Each is a plain `Column` built from Spark built-ins, so it stays inside whole-stage code
generation.  Several exist because the obvious built-in answers differently from what users
of the profiler expect: `trim` removes only spaces, `initcap` breaks `o'neil`, `round`
rounds the decimal text rather than the binary value, and a bare cast to double accepts
`1d` and `0x1p3`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as users write it: optional sign, digits with an optional point, optional
# exponent, or inf/infinity in any case; surrounding ASCII white space is ignored.
NUMBER = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))\s*$"

# Leading or trailing Unicode white space and the separator controls U+001C..U+001F.
STRIP = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Maximal runs of letters and of non-letters; title case works run by run.
RUNS = r"(\p{L}+|\P{L}+)"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c) -> Column:
    """Parse text as a double; null when the text is not a plain decimal or inf."""
    c = col_of(c)
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(c.rlike(NUMBER), trimmed.try_cast("double"))


def strip(c) -> Column:
    """Remove leading and trailing white space, as `str.strip()` does."""
    return F.regexp_replace(col_of(c), STRIP, "")


def title(c) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest."""
    c = col_of(c)
    runs = F.regexp_extract_all(c, F.lit(RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def half_even_round(c, places: int) -> Column:
    """Round a double to `places` decimals the way Python's `round` does.

    `format_number` rounds the exact binary value, which is what Python does; Spark's
    `round` works on the decimal text instead (2.675 gives 2.68 rather than 2.67).
    """
    c = col_of(c)
    text = F.regexp_replace(F.format_number(c, places), ",", "")
    finite = F.abs(c) < float("inf")
    return F.when(finite, F.when(finite, text).cast("double")).otherwise(c)


def float_text(c) -> Column:
    """A double as Python prints it: shortest form, at least one decimal, and no exponent
    below 1e16 (Spark's cast switches to `1.0E7` from ten million)."""
    c = col_of(c)
    plain = c.cast("string")
    integral = F.concat(c.cast("decimal(38,0)").cast("string"), F.lit(".0"))
    wide = F.regexp_replace(
        F.regexp_replace(c.cast("decimal(38,9)").cast("string"), "0+$", ""), r"\.$", ".0"
    )
    big = (F.abs(c) >= 1e7) & (F.abs(c) < 1e16)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c), F.lit("nan"))
        .when(big & (c == F.floor(c)), integral)
        .when(big, wide)
        .otherwise(plain)
    )


def safe_div(num, den) -> Column:
    """num / den as double, null when den is zero or null."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))
