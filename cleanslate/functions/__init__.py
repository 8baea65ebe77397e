"""Shared column expressions."""

from cleanslate.functions.exprs import (
    NUMBER, RUNS, STRIP, float_text, half_even_round, safe_div, strip, title, to_number,
)
