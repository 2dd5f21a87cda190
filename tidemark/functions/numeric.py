"""Null-safe numeric Column helpers.

Spark's ``least``/``greatest`` skip nulls and order NaN above every number, and
ANSI division raises on a zero divisor. These helpers give the semantics the
jobs need: null in, null out; NaN and infinities removed at ingest; bounded
positions with an explicit fallback.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# A decimal or scientific number after trimming: 1, -2.5, .5, 3., 1.2e-03.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# White space stripped from either end of delivered text: space, tab, line breaks.
EDGE_SPACE = " \t\n\r\f\x0b"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def finite_or_null(c) -> Column:
    """NaN, +infinity and -infinity become null; other values pass through."""
    c = col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(None).cast("double")).otherwise(c)


def div(a, b) -> Column:
    """a / b, null when b is zero or either side is null."""
    return F.try_divide(lit(a), lit(b))


def clip(c, lo=0.0, hi=2.0) -> Column:
    """clip(c, lo, hi); null stays null (``least``/``greatest`` alone would not)."""
    c = col(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(c, lit(lo)), lit(hi))
    )


def bound_position(p, lo=0.0, hi=2.0, fallback=1.0) -> Column:
    """Clip a position into [lo, hi]; null or NaN takes the fallback.

    Infinities clip to the bounds. The fallback may be a constant or a column.
    """
    p = col(p)
    return F.when(p.isNull() | F.isnan(p), lit(fallback).cast("double")).otherwise(
        F.least(F.greatest(p, lit(lo)), lit(hi)).cast("double")
    )


def trimmed(c) -> Column:
    """Text with white space (spaces, tabs, line breaks) removed at both ends."""
    return F.btrim(col(c), F.lit(EDGE_SPACE))


def parse_number(c) -> Column:
    """Parse delivered text as a double: trimmed decimal or scientific notation.

    Empty text and tokens such as NA, nan, -, #N/A, null, n/a, comma decimals or
    two dots are unparsable and give null, so NaN never appears.
    """
    t = trimmed(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_integral(c) -> Column:
    """Parse text as an integer: a number with no fractional part, else null."""
    v = parse_number(c)
    return F.when((v == F.floor(v)) & (F.abs(v) < F.lit(2.0**31)), v.cast("int"))


def parse_flag(c) -> Column:
    """'True' -> true, 'False' -> false (after trimming), anything else null."""
    t = trimmed(c)
    return F.when(t == "True", F.lit(True)).when(t == "False", F.lit(False))


def is_bad_number(c) -> Column:
    """Non-empty text that does not parse as a number."""
    t = trimmed(c)
    return (F.length(t) > 0) & ~t.rlike(NUMBER_PATTERN)


def is_bad_integral(c) -> Column:
    t = trimmed(c)
    return (F.length(t) > 0) & parse_integral(c).isNull()


def is_bad_flag(c) -> Column:
    t = trimmed(c)
    return (F.length(t) > 0) & ~t.isin("True", "False")
