"""Parsing of exported text values into numbers, points, subject codes and dream numbers.

All functions return Spark ``Column`` expressions, so they run inside whole-stage
code generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  "nan", "inf", "1.5d", "3,25" do not match.
NUMERIC_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Infinity as text exports write it.
INFINITY_PATTERN = r"^[+-]?(?i)(inf|infinity)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_text(c) -> Column:
    """Trimmed text to double when it is a plain decimal number, else NULL."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(NUMERIC_PATTERN), t.try_cast("double"))


def numeric_text_with_infinity(c) -> Column:
    """Like :func:`numeric_text`, but ``inf``/``-inf`` become signed infinity."""
    t = F.trim(_col(c).cast("string"))
    return (F.when(t.rlike(NUMERIC_PATTERN), t.try_cast("double"))
             .when(t.rlike(INFINITY_PATTERN),
                   F.when(F.substring(t, 1, 1) == "-", F.lit(float("-inf")))
                    .otherwise(F.lit(float("inf")))))


def is_blank(c) -> Column:
    """NULL, empty or only spaces."""
    return _col(c).isNull() | (F.trim(_col(c)) == "")


_NUM_BODY = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# Whole point text after trimming: optional "(", number, comma, number, optional ")",
# spaces allowed around each number.
POINT_PATTERN = rf"^\(? *({_NUM_BODY}) *, *({_NUM_BODY}) *\)?$"


def parse_point(c) -> Column:
    """``"(x, y)"`` text to ``struct<x double, y double>``.

    Spaces and one pair of outer parentheses are trimmed and the rest split on
    commas.  Exactly two numeric parts give the point; anything else (blink
    ``(nan, nan)``, one or three parts, junk) gives NULL for both fields.  One
    anchored pattern states all of that, which keeps generated code small.
    """
    t = F.trim(_col(c))
    ok = t.rlike(POINT_PATTERN)
    return F.struct(F.when(ok, F.regexp_extract(t, POINT_PATTERN, 1).try_cast("double")).alias("x"),
                    F.when(ok, F.regexp_extract(t, POINT_PATTERN, 2).try_cast("double")).alias("y"))


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.when(~F.isnan(_col(c)), _col(c))


def subject_code(c) -> Column:
    """First run of four consecutive capitals A-Z, else NULL (case-sensitive)."""
    return F.nullif(F.regexp_extract(_col(c), r"[A-Z]{4}", 0), F.lit(""))


def dream_number(c) -> Column:
    """Digit run after the first ``D`` that is directly followed by digits, as a long."""
    return F.nullif(F.regexp_extract(_col(c), r"D([0-9]+)", 1), F.lit("")).try_cast("long")
