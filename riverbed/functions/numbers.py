"""Parsing and printing of numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverbed.functions.text import control_trim, unicode_strip

# A JVM floating-point literal (what Double.parseDouble accepts once trimmed):
# decimal digits with an optional point and exponent and an optional d/D/f/F
# suffix, the words NaN and Infinity with an optional sign, or a hexadecimal
# float with its binary exponent.
JVM_FLOAT_LITERAL = (
    r"^[+-]?("
    r"NaN|Infinity"
    r"|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"
    r"|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)"
    r")$"
)

# A plain decimal number: optional sign, digits with at most one point (at
# least one digit), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A whole number: optional sign, then decimal digits only.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"

# A decimal number, or nan / inf / infinity in any case, each with an optional sign.
DECIMAL_OR_SPECIAL = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"


def jvm_double(text: Column) -> Column:
    """Parse a trimmed JVM float literal; NULL when the text is not one."""
    t = control_trim(text)
    return F.when(t.rlike(JVM_FLOAT_LITERAL), t.try_cast("double"))


def is_decimal_text(text: Column) -> Column:
    """True when the text, without surrounding white space, is a plain decimal number."""
    return F.coalesce(unicode_strip(text).rlike(DECIMAL_NUMBER), F.lit(False))


def is_whole_text(text: Column) -> Column:
    """True when the text, without surrounding white space, is a signed whole number."""
    return F.coalesce(unicode_strip(text).rlike(WHOLE_NUMBER), F.lit(False))


def is_grade_text(text: Column) -> Column:
    """True when the text is a decimal number or nan/inf/infinity, spaces around allowed."""
    return F.coalesce(unicode_strip(text).rlike(DECIMAL_OR_SPECIAL), F.lit(False))


def text_to_double(text: Column) -> Column:
    """Convert validated number text (decimal, nan, inf, infinity) to a double."""
    t = F.lower(unicode_strip(text))
    unsigned = F.regexp_replace(t, r"^[+-]", "")
    negative = t.startswith("-")
    return (
        F.when(unsigned == "nan", F.lit(float("nan")))
        .when(unsigned.isin("inf", "infinity"),
              F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .otherwise(t.try_cast("double"))
    )


def text_to_long(text: Column) -> Column:
    """Convert validated whole-number text to a 64-bit integer."""
    return unicode_strip(text).try_cast("long")


def two_decimal_text(value: Column) -> Column:
    """Print a number rounded half-up to 2 decimals, keeping one or two decimals.

    ``23500`` gives ``23500.0``, ``1234.5`` gives ``1234.5`` and ``1234.567``
    gives ``1234.57``; there is never an exponent or digit grouping. NaN and the
    infinities print as ``NaN``, ``Infinity`` and ``-Infinity``.
    """
    fixed = F.format_string("%.2f", value)
    return F.regexp_replace(fixed, r"(\.[0-9])0$", "$1")


def grade_text(value: Column) -> Column:
    """Like :func:`two_decimal_text`, but NaN prints as ``nan`` and infinities as ``inf``."""
    return (
        F.when(F.isnan(value), F.lit("nan"))
        .when(value == float("inf"), F.lit("inf"))
        .when(value == float("-inf"), F.lit("-inf"))
        .otherwise(two_decimal_text(value))
    )


def one_decimal_text(value: Column) -> Column:
    """Print a double with exactly one decimal (half-up), a point and no grouping.

    NaN and the infinities print as ``NaN``, ``Infinity`` and ``-Infinity``.
    """
    return F.format_string("%.1f", value)


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round half-up through an exact decimal, returned as a double."""
    return F.round(value, scale).cast("double")
