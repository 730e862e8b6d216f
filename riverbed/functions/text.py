"""String expressions that reproduce the trimming and length rules of the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a JVM String.trim() removes at both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Characters Python's str.strip() treats as white space:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
UNICODE_WHITESPACE = (
    "".join(chr(c) for c in range(0x09, 0x0E))
    + "".join(chr(c) for c in range(0x1C, 0x21))
    + "\u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# One run of the six ASCII white-space characters: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def control_trim(col: Column) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def unicode_strip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces included)."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def collapse_ascii_whitespace(col: Column) -> Column:
    """Replace each run of ASCII white space with one space; other spaces stay."""
    return F.regexp_replace(col, ASCII_WHITESPACE_RUN, " ")


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count twice."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("long")
