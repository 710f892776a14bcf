"""Line parsers and tokenizers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 32-bit integer line: optional sign, then ASCII digits only, nothing else (no blanks, no
# carriage return, no other scripts' digits).  \A and \z anchor the whole string; "$" would also
# match before a trailing line terminator.
INT_LINE_PATTERN = r"\A[+-]?[0-9]+\z"

# Trailing commas are dropped before a pair line is split.
TRAILING_COMMAS = r",+\z"

# A word for counting: a maximal run of Unicode letters (general category L).
NON_LETTERS = r"[^\p{L}]+"

# Field separators for word pairs: anything but ASCII letters, ASCII digits and underscore.
NON_WORD_ASCII = r"[^A-Za-z0-9_]+"


def parse_pair(line: Column) -> Column:
    """Parse ``key,value`` text into struct<ok, key, value>.

    Trailing commas are dropped first; a line with no comma left is bad (ok false, key and value
    null).  Otherwise key is the text before the first comma and value the text up to the next
    comma or the end.  Nothing is trimmed, so blanks, case and carriage returns are kept.  A null
    line is bad.
    """
    stripped = F.regexp_replace(line, TRAILING_COMMAS, "")
    ok = F.coalesce(F.instr(stripped, ",") > 0, F.lit(False))
    parts = F.split(stripped, ",", 3)
    return F.struct(
        ok.alias("ok"),
        F.when(ok, parts.getItem(0)).alias("key"),
        F.when(ok, parts.getItem(1)).alias("value"),
    )


def parse_int32(line: Column) -> Column:
    """The 32-bit integer a line spells, or null when the line is not a valid integer.

    '+12', '007' and '-0' are valid; blanks, decimals, exponents, hex, non-ASCII digits and values
    outside [-2147483648, 2147483647] are not.
    """
    return F.when(line.rlike(INT_LINE_PATTERN), line.try_cast("int"))


def letter_words(text: Column) -> Column:
    """Array of the non-empty runs of Unicode letters in ``text`` (case kept)."""
    return F.filter(F.split(text, NON_LETTERS), lambda w: w != F.lit(""))


def word_pair_fields(line: Column) -> Column:
    """Fields of a line split on runs of non-word characters, trailing separators dropped.

    A separator run at the start gives an empty first field.
    """
    return F.split(F.regexp_replace(line, NON_WORD_ASCII + r"\z", ""), NON_WORD_ASCII)


def code_points(text: Column) -> Column:
    """Length in Unicode code points; a character outside the BMP counts once."""
    return F.length(text)


def utf16_units(text: Column) -> Column:
    """Length in UTF-16 code units, as Java strings count it."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")
