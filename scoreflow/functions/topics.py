"""Encoding and decoding of topic record keys and bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_key(key: Column) -> Column:
    """8 bytes read as a big-endian signed 64-bit integer; null stays null."""
    return F.conv(F.hex(key), 16, -10).cast("long")


def encode_key(n: Column) -> Column:
    """A 64-bit integer as 8 big-endian bytes (two's complement for negatives)."""
    return F.unhex(F.lpad(F.hex(n.cast("long")), 16, "0"))


def decode_text(value: Column) -> Column:
    """UTF-8 bytes as text; each ill-formed byte sequence becomes U+FFFD; null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def encode_text(s: Column) -> Column:
    """Text as UTF-8 bytes."""
    return s.cast("binary")
