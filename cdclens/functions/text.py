"""Payload text helpers: UTF-8 decoding with replacement, hex rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(payload: Column) -> Column:
    """Decode binary as UTF-8, replacing each invalid sequence with U+FFFD.

    ``make_valid_utf8`` replaces maximal invalid subparts, the same rule as
    the WHATWG decoder; null stays null and empty bytes give empty text.
    """
    return F.make_valid_utf8(payload.cast("string"))


def utf8_has_bad_bytes(payload: Column) -> Column:
    """True when decoding ``payload`` needed a replacement; null for null."""
    return ~F.is_valid_utf8(payload.cast("string"))


def hex_text(payload: Column) -> Column:
    """Lowercase hex of binary; null for null, empty text for empty bytes."""
    return F.lower(F.hex(payload))
