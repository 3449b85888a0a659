"""Comma-separated line tokens and token documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_line(line: Column) -> Column:
    """Split on every comma, dropping trailing empty tokens.

    An empty line gives one empty token; a line of only commas gives none;
    inner empty tokens stay.
    """
    trimmed = F.regexp_replace(line, r",+\z", "")
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, ",", -1)))


def token_map(line: Column, clock_ms: Column) -> Column:
    """Map each distinct token to the token followed by ``clock_ms``."""
    tokens = F.array_distinct(split_line(line))
    clock = clock_ms.cast("string")
    return F.map_from_arrays(tokens, F.transform(tokens, lambda t: F.concat(t, clock)))
