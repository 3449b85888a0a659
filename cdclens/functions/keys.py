"""Row keys, operation labels and percentage text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operation code of an inserted row; no other code is defined upstream.
INSERT_CODE = 5


def cell_key(*parts: Column) -> Column:
    """``part-part-...`` as used by the counter cells (topic-partition-bucket).

    Callers keep the parts as columns too, since topics may contain ``-``.
    """
    return F.concat_ws("-", *[p.cast("string") for p in parts])


def salted_key(trade_id: Column, sys_code: Column) -> Column:
    """Salted relation row key: last 3 hex digits of SHA-1(trade_id), the
    system code, then the full lowercase SHA-1 hex of the trade id's UTF-8
    bytes.  The 3-digit prefix spreads writes over 4,096 salts."""
    digest = F.sha1(trade_id)
    return F.concat(F.substring(digest, 38, 3), sys_code, digest)


def op_label(code: Column, mapping: Mapping[int, str] | None = None,
             default: str = "O") -> Column:
    """Label an operation code: insert (5) is ``I``, anything else ``O``.

    ``mapping`` adds caller-known codes; unknown codes keep ``default``.
    """
    labels = {INSERT_CODE: "I", **(mapping or {})}
    expr = None
    for value, label in labels.items():
        expr = (F.when(code == F.lit(value), F.lit(label)) if expr is None
                else expr.when(code == F.lit(value), F.lit(label)))
    return expr.otherwise(F.lit(default))


def percent_text(share: Column) -> Column:
    """Share as ``##.00%``: times 100, two decimals, ties to even, no leading
    zero below 1% (1/3 gives ``33.33%``, 0 gives ``.00%``)."""
    return F.call_function("format_number", share, F.lit("##.00%"))
