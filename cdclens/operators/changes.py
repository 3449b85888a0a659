"""Typed change records from protobuf payloads, and their column images."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdclens.operators import protobuf
from cdclens.sources.log import MESSAGE_ID

ENVELOPE = [*MESSAGE_ID, "timestamp"]
RECORD_COLUMNS = [n for _, n, _ in protobuf.RECORD_FIELDS]


def decode_records(log: DataFrame, fields: list[str] | None = None,
                   keep: list[str] | None = None) -> DataFrame:
    """Decode each row's value as a change ``Record``, with ``reject_reason``."""
    return protobuf.decode(log, "Record", "value", keep or ENVELOPE, fields)


def accepted(decoded: DataFrame) -> DataFrame:
    """Decoded rows, without the reason column."""
    return decoded.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(decoded: DataFrame) -> DataFrame:
    """Rows that could not be decoded, with their reason."""
    return decoded.where(F.col("reject_reason").isNotNull())


def _state(have: Column, null: Column) -> Column:
    return F.when(~have, "absent").when(null, "null").otherwise("value")


def column_images(records: DataFrame) -> DataFrame:
    """One row per Column entry of ``key_column`` (is_key) and ``column``,
    with its 0-based position and before/after images.

    A state of ``absent`` (not sent), ``null`` (sent as null) or ``value``
    keeps absent apart from null; the image bytes are kept only for
    ``value``.  Names may be empty, so the index identifies the column.
    """
    def tag(arr: str, is_key: bool) -> Column:
        return F.transform(F.col(arr), lambda c, i: F.struct(
            F.lit(is_key).alias("is_key"), i.alias("pos"), c.alias("c")))

    entries = records.select(
        "topic", "partition", "offset", "table_name", "operation_type",
        F.explode(F.concat(tag("key_column", True), tag("column", False))).alias("e"))
    c = F.col("e.c")
    old_state = _state(c["old_have"], c["old_null"])
    new_state = _state(c["new_have"], c["new_null"])
    return entries.select(
        "topic", "partition", "offset", "table_name", "operation_type",
        F.col("e.is_key").alias("is_key"), F.col("e.pos").alias("pos"),
        c["index"].alias("col_index"), c["name"].alias("col_name"),
        old_state.alias("old_state"),
        F.when(old_state == "value", c["old_value"]).alias("old_value"),
        new_state.alias("new_state"),
        F.when(new_state == "value", c["new_value"]).alias("new_value"))
