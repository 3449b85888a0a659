"""Column functions on hand-picked instants and values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cdclens.functions.keys import cell_key, op_label
from cdclens.functions.text import hex_text, utf8_has_bad_bytes, utf8_text
from cdclens.functions.time import DAY, MINUTE, READABLE, local_label, window_end, zone_has_fixed_offset

UTC = dt.timezone.utc


def _one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_window_end_on_and_around_boundaries(spark):
    ms = [0, 1, 119_999, 120_000, -1, -120_000, -120_001, 1_579_017_600_000 - 1]
    got = _one(spark, F.unix_millis(window_end(F.timestamp_millis("ms"), 2)), [(m,) for m in ms], "ms long")
    assert got == [120_000, 120_000, 120_000, 240_000, 0, 0, -120_000, 1_579_017_600_000]


def test_local_labels_in_other_zones(spark):
    ts = [(dt.datetime(2020, 1, 14, 16, 0, tzinfo=UTC),), (dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),)]
    schema = "ts timestamp"
    assert _one(spark, local_label(F.col("ts"), DAY), ts, schema) == ["20200115", "19700101"]
    assert _one(spark, local_label(F.col("ts"), MINUTE, "America/New_York"), ts, schema) == \
        ["202001141100", "196912311859"]
    assert _one(spark, local_label(F.col("ts"), READABLE, "UTC"), ts, schema) == \
        ["2020-01-14 16:00:00", "1969-12-31 23:59:59"]
    assert zone_has_fixed_offset("Asia/Shanghai") and not zone_has_fixed_offset("Europe/Berlin")


def test_operation_labels_and_keys(spark):
    rows = [(5, "a-b", 3), (0, "t", 0), (None, "t", 1), (2, "x", 7)]
    schema = "code int, topic string, p int"
    assert _one(spark, op_label(F.col("code")), rows, schema) == ["I", "O", "O", "O"]
    assert _one(spark, op_label(F.col("code"), {2: "U"}), rows, schema) == ["I", "O", "O", "U"]
    assert _one(spark, cell_key(F.col("topic"), F.col("p"), F.lit("20200115")), rows, schema)[0] == \
        "a-b-3-20200115"


def test_text_helpers(spark):
    # Made-up byte strings for the test, one with invalid UTF-8.
    rows = [(b"ok",), (b"\xff\xfe",), (b"",), (None,), ("订单".encode(),)]
    schema = "v binary"
    assert _one(spark, utf8_text(F.col("v")), rows, schema) == ["ok", "��", "", None, "订单"]
    assert _one(spark, utf8_has_bad_bytes(F.col("v")), rows, schema) == [False, True, False, None, False]
    assert _one(spark, hex_text(F.col("v")), rows, schema) == ["6f6b", "fffe", "", None, "e8aea2e58d95"]
