"""Hand-worked cases: small tables built here, expected values by hand."""

from __future__ import annotations

import pytest

from cdclens.functions.keys import percent_text
from cdclens.operators import protobuf
from cdclens.operators.ranges import FIXED_SPLIT_KEYS, range_id, split_keys
from cdclens.plans import counters, decoding, scans, texts
from cdclens.plans.documents import documents
from helpers import write_log

T0 = 1579017600000  # 2020-01-15 00:00 in UTC+8

ENVELOPE_ROWS = [
    ("t", 0, 0, T0 - 1, None, b"x"),
    ("t", 0, 1, T0, None, None),
    ("t", 1, 0, T0 + 30000, None, b""),
    ("t", 0, 2, T0 + 119999, None, b"x"),
    ("t", 0, 3, T0 + 120000, None, b"x"),
    ("t", 1, 1, T0 + 3600000, None, b"x"),
    ("t", 0, 3, T0 + 120000, None, b"x"),  # an at-least-once copy
]


@pytest.fixture
def log_tables(scratch):
    write_log(scratch, "change_log", ENVELOPE_ROWS)
    return scratch


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_daily_counts_both_grains(spark, log_tables):
    assert as_map(counters.daily_message_count(spark, log_tables), "row_key", "msg_cnt") == {
        "t-0-20200114": 1, "t-0-20200115": 3, "t-1-20200115": 2}
    assert as_map(counters.daily_bucket_total(spark, log_tables), "row_key", "msg_cnt") == {
        "t-0-20200114": 1, "t-0-20200115": 4, "t-1-20200115": 5}


def test_hourly_counts(spark, log_tables):
    assert as_map(counters.hourly_message_count(spark, log_tables), "row_key", "msg_cnt") == {
        "t-0-2020011423": 1, "t-0-2020011500": 3, "t-1-2020011500": 1, "t-1-2020011501": 1}


def test_window_running_totals(spark, log_tables):
    assert as_map(counters.window_cumulative_count(spark, log_tables), "row_key", "cum_cnt") == {
        "t-0-202001150000": 1, "t-0-202001150002": 3, "t-0-202001150004": 4,
        "t-1-202001150002": 1, "t-1-202001150102": 2}


def test_intraday_curve_from_earliest(spark, log_tables):
    rows = counters.intraday_count_curve(spark, log_tables, start_ms=0).collect()
    assert {(r.row_key, r.point): r.day_cnt for r in rows} == {
        ("t-0-20200114", "202001150000"): 1,
        ("t-0-20200115", "202001150002"): 2, ("t-0-20200115", "202001150004"): 3,
        ("t-1-20200115", "202001150002"): 1, ("t-1-20200115", "202001150102"): 2}


def test_late_row_and_seek(spark, scratch):
    write_log(scratch, "change_log", ENVELOPE_ROWS + [("t", 0, 4, T0 + 60000, None, b"x")])
    flags = {(r.partition, r.offset): r.is_late for r in counters.late_row_flags(spark, scratch).collect()}
    assert [k for k, v in flags.items() if v] == [(0, 4)]
    seek = scans.timestamp_seek_scan(spark, scratch, start_ms=T0 + 120000)
    assert sorted((r.partition, r.offset) for r in seek.collect()) == [(0, 3), (0, 4), (1, 1)]
    with pytest.raises(ValueError):
        scans.timestamp_seek_scan(spark, scratch, start_ms=-1)


def test_reconciliation_is_consistent(spark, log_tables):
    assert all(r.consistent for r in counters.count_reconciliation(spark, log_tables).collect())


def test_specific_offsets(spark, log_tables):
    got = scans.specific_offset_scan(spark, log_tables, [("t", 0, 2), ("x", 9, 0)], "latest")
    assert sorted(r.offset for r in got.collect()) == [2, 3]
    got = scans.specific_offset_scan(spark, log_tables, [("t", 0, 2)], "earliest")
    assert sorted((r.partition, r.offset) for r in got.collect()) == [(0, 2), (0, 3), (1, 0), (1, 1)]


def test_topic_selection(spark, scratch):
    write_log(scratch, "change_log", [("ogg.a", 0, 1, T0, None, None), ("dts-b", 0, 1, T0, None, None),
                                      ("xogg.a", 0, 1, T0, None, None)])
    assert {r.topic for r in scans.topic_list_scan(spark, scratch, "ogg.a,,dts-b").collect()} == {"ogg.a", "dts-b"}
    assert {r.topic for r in scans.topic_pattern_scan(spark, scratch, "ogg\\..*").collect()} == {"ogg.a"}


# Made-up payloads for the test, including deliberately truncated bytes and
# invalid UTF-8.
PROTO_CASES = [
    ("68057a0154", None, 5, "T"),
    ("680a7a0154", None, 10, "T"),
    ("68057a01548a010708012001420141", None, 5, "T"),
    ("6805a00601", None, 5, ""),
    ("", None, 0, ""),
    ("68", "malformed", None, None),
    ("7a01ff", "invalid_utf8", None, None),
]


def test_protobuf_byte_cases(spark):
    df = spark.createDataFrame([(bytes.fromhex(h),) for h, *_ in PROTO_CASES] + [(None,)], "value binary")
    out = protobuf.decode(df, "Record", "value", ["value"], ["operation_type", "table_name", "column"])
    got = {bytes(r.value) if r.value is not None else None: r for r in out.collect()}
    for h, reason, op, table in PROTO_CASES:
        r = got[bytes.fromhex(h)]
        assert (r.reject_reason, r.operation_type, r.table_name) == (reason, op, table)
    assert got[None].reject_reason == "null_payload"
    col = got[bytes.fromhex("68057a01548a010708012001420141")].column[0]
    assert (col["index"], col.new_have, bytes(col.new_value), col.old_have) == (1, True, b"A", False)


def test_inserted_orders_and_retention(spark, scratch):
    # Made-up change records for the test; b"\x68" is deliberately truncated.
    insert, other = bytes.fromhex("68057a0154"), bytes.fromhex("680a7a0154")
    write_log(scratch, "change_log", [
        ("o", 31, 1, T0, None, insert), ("o", 31, 2, T0, None, insert), ("o", 31, 2, T0, None, insert),
        ("o", 31, 3, T0, None, other), ("o", 31, 4, T0, None, b"\x68"), ("o", 30, 1, T0, None, insert),
        ("o", 31, 5, T0 - 1, None, insert)])
    rows = decoding.daily_inserted_orders(spark, scratch, "o", 31).collect()
    assert {(r.day, r.insert_cnt) for r in rows} == {("2020-01-15", 2), ("2020-01-14", 1)}
    counts = spark.createDataFrame(
        [("o", d, 1) for d in ["2020-02-28", "2020-02-29", "2020-03-01", "2020-03-31"]],
        "topic string, day string, insert_cnt long")
    kept = decoding.retain_last_month(counts, "2020-03-31").collect()
    assert sorted(r.day for r in kept) == ["2020-03-01", "2020-03-31"]


def test_table_change_names(spark, scratch):
    # Made-up messages for the test, some deliberately cut off or not objects.
    write_log(scratch, "table_change_log", [
        ("c", 0, 1, T0, None, b'{"TABLE_NAME":"ORDERS"}'), ("c", 0, 2, T0, None, b"{}"),
        ("c", 0, 3, T0, None, b'{"TABLE_NAME":null}\n'), ("c", 0, 4, T0, None, b'[{"TABLE_NAME":"X"}]'),
        ("c", 0, 5, T0, None, b'{"TABLE_NAME":"ord'), ("c", 0, 6, T0, None, b""), ("c", 0, 7, T0, None, None),
        ("c", 0, 8, T0, None, b'{"TABLE_NAME":"orders"}'), ("c", 0, 9, T0, None, b'{"TABLE_NAME":7}')])
    got = as_map(texts.daily_table_change_count(spark, scratch), "label", "msg_cnt")
    assert got == {"2020-01-15ORDERS": 1, "2020-01-15null": 2, "2020-01-15orders": 1, "2020-01-157": 1}


# A made-up relation message for the test.
RELATION = b'{"TRADE_ID":"1001","PROVINCE_CODE":"11","IS_OUTER_ORDER":"1","OUTER_ORDER_ID":"X1","SYS_CODE":"S1"}'


# A made-up operation message for the test.
OPERATION = ('{"OPERATION_TYPE__":"I","DATA__":{"ORDER_TIME":"2020-02-10 09:00:00",'
             '"TRADE_TYPE_CODE":"100","NET_TYPE_CODE":"CP","PROVINCE_CODE":"11"}}')


def test_literals(spark):
    assert split_keys(8, 10, "00", "99") == ["12", "24", "36", "48", "60", "72", "84", "96"]
    assert split_keys(8) == ["200", "400", "600", "800", "a00", "c00", "e00"]
    with pytest.raises(ValueError):
        split_keys(5000)
    keys = spark.createDataFrame([(k,) for k in ["10a", "110", "90f", "910", "cc7"]], "k string")
    assert [r[0] for r in keys.select(range_id(keys.k, FIXED_SPLIT_KEYS)).collect()] == [0, 1, 4, 5, 5]
    shares = spark.createDataFrame([(1 / 3,), (0.0,), (0.00125,)], "s double")
    assert [r[0] for r in shares.select(percent_text(shares.s)).collect()] == ["33.33%", ".00%", ".12%"]
    lines = spark.createDataFrame(
        [(1, "a,b,c,d,e"), (2, ""), (3, ",,,"), (4, "a,,b,,"), (5, "x,x,X"), (6, None)],
        "line_id long, line string")
    docs = {r.line_id: r.doc for r in documents(lines, 7).collect()}
    assert docs[1] == {t: t + "7" for t in "abcde"}
    assert docs[2] == {"": "7"} and docs[3] == {} and docs[4] == {"a": "a7", "": "7", "b": "b7"}
    assert docs[5] == {"x": "x7", "X": "X7"} and 6 not in docs


def test_labels_do_not_depend_on_session_zone(spark, log_tables):
    before = sorted(tuple(r) for r in counters.hourly_message_count(spark, log_tables).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        after = sorted(tuple(r) for r in counters.hourly_message_count(spark, log_tables).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert after == before
