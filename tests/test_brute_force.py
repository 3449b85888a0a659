"""Jobs without a SQL statement, checked against plain-Python versions."""

from __future__ import annotations

import brute
from cdclens.plans import decoding, documents, texts
from helpers import rows_of


def test_daily_table_change_count(spark, tables):
    got = set(rows_of(texts.daily_table_change_count(spark, tables)))
    assert got == brute.daily_table_change_count(tables)


def test_table_change_share_sums_to_one(spark, tables):
    df = texts.table_change_share(spark, tables)
    by_day = {}
    for r in df.collect():
        by_day[r.day] = by_day.get(r.day, 0) + r.share
        assert r.msg_cnt <= r.day_total
    assert all(abs(v - 1) < 1e-9 for v in by_day.values())


def test_json_reject_summary(spark, tables):
    assert set(rows_of(texts.json_reject_summary(spark, tables))) == brute.json_reject_summary(tables)


def _same_docs(got: dict, want: dict) -> None:
    assert got.keys() == want.keys()
    for k in want:
        assert brute.same_json(got[k], want[k]), (k, got[k], want[k])


def test_line_documents(spark, tables):
    got = {(r.line_id, tuple(sorted(r.doc.items())), r.n_fields)
           for r in documents.line_documents(spark, tables, 7).collect()}
    assert got == brute.line_documents(tables, 7)


def test_change_decoding_partitions_messages(spark, tables):
    msgs = brute.distinct(brute.load(tables, "change_log"))
    want = {(r["topic"], r["partition"], r["offset"]): brute.decode_record(r["value"]) for r in msgs}
    rejects = {(r.topic, r.partition, r.offset): r.reason
               for r in decoding.change_decode_rejects(spark, tables).collect()}
    decoded = {(r.topic, r.partition, r.offset): r
               for r in decoding.change_record_decode(spark, tables).collect()}
    assert not rejects.keys() & decoded.keys()
    assert rejects.keys() | decoded.keys() == want.keys()
    for k, (reason, rec) in want.items():
        if reason:
            assert rejects[k] == reason, k
        else:
            d = decoded[k]
            assert (d.operation_type, d.table_name) == (rec["operation_type"], rec["table_name"])
            assert len(d.key_column) + len(d.column) == rec["columns"]


def test_decode_health_law(spark, tables):
    for r in decoding.decode_health_report(spark, tables).collect():
        assert r.decoded_cnt + r.null_cnt + r.malformed_cnt + r.invalid_utf8_cnt == r.msg_cnt


def test_payload_text_decode(spark, tables):
    want = {(r["topic"], r["partition"], r["offset"]):
            (brute.text(r["value"]), None if r["value"] is None else brute.text(r["value"]).encode() != r["value"])
            for r in brute.distinct(brute.load(tables, "relation_log"))}
    got = {(r.topic, r.partition, r.offset): (r.text, r.bad_bytes)
           for r in texts.payload_text_decode(spark, tables).collect()}
    assert got == want
