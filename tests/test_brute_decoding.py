"""Protobuf jobs checked against a hand-written wire reader."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import brute
from cdclens.plans import decoding
from helpers import rows_of


def test_message_key_decode(spark, tables):
    want = {}
    for r in brute.distinct(brute.load(tables, "change_log")):
        if r["key"] is None:
            continue
        reason, k = brute.decode_flat(r["key"], brute.KEY_SPEC)
        if reason is None:
            label = {1: "json", 2: "protobuf", 3: "ue"}.get(k["value_format"])
            want[(r["topic"], r["partition"], r["offset"])] = (
                k["value_format"], label, k["source"], k["version"], k["trail_seq"],
                k["trail_rba"], k["csn"], k["operation_time"])
    got = {(r.topic, r.partition, r.offset): tuple(r)[3:]
           for r in decoding.message_key_decode(spark, tables).collect()}
    assert got == want


def test_extractor_checkpoints(spark, tables):
    want = {}
    for r in brute.distinct(brute.load(tables, "checkpoint_log")):
        reason, c = brute.decode_flat(r["value"], brute.CHECKPOINT_SPEC)
        if reason is None:
            want[(r["topic"], r["partition"], r["offset"])] = (r, c)
    got = {(r.topic, r.partition, r.offset): r
           for r in decoding.extractor_checkpoint_decode(spark, tables).collect()}
    assert got.keys() == want.keys()
    for k, (r, c) in want.items():
        g = got[k]
        assert (g.extract, g.source, g.begin_trans_trail_seq, g.begin_trans_trail_rba,
                g.checkpoint_time) == (c["extract"], c["source"], c["begin_trans_trail_seq"],
                                       c["begin_trans_trail_rba"], c["checkpoint_time"])
        assert g.extract_label == {1: "OGG", 2: "DTS"}.get(c["extract"])

    latest = {}
    for r, c in want.values():
        key = (c["extract"], c["source"])
        order = (r["timestamp"], r["partition"], r["offset"])
        n = latest.get(key, (None, None, 0))[2] + 1
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, (r, c), n)
        else:
            latest[key] = (latest[key][0], latest[key][1], n)
    for g in decoding.extractor_latest_checkpoint(spark, tables).collect():
        order, (r, c), n = latest[(g.extract, g.source)]
        assert g.marker_cnt == n and g.checkpoint_time == c["checkpoint_time"]
        try:
            wall = dt.datetime.fromisoformat(c["checkpoint_time"]).replace(tzinfo=brute.LOCAL)
            lag = int((r["timestamp"] - wall) / dt.timedelta(microseconds=1)) // 1000 \
                if r["timestamp"] >= wall else -(int((wall - r["timestamp"]) / dt.timedelta(microseconds=1)) // 1000)
        except ValueError:
            lag = None
        assert g.lag_ms == lag


def _records(tables):
    for r in brute.distinct(brute.load(tables, "change_log")):
        yield r, *brute.decode_record(r["value"])


def test_operation_label_counts(spark, tables):
    counts = defaultdict(int)
    for r, reason, rec in _records(tables):
        if reason is None:
            label = "I" if rec["operation_type"] == 5 else "O"
            counts[(rec["table_name"], brute.local(r["timestamp"], "%Y-%m-%d"), label)] += 1
    got = {tuple(x[:3]): x[3] for x in rows_of(decoding.operation_label_counts(spark, tables))}
    assert got == dict(counts)


def test_daily_inserted_orders(spark, tables):
    counts = defaultdict(int)
    for r, reason, rec in _records(tables):
        if (r["topic"], r["partition"]) == ("ogg.ord.trade", 31) and reason is None \
                and rec["operation_type"] == 5:
            counts[("ogg.ord.trade", brute.local(r["timestamp"], "%Y-%m-%d"))] += 1
    got = {(t, d): n for t, d, n in rows_of(decoding.daily_inserted_orders(spark, tables))}
    assert got == dict(counts)


def test_health_report_and_column_images(spark, tables):
    rows = brute.load(tables, "change_log")
    per = defaultdict(lambda: defaultdict(int))
    for r in rows:
        per[(r["topic"], brute.local(r["timestamp"], "%Y-%m-%d"))]["rows"] += 1
    columns = 0
    for r, reason, rec in _records(tables):
        p = per[(r["topic"], brute.local(r["timestamp"], "%Y-%m-%d"))]
        p["msg"] += 1
        p[reason or "decoded"] += 1
        if reason is None:
            columns += rec["columns"]
            p["insert"] += rec["operation_type"] == 5
    for g in decoding.decode_health_report(spark, tables).collect():
        p = per[(g.topic, g.day)]
        assert (g.msg_cnt, g.decoded_cnt, g.null_cnt, g.malformed_cnt, g.invalid_utf8_cnt,
                g.insert_cnt, g.dup_rows) == (p["msg"], p["decoded"], p["null_payload"],
                                              p["malformed"], p["invalid_utf8"], p["insert"],
                                              p["rows"] - p["msg"])
    assert decoding.column_image_rows(spark, tables).count() == columns
