"""Operational reports against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import brute
from cdclens.plans import reports


def _prior_max_flags(tables):
    rows = sorted(brute.distinct(brute.load(tables, "change_log")),
                  key=lambda r: (r["topic"], r["partition"], r["offset"]))
    prior = {}
    out = []
    for r in rows:
        k = (r["topic"], r["partition"])
        out.append((r, prior.get(k)))
        prior[k] = r["timestamp"] if k not in prior or r["timestamp"] > prior[k] else prior[k]
    return out


def test_watermark_delay_sweep(spark, tables):
    flags = _prior_max_flags(tables)
    size = dt.timedelta(minutes=2)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    got = {r.delay_ms: (r.msg_cnt, r.late_cnt) for r in reports.watermark_delay_sweep(spark, tables).collect()}
    for d in reports.SWEEP_DELAYS_MS:
        late = 0
        for r, pm in flags:
            wend = epoch + ((r["timestamp"] - epoch) // size + 1) * size
            if pm is not None and wend <= pm - dt.timedelta(milliseconds=d):
                late += 1
        assert got[d] == (len(flags), late)
    assert [got[d][1] for d in reports.SWEEP_DELAYS_MS] == sorted(
        (got[d][1] for d in reports.SWEEP_DELAYS_MS), reverse=True)


def test_partition_skew_report(spark, tables):
    per = defaultdict(lambda: [0, 0])
    for r in brute.distinct(brute.load(tables, "change_log")):
        k = (r["topic"], r["partition"], brute.local(r["timestamp"], "%Y%m%d"))
        per[k][0] += 1
        per[k][1] += len(r["value"] or b"")
    totals, parts = defaultdict(int), defaultdict(int)
    for (t, p, d), (n, _) in per.items():
        totals[(t, d)] += n
        parts[(t, d)] += 1
    for r in reports.partition_skew_report(spark, tables).collect():
        n, b = per[(r.topic, r.partition, r.day)]
        assert (r.msg_cnt, r.payload_bytes, r.topic_day_msgs, r.partitions) == \
            (n, b, totals[(r.topic, r.day)], parts[(r.topic, r.day)])
        assert abs(r.skew - n / totals[(r.topic, r.day)] * parts[(r.topic, r.day)]) < 1e-9


def test_table_change_latency(spark, tables):
    groups = defaultdict(list)
    for r in brute.distinct(brute.load(tables, "table_change_log")):
        if brute.json_reason(r["value"]) is not None:
            continue
        obj = brute.parse_object(brute.text(r["value"]))
        name = brute.field_text(obj.get("TABLE_NAME"))
        key = (brute.local(r["timestamp"], "%Y-%m-%d"), "null" if name is None else name)
        lat = None
        ts = obj.get("OP_TS")
        if isinstance(ts, str):
            try:
                wall = dt.datetime.fromisoformat(ts).replace(tzinfo=brute.LOCAL)
                lat = (r["timestamp"] - wall) / dt.timedelta(milliseconds=1)
            except ValueError:
                lat = None
        groups[key].append(lat)
    got = {(r.day, r.table_name): r for r in reports.table_change_latency(spark, tables).collect()}
    assert got.keys() == groups.keys()
    for k, lats in groups.items():
        g = got[k]
        timed = sorted(x for x in lats if x is not None)
        assert (g.msg_cnt, g.timed_cnt) == (len(lats), len(timed))
        if timed:
            assert abs(g.max_ms - timed[-1]) < 1e-6
            assert g.p50_ms in timed and g.p95_ms in timed and g.p50_ms <= g.p95_ms


def _history(tables):
    groups = defaultdict(dict)
    for r in brute.load(tables, "relation_log"):
        reason, f = brute.relation_reason(r)
        if reason is None:
            groups[(f["TRADE_ID"], f["SYS_CODE"])][(r["partition"], r["offset"])] = (r, f)
    out = {}
    fields = [("PROVINCE_CODE", "province_code"), ("IS_OUTER_ORDER", "is_outer_order"),
              ("OUTER_ORDER_ID", "outer_order_id")]
    for k, msgs in groups.items():
        items = list(msgs.values())
        if len({r["partition"] for r, _ in items}) == 1:
            items.sort(key=lambda x: x[0]["offset"])
        else:
            items.sort(key=lambda x: (x[0]["timestamp"], x[0]["partition"], x[0]["offset"]))
        prev = None
        for n, (r, f) in enumerate(items, 1):
            changed = [c for j, c in fields if prev is None or f[j] != prev[1][j]]
            changed = [c for c in changed if prev is not None or f[dict((b, a) for a, b in fields)[c]] is not None]
            out[(k, r["partition"], r["offset"])] = (
                n, None if prev is None else (prev[0]["partition"], prev[0]["offset"]), changed)
            prev = (r, f)
    return out


def test_column_change_summary(spark, tables):
    want = defaultdict(lambda: [0, 0, 0, 0, 0, 0, ""])
    for r in brute.distinct(brute.load(tables, "change_log")):
        reason, rec = brute.decode_record(r["value"])
        if reason is not None:
            continue
        for is_key, _, c in brute.column_entries(r["value"]):
            w = want[(rec["table_name"], c["index"])]
            old = "absent" if not c["old_have"] else "null" if c["old_null"] else "value"
            new = "absent" if not c["new_have"] else "null" if c["new_null"] else "value"
            w[0] += 1
            w[1] += is_key
            w[2] += old != "value" and new == "value"
            w[3] += old == "value" and new == "value" and c["old_value"] != c["new_value"]
            w[4] += old == "value" and new == "value" and c["old_value"] == c["new_value"]
            w[5] += new == "null"
            w[6] = max(w[6], c["name"])
    got = {(r.table_name, r.col_index): [r.image_cnt, r.key_cnt, r.set_cnt, r.changed_cnt,
                                         r.unchanged_cnt, r.cleared_cnt, r.col_name]
           for r in reports.column_change_summary(spark, tables).collect()}
    assert got == {k: v for k, v in want.items()}


def test_extractor_lag_by_day(spark, tables):
    want = defaultdict(list)
    for r in brute.distinct(brute.load(tables, "checkpoint_log")):
        reason, c = brute.decode_flat(r["value"], brute.CHECKPOINT_SPEC)
        if reason is not None:
            continue
        try:
            wall = dt.datetime.fromisoformat(c["checkpoint_time"]).replace(tzinfo=brute.LOCAL)
            lag = (r["timestamp"] - wall) / dt.timedelta(milliseconds=1)
        except ValueError:
            lag = None
        want[(c["extract"], c["source"], brute.local(r["timestamp"], "%Y-%m-%d"))].append(lag)
    got = {(r.extract, r.source, r.day): r for r in reports.extractor_lag_by_day(spark, tables).collect()}
    assert got.keys() == want.keys()
    for k, lags in want.items():
        timed = [x for x in lags if x is not None]
        assert (got[k].marker_cnt, got[k].timed_cnt) == (len(lags), len(timed))
        if timed:
            assert abs(got[k].max_ms - max(timed)) < 1e-6
