"""More registered queries against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import brute
from cdclens.plans import counters, decoding, texts
from helpers import rows_of


def test_insert_changes(spark, tables):
    want = set()
    for r in brute.distinct(brute.load(tables, "change_log")):
        reason, rec = brute.decode_record(r["value"])
        if reason is None and rec["operation_type"] == 5:
            want.add((r["topic"], r["partition"], r["offset"], rec["table_name"]))
    got = {(r.topic, r.partition, r.offset, r.table_name)
           for r in decoding.insert_changes(spark, tables).collect()}
    assert got == want


def test_month_retention_default(spark, tables):
    days = {r.day: r.insert_cnt for r in decoding.daily_inserted_orders(spark, tables).collect()}
    kept = {r.day: r.insert_cnt for r in decoding.month_retention_counters(spark, tables).collect()}
    if not days:
        assert not kept
        return
    as_of = dt.date.fromisoformat(max(days))
    month = as_of.month - 1 or 12
    year = as_of.year - (as_of.month == 1)
    last = [31, 29 if year % 4 == 0 else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month - 1]
    lower = dt.date(year, month, min(as_of.day, last))
    assert kept == {d: n for d, n in days.items() if lower < dt.date.fromisoformat(d) <= as_of}


def test_table_change_share_exact(spark, tables):
    counts = {(d, n): c for d, n, _, c in brute.daily_table_change_count(tables)}
    totals = defaultdict(int)
    for (d, _), c in counts.items():
        totals[d] += c
    for r in texts.table_change_share(spark, tables).collect():
        assert r.msg_cnt == counts[(r.day, r.table_name)]
        assert r.day_total == totals[r.day]
        assert abs(r.share - r.msg_cnt / r.day_total) < 1e-12
        assert r.share_text.endswith("%")


def test_topic_dump_text(spark, tables):
    want = sorted((r["topic"], r["partition"], r["offset"], brute.text(r["value"]))
                  for r in brute.load(tables, "table_change_log") if r["value"] is not None)
    assert rows_of(texts.topic_dump_text(spark, tables)) == want


def test_counter_expiry(spark, tables):
    per = {}
    for r in brute.distinct(brute.load(tables, "change_log")):
        k = (r["topic"], r["partition"], brute.local(r["timestamp"], "%Y%m%d"))
        n, last = per.get(k, (0, None))
        per[k] = (n + 1, r["timestamp"] if last is None or r["timestamp"] > last else last)
    as_of = max(last for _, last in per.values())
    ttl = dt.timedelta(days=31)
    want = {k: n for k, (n, last) in per.items() if last + ttl > as_of}
    got = {(r.topic, r.partition, r.day): r.msg_cnt for r in counters.counter_expiry(spark, tables).collect()}
    assert got == want


def test_column_image_rows_content(spark, tables):
    def state(have, null):
        return "absent" if not have else "null" if null else "value"

    want = set()
    for r in brute.distinct(brute.load(tables, "change_log")):
        reason, rec = brute.decode_record(r["value"])
        if reason is not None:
            continue
        for is_key, pos, c in brute.column_entries(r["value"]):
            old, new = state(c["old_have"], c["old_null"]), state(c["new_have"], c["new_null"])
            want.add((r["topic"], r["partition"], r["offset"], rec["table_name"], rec["operation_type"],
                      is_key, pos, c["index"], c["name"], old,
                      c["old_value"] if old == "value" else None, new,
                      c["new_value"] if new == "value" else None))
    got = set(rows_of(decoding.column_image_rows(spark, tables)))
    assert got == want


def test_latest_times_are_combined_in_every_task(spark, tables):
    """No window gathers all counters in one task to find the latest."""
    for found in (counters.counter_expiry(spark, tables), decoding.month_retention_counters(spark, tables)):
        assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()
