"""Counters on a seeded random log with edge instants, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from cdclens.plans import counters
from helpers import write_log

LOCAL = dt.timezone(dt.timedelta(hours=8))
MIDNIGHT = 1579017600000  # 2020-01-15 00:00 in UTC+8


def make_rows(seed: int = 13, n: int = 3000) -> list[tuple]:
    """Made-up log rows for the test: a hot partition, copies, and instants at
    the epoch, at local midnight and on window edges."""
    rng = random.Random(seed)
    edges = [0, MIDNIGHT - 1, MIDNIGHT, MIDNIGHT + 119_999, MIDNIGHT + 120_000,
             MIDNIGHT + 86_400_000 - 1, MIDNIGHT + 3_600_000]
    rows, offsets = [], defaultdict(int)
    for _ in range(n):
        topic = rng.choice(["a", "b-c", "d"])
        part = 7 if rng.random() < 0.4 else rng.randrange(3)
        offsets[(topic, part)] += rng.choice([1, 1, 1, 5])
        ts = rng.choice(edges) if rng.random() < 0.1 else MIDNIGHT + rng.randrange(-86_400_000, 3 * 86_400_000)
        row = (topic, part, offsets[(topic, part)], ts, None, b"x")
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)
    rng.shuffle(rows)
    return rows


def _local(ms: int, fmt: str) -> str:
    return dt.datetime.fromtimestamp(ms / 1000, tz=LOCAL).strftime(fmt)


def test_counters_on_random_log(spark, scratch):
    rows = make_rows()
    write_log(scratch, "change_log", rows)
    msgs = {(t, p, o): ts for t, p, o, ts, _, _ in rows}

    day, hour = defaultdict(int), defaultdict(int)
    windows = defaultdict(int)
    for (t, p, o), ts in msgs.items():
        day[(t, p, _local(ts, "%Y%m%d"))] += 1
        hour[(t, p, _local(ts, "%Y%m%d%H"))] += 1
        windows[(t, p, (ts // 120_000 + 1) * 120_000)] += 1
    got = {(r.topic, r.partition, r.day): r.msg_cnt for r in counters.daily_message_count(spark, scratch).collect()}
    assert got == dict(day)
    got = {(r.topic, r.partition, r.hour): r.msg_cnt for r in counters.hourly_message_count(spark, scratch).collect()}
    assert got == dict(hour)

    cum, running = {}, defaultdict(int)
    for (t, p, end) in sorted(windows):
        running[(t, p)] += windows[(t, p, end)]
        cum[(t, p, _local(end, "%Y%m%d%H%M"))] = (windows[(t, p, end)], running[(t, p)])
    got = {(r.topic, r.partition, r.window_end_label): (r.window_cnt, r.cum_cnt)
           for r in counters.window_cumulative_count(spark, scratch).collect()}
    assert got == cum

    late = 0
    prior = {}
    for (t, p, o) in sorted(msgs):
        ts = msgs[(t, p, o)]
        end = (ts // 120_000 + 1) * 120_000
        if (t, p) in prior and end <= prior[(t, p)]:
            late += 1
        prior[(t, p)] = max(prior.get((t, p), ts), ts)
    flags = counters.late_row_flags(spark, scratch)
    assert flags.where("is_late").count() == late
    assert flags.count() == len(msgs)
