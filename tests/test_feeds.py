"""Silences, volume drops, trail files and the archive against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from statistics import median

import brute
import pytest
from cdclens.plans import feeds
from cdclens.sinks import archive
from cdclens.sources.log import ENVELOPE_SCHEMA, read_table
from helpers import UTC, ms, rows_of
from test_replica import decoded

START = 1579017600000
MINUTE = dt.timedelta(minutes=1)


def naive(t: dt.datetime) -> dt.datetime:
    return t.astimezone(UTC).replace(tzinfo=None)


def silences(rows: list[tuple], start_ms: int, minutes: float) -> list[tuple]:
    start, end = ms(start_ms), max((t for _, _, t in rows), default=None)
    parts = defaultdict(set)
    for topic, partition, t in rows:
        parts[topic, partition].add(t)
    out = []
    for (topic, partition), times in parts.items():
        cuts = sorted({start, end, *[t for t in times if t >= start]}) if end >= start else []
        for a, b in zip(cuts, cuts[1:]):
            if b - a >= minutes * MINUTE:
                out.append((topic, partition, naive(a), naive(b), (b - a) // dt.timedelta(milliseconds=1), not any(t >= b for t in times)))
    return sorted(out, key=repr)


def test_silences(spark, tables):
    rows = [(r["topic"], r["partition"], r["timestamp"]) for r in brute.load(tables, "change_log")]
    for minutes in (60, 1440):
        assert rows_of(feeds.feed_silence_report(spark, tables, silence_minutes=minutes)) == silences(rows, START, minutes)
    later = max(t for _, _, t in rows) + MINUTE
    assert feeds.feed_silence_report(spark, tables, start_ms=int(later.timestamp() * 1000)).count() == 0


def test_silences_at_the_edges(spark):
    """Silences of exactly the given length, a partition with older messages only and one that is never silent."""
    at = [("a", 0, 0), ("a", 0, 600), ("a", 0, 1199), ("a", 0, 1799), ("b", 1, -5), ("c", 0, 600), ("c", 0, 600), ("c", 0, 3000),
          ("d", 0, 599), ("d", 0, 1100), ("d", 0, 1600), ("d", 0, 2100), ("d", 0, 2600), ("d", 0, 3000)]
    rows = [(t, p, ms(START + 1000 * s)) for t, p, s in at]
    log = spark.createDataFrame(rows, "topic string, partition int, timestamp timestamp")
    assert rows_of(feeds.silences(log, START, 10)) == silences(rows, START, 10)
    assert feeds.silences(log.limit(0), START, 10).count() == 0
    with pytest.raises(ValueError):
        feeds.silences(log, START, 0)


def volume_drops(messages: list[tuple], days: int, ratio: float) -> list[tuple]:
    local = dt.timedelta(hours=8)
    hour = dt.timedelta(hours=1)
    counts = Counter((topic, (naive(t) + local).replace(minute=0, second=0, microsecond=0)) for topic, t in messages)
    start = naive(ms(START)) + local
    start = start if start == start.replace(minute=0, second=0, microsecond=0) else start.replace(minute=0, second=0, microsecond=0) + hour
    end, out = naive(max(t for _, t in messages)) + local, []
    for topic in {t for t, _ in messages}:
        at = start + days * dt.timedelta(days=1)
        while at + hour <= end:
            usual = median(counts[topic, at - k * dt.timedelta(days=1)] for k in range(1, days + 1))
            if counts[topic, at] < ratio * usual:
                out.append((topic, at.strftime("%Y%m%d%H"), counts[topic, at], float(usual)))
            at += hour
    return sorted(out, key=repr)


@pytest.mark.parametrize("days, ratio", [(7, 0.5), (1, 1.0), (4, 0.8)])
def test_volume_drops(spark, tables, days, ratio):
    messages = [(r["topic"], r["timestamp"]) for r in brute.distinct(brute.load(tables, "change_log"))]
    assert rows_of(feeds.volume_drop_report(spark, tables, days=days, ratio=ratio)) == volume_drops(messages, days, ratio)


def test_trail_files(spark, tables):
    files, reached = defaultdict(list), {}
    for r in decoded(tables):
        files[r["source"], r["trail_seq"]].append(r)
    for r in brute.load(tables, "checkpoint_log"):
        reason, m = brute.decode_flat(r["value"], brute.CHECKPOINT_SPEC)
        if reason is None:
            reached[m["source"]] = max(reached.get(m["source"], 0), m["begin_trans_trail_seq"])
    want = []
    for (source, seq), rows in files.items():
        rows.sort(key=lambda r: (r["trail_rba"], r["topic"], r["partition"], r["offset"]))
        lower = [s for o, s in files if o == source and s < seq]
        want.append((source, seq, len({r["trail_rba"] for r in rows}), len(rows), rows[0]["csn"], rows[-1]["csn"], rows[0]["operation_time"],
                     rows[-1]["operation_time"], seq - max(lower) - 1 if lower else None, reached.get(source, -1) > seq))
    assert rows_of(feeds.trail_file_audit(spark, tables)) == sorted(want, key=repr)


def archived(messages: list[dict]) -> set:
    return {(r["topic"], brute.local(r["timestamp"], "%Y-%m-%d"), r["partition"], r["offset"], naive(r["timestamp"]), r["key"], r["value"]) for r in messages}


def test_archive_in_overlapping_portions(spark, tables, scratch):
    log, root = read_table(spark, tables, "change_log"), f"{scratch}/archive"
    want = archived(brute.load(tables, "change_log"))
    for part in ("3, 0", "1, 3", "0, 1", "2, 1"):
        archive.add_to_archive(log.where(f"pmod(hash(offset, partition), 4) IN ({part})"), root)
    rows = rows_of(feeds.change_log_archive(spark, tables, root))
    assert len(rows) == len(want) and set(rows) == want
    assert rows_of(feeds.change_log_archive(spark, tables)) == rows


def test_archive_keeps_odd_topics_and_survives_a_failed_run(spark, scratch):
    """Topic names, made up for the test, with any characters; some differ only in case."""
    topics = ["t", "T", "", "a/b=c", "..", "7", "é %41", "x" * 249]
    rows = [(t, 0, i, ms(START + i), None if i % 2 else b"", b"\xff\x00") for i, t in enumerate(topics)]
    log, root = spark.createDataFrame(rows, ENVELOPE_SCHEMA), f"{scratch}/archive"
    assert archive.read_archive(spark, root).count() == 0
    archive.add_to_archive(log.limit(0), root)
    archive.add_to_archive(log.where("offset < 5"), root)
    before = rows_of(archive.read_archive(spark, root))
    broken = log.selectExpr("topic", "partition", "offset", "timestamp", "key", "if(offset = 7, cast(raise_error('stopped') AS binary), value) AS value")
    with pytest.raises(Exception, match="stopped"):
        archive.add_to_archive(broken, root)
    assert rows_of(archive.read_archive(spark, root)) == before
    archive.add_to_archive(log, root)
    found = archive.read_archive(spark, root)
    assert sorted((r.topic, r.offset, r.day) for r in found.collect()) == sorted((t, i, "2020-01-15") for i, t in enumerate(topics))
