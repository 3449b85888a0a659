"""The source table replica against applying records one after another."""

from __future__ import annotations

import datetime as dt
import random

import brute
from cdclens.sources.log import read_table

RECORD = {3: ("source", "string"), 5: ("csn", "string"), 6: ("xid", "string"), 7: ("begin_seq", "uint32"), 8: ("begin_rba", "int32"),
          9: ("trail_seq", "uint32"), 10: ("trail_rba", "int32"), 13: ("operation_type", "int32"), 14: ("operation_time", "string"),
          15: ("table_name", "string")}


def decoded(folder: str) -> list[dict]:
    """Distinct decodable change messages with their columns."""
    out = []
    for r in brute.distinct(brute.load(folder, "change_log")):
        if brute.decode_record(r["value"])[0] is None:
            entries = brute.column_entries(r["value"])
            out.append({**r, **brute.decode_flat(r["value"], RECORD)[1],
                        "keys": [c for k, _, c in entries if k], "cols": [c for k, _, c in entries if not k]})
    return out


def image(c: dict, side: str) -> bytes | None:
    return None if c[f"{side}_null"] else c[f"{side}_value"]


def key(entries: list[dict], first: str, second: str) -> str:
    values = [image(c, first if c[f"{first}_have"] else second) for c in sorted(entries, key=lambda c: c["index"])]
    return "-".join("null" if v is None else v.hex() for v in values)


def apply(records: list[dict], delete_codes=()) -> set:
    rows: dict[tuple, dict] = {}
    for r in sorted(records, key=lambda r: (r["trail_seq"], r["trail_rba"], r["timestamp"], r["topic"], r["partition"], r["offset"])):
        if not r["keys"]:
            continue
        table = (r["source"], r["table_name"])
        now, former = key(r["keys"], "new", "old"), key(r["keys"], "old", "new")
        if now != former:
            rows.pop((*table, former), None)
        if now != former or r["operation_type"] == 5 or r["operation_type"] in delete_codes:
            rows.pop((*table, now), None)
        if r["operation_type"] in delete_codes:
            continue
        for c in r["keys"] + r["cols"]:
            if c["new_have"]:
                rows.setdefault((*table, now), {})[c["index"]] = (image(c, "new"), r["topic"], r["partition"], r["offset"])
    return {(*row, i, *cell) for row, cells in rows.items() for i, cell in cells.items()}


def contradictions(records: list[dict], delete_codes=()) -> set:
    """Apply the records one after another, and look at each one's old images first."""
    def order(r):
        return r["trail_seq"], r["trail_rba"], r["timestamp"], r["topic"], r["partition"], r["offset"]

    out, done, seen = set(), [], set()
    rows: dict[tuple, dict] = {}
    for r in sorted(records, key=order):
        if not r["keys"]:
            continue
        former = (r["source"], r["table_name"], key(r["keys"], "old", "new"))
        place = (r["source"], r["trail_seq"], r["trail_rba"])
        if r["operation_type"] != 5 and place not in seen:
            for is_key, entries in ((True, r["keys"]), (False, r["cols"])):
                for pos, c in enumerate(entries):
                    cell = rows.get(former, {}).get(c["index"])
                    if c["old_have"] and cell and cell[0] != image(c, "old"):
                        out.add((r["topic"], r["partition"], r["offset"], is_key, pos, *former, c["index"], image(c, "old"), *cell))
        seen.add(place)
        done.append(r)
        now = (*former[:2], key(r["keys"], "new", "old"))
        if now != former:
            rows.pop(former, None)
        if now != former or r["operation_type"] == 5 or r["operation_type"] in delete_codes:
            rows.pop(now, None)
        if r["operation_type"] not in delete_codes:
            for c in r["keys"] + r["cols"]:
                if c["new_have"]:
                    rows.setdefault(now, {})[c["index"]] = (image(c, "new"), r["topic"], r["partition"], r["offset"])
    return out


def layout(records: list[dict]) -> list[tuple]:
    columns: dict[tuple, list] = {}
    for r in sorted(records, key=lambda r: (r["trail_seq"], r["trail_rba"], r["timestamp"], r["topic"], r["partition"], r["offset"])):
        for c in r["keys"] + r["cols"]:
            columns.setdefault((r["source"], r["table_name"], c["index"]), []).append((c["name"], r["csn"], r["operation_time"]))
    out = []
    for column, entries in columns.items():
        stretches: list[list] = []
        for name, csn, time in [e for e in entries if e[0]] or entries:
            if not stretches or stretches[-1][0] != name:
                stretches.append([name, csn, time, 0])
            stretches[-1][3] += 1
        out += [(*column, i, *s, i == len(stretches)) for i, s in enumerate(stretches, 1)]
    return sorted(out, key=repr)


def transactions(folder: str, records: list[dict]) -> list[tuple]:
    reached: dict[str, tuple] = {}
    for r in brute.load(folder, "checkpoint_log"):
        reason, m = brute.decode_flat(r["value"], brute.CHECKPOINT_SPEC)
        if reason is None:
            reached[m["source"]] = max(reached.get(m["source"], (0, 0)), (m["begin_trans_trail_seq"], m["begin_trans_trail_rba"]))
    groups: dict[tuple, dict] = {}
    for r in sorted(records, key=lambda r: (r["timestamp"], r["topic"], r["partition"], r["offset"])):
        if r["xid"]:
            groups.setdefault((r["source"], r["xid"], r["begin_seq"], r["begin_rba"]), {}).setdefault((r["trail_seq"], r["trail_rba"]), r)
    out = []
    for own, changes in groups.items():
        ordered = [changes[k] for k in sorted(changes)]
        out.append((*own, ordered[-1]["csn"], len(ordered), reached.get(own[0], (-1, 0)) > own[2:],
                    [(r["topic"], r["partition"], r["offset"], r["table_name"], r["operation_type"]) for r in ordered]))
    return sorted(out, key=repr)


def test_transactions(spark, tables, scratch):
    from cdclens.plans.transactions import publish_complete, source_transaction_feed
    want = transactions(tables, decoded(tables))
    found = source_transaction_feed(spark, tables)
    assert sorted([(*r[:-1], [tuple(c) for c in r.changes]) for r in found.collect()], key=repr) == want
    # A first run knows fewer markers; the next one publishes the rest, and a third nothing.
    early = found.withColumn("complete", found.complete & (found.begin_trans_trail_seq % 2 == 0))
    for run in (early, found, found):
        publish_complete(run, f"{scratch}/published")
    ids = [tuple(r) for r in spark.read.parquet(f"{scratch}/published").select("source", "xid", "begin_trans_trail_seq", "begin_trans_trail_rba").collect()]
    assert sorted(ids) == sorted(r[:4] for r in want if r[6])
