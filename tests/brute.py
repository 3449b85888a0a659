"""Plain-Python restatements of the jobs, used as independent checks.

Row by row, with the json module, hashlib and a hand-written proto3 wire
reader; nothing here shares code with the library.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections import defaultdict

import pyarrow.parquet as pq

LOCAL = dt.timezone(dt.timedelta(hours=8))


def load(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def distinct(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def local(ts: dt.datetime, fmt: str) -> str:
    return ts.astimezone(LOCAL).strftime(fmt)


def text(b: bytes | None) -> str | None:
    return None if b is None else b.decode("utf-8", "replace")


class Bad(Exception):
    pass


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


def parse_object(s: str | None):
    """The parsed object, or raise Bad for text that is not one JSON object."""
    if s is None or s.strip(" \t\r\n") == "":
        raise Bad("empty")
    try:
        v = json.loads(s, parse_constant=_not_json)
    except ValueError:
        raise Bad("malformed")
    if not isinstance(v, dict):
        raise Bad("malformed")
    return v


def field_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def json_reason(value: bytes | None) -> str | None:
    if value is None:
        return "null_payload"
    s = text(value)
    if s.strip(" \t\r\n\x0b\x0c") == "":
        return "empty_payload"
    try:
        parse_object(s)
    except Bad:
        return "malformed"
    return None


# ---------------------------------------------------------------- tables

def daily_table_change_count(folder: str) -> set:
    counts = defaultdict(int)
    for r in distinct(load(folder, "table_change_log")):
        if json_reason(r["value"]) is not None:
            continue
        obj = parse_object(text(r["value"]))
        name = field_text(obj.get("TABLE_NAME"))
        name = "null" if name is None else name
        counts[(local(r["timestamp"], "%Y-%m-%d"), name)] += 1
    return {(d, n, d + n, c) for (d, n), c in counts.items()}


def json_reject_summary(folder: str) -> set:
    out = set()
    for t in ["table_change_log", "relation_log", "action_log", "op_log"]:
        rows = distinct(load(folder, t))
        by = defaultdict(int)
        for r in rows:
            reason = json_reason(r["value"])
            if reason:
                by[reason] += 1
        out |= {(t, k, v, len(rows)) for k, v in by.items()}
    return out


# ---------------------------------------------------------------- relations

REL = ["TRADE_ID", "PROVINCE_CODE", "IS_OUTER_ORDER", "OUTER_ORDER_ID", "SYS_CODE"]


def relation_reason(r) -> tuple[str | None, dict | None]:
    if r["value"] is None:
        return "null_payload", None
    try:
        obj = parse_object(text(r["value"]))
    except Bad:
        return "unparseable", None
    f = {k: field_text(obj.get(k)) for k in REL}
    for k, reason in [("TRADE_ID", "no_trade_id"), ("PROVINCE_CODE", "no_province_code"),
                      ("SYS_CODE", "no_sys_code")]:
        if f[k] is None:
            return reason, f
    return None, f


def salted(trade_id: str, sys_code: str) -> str:
    h = hashlib.sha1(trade_id.encode("utf-8")).hexdigest()
    return h[-3:] + sys_code + h


def relation_latest(folder: str) -> dict:
    groups = defaultdict(list)
    for r in load(folder, "relation_log"):
        reason, f = relation_reason(r)
        if reason is None:
            groups[(f["TRADE_ID"], f["SYS_CODE"])].append((r, f))
    out = {}
    for key, items in groups.items():
        if len({r["partition"] for r, _ in items}) == 1:
            r, f = max(items, key=lambda x: x[0]["offset"])
        else:
            r, f = max(items, key=lambda x: (x[0]["timestamp"], x[0]["partition"], x[0]["offset"]))
        out[key] = (r, f)
    return out


def order_relation_index(folder: str) -> set:
    return {(salted(*k), f["TRADE_ID"], f["PROVINCE_CODE"], f["IS_OUTER_ORDER"],
             f["OUTER_ORDER_ID"], f["SYS_CODE"]) for k, (r, f) in relation_latest(folder).items()}


def relation_reject_summary(folder: str) -> set:
    by = defaultdict(int)
    for r in distinct(load(folder, "relation_log")):
        reason, _ = relation_reason(r)
        if reason:
            by[reason] += 1
    return set(by.items())


def order_relation_merge(folder: str) -> set:
    out = {}
    for r in load(folder, "relation_index"):
        key = (r["trade_id"], r["sys_code"])
        out[key] = (salted(*key), r["trade_id"], r["province_code"], r["is_outer_order"],
                    r["outer_order_id"], r["sys_code"], r["updated_at"], "index")
    for key, (r, f) in relation_latest(folder).items():
        out[key] = (salted(*key), f["TRADE_ID"], f["PROVINCE_CODE"], f["IS_OUTER_ORDER"],
                    f["OUTER_ORDER_ID"], f["SYS_CODE"], r["timestamp"], "log")
    return set(out.values())


def range_counts(keys: list[str], bounds: list[str]) -> set:
    counts = defaultdict(int)
    for k in keys:
        counts[sum(1 for b in bounds if b <= k)] += 1
    return {(i, bounds[i - 1] if i else None, bounds[i] if i < len(bounds) else None, counts[i])
            for i in range(len(bounds) + 1)}


# ---------------------------------------------------------------- extracts

def _inner(v):
    """(form, doc text, inner object) of an inner document member."""
    if v is None:
        return "missing", None, None
    if isinstance(v, dict):
        return "object", json.dumps(v), v
    if isinstance(v, str):
        try:
            return "string", v, parse_object(v)
        except Bad:
            return "invalid", None, None
    return "invalid", None, None


def action_day_extract(folder: str, day: str | None) -> dict:
    out = {}
    for r in distinct(load(folder, "action_log")):
        try:
            obj = parse_object(text(r["value"]))
        except Bad:
            continue
        form, doc, inner = _inner(obj.get("TABLE_DATA"))
        if form not in ("object", "string"):
            continue
        action = field_text(obj.get("ACTION"))
        if action != "0":
            continue
        if day is not None:
            ot = field_text(inner.get("ORDER_TIME"))
            if ot is None or day not in ot:
                continue
        out[(r["topic"], r["partition"], r["offset"])] = doc
    return out


def operation_rows(folder: str):
    for r in distinct(load(folder, "op_log")):
        try:
            obj = parse_object(text(r["value"]))
        except Bad:
            continue
        form, doc, inner = _inner(obj.get("DATA__"))
        yield r, obj, form, doc, inner


def inner_document_unwrap(folder: str) -> set:
    out = set()
    for r, obj, form, doc, inner in operation_rows(folder):
        g = (lambda k: field_text(inner.get(k))) if inner is not None else (lambda k: None)
        out.add((r["topic"], r["partition"], r["offset"], field_text(obj.get("OPERATION_TYPE__")),
                 form, g("ORDER_TIME"), g("PROVINCE_CODE"), g("TRADE_TYPE_CODE"), g("NET_TYPE_CODE")))
    return out


def order_attribute_extract(folder: str) -> dict:
    out = {}
    for r, obj, form, doc, inner in operation_rows(folder):
        if inner is None:
            continue
        def g(k, inner=inner):
            return field_text(inner.get(k))
        ot = g("ORDER_TIME")
        if (field_text(obj.get("OPERATION_TYPE__")) == "I" and g("PROVINCE_CODE") == "11"
                and ot is not None and "2020-02-10" in ot
                and g("TRADE_TYPE_CODE") in ("100", "200", "300")
                and g("NET_TYPE_CODE") in ("40", "50", "CP")):
            out[(r["topic"], r["partition"], r["offset"])] = doc
    return out


def same_json(a: str, b: str) -> bool:
    """Equal as parsed JSON, ignoring null members and number spelling."""
    def norm(v):
        if isinstance(v, dict):
            return {k: norm(x) for k, x in v.items() if x is not None}
        if isinstance(v, list):
            return [norm(x) for x in v]
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return float(v)
        return v
    return norm(json.loads(a)) == norm(json.loads(b))


# ---------------------------------------------------------------- documents

def java_split(line: str) -> list[str]:
    parts = line.split(",")
    if line == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def line_documents(folder: str, clock: int) -> set:
    out = set()
    for r in load(folder, "doc_lines"):
        if r["line"] is None:
            continue
        doc = {t: f"{t}{clock}" for t in java_split(r["line"])}
        out.add((r["line_id"], tuple(sorted(doc.items())), len(doc)))
    return out


# ---------------------------------------------------------------- protobuf

def _varint(b: bytes, i: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        if i >= len(b) or shift >= 70:
            raise Bad("truncated varint")
        c = b[i]
        i += 1
        result |= (c & 0x7F) << shift
        shift += 7
        if not c & 0x80:
            return result, i


def wire_fields(b: bytes) -> list[tuple[int, int, object]]:
    """(field number, wire type, value) of each field; raises Bad.  Groups
    (wire types 3 and 4) are skipped whole, as unknown fields are."""
    out, i = [], 0
    groups = []
    while i < len(b):
        tag, i = _varint(b, i)
        num, wt = tag >> 3, tag & 7
        if num == 0 or tag >= 1 << 32:
            raise Bad("bad tag")
        if wt == 0:
            v, i = _varint(b, i)
        elif wt == 1:
            if i + 8 > len(b):
                raise Bad("truncated")
            v, i = b[i:i + 8], i + 8
        elif wt == 2:
            n, i = _varint(b, i)
            if i + n > len(b):
                raise Bad("truncated")
            v, i = b[i:i + n], i + n
        elif wt == 5:
            if i + 4 > len(b):
                raise Bad("truncated")
            v, i = b[i:i + 4], i + 4
        elif wt == 3:
            groups.append(num)
            continue
        elif wt == 4:
            if not groups or groups.pop() != num:
                raise Bad("unmatched end group")
            continue
        else:
            raise Bad("wire type")
        if not groups:
            out.append((num, wt, v))
    if groups:
        raise Bad("unterminated group")
    return out


def _int32(v: int) -> int:
    v &= 0xFFFFFFFF
    return v - (1 << 32) if v >= 1 << 31 else v


def decode_record(b: bytes | None) -> tuple[str | None, dict | None]:
    """(reason, {operation_type, table_name, columns}) of a Record.  Every
    occurrence of a string field or column name must be valid UTF-8."""
    if b is None:
        return "null_payload", None
    try:
        fields = wire_fields(b)
        rec = {"operation_type": 0, "table_name": b"", "columns": 0}
        strings = []
        names = []
        for num, wt, v in fields:
            if num == 13 and wt == 0:
                rec["operation_type"] = _int32(v)
            elif num == 15 and wt == 2:
                rec["table_name"] = v
                strings.append(v)
            elif num in (3, 5, 6, 14) and wt == 2:
                strings.append(v)
            elif num in (16, 17) and wt == 2:
                rec["columns"] += 1
                for cn, cwt, cv in wire_fields(v):
                    if cn == 2 and cwt == 2:
                        names.append(cv)
    except Bad:
        return "malformed", None
    try:
        for s in [*strings, *names]:
            s.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    rec["table_name"] = rec["table_name"].decode("utf-8")
    return None, rec


KEY_SPEC = {1: ("value_format", "int32"), 2: ("source", "string"), 3: ("version", "int32"),
            4: ("trail_seq", "uint32"), 5: ("trail_rba", "int32"), 6: ("csn", "string"),
            7: ("operation_time", "string")}
CHECKPOINT_SPEC = {1: ("extract", "int32"), 2: ("source", "string"),
                   3: ("begin_trans_trail_seq", "uint32"), 4: ("begin_trans_trail_rba", "int32"),
                   5: ("checkpoint_time", "string")}


def decode_flat(b: bytes | None, spec: dict) -> tuple[str | None, dict | None]:
    """Decode a message of scalar fields; defaults for absent ones, the last
    value for repeated ones, unknown numbers and wire types ignored."""
    if b is None:
        return "null_payload", None
    out = {name: (b"" if kind == "string" else 0) for name, kind in spec.values()}
    try:
        fields = wire_fields(b)
    except Bad:
        return "malformed", None
    seen = []
    for num, wt, v in fields:
        if num not in spec:
            continue
        name, kind = spec[num]
        if kind == "string" and wt == 2:
            out[name] = v
            seen.append(v)
        elif kind in ("int32", "uint32") and wt == 0:
            out[name] = _int32(v) if kind == "int32" else v & 0xFFFFFFFF
    try:
        for v in seen:
            v.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    for name, kind in spec.values():
        if kind == "string":
            out[name] = out[name].decode("utf-8")
    return None, out


def column_entries(b: bytes) -> list[tuple[bool, int, dict]]:
    """(is_key, pos, column fields) of each Column of a decodable Record."""
    out = {True: [], False: []}
    for num, wt, v in wire_fields(b):
        if num in (16, 17) and wt == 2:
            col = {"index": 0, "name": "", "old_have": False, "new_have": False,
                   "old_null": False, "new_null": False, "old_value": b"", "new_value": b""}
            for cn, cwt, cv in wire_fields(v):
                if cn == 1 and cwt == 0:
                    col["index"] = _int32(cv)
                elif cn == 2 and cwt == 2:
                    col["name"] = cv.decode("utf-8")
                elif cn in (3, 4, 5, 6) and cwt == 0:
                    col[["old_have", "new_have", "old_null", "new_null"][cn - 3]] = cv != 0
                elif cn in (7, 8) and cwt == 2:
                    col["old_value" if cn == 7 else "new_value"] = cv
            out[num == 16].append(col)
    return [(k, i, c) for k in (True, False) for i, c in enumerate(out[k])]
