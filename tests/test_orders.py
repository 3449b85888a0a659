"""Reports over order documents against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import brute
import pytest
from cdclens.plans import orders
from helpers import rows_of, write_log

FIELDS = ["ORDER_TIME", "PROVINCE_CODE", "TRADE_TYPE_CODE", "NET_TYPE_CODE"]


def documents(folder: str, table: str, kind: str, inner: str) -> list[tuple]:
    """(position, operation, order) of distinct messages that hold an order with an id."""
    out = []
    for r in brute.distinct(brute.load(folder, table)):
        try:
            outer = brute.parse_object(brute.text(r["value"]))
            doc = outer.get(inner)
            doc = brute.parse_object(doc) if isinstance(doc, str) else doc
        except brute.Bad:
            continue
        if isinstance(doc, dict) and doc.get("ORDER_ID") is not None:
            order = {k: brute.field_text(doc.get(k)) for k in ["ORDER_ID", "AMOUNT", *FIELDS]}
            out.append(((r["timestamp"], r["partition"], r["offset"]), brute.field_text(outer.get(kind)), order))
    return sorted(out, key=lambda d: d[0])


def reconciliation(folder: str, day: str | None) -> list[tuple]:
    sides = []
    for table, kind, inner, wanted in [("action_log", "ACTION", "TABLE_DATA", "0"), ("op_log", "OPERATION_TYPE__", "DATA__", "I")]:
        found = defaultdict(list)
        for _, operation, order in documents(folder, table, kind, inner):
            if operation == wanted:
                found[order["ORDER_ID"]].append(order)
        sides.append(found)
    out = []
    for order in sides[0].keys() | sides[1].keys():
        a, o = (side.get(order, []) for side in sides)
        if day is not None and not any(day in (docs[-1]["ORDER_TIME"] or "") for docs in (a, o) if docs):
            continue
        differing = [f for f in FIELDS if a[-1][f] != o[-1][f]] if a and o else []
        status = "action_only" if not o else "operation_only" if not a else "differs" if differing else "match"
        out.append((order, status, differing, len(a), len(o)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("day", [None, "2020-02-10"])
def test_reconciliation(spark, tables, day):
    assert rows_of(orders.order_feed_reconciliation(spark, tables, day)) == reconciliation(tables, day)


def test_reconciliation_of_equal_and_differing_orders(spark, scratch):
    """Orders made up for the test: sent twice, without fields, with fields that differ in case, and without an id."""
    def order(i, **fields):
        return {"ORDER_ID": i, "ORDER_TIME": "2020-02-10 08:00:00", "PROVINCE_CODE": "11", **fields}

    actions = [("0", order("1")), ("0", order(2)), ("0", order("3", NET_TYPE_CODE="cp")), ("1", order("4")), (0, order("5", PROVINCE_CODE=None)),
               ("0", order("1", PROVINCE_CODE="12")), ("0", order(None)), ("1", order(None))]
    operations = [("I", order("1", PROVINCE_CODE="12")), ("I", order("2")), ("I", order("3", NET_TYPE_CODE="CP")), ("i", order("6")), ("I", order("7")),
                  ("I", json.dumps({"ORDER_ID": "5", "ORDER_TIME": "2020-02-10 08:00:00"})), ("I", order("7")), ("U", "no order")]
    write_log(scratch, "action_log", [("a", 0, i, i, None, json.dumps({"ACTION": k, "TABLE_DATA": o}).encode()) for i, (k, o) in enumerate(actions)])
    write_log(scratch, "op_log", [("o", 0, i, i, None, json.dumps({"OPERATION_TYPE__": k, "DATA__": o}).encode()) for i, (k, o) in enumerate(operations)])
    got = rows_of(orders.order_feed_reconciliation(spark, scratch, quarantine=f"{scratch}/rejects"))
    assert got == reconciliation(scratch, None)
    assert {r[0]: r[1] for r in got} == {"1": "match", "2": "match", "3": "differs", "5": "match", "7": "operation_only"}
    from cdclens.sinks.outputs import read_current
    rejects = read_current(spark, f"{scratch}/rejects").collect()
    assert sorted((r.topic, r.offset, r.reject_reason) for r in rejects) == [("a", 6, "no_order_id"), ("o", 7, "no_inner_document")]


def order_day(text: str | None) -> str | None:
    m = re.match(r"(\d{4})-(\d\d)-(\d\d)|(\d{4})/(\d\d)/(\d\d)|(\d{4})(\d\d)(\d\d)", text or "", re.ASCII)
    try:
        return dt.date(*[int(g) for g in m.groups() if g]).isoformat() if m else None
    except ValueError:
        return None


def number(text: str | None) -> Decimal | None:
    try:
        value = Decimal(text.strip()) if text else None
    except InvalidOperation:
        return None
    return value if value is not None and value.is_finite() else None


def test_province_report(spark, tables):
    latest = {order["ORDER_ID"]: (operation, order) for _, operation, order in documents(tables, "op_log", "OPERATION_TYPE__", "DATA__")}
    groups = defaultdict(list)
    for operation, order in latest.values():
        if operation != "D":
            groups[order_day(order["ORDER_TIME"]), order["PROVINCE_CODE"]].append(number(order["AMOUNT"]))
    want = [(*k, len(v), float(sum(x or 0 for x in v)), v.count(None)) for k, v in groups.items()]
    assert rows_of(orders.province_order_report(spark, tables)) == sorted(want, key=repr)


def test_days_and_amounts(spark):
    from pyspark.sql import functions as F
    days = ["2020-02-29 10:00", "2021-02-29", "20200210", "20200210123", "2020/02/10", "2020/02-10", "2020-2-10", " 2020-02-10", "1581264000000", "", None]
    got = spark.createDataFrame([(d,) for d in days], "d string").select(orders.leading_day(F.col("d"))).collect()
    assert [r[0] for r in got] == [order_day(d) for d in days]
    texts = ["1.50", " 1e2\n", "-3", "", " ", "1,5", "NaN", "0x1", "5 0", ".5", "1e400", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(orders.amount(F.col("t"))).collect()
    assert [None if r[0] is None else Decimal(r[0]) for r in got] == [number(t) for t in texts]
