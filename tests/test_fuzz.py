"""Property tests: random and damaged payloads, tokens, keys and ranges."""

from __future__ import annotations

import hashlib

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from cdclens.operators import protobuf
from conftest import DATA

CLASSES = (protobuf._classes(True), protobuf._classes(False))

SAMPLES = [v for v in pq.read_table(f"{DATA}/sf0.001/change_log.parquet", columns=["value"])
           .column(0).to_pylist() if v]


# Payloads below are random or deliberately damaged copies of real ones,
# made up for the test.
def _same(data: bytes) -> None:
    reason, msg = protobuf.decode_one("Record", data, CLASSES)
    want_reason, rec = brute.decode_record(data)
    assert reason == want_reason, data.hex()
    if reason is None:
        assert msg.operation_type == rec["operation_type"]
        assert msg.table_name == rec["table_name"]
        assert len(msg.key_column) + len(msg.column) == rec["columns"]


@settings(max_examples=400, suppress_health_check=[HealthCheck.too_slow])
@given(st.binary(max_size=40))
def test_random_bytes_decode_like_the_wire_reader(data):
    _same(data)


@settings(max_examples=400, suppress_health_check=[HealthCheck.too_slow])
@given(st.sampled_from(SAMPLES), st.integers(min_value=0, max_value=10_000), st.integers(0, 255),
       st.booleans())
def test_damaged_payloads_decode_like_the_wire_reader(sample, at, byte, cut):
    i = at % len(sample)
    damaged = sample[:i] if cut else sample[:i] + bytes([byte]) + sample[i + 1:]
    _same(damaged)


def test_random_lines_split_like_java(spark):
    import random

    from cdclens.plans.documents import documents

    rng = random.Random(7)
    alphabet = ["a", "B", ",", ",", " ", "é", "订单", "", "x y"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {r.line_id: r.doc for r in documents(df, 3).collect()}
    for i, line in enumerate(lines):
        assert got[i] == {t: f"{t}3" for t in brute.java_split(line)}, line


def test_random_keys_salt_and_range(spark):
    import random

    from pyspark.sql import functions as F

    from cdclens.functions.keys import salted_key
    from cdclens.operators.ranges import range_id, split_keys

    rng = random.Random(11)
    rows = [(str(rng.randint(0, 10**15)) + rng.choice(["", " ", "é"]), rng.choice(["S1", "s2", ""]))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "t string, s string")
    bounds = split_keys(8)
    out = df.select("t", "s", salted_key(F.col("t"), F.col("s")).alias("k")) \
        .select("t", "s", "k", range_id(F.col("k"), bounds).alias("r")).collect()
    for r in out:
        h = hashlib.sha1(r.t.encode("utf-8")).hexdigest()
        assert r.k == h[-3:] + r.s + h
        assert r.r == sum(1 for b in bounds if b <= r.k)


def test_damaged_json_is_classified_like_the_json_module(spark):
    import random

    from pyspark.sql import functions as F

    from cdclens.functions.text import utf8_text
    from cdclens.operators.json_messages import parse_payload, reject_reason

    payloads = [v for t in ["table_change_log", "relation_log", "action_log", "op_log"]
                for v in pq.read_table(f"{DATA}/sf0.001/{t}.parquet", columns=["value"])
                .column(0).to_pylist() if v]
    rng = random.Random(5)
    cases = []
    for _ in range(4000):
        v = rng.choice(payloads)
        i = rng.randrange(len(v))
        k = rng.random()
        if k < 0.25:
            d = v[:i]
        elif k < 0.5:
            d = v[:i] + bytes([rng.randrange(256)]) + v[i + 1:]
        elif k < 0.7:
            d = v[:i] + bytes([rng.choice(b'{}[]",: \n\\0eE.-+\'')]) + v[i:]
        elif k < 0.8:
            d = v.replace(b'"', b"'", 2)
        elif k < 0.9:
            d = v + bytes([rng.choice(b" \n\t}x]0")])
        else:
            d = v.replace(b':"', b":NaN,\"x\":\"", 1)
        cases.append((d,))
    df = spark.createDataFrame(cases, "value binary")
    text = utf8_text(F.col("value"))
    got = df.select("value", reject_reason(F.col("value"), text, parse_payload(F.col("value"), [])).alias("r"))
    for r in got.collect():
        assert r.r == brute.json_reason(bytes(r.value)), bytes(r.value)
