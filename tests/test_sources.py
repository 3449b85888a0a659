"""Source options and readers."""

from __future__ import annotations

import json

import pytest

from cdclens.sources.log import ENVELOPE_SCHEMA, kafka_options, read_table


def test_kafka_subscriptions():
    assert kafka_options("b:9092", topics="a,,b")["subscribe"] == "a,b"
    assert kafka_options("b:9092", pattern="ogg\\..*")["subscribePattern"] == "ogg\\..*"
    opts = kafka_options("b:9092", assign={"t": [3, 1]})
    assert json.loads(opts["assign"]) == {"t": [1, 3]}
    with pytest.raises(ValueError):
        kafka_options("b:9092", topics="a", pattern="b")


def test_kafka_start_positions():
    opts = kafka_options("b:9092", topics="t", starting_timestamp_ms=1579017600000)
    assert opts["startingTimestamp"] == "1579017600000"
    assert opts["startingOffsetsByTimestampStrategy"] == "latest"
    opts = kafka_options("b:9092", assign={"t": [0, 1]}, starting_offsets={("t", 0): 42},
                         starting="latest")
    assert json.loads(opts["startingOffsets"]) == {"t": {"0": 42, "1": -1}}
    with pytest.raises(ValueError, match="assign"):
        kafka_options("b:9092", topics="t", starting_offsets={("t", 0): 42})
    opts = kafka_options("b:9092", topics="t", starting="earliest",
                         security={"kafka.security.protocol": "SSL"})
    assert opts["startingOffsets"] == "earliest" and opts["kafka.security.protocol"] == "SSL"


def test_envelope_is_read_with_a_fixed_schema(spark, tables):
    schema = read_table(spark, tables, "change_log").schema
    assert [(f.name, f.dataType) for f in schema] == [(f.name, f.dataType) for f in ENVELOPE_SCHEMA]
