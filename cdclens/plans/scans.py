"""Log scans as jobs: topic selection and consumer start positions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclens.functions.text import hex_text
from cdclens.functions.time import DEFAULT_ZONE, READABLE, local_label
from cdclens.sources.log import CHANGE_LOG, read_table
from cdclens.sources.scans import (
    ENVELOPE_NO_KEY,
    distinct_messages,
    offsets_table,
    seek_offsets,
    seek_timestamp,
    select_partition,
    select_pattern,
    select_topics,
    start_mode,
)

# Defaults of the scan jobs when no parameter is given.
DEFAULT_TOPICS = "ogg.ord.trade,dts-pay.payment"
DEFAULT_PATTERN = "ogg\\..*"
SEEK_START_MS = 1579017600000
DEFAULT_STARTS = (("ogg.ord.trade", 0, 0), ("ogg.ord.trade", 31, 0))


def _log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, CHANGE_LOG)


def topic_list_scan(spark: SparkSession, tables: str, topics: str = DEFAULT_TOPICS) -> DataFrame:
    """Messages of one topic or a comma-separated list of topics."""
    return distinct_messages(select_topics(_log(spark, tables), topics).select(*ENVELOPE_NO_KEY))


def topic_pattern_scan(spark: SparkSession, tables: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Messages of every topic whose whole name matches ``pattern``."""
    return distinct_messages(select_pattern(_log(spark, tables), pattern).select(*ENVELOPE_NO_KEY))


def offset_start_mode(spark: SparkSession, tables: str, mode: str = "earliest") -> DataFrame:
    """Messages from the earliest offset, or from after the latest one
    present at start (nothing, on a log that does not grow)."""
    return distinct_messages(start_mode(_log(spark, tables).select(*ENVELOPE_NO_KEY), mode))


def timestamp_seek_scan(spark: SparkSession, tables: str, start_ms: int = SEEK_START_MS) -> DataFrame:
    """Messages from each partition's first offset at or after ``start_ms``."""
    return distinct_messages(seek_timestamp(_log(spark, tables).select(*ENVELOPE_NO_KEY), start_ms))


def specific_offset_scan(spark: SparkSession, tables: str,
                         starts: Iterable[tuple[str, int, int]] = DEFAULT_STARTS,
                         default_start: str = "earliest") -> DataFrame:
    """Messages from given inclusive offsets of listed partitions, and from
    ``default_start`` elsewhere (resuming from committed positions)."""
    positions = offsets_table(spark, starts)
    return distinct_messages(seek_offsets(_log(spark, tables).select(*ENVELOPE_NO_KEY),
                                          positions, default_start))


def single_partition_read(spark: SparkSession, tables: str, topic: str = "ogg.ord.trade",
                          partition: int = 31, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One topic partition with local time text and the payload in hex."""
    msgs = distinct_messages(select_partition(_log(spark, tables), topic, partition)
                             .select("topic", "partition", "offset", "timestamp", "value"))
    time_text = local_label(F.col("timestamp"), READABLE, zone)
    value_hex = hex_text(F.col("value"))
    line = F.concat(F.lit("topic = "), F.col("topic"),
                    F.lit(",partition = "), F.col("partition").cast("string"),
                    F.lit(", offset = "), F.col("offset").cast("string"),
                    F.lit(", time = "), time_text,
                    F.lit(", value = "), F.coalesce(value_hex, F.lit("null")))
    return msgs.select("topic", "partition", "offset", time_text.alias("time"),
                       value_hex.alias("value_hex"), line.alias("line"))


TOPIC_LIST_SCAN_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM change_log
WHERE topic IN ('ogg.ord.trade', 'dts-pay.payment')
"""

TOPIC_PATTERN_SCAN_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM change_log
WHERE regexp_full_match(topic, 'ogg\\..*')
"""

OFFSET_START_MODE_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM change_log
"""

TIMESTAMP_SEEK_SCAN_SQL = """
WITH s AS (SELECT topic, "partition", min("offset") AS s FROM change_log
           WHERE epoch_ms("timestamp") >= 1579017600000 GROUP BY ALL)
SELECT DISTINCT l.topic, l."partition", l."offset", l."timestamp", l.value
FROM change_log l JOIN s ON l.topic = s.topic AND l."partition" = s."partition" AND l."offset" >= s.s
"""

SPECIFIC_OFFSET_SCAN_SQL = """
WITH s(topic, "partition", s) AS (VALUES ('ogg.ord.trade', 0, 0), ('ogg.ord.trade', 31, 0))
SELECT DISTINCT l.topic, l."partition", l."offset", l."timestamp", l.value
FROM change_log l LEFT JOIN s ON l.topic = s.topic AND l."partition" = s."partition"
WHERE s.s IS NULL OR l."offset" >= s.s
"""

SINGLE_PARTITION_READ_SQL = """
SELECT DISTINCT topic, "partition", "offset",
       strftime(make_timestamp(epoch_us("timestamp") + 28800000000), '%Y-%m-%d %H:%M:%S') AS time,
       lower(hex(value)) AS value_hex,
       'topic = ' || topic || ',partition = ' || "partition" || ', offset = ' || "offset" ||
       ', time = ' || strftime(make_timestamp(epoch_us("timestamp") + 28800000000), '%Y-%m-%d %H:%M:%S') ||
       ', value = ' || coalesce(lower(hex(value)), 'null') AS line
FROM change_log WHERE topic = 'ogg.ord.trade' AND "partition" = 31
"""
