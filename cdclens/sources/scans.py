"""Scans of a log table: topic selection and start positions.

These mirror a Kafka consumer's subscription and start options on exported
log tables.  On a live topic the same choices are Kafka source options (see
``kafka_options``); on files, selections become filters that Parquet pushes
down and start positions become a join with a small per-partition table.
"""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdclens.sources.log import MESSAGE_ID

ENVELOPE_NO_KEY = ["topic", "partition", "offset", "timestamp", "value"]
PARTITION_ID = ["topic", "partition"]


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per message: drop at-least-once copies.

    A message is a (topic, partition, offset) and its copies are identical
    rows, so removing equal rows removes exactly the copies.  Grouping on the
    whole row keeps this a hash aggregation even with binary payloads (a
    ``first(value)`` buffer would force a sort), and hashing on the message
    id spreads a hot partition over all reducers.  ``log`` must hold the
    message id and only columns derived from the message.
    """
    missing = set(MESSAGE_ID) - set(log.columns)
    if missing:
        raise ValueError(f"message rows need {sorted(missing)}")
    return log.distinct()


def topic_names(topics: str | Iterable[str]) -> list[str]:
    """Names from a comma-separated list; empty items are ignored, names are
    kept exactly (no trimming, case-sensitive)."""
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    return [n for n in names if n != ""]


def select_topics(log: DataFrame, topics: str | Iterable[str]) -> DataFrame:
    """Messages of the listed topics (an IN filter pushed to the scan)."""
    names = topic_names(topics)
    if not names:
        return log.where(F.lit(False))
    return log.where(F.col("topic").isin(names))


def select_pattern(log: DataFrame, pattern: str) -> DataFrame:
    """Messages of topics whose whole name matches a Java regular expression."""
    return log.where(F.col("topic").rlike(f"^(?:{pattern})\\z"))


def select_partition(log: DataFrame, topic: str, partition: int) -> DataFrame:
    """Messages of one topic partition (pushed down as two equality filters)."""
    return log.where((F.col("topic") == topic) & (F.col("partition") == partition))


def start_positions_at_end(log: DataFrame) -> DataFrame:
    """Per partition, the offset after its greatest offset present now."""
    return log.groupBy(*PARTITION_ID).agg((F.max("offset") + 1).alias("start_offset"))


def start_positions_by_timestamp(log: DataFrame, start_ms: int) -> DataFrame:
    """Per partition, the lowest offset whose timestamp is at or after
    ``start_ms``; partitions without one have no row."""
    return (log.where(F.col("timestamp") >= F.timestamp_millis(F.lit(start_ms)))
            .groupBy(*PARTITION_ID).agg(F.min("offset").alias("start_offset")))


def seek_positions(log: DataFrame, start_ms: int, ends: DataFrame | None = None) -> DataFrame:
    """Per partition present when reading begins, the offset to start at.

    That is its first offset, up to its end, whose timestamp is at or after
    ``start_ms``, or just after its end if there is none.  ``ends`` has the
    greatest offset (``end_offset``) of each partition; without it, the log as
    it is now decides.
    """
    check_start(start_ms)
    at_or_after = F.col("timestamp") >= F.timestamp_millis(F.lit(start_ms))
    first = F.min(F.when(at_or_after, F.col("offset")))
    if ends is None:
        return log.groupBy(*PARTITION_ID).agg(F.coalesce(first, F.max("offset") + 1).alias("start_offset"))
    known = log.join(ends, PARTITION_ID).where(F.col("offset") <= F.col("end_offset"))
    return (ends.join(known.groupBy(*PARTITION_ID).agg(first.alias("first")), PARTITION_ID, "left")
            .select(*PARTITION_ID, F.coalesce("first", F.col("end_offset") + 1).alias("start_offset")))


def check_start(start_ms: int, now_ms: int | None = None) -> None:
    """Raise for a start time before the epoch or in the future."""
    now_ms = int(time.time() * 1000) if now_ms is None else now_ms
    if not 0 <= start_ms <= now_ms:
        raise ValueError(f"start timestamp {start_ms} must lie between 0 and now")


def read_from(log: DataFrame, starts: DataFrame, default: str | None = None) -> DataFrame:
    """Rows at or after each partition's ``start_offset``.

    Partitions missing from ``starts`` are read from the beginning when
    ``default`` is ``earliest`` and skipped otherwise.  ``starts`` has one row
    per partition, so Spark broadcasts it once it has measured its size.
    """
    if default == "earliest":
        joined = log.join(starts, PARTITION_ID, "left")
        keep = F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    else:
        joined = log.join(starts, PARTITION_ID)
        keep = F.col("offset") >= F.col("start_offset")
    return joined.where(keep).drop("start_offset")


def seek_timestamp(log: DataFrame, start_ms: int, now_ms: int | None = None) -> DataFrame:
    """Start each partition at its first offset with timestamp >= start_ms.

    This is a seek, not a time filter: later offsets with older timestamps
    are still read.  A partition with no such offset gives nothing.
    """
    check_start(start_ms, now_ms)
    return read_from(log, start_positions_by_timestamp(log, start_ms))


def start_mode(log: DataFrame, mode: str) -> DataFrame:
    """Read from the earliest offset, or from after the latest present now."""
    if mode == "earliest":
        return log
    if mode == "latest":
        return read_from(log, start_positions_at_end(log))
    raise ValueError(f"unknown start mode {mode!r}")


def offsets_table(spark: SparkSession, starts: Iterable[tuple[str, int, int]]) -> DataFrame:
    """A (topic, partition, start_offset) table from explicit positions."""
    schema = T.StructType([
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("start_offset", T.LongType(), False),
    ])
    return spark.createDataFrame([(t, int(p), int(o)) for t, p, o in starts], schema)


def seek_offsets(log: DataFrame, starts: DataFrame, default: str = "earliest") -> DataFrame:
    """Start listed partitions at given inclusive offsets and the others at
    ``default`` (``earliest`` or ``latest``).  Listed partitions absent from
    the log are ignored."""
    if default not in ("earliest", "latest"):
        raise ValueError(f"unknown default start {default!r}")
    return read_from(log, starts, default)
