"""Message counters over a log.

All counters count *messages*: distinct (topic, partition, offset).  Counting
is a two-stage aggregation: copies are removed by a shuffle hashed on the
whole message id (so a hot partition spreads over every reducer), then the
per-bucket counts are partial-aggregated map-side before a second, small
shuffle.  Running totals are window functions over *aggregated* rows, whose
number per key is bounded by the time span over the window size, not by the
data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdclens.functions.keys import cell_key, percent_text
from cdclens.functions.time import DAY, DEFAULT_ZONE, MINUTE, local_label, window_end
from cdclens.sources.log import MESSAGE_ID
from cdclens.sources.scans import distinct_messages

# Column family of every counter cell.
FAMILY = "F1"

# Offsets per block when a per-partition prefix is computed; a partition's
# rows are sorted a block at a time, so a hot partition never lands on one
# task whole.
PREFIX_BLOCK_OFFSETS = 1 << 20

_UNBOUNDED = Window.unboundedPreceding


def message_rows(log: DataFrame) -> DataFrame:
    """The distinct messages of a log, reduced to id and timestamp."""
    return distinct_messages(log.select(*MESSAGE_ID, "timestamp"))


def bucket_counts(msgs: DataFrame, pattern: str, bucket: str,
                  zone: str = DEFAULT_ZONE) -> DataFrame:
    """Messages per (topic, partition, local time label ``pattern``)."""
    return (msgs.select("topic", "partition",
                        local_label(F.col("timestamp"), pattern, zone).alias(bucket))
            .groupBy("topic", "partition", bucket)
            .agg(F.count(F.lit(1)).alias("msg_cnt")))


def with_counter_cell(df: DataFrame, bucket: str, qualifier: str,
                      count: str = "msg_cnt") -> DataFrame:
    """Add row_key ``topic-partition-bucket``, family, qualifier and value."""
    return df.select(
        cell_key(F.col("topic"), F.col("partition"), F.col(bucket)).alias("row_key"),
        *df.columns,
        F.lit(FAMILY).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        F.col(count).cast("string").alias("value"),
    )


def running_total(value: str, keys: list[str], order: str) -> Column:
    """Sum of ``value`` over this and all earlier ``order`` rows of ``keys``."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(_UNBOUNDED, Window.currentRow)
    return F.sum(value).over(w)


def window_counts(msgs: DataFrame, keys: list[str], minutes: int) -> DataFrame:
    """Messages per key and non-empty epoch-aligned window (``window_end``)."""
    return (msgs.select(*keys, window_end(F.col("timestamp"), minutes).alias("window_end"))
            .groupBy(*keys, "window_end")
            .agg(F.count(F.lit(1)).alias("window_cnt")))


def cumulative_window_counts(msgs: DataFrame, minutes: int = 2,
                             zone: str = DEFAULT_ZONE) -> DataFrame:
    """Never-reset running message total per (topic, partition) at the end of
    each non-empty window, labelled by the window end in local time."""
    keys = ["topic", "partition"]
    counts = window_counts(msgs, keys, minutes)
    return counts.select(
        *keys,
        local_label(F.col("window_end"), MINUTE, zone).alias("window_end_label"),
        "window_end",
        "window_cnt",
        running_total("window_cnt", keys, "window_end").alias("cum_cnt"),
    )


def intraday_curve(msgs: DataFrame, minutes: int = 2, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per (topic, partition, local day of each message) one point per
    non-empty window: the day's messages up to that window's end.

    The point is labelled by the window end, so a day's last point may read
    ``0000`` of the next day.
    """
    keys = ["topic", "partition", "day"]
    tagged = msgs.select("topic", "partition", "timestamp",
                         local_label(F.col("timestamp"), DAY, zone).alias("day"))
    counts = window_counts(tagged, keys, minutes)
    return counts.select(
        cell_key(F.col("topic"), F.col("partition"), F.col("day")).alias("row_key"),
        *keys,
        local_label(F.col("window_end"), MINUTE, zone).alias("point"),
        "window_end",
        running_total("window_cnt", keys, "window_end").alias("day_cnt"),
    )


def _bucket_window_totals(msgs: DataFrame, pattern: str, minutes: int, zone: str) -> DataFrame:
    """Per (local bucket, window): the bucket's running total over ALL topics
    and partitions and the row key of the window's last message, the greatest
    (timestamp, topic, partition, offset)."""
    tagged = msgs.select(
        *MESSAGE_ID, "timestamp",
        local_label(F.col("timestamp"), pattern, zone).alias("bucket"),
        window_end(F.col("timestamp"), minutes).alias("window_end"))
    # Per partition first (a hash aggregation over all messages), then per
    # window over at most one row per partition.  Offsets only order the
    # messages of one partition, which share a row key, so the partition's
    # greatest timestamp decides.
    per_partition = tagged.groupBy("bucket", "window_end", "topic", "partition").agg(
        F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("last_ts"))
    per_window = per_partition.groupBy("bucket", "window_end").agg(
        F.sum("n").alias("window_cnt"),
        F.max_by(F.struct("topic", "partition"),
                 F.struct("last_ts", "topic", "partition")).alias("last"))
    return per_window.select(
        "bucket", "window_end",
        cell_key(F.col("last.topic"), F.col("last.partition"), F.col("bucket")).alias("row_key"),
        running_total("window_cnt", ["bucket"], "window_end").alias("total"))


def bucket_totals(msgs: DataFrame, pattern: str, qualifier: str, minutes: int = 2,
                  zone: str = DEFAULT_ZONE) -> DataFrame:
    """The counter at the whole-log grain, as legacy counter tables hold it: after each
    window, the bucket's total over every topic and partition is written
    under the key of the window's last message; later writes replace earlier
    ones.  With one partition in total this equals the per-partition count."""
    totals = _bucket_window_totals(msgs, pattern, minutes, zone)
    return (totals.groupBy("row_key")
            .agg(F.max_by("total", "window_end").alias("msg_cnt"))
            .select("row_key", F.lit(FAMILY).alias("family"),
                    F.lit(qualifier).alias("qualifier"), "msg_cnt"))


def bucket_curve_totals(msgs: DataFrame, minutes: int = 2, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The intraday curve as literally computed: one point per (local day,
    window) holding the day's total over all partitions, under the key of the
    window's last message."""
    totals = _bucket_window_totals(msgs, DAY, minutes, zone)
    return totals.select("row_key",
                         local_label(F.col("window_end"), MINUTE, zone).alias("point"),
                         F.col("total").alias("day_cnt"))


def with_prior_max(rows: DataFrame, block_offsets: int = PREFIX_BLOCK_OFFSETS) -> DataFrame:
    """Distinct messages with ``prior_max``: the greatest timestamp among
    lower offsets of the same partition (null for a partition's first).

    The prefix maximum is computed in offset blocks: rows shuffle on
    (topic, partition, block) and each block is sorted on its own; the
    maxima of earlier blocks come from a small per-block table.  A hot
    partition therefore spreads over many tasks.
    """
    blk = F.col("offset") - F.pmod(F.col("offset"), F.lit(block_offsets))
    keyed = (rows.select(*MESSAGE_ID, "timestamp", blk.alias("_blk"))
             .repartition("topic", "partition", "_blk")
             .dropDuplicates(["topic", "partition", "_blk", "offset"]))
    within = Window.partitionBy("topic", "partition", "_blk").orderBy("offset") \
        .rowsBetween(_UNBOUNDED, -1)
    earlier = Window.partitionBy("topic", "partition").orderBy("_blk") \
        .rowsBetween(_UNBOUNDED, -1)
    # Copies cannot change a maximum, so the per-block maxima come straight
    # from the scan through a map-side partial aggregate, not from the
    # shuffled rows.
    carry = (rows.select("topic", "partition", "timestamp", blk.alias("_blk"))
             .groupBy("topic", "partition", "_blk")
             .agg(F.max("timestamp").alias("_bmax"))
             .select("topic", "partition", "_blk", F.max("_bmax").over(earlier).alias("_carry")))
    return (keyed.withColumn("_within", F.max("timestamp").over(within))
            .join(carry, ["topic", "partition", "_blk"], "left")
            .select(*MESSAGE_ID, "timestamp",
                    F.greatest("_within", "_carry").alias("prior_max")))


def late_flags(rows: DataFrame, minutes: int = 2, delay_ms: int = 0,
               block_offsets: int = PREFIX_BLOCK_OFFSETS) -> DataFrame:
    """Flag messages whose window had closed when they arrived, under a
    watermark that trails the greatest earlier timestamp of the partition by
    ``delay_ms``: late when window_end <= prior_max - delay."""
    flagged = with_prior_max(rows, block_offsets)
    wend = window_end(F.col("timestamp"), minutes)
    late = F.col("prior_max").isNotNull() & (
        F.unix_micros(wend) <= F.unix_micros(F.col("prior_max")) - F.lit(delay_ms * 1000))
    return flagged.select(*MESSAGE_ID, "timestamp", wend.alias("window_end"),
                          "prior_max", late.alias("is_late"))


def with_shares(counts: DataFrame, group: list[str], count: str = "msg_cnt") -> DataFrame:
    """Add the group total, each row's share of it and the share as text."""
    total = F.sum(count).over(Window.partitionBy(*group))
    out = counts.withColumn("day_total", total)
    share = F.when(F.col("day_total") != 0, F.col(count) / F.col("day_total"))
    return (out.withColumn("share", share.cast("double"))
            .withColumn("share_text", percent_text(F.col("share"))))
