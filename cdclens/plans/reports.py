"""Operational reports over the logs: watermark tuning, partition skew and
extraction latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdclens.functions.text import utf8_text
from cdclens.functions.time import DASHED_DAY, DAY, DEFAULT_ZONE, local_label
from cdclens.functions.time import window_end as window_end_of
from cdclens.operators.counters import with_prior_max
from cdclens.operators.json_messages import keep_rows, parse_payload, reject_reason
from cdclens.sources.log import CHANGE_LOG, MESSAGE_ID, TABLE_CHANGE_LOG, read_table
from cdclens.sources.scans import distinct_messages

# Watermark delays compared by the sweep: none, a minute, ten minutes, an
# hour, a day, a week.
SWEEP_DELAYS_MS = (0, 60_000, 600_000, 3_600_000, 86_400_000, 604_800_000)

# Relative rank error of the latency percentiles (a bounded sketch per group).
PERCENTILE_ACCURACY = 10_000


def watermark_delay_sweep(spark: SparkSession, tables: str,
                          delays_ms: Sequence[int] = SWEEP_DELAYS_MS,
                          window_minutes: int = 2) -> DataFrame:
    """For each watermark delay, how many distinct messages an event-time
    counter with that delay would drop as late (window end at or before the
    partition's greatest earlier timestamp minus the delay).

    The per-partition prefix maximum is computed once; every delay is one
    conditional count of the same global aggregation, which combines
    map-side into one row.
    """
    flagged = with_prior_max(read_table(spark, tables, CHANGE_LOG).select(*MESSAGE_ID, "timestamp"))
    wend = F.unix_micros(window_end_of(F.col("timestamp"), window_minutes))
    prior = F.unix_micros(F.col("prior_max"))
    counts = flagged.agg(
        F.count(F.lit(1)).alias("msg_cnt"),
        *[F.count(F.when(prior.isNotNull() & (wend <= prior - F.lit(d * 1000)), 1)).alias(f"d{i}")
          for i, d in enumerate(delays_ms)])
    per_delay = F.explode(F.array(*[
        F.struct(F.lit(int(d)).alias("delay_ms"), F.col(f"d{i}").alias("late_cnt"))
        for i, d in enumerate(delays_ms)])).alias("x")
    return counts.select("msg_cnt", per_delay).select(
        "x.delay_ms", "msg_cnt", "x.late_cnt",
        (F.col("x.late_cnt") / F.col("msg_cnt")).cast("double").alias("late_share"))


def partition_skew_report(spark: SparkSession, tables: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per topic partition and local day: messages and payload bytes, the
    partition's share of the topic's day, and its skew against an even split
    over the partitions that had messages (1.0 is even; 3.0 is three times
    its fair share).  Sizes shuffles and flags hot partitions."""
    msgs = distinct_messages(read_table(spark, tables, CHANGE_LOG).select(
        *MESSAGE_ID, "timestamp", F.coalesce(F.length("value"), F.lit(0)).alias("bytes")))
    per = (msgs.groupBy("topic", "partition", local_label(F.col("timestamp"), DAY, zone).alias("day"))
           .agg(F.count(F.lit(1)).alias("msg_cnt"), F.sum("bytes").alias("payload_bytes")))
    topic_day = Window.partitionBy("topic", "day")
    out = (per.withColumn("topic_day_msgs", F.sum("msg_cnt").over(topic_day))
           .withColumn("partitions", F.count(F.lit(1)).over(topic_day)))
    share = F.col("msg_cnt") / F.col("topic_day_msgs")
    return out.select("topic", "partition", "day", "msg_cnt", "payload_bytes", "topic_day_msgs",
                      "partitions", share.cast("double").alias("share"),
                      (share * F.col("partitions")).cast("double").alias("skew"))


def table_change_latency(spark: SparkSession, tables: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per local day and source table: readable change messages, how many
    carry a parseable ``OP_TS`` (the source commit time, local text), and the
    50th and 95th percentile and maximum of append time minus commit time in
    milliseconds.  Percentiles come from a bounded sketch per group, so a hot
    table costs no more memory than a quiet one."""
    log = read_table(spark, tables, TABLE_CHANGE_LOG)
    j = parse_payload(F.col("value"), ["TABLE_NAME", "OP_TS"])
    rows = distinct_messages(log.select(
        *MESSAGE_ID, "timestamp", j["TABLE_NAME"].alias("table_name"), j["OP_TS"].alias("op_ts"),
        reject_reason(F.col("value"), utf8_text(F.col("value")), j).alias("reject_reason")))
    readable = keep_rows(rows, F.col("reject_reason").isNull())
    wall = F.col("op_ts").try_cast("timestamp_ntz")
    committed = F.convert_timezone(F.lit(zone), F.current_timezone(), wall).cast("timestamp")
    latency = (F.unix_micros("timestamp") - F.unix_micros(committed)) / 1000
    timed = readable.select(
        local_label(F.col("timestamp"), DASHED_DAY, zone).alias("day"),
        F.coalesce("table_name", F.lit("null")).alias("table_name"),
        F.when(wall.isNotNull(), latency).alias("latency_ms"))
    return (timed.groupBy("day", "table_name")
            .agg(F.count(F.lit(1)).alias("msg_cnt"),
                 F.count("latency_ms").alias("timed_cnt"),
                 F.percentile_approx("latency_ms", 0.5, PERCENTILE_ACCURACY).alias("p50_ms"),
                 F.percentile_approx("latency_ms", 0.95, PERCENTILE_ACCURACY).alias("p95_ms"),
                 F.max("latency_ms").alias("max_ms")))


def extractor_lag_by_day(spark: SparkSession, tables: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per extractor source and local day of append: decoded progress
    markers, how many carry a parseable marker time, and the approximate
    median, 95th percentile and maximum of append time minus marker time in
    milliseconds: how far each extractor trails, day by day."""
    from cdclens.plans.decoding import extractor_checkpoint_decode

    marks = extractor_checkpoint_decode(spark, tables)
    wall = F.col("checkpoint_time").try_cast("timestamp_ntz")
    marked = F.convert_timezone(F.lit(zone), F.current_timezone(), wall).cast("timestamp")
    lag = F.when(wall.isNotNull(), (F.unix_micros("timestamp") - F.unix_micros(marked)) / 1000)
    rows = marks.select("extract", "source",
                        local_label(F.col("timestamp"), DASHED_DAY, zone).alias("day"),
                        lag.alias("lag_ms"))
    return (rows.groupBy("extract", "source", "day")
            .agg(F.count(F.lit(1)).alias("marker_cnt"),
                 F.count("lag_ms").alias("timed_cnt"),
                 F.percentile_approx("lag_ms", 0.5, PERCENTILE_ACCURACY).alias("p50_ms"),
                 F.percentile_approx("lag_ms", 0.95, PERCENTILE_ACCURACY).alias("p95_ms"),
                 F.max("lag_ms").alias("max_ms")))


def column_change_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per source table and column (by index, with its greatest name): how
    often the column appears in decoded changes, is set from absent or null
    to a value, is updated to a different value, keeps its value, or is
    cleared to null.  Shows which columns actually churn."""
    from cdclens.plans.decoding import column_image_rows

    images = column_image_rows(spark, tables)
    old, new = F.col("old_state"), F.col("new_state")
    both = (old == "value") & (new == "value")
    return (images.groupBy("table_name", "col_index")
            .agg(F.max("col_name").alias("col_name"),
                 F.count(F.lit(1)).alias("image_cnt"),
                 F.count(F.when(F.col("is_key"), 1)).alias("key_cnt"),
                 F.count(F.when((old != "value") & (new == "value"), 1)).alias("set_cnt"),
                 F.count(F.when(both & (F.col("old_value") != F.col("new_value")), 1)).alias("changed_cnt"),
                 F.count(F.when(both & (F.col("old_value") == F.col("new_value")), 1)).alias("unchanged_cnt"),
                 F.count(F.when(new == "null", 1)).alias("cleared_cnt")))
