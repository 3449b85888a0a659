"""Jobs that watch whether the log is complete: silences, missing volume, trail files, and its archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdclens.functions.time import DEFAULT_ZONE, HOUR, local_time, zone_has_fixed_offset
from cdclens.operators.changes import accepted, decode_records
from cdclens.operators.protobuf import decode
from cdclens.session import job_dir
from cdclens.sinks.archive import add_to_archive, read_archive
from cdclens.sources.log import CHANGE_LOG, CHECKPOINT_LOG, ENVELOPE_SCHEMA, MESSAGE_ID, read_table
from cdclens.sources.scans import distinct_messages

REPORT_START_MS = 1579017600000


def change_log_archive(spark: SparkSession, tables: str, root: str | None = None,
                       zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add the change log to the archive at ``root`` (by default a new one in
    the shared folder) and return what the archive holds."""
    root = root or job_dir(spark, "change_log_archive")
    add_to_archive(read_table(spark, tables, CHANGE_LOG), root, zone)
    return read_archive(spark, root).select("topic", "day", *[c for c in ENVELOPE_SCHEMA.names if c != "topic"])


def silences(log: DataFrame, start_ms: int = REPORT_START_MS, silence_minutes: float = 60) -> DataFrame:
    """Stretches of at least ``silence_minutes`` in which a topic partition received nothing.

    The time from ``start_ms`` to the log's greatest timestamp is looked at.
    It is cut into blocks no longer than a silence, so a silence can only lie
    between the last message of one block and the first of the next one that has
    any.  A partition's messages are thus never sorted: a window holds two times
    per block.
    """
    if silence_minutes <= 0:
        raise ValueError("a silence must have a length")
    start_us, size = start_ms * 1000, int(silence_minutes * 60_000_000)
    # Earlier messages count as one at the very start, which cuts nothing off.
    at = F.greatest(F.unix_micros("timestamp"), F.lit(start_us))
    blocks = (log.select("topic", "partition", at.alias("at"))
              .groupBy("topic", "partition", F.expr(f"(at - {start_us}) div {size}").alias("block"))
              .agg(F.min("at").alias("first"), F.max("at").alias("last")))
    end = log.agg(F.unix_micros(F.max("timestamp")).alias("end"))
    own = Window.partitionBy("topic", "partition").orderBy("block")
    neighbours = blocks.select("*", F.lag("last").over(own).alias("before"), F.lead("first").over(own).alias("after"))
    gaps = F.array(
        F.struct(F.coalesce("before", F.lit(start_us)).alias("a"), F.col("first").alias("b"), F.lit(False).alias("ongoing")),
        F.when(F.col("after").isNull(), F.struct(F.col("last").alias("a"), F.col("end").alias("b"), F.lit(True).alias("ongoing"))))
    found = neighbours.crossJoin(F.broadcast(end)).select("topic", "partition", F.explode(gaps).alias("gap"))
    length = F.col("gap.b") - F.col("gap.a")
    return found.where(length >= size).select(
        "topic", "partition", F.timestamp_micros("gap.a").alias("silent_from"), F.timestamp_micros("gap.b").alias("silent_to"),
        F.expr("(gap.b - gap.a) div 1000").alias("silent_ms"), "gap.ongoing")


def feed_silence_report(spark: SparkSession, tables: str, start_ms: int = REPORT_START_MS,
                        silence_minutes: float = 60) -> DataFrame:
    """When topic partitions received nothing, silences that still last included."""
    return silences(read_table(spark, tables, CHANGE_LOG).select("topic", "partition", "timestamp"), start_ms, silence_minutes)


def volume_drops(log: DataFrame, start_ms: int = REPORT_START_MS, days: int = 7, ratio: float = 0.5,
                 zone: str = DEFAULT_ZONE) -> DataFrame:
    """Hours in which a topic brought less than ``ratio`` of its usual messages.

    Usual is the median of the same clock hour on the ``days`` days before, empty
    hours included.  Only hours that lie wholly between ``start_ms`` and the log's
    greatest timestamp count.  After counting, a topic has one row per hour.
    """
    if days < 1 or not 0 < ratio <= 1:
        raise ValueError("days must be at least 1 and ratio above 0 and at most 1")
    if not zone_has_fixed_offset(zone):
        raise ValueError(f"{zone} has daylight saving; clock hours of different days need a fixed offset")
    hour = F.date_trunc("hour", local_time(F.col("timestamp"), zone))
    counts = (distinct_messages(log.select(*MESSAGE_ID, "timestamp"))
              .groupBy("topic", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n")))
    one_hour = F.expr("INTERVAL 1 HOUR")
    start = local_time(F.timestamp_millis(F.lit(start_ms)), zone)
    first = F.date_trunc("hour", start)
    first = F.when(first < start, first + one_hour).otherwise(first)
    last = F.date_trunc("hour", local_time(F.col("end"), zone)) - one_hour
    # The topics with their hours, busy or not, come from the counts; the range is empty if the log ends too early.
    span = log.agg(F.max("timestamp").alias("end")).select(first.alias("first"), last.alias("last"))
    hours = (counts.select("topic").distinct().crossJoin(F.broadcast(span)).where(F.col("first") <= F.col("last"))
             .select("topic", F.explode(F.sequence("first", "last", one_hour)).alias("hour")))
    filled = hours.join(counts, ["topic", "hour"], "left").select("topic", "hour", F.coalesce("n", F.lit(0)).alias("msg_cnt"))
    before = Window.partitionBy("topic", F.hour("hour")).orderBy("hour").rowsBetween(-days, -1)
    earlier = filled.select("*", F.array_sort(F.collect_list("msg_cnt").over(before)).alias("earlier"))
    usual = (F.get("earlier", F.lit((days - 1) // 2)) + F.get("earlier", F.lit(days // 2))) / F.lit(2.0)
    judged = earlier.where(F.size("earlier") == days).select("topic", "hour", "msg_cnt", usual.alias("usual_cnt"))
    return (judged.where(F.col("msg_cnt") < F.lit(float(ratio)) * F.col("usual_cnt"))
            .select("topic", F.date_format("hour", HOUR).alias("hour"), "msg_cnt", "usual_cnt"))


def volume_drop_report(spark: SparkSession, tables: str, start_ms: int = REPORT_START_MS, days: int = 7,
                       ratio: float = 0.5, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Hours with far fewer change messages of a topic than usual at that time of day."""
    return volume_drops(read_table(spark, tables, CHANGE_LOG), start_ms, days, ratio, zone)


def trail_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """What arrived of each extractor trail file, to compare with what the source wrote.

    Records of one place in a file are one record sent again.  ``final`` says
    that the extractor has moved on to a later file.  Counts and first and last
    records combine in every task, so a large file is no burden; the
    missing files are counted over one row per file.
    """
    changes = accepted(decode_records(read_table(spark, tables, CHANGE_LOG).select(*MESSAGE_ID, "value"), keep=MESSAGE_ID,
                                      fields=["source", "trail_seq", "trail_rba", "csn", "operation_time"]))
    record = F.struct("trail_rba", "topic", "partition", "offset", "csn", "operation_time")
    places = distinct_messages(changes).groupBy("source", "trail_seq", "trail_rba").agg(
        F.count(F.lit(1)).alias("n"), F.min(record).alias("first"), F.max(record).alias("last"))
    files = places.groupBy("source", "trail_seq").agg(
        F.count(F.lit(1)).alias("quantity"), F.sum("n").alias("message_cnt"),
        F.min("first").alias("first"), F.max("last").alias("last"))
    markers = accepted(decode(read_table(spark, tables, CHECKPOINT_LOG), "CheckPoint", fields=["source", "begin_trans_trail_seq"]))
    reached = markers.groupBy("source").agg(F.max("begin_trans_trail_seq").alias("reached"))
    previous = F.lag("trail_seq").over(Window.partitionBy("source").orderBy("trail_seq"))
    return files.join(reached, "source", "left").select(
        "source", "trail_seq", "quantity", "message_cnt",
        F.col("first.csn").alias("begin_csn"), F.col("last.csn").alias("end_csn"),
        F.col("first.operation_time").alias("begin_time"), F.col("last.operation_time").alias("end_time"),
        (F.col("trail_seq") - previous - 1).alias("missing_files"),
        F.coalesce(F.col("reached") > F.col("trail_seq"), F.lit(False)).alias("final"))
