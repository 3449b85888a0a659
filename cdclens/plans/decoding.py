"""Batch jobs decoding protobuf payloads: change records, keys, checkpoints.

Decoding runs in Python workers over Arrow batches.  Jobs that need all
decoded rows remove copies *before* decoding (the shuffle carries raw
bytes, once); jobs that keep few rows decode and select first, and remove
copies among those; jobs that only count decode *first* into a few narrow
columns so that no payload crosses a shuffle at all.  Topic and partition filters run
before decoding so they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclens.functions.keys import INSERT_CODE, op_label
from cdclens.functions.time import DASHED_DAY, DEFAULT_ZONE, local_label
from cdclens.operators import protobuf
from cdclens.operators.changes import (
    ENVELOPE,
    RECORD_COLUMNS,
    accepted,
    column_images,
    decode_records,
    rejected,
)
from cdclens.sources.log import CHANGE_LOG, CHECKPOINT_LOG, MESSAGE_ID, read_table
from cdclens.sinks.outputs import write_current
from cdclens.sources.scans import distinct_messages, select_partition

# Defaults of the inserted-orders counter: the order table's topic partition.
ORDER_TOPIC = "ogg.ord.trade"
ORDER_PARTITION = 31

# Labels of the extractor kinds and message-key value formats.
EXTRACT_LABELS = {1: "OGG", 2: "DTS"}
VALUE_FORMAT_LABELS = {1: "json", 2: "protobuf", 3: "ue"}


def _label(code: str, labels: dict[int, str]):
    expr = None
    for k, v in labels.items():
        expr = F.when(F.col(code) == k, v) if expr is None else expr.when(F.col(code) == k, v)
    return expr


def _changes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, CHANGE_LOG)


def change_record_decode(spark: SparkSession, tables: str,
                         quarantine: str | None = None) -> DataFrame:
    """Decode every distinct change message into a typed row; undecodable
    messages go to ``change_decode_rejects`` (written to ``quarantine`` as a
    new version when given)."""
    if quarantine:
        write_current(change_decode_rejects(spark, tables), quarantine)
    msgs = distinct_messages(_changes(spark, tables).select(*ENVELOPE, "value"))
    return accepted(decode_records(msgs)).select(*ENVELOPE, *RECORD_COLUMNS)


def change_decode_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """The distinct change messages that cannot be decoded, with the reason
    (``null_payload``, ``malformed`` or ``invalid_utf8``) and the raw bytes,
    for a quarantine table."""
    decoded = decode_records(_changes(spark, tables).select(*ENVELOPE, "value"), fields=[],
                             keep=[*ENVELOPE, "value"])
    return distinct_messages(rejected(decoded).select(
        *ENVELOPE, F.col("reject_reason").alias("reason"), "value"))


def column_image_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One row per changed column with before and after images."""
    msgs = distinct_messages(_changes(spark, tables).select(*ENVELOPE, "value"))
    records = accepted(decode_records(
        msgs, fields=["table_name", "operation_type", "key_column", "column"]))
    return column_images(records)


def insert_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded insert records (operation 5) of every change topic."""
    records = accepted(decode_records(
        _changes(spark, tables).select(*ENVELOPE, "value"),
        fields=["operation_type", "table_name", "source", "csn", "operation_time",
                "key_column", "column"]))
    return distinct_messages(records.where(F.col("operation_type") == INSERT_CODE).select(
        *ENVELOPE, "table_name", "source", "csn", "operation_time", "key_column", "column"))


def _decoded_narrow(log: DataFrame, fields: list[str]) -> DataFrame:
    """Decode before removing copies, keeping only narrow columns, then keep
    one row per message with its number of copies."""
    decoded = decode_records(log.select(*ENVELOPE, "value"), fields=fields)
    # Copies decode to equal rows, so grouping on the whole row keeps one per
    # message as a hash aggregation.
    return (decoded.groupBy(*MESSAGE_ID, "timestamp", "reject_reason", *fields)
            .agg(F.count(F.lit(1)).alias("copies")))


def operation_label_counts(spark: SparkSession, tables: str,
                           zone: str = DEFAULT_ZONE) -> DataFrame:
    """Decoded change records per source table, local day and operation
    label (5 is ``I``, every other code ``O``)."""
    msgs = _decoded_narrow(_changes(spark, tables), ["operation_type", "table_name"])
    return (msgs.where(F.col("reject_reason").isNull())
            .groupBy("table_name",
                     local_label(F.col("timestamp"), DASHED_DAY, zone).alias("day"),
                     op_label(F.col("operation_type")).alias("op_label"))
            .agg(F.count(F.lit(1)).alias("rec_cnt")))


def inserted_order_counts(log: DataFrame, topic: str, partition: int,
                          zone: str = DEFAULT_ZONE) -> DataFrame:
    """Inserted rows per (topic, local day) of one topic partition."""
    part = select_partition(log, topic, partition)
    msgs = _decoded_narrow(part, ["operation_type"])
    return (msgs.where(F.col("reject_reason").isNull()
                       & (F.col("operation_type") == INSERT_CODE))
            .groupBy("topic", local_label(F.col("timestamp"), DASHED_DAY, zone).alias("day"))
            .agg(F.count(F.lit(1)).alias("insert_cnt")))


def daily_inserted_orders(spark: SparkSession, tables: str, topic: str = ORDER_TOPIC,
                          partition: int = ORDER_PARTITION, zone: str = DEFAULT_ZONE,
                          quarantine: str | None = None) -> DataFrame:
    """Inserted rows per topic and local day on one topic partition; the
    partition filter runs at the scan, before any payload is decoded.
    Undecodable payloads of the partition, with envelope and reason, are
    written to ``quarantine`` when given."""
    if quarantine:
        part = select_partition(_changes(spark, tables), topic, partition)
        decoded = decode_records(distinct_messages(part.select(*ENVELOPE, "value")), fields=[],
                                 keep=[*ENVELOPE, "value"])
        write_current(rejected(decoded), quarantine)
    return inserted_order_counts(_changes(spark, tables), topic, partition, zone)


def month_retention_counters(spark: SparkSession, tables: str, as_of: str | None = None,
                             topic: str = ORDER_TOPIC, partition: int = ORDER_PARTITION,
                             zone: str = DEFAULT_ZONE) -> DataFrame:
    """Inserted-order day counters of the last calendar month up to
    ``as_of`` (default: the latest counted day).  A month back from a day the
    earlier month lacks clamps to its last day (31 March gives 29 February)."""
    counts = daily_inserted_orders(spark, tables, topic, partition, zone)
    return retain_last_month(counts, as_of)


def retain_last_month(counts: DataFrame, as_of: str | None = None) -> DataFrame:
    """Rows whose ``day`` (yyyy-MM-dd) lies in (as_of - 1 month, as_of];
    ``as_of`` defaults to the greatest day present."""
    day = F.to_date("day")
    if as_of:
        kept = counts.withColumn("_as_of", F.to_date(F.lit(as_of)))
    else:
        kept = counts.crossJoin(F.broadcast(counts.agg(F.max(day).alias("_as_of"))))
    return (kept.where((day > F.add_months(F.col("_as_of"), -1)) & (day <= F.col("_as_of")))
            .drop("_as_of"))


def decode_health_report(spark: SparkSession, tables: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per change topic and local day: messages, decoded, rejects by reason,
    inserts and copies.  decoded + rejects = messages."""
    msgs = _decoded_narrow(_changes(spark, tables), ["operation_type"])
    reason = F.col("reject_reason")
    return (msgs.groupBy("topic", local_label(F.col("timestamp"), DASHED_DAY, zone).alias("day"))
            .agg(F.count(F.lit(1)).alias("msg_cnt"),
                 F.count(F.when(reason.isNull(), 1)).alias("decoded_cnt"),
                 F.count(F.when(reason == protobuf.NULL_PAYLOAD, 1)).alias("null_cnt"),
                 F.count(F.when(reason == protobuf.MALFORMED, 1)).alias("malformed_cnt"),
                 F.count(F.when(reason == protobuf.INVALID_UTF8, 1)).alias("invalid_utf8_cnt"),
                 F.count(F.when(reason.isNull() & (F.col("operation_type") == INSERT_CODE), 1))
                 .alias("insert_cnt"),
                 F.sum(F.col("copies") - 1).alias("dup_rows")))


def message_key_decode(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Decode the protobuf message keys; null keys give no row and
    undecodable keys are left out (``message_key_rejects``, written to
    ``quarantine`` when given)."""
    if quarantine:
        write_current(message_key_rejects(spark, tables), quarantine)
    msgs = distinct_messages(_changes(spark, tables).select(*MESSAGE_ID, "key")
                             .where(F.col("key").isNotNull()))
    decoded = accepted(protobuf.decode(msgs, "Key", "key", MESSAGE_ID))
    return decoded.select(*MESSAGE_ID, "value_format",
                          _label("value_format", VALUE_FORMAT_LABELS).alias("value_format_label"),
                          "source", "version", "trail_seq", "trail_rba", "csn", "operation_time")


def message_key_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Non-null message keys that cannot be decoded, with the reason."""
    msgs = _changes(spark, tables).select(*MESSAGE_ID, "key").where(F.col("key").isNotNull())
    return distinct_messages(rejected(
        protobuf.decode(msgs, "Key", "key", [*MESSAGE_ID, "key"], fields=[])))


def _checkpoints(spark: SparkSession, tables: str) -> DataFrame:
    msgs = distinct_messages(read_table(spark, tables, CHECKPOINT_LOG).select(*ENVELOPE, "value"))
    return protobuf.decode(msgs, "CheckPoint", "value", ENVELOPE)


def extractor_checkpoint_decode(spark: SparkSession, tables: str,
                                quarantine: str | None = None) -> DataFrame:
    """Decode the extractor progress markers; undecodable ones are left out
    (written to ``quarantine`` when given)."""
    if quarantine:
        write_current(extractor_checkpoint_rejects(spark, tables), quarantine)
    return accepted(_checkpoints(spark, tables)).select(
        *ENVELOPE, "extract", _label("extract", EXTRACT_LABELS).alias("extract_label"),
        "source", "begin_trans_trail_seq", "begin_trans_trail_rba", "checkpoint_time")


def extractor_checkpoint_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Progress markers that cannot be decoded, with the reason and payload."""
    msgs = read_table(spark, tables, CHECKPOINT_LOG).select(*ENVELOPE, "value")
    return distinct_messages(rejected(
        protobuf.decode(msgs, "CheckPoint", "value", [*ENVELOPE, "value"], fields=[])))


def extractor_latest_checkpoint(spark: SparkSession, tables: str,
                                zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per extractor source, its latest marker (greatest timestamp,
    partition, offset) and how far the marker's local time trails the append
    time, in whole milliseconds."""
    marks = extractor_checkpoint_decode(spark, tables)
    latest = marks.groupBy("extract", "source").agg(
        F.max_by(F.struct("checkpoint_time", "begin_trans_trail_seq", "begin_trans_trail_rba",
                          "timestamp"),
                 F.struct("timestamp", "partition", "offset")).alias("m"),
        F.count(F.lit(1)).alias("marker_cnt"))
    whole = F.col("m.checkpoint_time").rlike(r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z")
    wall = F.when(whole, F.col("m.checkpoint_time")).try_cast("timestamp_ntz")
    instant = F.convert_timezone(F.lit(zone), F.current_timezone(), wall).cast("timestamp")
    lag = (F.unix_micros(F.col("m.timestamp")) - F.unix_micros(instant)) / 1000
    return latest.select(
        "extract", "source", "m.checkpoint_time", "m.begin_trans_trail_seq",
        "m.begin_trans_trail_rba", "m.timestamp",
        F.when(wall.isNotNull(), lag.cast("bigint")).alias("lag_ms"), "marker_cnt")
