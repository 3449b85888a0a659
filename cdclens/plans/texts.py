"""Jobs over text payloads: per-table counts, reject reports and dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdclens.functions.text import hex_text, utf8_has_bad_bytes, utf8_text
from cdclens.functions.time import DASHED_DAY, DEFAULT_ZONE, local_label
from cdclens.operators.counters import with_shares
from cdclens.operators.json_messages import keep_rows, parse_payload, reject_reason
from cdclens.sources.log import (
    ACTION_LOG,
    CHANGE_LOG,
    MESSAGE_ID,
    OP_LOG,
    RELATION_LOG,
    TABLE_CHANGE_LOG,
    read_table,
)
from cdclens.sinks.outputs import write_current
from cdclens.sources.scans import distinct_messages

JSON_LOGS = [TABLE_CHANGE_LOG, RELATION_LOG, ACTION_LOG, OP_LOG]


def table_change_rows(log: DataFrame, zone: str = DEFAULT_ZONE,
                      payload: bool = False) -> DataFrame:
    """Per message: local day, table name (``null`` when missing) and
    ``reject_reason`` (with envelope and payload when ``payload``).  Parsing
    happens before copies are removed, so only these narrow columns cross
    the shuffle."""
    parsed = parse_payload(F.col("value"), ["TABLE_NAME"])
    rows = log.select(*MESSAGE_ID, "timestamp", "value", parsed.alias("j"))
    extra = ["timestamp", "value"] if payload else []
    return rows.select(
        *MESSAGE_ID, *extra,
        local_label(F.col("timestamp"), DASHED_DAY, zone).alias("day"),
        F.coalesce(F.col("j.TABLE_NAME"), F.lit("null")).alias("table_name"),
        reject_reason(F.col("value"), utf8_text(F.col("value")), F.col("j")).alias("reject_reason"))


def table_change_counts(log: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Readable JSON change messages per local day and table name."""
    rows = distinct_messages(table_change_rows(log, zone))
    return (keep_rows(rows, F.col("reject_reason").isNull())
            .groupBy("day", "table_name").agg(F.count(F.lit(1)).alias("msg_cnt")))


def daily_table_change_count(spark: SparkSession, tables: str, zone: str = DEFAULT_ZONE,
                             quarantine: str | None = None) -> DataFrame:
    """JSON change messages per local day and source table; case and spaces
    of names are kept, a missing name counts under ``null``, and the label is
    the day immediately followed by the name.  Unreadable payloads are
    written to ``quarantine`` when given."""
    if quarantine:
        write_current(table_change_rejects(spark, tables, zone), quarantine)
    counts = table_change_counts(read_table(spark, tables, TABLE_CHANGE_LOG), zone)
    return counts.select("day", "table_name", F.concat("day", "table_name").alias("label"),
                         "msg_cnt")


def table_change_rejects(spark: SparkSession, tables: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Unreadable JSON change messages with their reason (quarantine)."""
    rows = table_change_rows(read_table(spark, tables, TABLE_CHANGE_LOG), zone, payload=True)
    return distinct_messages(keep_rows(rows, F.col("reject_reason").isNotNull()))


def table_change_share(spark: SparkSession, tables: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each source table's share of a day's readable JSON change messages."""
    counts = table_change_counts(read_table(spark, tables, TABLE_CHANGE_LOG), zone)
    return with_shares(counts, ["day"]).select(
        "day", "table_name", "msg_cnt", "day_total", "share", "share_text")


def json_payload_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Every row of the JSON logs with its source table and reject reason
    (null when readable); copies included."""
    parts = []
    for name in JSON_LOGS:
        log = read_table(spark, tables, name)
        parsed = parse_payload(F.col("value"), [])
        parts.append(log.select(
            F.lit(name).alias("source"), *MESSAGE_ID, "timestamp", "value",
            reject_reason(F.col("value"), utf8_text(F.col("value")), parsed).alias("reason")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union


def json_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Unreadable messages of the JSON logs with envelope, text and reason,
    for the quarantine table."""
    rows = keep_rows(json_payload_reasons(spark, tables), F.col("reason").isNotNull())
    return distinct_messages(rows).withColumn("text", utf8_text(F.col("value")))


def json_reject_summary(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Unreadable messages per JSON log and reason, with the log's total;
    the rejected messages are written to ``quarantine`` when given."""
    if quarantine:
        write_current(json_rejects(spark, tables), quarantine)
    rows = distinct_messages(json_payload_reasons(spark, tables).select(
        "source", *MESSAGE_ID, "reason"))
    counts = rows.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rejected_cnt"))
    total = F.sum("rejected_cnt").over(Window.partitionBy("source"))
    return (counts.withColumn("total_cnt", total)
            .where(F.col("reason").isNotNull())
            .select("source", "reason", "rejected_cnt", "total_cnt"))


def payload_text_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Relation payloads and keys decoded as UTF-8 with replacement, with
    whether any byte needed replacing."""
    msgs = distinct_messages(read_table(spark, tables, RELATION_LOG))
    return msgs.select(*MESSAGE_ID, "timestamp",
                       utf8_text(F.col("key")).alias("key_text"),
                       utf8_text(F.col("value")).alias("text"),
                       utf8_has_bad_bytes(F.col("value")).alias("bad_bytes"))


def topic_dump_text(spark: SparkSession, tables: str, output: str | None = None,
                    quarantine: str | None = None) -> DataFrame:
    """Every non-null JSON change payload as UTF-8 text, copies included.
    Given ``output``, the texts are written there as lines; rows with a null
    payload go to ``quarantine``."""
    log = read_table(spark, tables, TABLE_CHANGE_LOG)
    if quarantine:
        write_current(log.where(F.col("value").isNull()).select(*MESSAGE_ID, "timestamp"), quarantine)
    out = log.where(F.col("value").isNotNull()).select(
        *MESSAGE_ID, utf8_text(F.col("value")).alias("text"))
    if output:
        write_current(out.select("text"), output, fmt="text")
    return out


def topic_dump_with_metadata(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Every change-log record, copies included, as one text line with its
    metadata and the payload in hex (the legacy dump layout, including
    its missing separator before ``timestep``, so existing parsers keep working)."""
    log = read_table(spark, tables, CHANGE_LOG)
    line = F.concat(
        F.lit("KafkaMsgDTO{topic='"), F.col("topic"),
        F.lit("'timestep='"), F.unix_millis("timestamp").cast("string"),
        F.lit("', partition="), F.col("partition").cast("string"),
        F.lit(", offset="), F.col("offset").cast("string"),
        F.lit(", mesg='"), F.coalesce(hex_text(F.col("value")), F.lit("null")),
        F.lit("'}"))
    out = log.select(*MESSAGE_ID, line.alias("line"))
    if output:
        write_current(out.select("line"), output, fmt="text")
    return out


TOPIC_DUMP_WITH_METADATA_SQL = """
SELECT topic, "partition", "offset",
       'KafkaMsgDTO{topic=''' || topic || '''timestep=''' || epoch_ms("timestamp") ||
       ''', partition=' || "partition" || ', offset=' || "offset" || ', mesg=''' ||
       coalesce(lower(hex(value)), 'null') || '''}' AS line
FROM change_log
"""
