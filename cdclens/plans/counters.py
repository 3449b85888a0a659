"""Batch counter jobs over the change log.

Each job reads a folder of tables and returns its result rows; given a cell
store it also upserts its cells there.  The ``*_SQL`` constants state the same
results in DuckDB SQL over the tables registered as views; the tests compare
the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclens.functions.time import DAY, DEFAULT_ZONE, HOUR, local_label
from cdclens.operators.counters import (
    bucket_counts,
    bucket_curve_totals,
    bucket_totals,
    cumulative_window_counts,
    intraday_curve,
    late_flags,
    message_rows,
    with_counter_cell,
    with_prior_max,
    with_shares,
)
from cdclens.sinks.cells import read_cells, upsert_cells
from cdclens.sources.log import CHANGE_LOG, MESSAGE_ID, read_table
from cdclens.sources.scans import seek_timestamp

# 2020-01-15 00:00 in Asia/Shanghai: where the intraday replay starts.
CURVE_START_MS = 1579017600000

# DuckDB expressions shared by the reference SQL below (UTC+8 local time).
_LOCAL = "make_timestamp(epoch_us(\"timestamp\") + 28800000000)"
_WEND = "(epoch_us(\"timestamp\") // {size} + 1) * {size}"


def _write(cells: DataFrame, store: str | None) -> None:
    if store:
        upsert_cells(cells.select("row_key", "family", "qualifier", "value"), store)


def _log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, CHANGE_LOG)


def daily_message_count(spark: SparkSession, tables: str, zone: str = DEFAULT_ZONE,
                        cell_store: str | None = None) -> DataFrame:
    """Messages per topic, partition and local day, as DAY_CNT cells under
    ``topic-partition-yyyyMMdd``.  The payload is never read, so broken
    payloads count; every message counts however late."""
    counts = bucket_counts(message_rows(_log(spark, tables)), DAY, "day", zone)
    out = with_counter_cell(counts, "day", "DAY_CNT").select(
        "row_key", "topic", "partition", "day", "family", "qualifier", "msg_cnt", "value")
    _write(out, cell_store)
    return out


DAILY_MESSAGE_COUNT_SQL = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_log)
SELECT topic || '-' || "partition" || '-' || strftime({_LOCAL}, '%Y%m%d') AS row_key,
       topic, "partition", strftime({_LOCAL}, '%Y%m%d') AS day,
       'F1' AS family, 'DAY_CNT' AS qualifier, count(*) AS msg_cnt,
       CAST(count(*) AS VARCHAR) AS value
FROM m GROUP BY topic, "partition", day
"""


def hourly_message_count(spark: SparkSession, tables: str, zone: str = DEFAULT_ZONE,
                         cell_store: str | None = None) -> DataFrame:
    """Messages per topic, partition and local hour, as HOUR_CNT cells."""
    counts = bucket_counts(message_rows(_log(spark, tables)), HOUR, "hour", zone)
    out = with_counter_cell(counts, "hour", "HOUR_CNT").select(
        "row_key", "topic", "partition", "hour", "family", "qualifier", "msg_cnt", "value")
    _write(out, cell_store)
    return out


HOURLY_MESSAGE_COUNT_SQL = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_log)
SELECT topic || '-' || "partition" || '-' || strftime({_LOCAL}, '%Y%m%d%H') AS row_key,
       topic, "partition", strftime({_LOCAL}, '%Y%m%d%H') AS hour,
       'F1' AS family, 'HOUR_CNT' AS qualifier, count(*) AS msg_cnt,
       CAST(count(*) AS VARCHAR) AS value
FROM m GROUP BY topic, "partition", hour
"""


def window_cumulative_count(spark: SparkSession, tables: str, window_minutes: int = 2,
                            zone: str = DEFAULT_ZONE, cell_store: str | None = None) -> DataFrame:
    """Per topic and partition, the never-reset running message total at the
    end of each non-empty window, as MINUTE_CNT cells."""
    cum = cumulative_window_counts(message_rows(_log(spark, tables)), window_minutes, zone)
    out = with_counter_cell(cum, "window_end_label", "MINUTE_CNT", "cum_cnt").select(
        "row_key", "topic", "partition", "window_end_label", "window_cnt", "cum_cnt",
        "family", "qualifier", "value")
    _write(out, cell_store)
    return out


WINDOW_CUMULATIVE_COUNT_SQL = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_log),
w AS (SELECT topic, "partition", {_WEND.format(size=120000000)} AS wend, count(*) AS window_cnt
      FROM m GROUP BY ALL),
c AS (SELECT *, sum(window_cnt) OVER (PARTITION BY topic, "partition" ORDER BY wend
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_cnt,
             strftime(make_timestamp(wend + 28800000000), '%Y%m%d%H%M') AS window_end_label
      FROM w)
SELECT topic || '-' || "partition" || '-' || window_end_label AS row_key, topic, "partition",
       window_end_label, window_cnt, CAST(cum_cnt AS BIGINT) AS cum_cnt, 'F1' AS family,
       'MINUTE_CNT' AS qualifier, CAST(CAST(cum_cnt AS BIGINT) AS VARCHAR) AS value
FROM c
"""


def intraday_count_curve(spark: SparkSession, tables: str, start_ms: int = CURVE_START_MS,
                         window_minutes: int = 2, zone: str = DEFAULT_ZONE,
                         cell_store: str | None = None) -> DataFrame:
    """Replay from ``start_ms`` (a per-partition seek) and give each
    topic-partition-day one point per window end with the day's count so far.

    Cells: one qualifier per point under the day's row key."""
    rows = message_rows(seek_timestamp(_log(spark, tables).select(*MESSAGE_ID, "timestamp"), start_ms))
    out = intraday_curve(rows, window_minutes, zone).select(
        "row_key", "topic", "partition", "day", "point", "day_cnt")
    if cell_store:
        _write(out.select("row_key", F.lit("F1").alias("family"), F.col("point").alias("qualifier"),
                          F.col("day_cnt").cast("string").alias("value")), cell_store)
    return out


INTRADAY_COUNT_CURVE_SQL = f"""
WITH s AS (SELECT topic, "partition", min("offset") AS s FROM change_log
           WHERE epoch_ms("timestamp") >= 1579017600000 GROUP BY ALL),
m AS (SELECT DISTINCT l.topic, l."partition", l."offset", l."timestamp" FROM change_log l
      JOIN s ON l.topic = s.topic AND l."partition" = s."partition" AND l."offset" >= s.s),
w AS (SELECT topic, "partition", strftime({_LOCAL}, '%Y%m%d') AS day,
             {_WEND.format(size=120000000)} AS wend, count(*) AS n FROM m GROUP BY ALL)
SELECT topic || '-' || "partition" || '-' || day AS row_key, topic, "partition", day,
       strftime(make_timestamp(wend + 28800000000), '%Y%m%d%H%M') AS point,
       CAST(sum(n) OVER (PARTITION BY topic, "partition", day ORDER BY wend
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS day_cnt
FROM w
"""


def daily_bucket_total(spark: SparkSession, tables: str, window_minutes: int = 2,
                       zone: str = DEFAULT_ZONE) -> DataFrame:
    """The daily counter at the whole-log grain: one total per
    local day over all partitions, stored under each window's last message."""
    return bucket_totals(message_rows(_log(spark, tables)), DAY, "DAY_CNT", window_minutes, zone)


def hourly_bucket_total(spark: SparkSession, tables: str, window_minutes: int = 2,
                        zone: str = DEFAULT_ZONE) -> DataFrame:
    """The hourly counter with the literal grain: one total per local hour."""
    return bucket_totals(message_rows(_log(spark, tables)), HOUR, "HOUR_CNT", window_minutes, zone)


def _bucket_total_sql(fmt: str, qualifier: str) -> str:
    return f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_log),
w AS (SELECT strftime({_LOCAL}, '{fmt}') AS b, {_WEND.format(size=120000000)} AS wend,
             count(*) AS n,
             arg_max(topic || '-' || "partition", ("timestamp", topic, "partition", "offset")) AS k
      FROM m GROUP BY ALL),
r AS (SELECT k || '-' || b AS row_key, wend,
             sum(n) OVER (PARTITION BY b ORDER BY wend) AS total FROM w)
SELECT row_key, 'F1' AS family, '{qualifier}' AS qualifier,
       CAST(arg_max(total, wend) AS BIGINT) AS msg_cnt
FROM r GROUP BY row_key
"""


DAILY_BUCKET_TOTAL_SQL = _bucket_total_sql("%Y%m%d", "DAY_CNT")
HOURLY_BUCKET_TOTAL_SQL = _bucket_total_sql("%Y%m%d%H", "HOUR_CNT")


def intraday_curve_bucket_total(spark: SparkSession, tables: str,
                                start_ms: int = CURVE_START_MS, window_minutes: int = 2,
                                zone: str = DEFAULT_ZONE) -> DataFrame:
    """The intraday curve with the literal grain: day totals over all
    partitions after the seek, under each window's last message."""
    rows = message_rows(seek_timestamp(_log(spark, tables).select(*MESSAGE_ID, "timestamp"), start_ms))
    return bucket_curve_totals(rows, window_minutes, zone)


INTRADAY_CURVE_BUCKET_TOTAL_SQL = f"""
WITH s AS (SELECT topic, "partition", min("offset") AS s FROM change_log
           WHERE epoch_ms("timestamp") >= 1579017600000 GROUP BY ALL),
m AS (SELECT DISTINCT l.topic, l."partition", l."offset", l."timestamp" FROM change_log l
      JOIN s ON l.topic = s.topic AND l."partition" = s."partition" AND l."offset" >= s.s),
w AS (SELECT strftime({_LOCAL}, '%Y%m%d') AS b, {_WEND.format(size=120000000)} AS wend,
             count(*) AS n,
             arg_max(topic || '-' || "partition", ("timestamp", topic, "partition", "offset")) AS k
      FROM m GROUP BY ALL)
SELECT k || '-' || b AS row_key, strftime(make_timestamp(wend + 28800000000), '%Y%m%d%H%M') AS point,
       CAST(sum(n) OVER (PARTITION BY b ORDER BY wend) AS BIGINT) AS day_cnt
FROM w
"""


def late_row_flags(spark: SparkSession, tables: str, window_minutes: int = 2,
                   delay_ms: int = 0) -> DataFrame:
    """Flag messages whose event-time window had already closed under a
    watermark trailing the partition's greatest earlier timestamp."""
    return late_flags(_log(spark, tables).select(*MESSAGE_ID, "timestamp"), window_minutes, delay_ms)


LATE_ROW_FLAGS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_log),
p AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max,
             make_timestamptz((epoch_us("timestamp") // 120000000 + 1) * 120000000) AS window_end
      FROM m)
SELECT topic, "partition", "offset", "timestamp", window_end, prior_max,
       prior_max IS NOT NULL AND window_end <= prior_max AS is_late
FROM p
"""


def late_row_summary(spark: SparkSession, tables: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per topic, partition and local day, the messages a zero-delay
    event-time counter would lose as late, and their share."""
    flags = late_flags(_log(spark, tables).select(*MESSAGE_ID, "timestamp"))
    return (flags.groupBy("topic", "partition",
                          local_label(F.col("timestamp"), DAY, zone).alias("day"))
            .agg(F.count(F.lit(1)).alias("msg_cnt"),
                 F.count(F.when(F.col("is_late"), 1)).alias("late_cnt"))
            .withColumn("late_share", (F.col("late_cnt") / F.col("msg_cnt")).cast("double")))


LATE_ROW_SUMMARY_SQL = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_log),
p AS (SELECT *, max(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm,
             {_WEND.format(size=120000000)} AS wend
      FROM m)
SELECT topic, "partition", strftime({_LOCAL}, '%Y%m%d') AS day, count(*) AS msg_cnt,
       count(*) FILTER (WHERE pm IS NOT NULL AND wend <= pm) AS late_cnt,
       CAST(count(*) FILTER (WHERE pm IS NOT NULL AND wend <= pm) AS DOUBLE) / count(*) AS late_share
FROM p GROUP BY ALL
"""


def partition_share_report(spark: SparkSession, tables: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each topic partition's share of its local day's messages, as a double
    and as ``##.00%`` text."""
    counts = bucket_counts(message_rows(_log(spark, tables)), DAY, "day", zone)
    return with_shares(counts, ["day"]).select(
        "topic", "partition", "day", "msg_cnt", "day_total", "share", "share_text")


PARTITION_SHARE_REPORT_SQL = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_log),
c AS (SELECT topic, "partition", strftime({_LOCAL}, '%Y%m%d') AS day, count(*) AS msg_cnt
      FROM m GROUP BY ALL)
SELECT topic, "partition", day, msg_cnt, CAST(sum(msg_cnt) OVER (PARTITION BY day) AS BIGINT) AS day_total,
       msg_cnt / sum(msg_cnt) OVER (PARTITION BY day) AS share,
       regexp_replace(printf('%.2f%%', round_even(100.0 * msg_cnt / sum(msg_cnt) OVER (PARTITION BY day), 2)),
                      '^0', '') AS share_text
FROM c
"""


def partition_offset_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic partition: messages, copies, offset range and gaps, time
    range, and messages older than some lower offset (out of order)."""
    raw = _log(spark, tables).select(*MESSAGE_ID, "timestamp")
    rows = raw.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("row_cnt"))
    msgs = with_prior_max(raw)
    stats = msgs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("msg_cnt"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count(F.when(F.col("timestamp") < F.col("prior_max"), 1)).alias("out_of_order"))
    return stats.join(rows, ["topic", "partition"]).select(
        "topic", "partition", "msg_cnt",
        (F.col("row_cnt") - F.col("msg_cnt")).alias("dup_rows"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("msg_cnt")).alias("offset_gaps"),
        "first_ts", "last_ts", "out_of_order")


PARTITION_OFFSET_SUMMARY_SQL = """
WITH r AS (SELECT topic, "partition", count(*) AS row_cnt FROM change_log GROUP BY ALL),
m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_log),
p AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM m),
s AS (SELECT topic, "partition", count(*) AS msg_cnt, min("offset") AS min_offset,
             max("offset") AS max_offset, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
             count(*) FILTER (WHERE "timestamp" < pm) AS out_of_order
      FROM p GROUP BY ALL)
SELECT s.topic, s."partition", msg_cnt, row_cnt - msg_cnt AS dup_rows, min_offset, max_offset,
       max_offset - min_offset + 1 - msg_cnt AS offset_gaps, first_ts, last_ts, out_of_order
FROM s JOIN r USING (topic, "partition")
"""


def count_reconciliation(spark: SparkSession, tables: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Check per topic, partition and local day that the daily count, the
    sum of hourly counts and the intraday curve's last point agree."""
    msgs = message_rows(_log(spark, tables))
    days = bucket_counts(msgs, DAY, "day", zone).withColumnRenamed("msg_cnt", "day_cnt")
    hours = (bucket_counts(msgs, HOUR, "hour", zone)
             .groupBy("topic", "partition", F.substring("hour", 1, 8).alias("day"))
             .agg(F.sum("msg_cnt").alias("hours_sum")))
    curve = (intraday_curve(message_rows(seek_timestamp(
                 _log(spark, tables).select(*MESSAGE_ID, "timestamp"), 0)), 2, zone)
             .groupBy("topic", "partition", "day")
             .agg(F.max_by("day_cnt", "window_end").alias("curve_last")))
    keys = ["topic", "partition", "day"]
    out = days.join(hours, keys, "full").join(curve, keys, "full")
    consistent = (F.coalesce(F.col("day_cnt") == F.col("hours_sum"), F.lit(False))
                  & F.coalesce(F.col("day_cnt") == F.col("curve_last"), F.lit(False)))
    return out.select(*keys, "day_cnt", F.col("hours_sum").cast("bigint").alias("hours_sum"),
                      "curve_last", consistent.alias("consistent"))


def counter_cell_store(spark: SparkSession, tables: str, zone: str = DEFAULT_ZONE,
                       cell_store: str | None = None) -> DataFrame:
    """The daily, hourly, window and intraday counters as one cell table.

    Daily and intraday cells share row keys with different qualifiers, so
    both remain side by side.  Given a store, the cells are upserted there as
    one batch and the store's current view is returned.
    """
    cols = ["row_key", "family", "qualifier", "value"]
    daily = daily_message_count(spark, tables, zone).select(*cols)
    hourly = hourly_message_count(spark, tables, zone).select(*cols)
    minute = window_cumulative_count(spark, tables, zone=zone).select(*cols)
    curve = intraday_count_curve(spark, tables, zone=zone).select(
        "row_key", F.lit("F1").alias("family"), F.col("point").alias("qualifier"),
        F.col("day_cnt").cast("string").alias("value"))
    cells = daily.unionByName(hourly).unionByName(minute).unionByName(curve)
    if cell_store:
        upsert_cells(cells, cell_store)
        return read_cells(spark, cell_store)
    return cells


def counter_expiry(spark: SparkSession, tables: str, ttl_days: int = 31,
                   zone: str = DEFAULT_ZONE) -> DataFrame:
    """Daily counters under event-time expiry, as a reader sees them at the
    end of the log.

    A counter's last write is the greatest timestamp among its messages; it
    expires ``ttl_days`` later.  Counters expired as of the log's greatest
    timestamp are never returned; live ones carry their expiry instant.
    """
    msgs = message_rows(_log(spark, tables))
    per = (msgs.groupBy("topic", "partition",
                        local_label(F.col("timestamp"), DAY, zone).alias("day"))
           .agg(F.count(F.lit(1)).alias("msg_cnt"), F.max("timestamp").alias("last_write")))
    expires = F.timestamp_micros(F.unix_micros("last_write") + F.lit(ttl_days * 86_400_000_000))
    as_of = per.agg(F.max("last_write").alias("as_of"))
    return (per.withColumn("expires_at", expires).crossJoin(F.broadcast(as_of))
            .where(F.col("expires_at") > F.col("as_of"))
            .select("topic", "partition", "day", "msg_cnt", "last_write", "expires_at"))


COUNT_RECONCILIATION_SQL = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_log),
d AS (SELECT topic, "partition", strftime({_LOCAL}, '%Y%m%d') AS day, count(*) AS day_cnt
      FROM m GROUP BY ALL),
h AS (SELECT topic, "partition", substr(hour, 1, 8) AS day, CAST(sum(n) AS BIGINT) AS hours_sum
      FROM (SELECT topic, "partition", strftime({_LOCAL}, '%Y%m%d%H') AS hour, count(*) AS n
            FROM m GROUP BY ALL) GROUP BY ALL),
w AS (SELECT topic, "partition", strftime({_LOCAL}, '%Y%m%d') AS day,
             {_WEND.format(size=120000000)} AS wend, count(*) AS n FROM m GROUP BY ALL),
c AS (SELECT topic, "partition", day,
             CAST(arg_max(run, wend) AS BIGINT) AS curve_last
      FROM (SELECT *, sum(n) OVER (PARTITION BY topic, "partition", day ORDER BY wend) AS run FROM w)
      GROUP BY ALL)
SELECT d.topic, d."partition", d.day, day_cnt, hours_sum, curve_last,
       day_cnt = hours_sum AND day_cnt = curve_last AS consistent
FROM d JOIN h USING (topic, "partition", day) JOIN c USING (topic, "partition", day)
"""


def _cells_of(sql: str, value: str, qualifier: str | None = None) -> str:
    q = f"'{qualifier}'" if qualifier else "point"
    return f"SELECT row_key, 'F1' AS family, {q} AS qualifier, CAST({value} AS VARCHAR) AS value FROM ({sql})"


COUNTER_CELL_STORE_SQL = " UNION ALL ".join([
    _cells_of(DAILY_MESSAGE_COUNT_SQL, "msg_cnt", "DAY_CNT"),
    _cells_of(HOURLY_MESSAGE_COUNT_SQL, "msg_cnt", "HOUR_CNT"),
    _cells_of(WINDOW_CUMULATIVE_COUNT_SQL, "cum_cnt", "MINUTE_CNT"),
    _cells_of(INTRADAY_COUNT_CURVE_SQL, "day_cnt"),
])
