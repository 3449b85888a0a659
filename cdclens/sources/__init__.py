"""Log readers (Parquet exports and Kafka) and start-position scans."""

from cdclens.sources.log import (
    ENVELOPE_SCHEMA,
    MESSAGE_ID,
    kafka_options,
    read_kafka,
    read_log,
    read_log_stream,
    read_table,
    table_path,
)
from cdclens.sources.scans import (
    distinct_messages,
    offsets_table,
    read_from,
    seek_offsets,
    seek_timestamp,
    select_partition,
    select_pattern,
    select_topics,
    start_mode,
    start_positions_at_end,
    start_positions_by_timestamp,
    topic_names,
)

__all__ = [
    "ENVELOPE_SCHEMA", "MESSAGE_ID", "distinct_messages", "kafka_options",
    "offsets_table", "read_from", "read_kafka", "read_log", "read_log_stream",
    "read_table", "seek_offsets", "seek_timestamp", "select_partition",
    "select_pattern", "select_topics", "start_mode", "start_positions_at_end",
    "start_positions_by_timestamp", "table_path", "topic_names",
]
