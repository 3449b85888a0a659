"""The message-log envelope and its readers.

Every log table, whether exported to Parquet or read live from Kafka, has the
same fixed envelope.  Schemas are never inferred.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

# (topic, partition, offset) names one message; exports are at-least-once, so
# equal ids are copies of one message.
MESSAGE_ID = ["topic", "partition", "offset"]

# Log tables of the order system, by content.
CHANGE_LOG = "change_log"
CHECKPOINT_LOG = "checkpoint_log"
TABLE_CHANGE_LOG = "table_change_log"
RELATION_LOG = "relation_log"
ACTION_LOG = "action_log"
OP_LOG = "op_log"
RELATION_INDEX = "relation_index"
DOC_LINES = "doc_lines"


def table_path(tables: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet log export with the fixed envelope schema."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read log table ``name`` from a folder of tables."""
    return read_log(spark, table_path(tables, name))


def read_log_stream(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder (or one file) of Parquet log exports as a stream.

    New files are picked up as they land; the file source records processed
    files in the query's checkpoint, so a restart never reads a file twice.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not _is_dir(path):
        # A single file streams as a one-name glob under its folder.
        parent, name = path.rsplit("/", 1)
        reader = reader.option("basePath", parent)
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path)


def _is_dir(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in local and os.path.isdir(local)


def kafka_options(bootstrap_servers: str, topics: str | Iterable[str] | None = None,
                  pattern: str | None = None, starting: str | None = None,
                  security: Mapping[str, str] | None = None,
                  extra: Mapping[str, str] | None = None,
                  assign: Mapping[str, Iterable[int]] | None = None,
                  starting_offsets: Mapping[tuple[str, int], int] | None = None,
                  starting_timestamp_ms: int | None = None) -> dict[str, str]:
    """Options for Spark's Kafka source.

    Exactly one subscription: ``topics`` (one name, a comma-separated list or
    an iterable), ``pattern`` (every topic whose whole name matches) or
    ``assign`` (topic -> partitions).  Start: ``starting`` is ``earliest``
    or ``latest``; ``starting_offsets`` gives inclusive offsets per
    (topic, partition) of an ``assign``, the others in it starting at
    ``starting`` (default earliest).  Kafka's source wants an offset for every
    partition, so this needs the partitions to be listed.  ``starting_timestamp_ms`` seeks every partition to its first
    offset at or after that time, or its end when there is none.
    ``security`` carries the caller's TLS or SASL settings
    (``kafka.security.protocol``, ``kafka.ssl.truststore.location``, ...);
    no credentials live here.
    """
    if sum(x is not None for x in (topics, pattern, assign)) != 1:
        raise ValueError("give exactly one of topics, pattern or assign")
    if starting_offsets and assign is None:
        raise ValueError("starting offsets need assign, with all partitions to read")
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if topics is not None:
        names = topics.split(",") if isinstance(topics, str) else list(topics)
        opts["subscribe"] = ",".join(n for n in names if n)
    elif pattern is not None:
        opts["subscribePattern"] = pattern
    else:
        opts["assign"] = json.dumps({t: sorted(int(p) for p in ps) for t, ps in assign.items()})
    if starting_offsets:
        # Kafka's offset map uses -2 for "earliest" and -1 for "latest".
        default = -1 if starting == "latest" else -2
        by_topic: dict[str, dict[str, int]] = {}
        for (t, p), o in starting_offsets.items():
            by_topic.setdefault(t, {})[str(int(p))] = int(o)
        for t, ps in assign.items():
            for p in ps:
                by_topic.setdefault(t, {}).setdefault(str(int(p)), default)
        opts["startingOffsets"] = json.dumps(by_topic)
    elif starting_timestamp_ms is not None:
        opts["startingTimestamp"] = str(int(starting_timestamp_ms))
        opts["startingOffsetsByTimestampStrategy"] = "latest"
    elif starting:
        opts["startingOffsets"] = starting
    opts.update(security or {})
    opts.update(extra or {})
    return opts


def read_kafka(spark: SparkSession, options: Mapping[str, str],
               streaming: bool = True) -> DataFrame:
    """Read Kafka into the envelope (needs the spark-sql-kafka package)."""
    reader = spark.readStream if streaming else spark.read
    raw = reader.format("kafka").options(**options).load()
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                        for f in ENVELOPE_SCHEMA.fields])
