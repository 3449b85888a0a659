"""An archive of log messages, split by topic and local day.

Each run adds one version folder with the messages that the archive lacks, laid
out in folders by topic and day.  A version counts from its commit marker on,
so a failed run leaves the archive as it was.  One run may write at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdclens.functions.time import DASHED_DAY, DEFAULT_ZONE, local_label
from cdclens.sinks.outputs import committed_versions, write_current
from cdclens.sources.log import ENVELOPE_SCHEMA, MESSAGE_ID
from cdclens.sources.scans import distinct_messages

FOLDERS = ["feed", "day"]
ARCHIVE_SCHEMA = T.StructType([*ENVELOPE_SCHEMA.fields, *[T.StructField(f, T.StringType()) for f in FOLDERS]])


def feed_folder(topic: Column) -> Column:
    """A folder name for a topic: its readable start and a checksum, so that any
    characters are safe and names that differ only in case stay apart.  The exact
    name is in the rows."""
    return F.concat(F.substring(F.url_encode(topic), 1, 100), F.lit("."), F.lower(F.hex(F.crc32(topic.cast("binary")))))


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """All archived messages; filters on ``feed`` and ``day`` select folders."""
    versions = committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return (spark.read.schema(ARCHIVE_SCHEMA).option("basePath", root)
            .parquet(*[f"{root.rstrip('/')}/{v}" for v in versions]).select(*ARCHIVE_SCHEMA.names))


def add_to_archive(log: DataFrame, root: str, zone: str = DEFAULT_ZONE) -> None:
    """Archive the messages of ``log`` that ``root`` does not hold yet, each once.

    A message's day is that of its own timestamp, however late it came, so only
    the days present in ``log`` are compared.  Their list is short and comes from
    the timestamps alone.  The rows are laid out by topic and day, large days over
    several files.
    """
    spark = log.sparkSession
    day = local_label(F.col("timestamp"), DASHED_DAY, zone)
    messages = distinct_messages(log.select(*ENVELOPE_SCHEMA.names)).select(
        "*", feed_folder(F.col("topic")).alias("feed"), day.alias("day"))
    if committed_versions(spark, root):
        days = [row.day for row in log.select(day.alias("day")).distinct().collect()]
        held = read_archive(spark, root).where(F.col("day").isin(days)).select(*MESSAGE_ID)
        messages = messages.join(held, MESSAGE_ID, "left_anti")
    write_current(messages.select(*ARCHIVE_SCHEMA.names).hint("rebalance", *FOLDERS), root, FOLDERS)
