"""Writers for extracts, documents and versioned tables."""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclens.sinks.files import committed, subfolders

VERSION_PREFIX = "version="


def to_topic(df: DataFrame, topic: str, value: str = "value",
             kafka: Mapping[str, str] | None = None, path: str | None = None,
             key: str | None = None) -> None:
    """Publish ``value`` (text) as unkeyed messages to ``topic``.

    With ``kafka`` options this is Spark's Kafka sink; with ``path`` the
    messages are appended as Parquet rows (topic, key, value) for tests and
    file-based hand-offs.
    """
    cols = [F.lit(topic).alias("topic"),
            (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("key"),
            F.col(value).cast("string").alias("value")]
    out = df.select(*cols)
    if kafka is not None:
        out.write.format("kafka").options(**kafka).save()
    elif path is not None:
        out.write.mode("append").parquet(path)
    else:
        raise ValueError("give kafka options or a path")


def to_console(df: DataFrame) -> None:
    """Print every row as a line of values separated by commas, for jobs whose
    output is read off the console.  Rows come over one partition at a time."""
    for row in df.toLocalIterator():
        print(*row, sep=",", flush=True)


def write_day_text(df: DataFrame, root: str, day: str, column: str = "doc") -> str:
    """Write one text line per row as the new version of ``root/day``;
    ``read_day_text`` returns the latest committed version, so a rerun for a
    day replaces that day's output and no other day's."""
    return write_current(df.select(F.col(column).cast("string")), f"{root.rstrip('/')}/{day}",
                         fmt="text")


def read_day_text(spark: SparkSession, root: str, day: str) -> DataFrame:
    """The latest committed text lines written for ``day``."""
    return read_current(spark, f"{root.rstrip('/')}/{day}", fmt="text")


def write_bulk(docs: DataFrame, path: str, key: str = "line_id") -> str:
    """Write bulk-indexing files as a new version under ``path``: each
    document's action line, then its source line, if it has one (a deletion has
    none).  Action lines carry a stable id, so re-indexing a replay overwrites
    documents instead of adding copies."""
    lines = docs.select(key, F.posexplode(F.array("action", "source")).alias("pos", "line")).where(F.col("line").isNotNull())
    return write_current(lines.sortWithinPartitions(key, "pos").select("line"), path,
                         fmt="text")


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the versions under ``root`` that were written whole, in order."""
    return [v for v in subfolders(spark, root, VERSION_PREFIX)
            if committed(spark, f"{root.rstrip('/')}/{v}")]


def write_current(df: DataFrame, root: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> str:
    """Write ``df`` as the new current version of the table at ``root``.

    Each version is its own folder; the job commit's ``_SUCCESS`` marker makes
    it visible, so readers never see a half-written version.  Earlier
    versions are left in place for readers that already opened them.
    """
    name = f"{VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    target = f"{root.rstrip('/')}/{name}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def read_current(spark: SparkSession, root: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read the latest committed version of a table written by ``write_current``."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read.format(fmt) if schema is None else spark.read.format(fmt).schema(schema)
    return reader.load(f"{root.rstrip('/')}/{versions[-1]}")


def write_ranges(df: DataFrame, root: str, range_col: str = "range_id",
                 sort_col: str = "row_key", files: int | None = None) -> str:
    """Write a new version split into one folder per key range, rows sorted
    by key within each range.

    Range partitioning on (range, key) gives many tasks per range, each with
    a contiguous sorted key slice, so a large range never lands on one task.
    """
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(n, range_col, sort_col).sortWithinPartitions(range_col, sort_col)
    return write_current(laid_out, root, [range_col])
