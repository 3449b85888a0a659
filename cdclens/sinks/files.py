"""File-system checks through Hadoop's API (any file system Spark reads)."""

from __future__ import annotations

from pyspark.sql import SparkSession

COMMIT_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write into ``folder`` completed (its job committed)."""
    return exists(spark, f"{folder.rstrip('/')}/{COMMIT_MARKER}")


def subfolders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of the folders directly under ``root`` starting with ``prefix``."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jroot)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))
