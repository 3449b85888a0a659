"""Session construction and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects.  AQE coalesces the small post-aggregation
# shuffles and splits skewed ones; the UTC session zone keeps timestamp
# rendering independent of the machine (labels are computed per zone anyway).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "cdclens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job-owned tables.

    Read from the session: the checkpoint folder set on the context, else the
    ``spark.checkpoint.dir`` setting, else a ``cdclens`` folder under the
    session's warehouse directory (shared storage on a cluster).  Nothing
    here picks a machine-local temporary folder.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if warehouse:
            folder = f"{warehouse.rstrip('/')}/cdclens"
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    return folder.rstrip("/")


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{run or uuid.uuid4().hex}"

