"""Source transactions, put back together from changes that arrive scattered over topics and partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdclens.operators.changes import ENVELOPE, accepted, decode_records
from cdclens.operators.protobuf import decode
from cdclens.sinks.outputs import committed_versions, write_current
from cdclens.sources.log import CHANGE_LOG, CHECKPOINT_LOG, read_table

TRANSACTION_ID = ["source", "xid", "begin_trans_trail_seq", "begin_trans_trail_rba"]
FIELDS = ["source", "xid", "begin_trans_trail_seq", "begin_trans_trail_rba", "trail_seq", "trail_rba", "csn", "table_name", "operation_type"]
ID_SCHEMA = T.StructType([T.StructField("source", T.StringType()), T.StructField("xid", T.StringType()),
                          T.StructField("begin_trans_trail_seq", T.LongType()), T.StructField("begin_trans_trail_rba", T.IntegerType())])


def transactions(changes: DataFrame, markers: DataFrame) -> DataFrame:
    """One row per source transaction with its changes in trail order.

    A change sent again from the same place in the trail counts once, as it first
    came.  A transaction is complete when a progress marker of its source lies
    behind its begin.  Records without a transaction id belong to none.  The row
    holds all changes of its transaction, so a task needs room for the largest one.
    """
    named = changes.where(F.col("xid") != "")
    sent = F.struct("timestamp", "topic", "partition", "offset", "table_name", "operation_type", "csn")
    once = named.groupBy(*TRANSACTION_ID, "trail_seq", "trail_rba").agg(F.min(sent).alias("first"))
    ordered = F.array_sort(F.collect_list(F.struct("trail_seq", "trail_rba", "first")))
    whole = once.groupBy(*TRANSACTION_ID).agg(ordered.alias("all"))
    begin = F.struct(F.col("begin_trans_trail_seq").alias("seq"), F.col("begin_trans_trail_rba").alias("rba"))
    reached = markers.groupBy("source").agg(F.max(begin).alias("reached"))
    return whole.join(reached, "source", "left").select(
        *TRANSACTION_ID, F.element_at("all", -1)["first"]["csn"].alias("csn"), F.size("all").cast("long").alias("change_cnt"),
        F.coalesce(F.col("reached") > begin, F.lit(False)).alias("complete"),
        F.transform("all", lambda c: F.struct(*[c["first"][f].alias(f) for f in ("topic", "partition", "offset", "table_name", "operation_type")])).alias("changes"))


def publish_complete(found: DataFrame, root: str) -> None:
    """Write the complete transactions that ``root`` does not hold yet as its next version.

    The others wait for a run whose markers complete them.  A version counts from
    its commit marker on, so a failed run publishes nothing and the next one
    publishes all; none is published twice.
    """
    complete, versions = found.where("complete"), committed_versions(found.sparkSession, root)
    if versions:
        published = found.sparkSession.read.schema(ID_SCHEMA).parquet(*[f"{root.rstrip('/')}/{v}" for v in versions])
        complete = complete.join(published, TRANSACTION_ID, "left_anti")
    write_current(complete, root)


def source_transaction_feed(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """All source transactions of the change log; given ``output``, newly complete ones are published there."""
    changes = accepted(decode_records(read_table(spark, tables, CHANGE_LOG).select(*ENVELOPE, "value"), fields=FIELDS))
    markers = accepted(decode(read_table(spark, tables, CHECKPOINT_LOG), "CheckPoint",
                              fields=["source", "begin_trans_trail_seq", "begin_trans_trail_rba"]))
    found = transactions(changes, markers)
    if output:
        publish_complete(found, output)
    return found
