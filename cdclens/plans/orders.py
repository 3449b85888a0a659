"""Reports over the order documents that the action and operation feeds carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclens.operators.json_messages import keep_rows
from cdclens.plans.extracts import action_orders, no_order_reason, operation_messages
from cdclens.sinks.outputs import write_current
from cdclens.sources.log import ACTION_LOG, OP_LOG, read_table
from cdclens.sources.scans import distinct_messages

COMPARED_FIELDS = ["ORDER_TIME", "PROVINCE_CODE", "TRADE_TYPE_CODE", "NET_TYPE_CODE"]
NO_ORDER_ID = "no_order_id"
DELETED = "D"

ORDER_POSITION = ["timestamp", "partition", "offset", "topic"]
ORDER_SCHEMA = ("order_id string, latest struct<timestamp: timestamp, partition: int, offset: bigint, topic: string,"
                " deleted: boolean, doc: string>")

_MESSAGE = ["topic", "partition", "offset", "timestamp"]


def _orders(messages: DataFrame, kind: str, fields: list[str]) -> DataFrame:
    """Distinct messages with an order that has an id: its operation or action, and some fields."""
    orders = messages.select(
        *_MESSAGE, F.col(kind).alias("kind"), F.col("inner.ORDER_ID").alias("order_id"),
        *[F.col(f"inner.{f}").alias(f) for f in fields],
        (no_order_reason(F.col("readable"), F.col("inner_form")).isNull() & F.col("inner.ORDER_ID").isNotNull()).alias("ok"))
    return distinct_messages(keep_rows(orders, F.col("ok")).drop("ok"))


def order_rejects(messages: DataFrame, selected: Column | None = None) -> DataFrame:
    """Messages without an order document, and (of the ``selected`` ones) orders without an id, with the reason."""
    nameless = F.col("inner.ORDER_ID").isNull()
    reason = no_order_reason(F.col("readable"), F.col("inner_form")).when(
        nameless if selected is None else selected & nameless, F.lit(NO_ORDER_ID))
    flagged = messages.select(*_MESSAGE, "value", reason.alias("reject_reason"))
    return distinct_messages(keep_rows(flagged, F.col("reject_reason").isNotNull()))


def order_feed_reconciliation(spark: SparkSession, tables: str, day: str | None = None,
                              quarantine: str | None = None) -> DataFrame:
    """Compare the new orders of the action feed (action 0) with those of the operation feed (inserts).

    One row per order id: the number of its documents on each side, and which
    fields differ between the latest ones.  With ``day``, only orders whose
    compared time contains it.  Both sides meet in one aggregation, so an order
    that is sent again and again is no burden.
    """
    actions, operations = action_orders(read_table(spark, tables, ACTION_LOG)), operation_messages(read_table(spark, tables, OP_LOG))
    if quarantine:
        write_current(order_rejects(actions, F.col("action") == "0").unionByName(
            order_rejects(operations, F.col("operation") == "I")), quarantine)
    document = F.struct("timestamp", "partition", "offset", *COMPARED_FIELDS)

    def side(messages: DataFrame, kind: str, wanted: str, name: str) -> DataFrame:
        rows = _orders(messages, kind, COMPARED_FIELDS).where(F.col("kind") == wanted)
        return rows.select("order_id", F.lit(name).alias("side"), document.alias("document"))

    both = side(actions, "action", "0", "action").unionByName(side(operations, "operation", "I", "operation"))
    of = {name: F.when(F.col("side") == name, F.col("document")) for name in ("action", "operation")}
    orders = both.groupBy("order_id").agg(
        *[F.count(d).alias(f"{name}_cnt") for name, d in of.items()], *[F.max(d).alias(name) for name, d in of.items()])
    a, o = F.col("action"), F.col("operation")
    if day is not None:
        orders = orders.where(F.coalesce(a["ORDER_TIME"].contains(day), F.lit(False)) | F.coalesce(o["ORDER_TIME"].contains(day), F.lit(False)))
    differing = F.array_compact(F.array(*[F.when(~a[f].eqNullSafe(o[f]), F.lit(f)) for f in COMPARED_FIELDS]))
    compared = orders.select("*", F.when(a.isNotNull() & o.isNotNull(), differing).otherwise(F.array().cast("array<string>")).alias("diff_fields"))
    status = (F.when(o.isNull(), "action_only").when(a.isNull(), "operation_only")
              .when(F.size("diff_fields") > 0, "differs").otherwise("match"))
    return compared.select("order_id", status.alias("status"), "diff_fields", "action_cnt", "operation_cnt")


def latest_orders(log: DataFrame) -> DataFrame:
    """Per order id the operation message that decides: its position, and the order's document unless it deletes it."""
    rows = operation_messages(log).select(
        F.col("inner.ORDER_ID").alias("order_id"), *_MESSAGE, F.col("operation").eqNullSafe(DELETED).alias("deleted"), "doc",
        (no_order_reason(F.col("readable"), F.col("inner_form")).isNull() & F.col("inner.ORDER_ID").isNotNull()).alias("ok"))
    return newest(keep_rows(rows, F.col("ok")).select(
        "order_id", F.struct(*ORDER_POSITION, "deleted", F.when(~F.col("deleted"), F.col("doc")).alias("doc")).alias("latest")))


def newest(orders: DataFrame) -> DataFrame:
    """One row per order id: the latest of its messages, in whatever order they came."""
    return orders.groupBy("order_id").agg(F.max("latest").alias("latest"))


def order_actions(orders: DataFrame, index_name: str) -> DataFrame:
    """Bulk-indexing actions that bring a search index up to date, with the order id as document id."""
    target = F.struct(F.lit(index_name).alias("_index"), F.col("order_id").alias("_id"))
    action = F.when(F.col("latest.deleted"), F.to_json(F.struct(target.alias("delete")))).otherwise(F.to_json(F.struct(target.alias("index"))))
    return orders.select("order_id", action.alias("action"), F.col("latest.doc").alias("source"))


def leading_day(text: Column) -> Column:
    """The calendar date that ``text`` starts with (yyyy-MM-dd, yyyy/MM/dd or yyyyMMdd) as yyyy-MM-dd, else null."""
    digits = F.regexp_extract(text, r"\A([0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/|[0-9]{2})[0-9]{2})", 1)
    plain = F.regexp_replace(digits, "[-/]", "")
    return F.date_format(F.try_to_date(F.when(plain != "", plain), "yyyyMMdd"), "yyyy-MM-dd")


def amount(text: Column) -> Column:
    """The decimal number that ``text`` is, white space around it aside, else null."""
    number = F.regexp_extract(text, r"\A\s*([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s*\z", 1)
    return F.when(number != "", number)


def province_order_report(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Orders in force and their amount, per order day and province.

    An order's latest message holds all of it; if that deletes it, it is gone.
    Latest messages combine in every task, so a hot order is no burden.
    """
    messages = operation_messages(read_table(spark, tables, OP_LOG))
    if quarantine:
        write_current(order_rejects(messages), quarantine)
    rows = _orders(messages, "operation", ["ORDER_TIME", "PROVINCE_CODE", "AMOUNT"])
    latest = rows.groupBy("order_id").agg(
        F.max(F.struct("timestamp", "partition", "offset", "kind", "ORDER_TIME", "PROVINCE_CODE", "AMOUNT")).alias("m"))
    in_force = latest.where(~F.col("m.kind").eqNullSafe(DELETED)).select(
        leading_day(F.col("m.ORDER_TIME")).alias("order_day"), F.col("m.PROVINCE_CODE").alias("province_code"),
        amount(F.col("m.AMOUNT")).alias("number"))
    # Exact sums do not depend on the order of rows; numbers out of a decimal's range are added as doubles.
    exact = F.col("number").try_cast("decimal(28,10)")
    return in_force.groupBy("order_day", "province_code").agg(
        F.count(F.lit(1)).alias("order_cnt"),
        (F.coalesce(F.sum(exact).cast("double"), F.lit(0.0))
         + F.coalesce(F.sum(F.when(exact.isNull(), F.col("number").cast("double"))), F.lit(0.0))).alias("amount"),
        F.count(F.when(F.col("number").isNull(), 1)).alias("no_amount_cnt"))
