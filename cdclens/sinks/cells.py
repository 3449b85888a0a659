"""Keyed cell tables on Parquet: upserts by batch, latest-value reads.

A cell is (row_key, family, qualifier) -> value, last write wins, and an
upsert leaves the other qualifiers of a row key alone.  On plain files this is
a log of batches: each write adds the next ``batch_id=N`` folder, and readers
take, per cell, the value of the greatest batch id.  A write is never skipped: a
repeated one stores the same values once more, which changes nothing for
readers.  Nothing is ever deleted.  ``compact`` folds the batches into one new
store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdclens.sinks.files import subfolders

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType(), False),
    T.StructField("family", T.StringType(), False),
    T.StructField("qualifier", T.StringType(), False),
    T.StructField("value", T.StringType(), True),
])


def one_write_per_cell(cells: DataFrame, order: str | None = None) -> DataFrame:
    """Reduce a batch to one value per cell: the one with the greatest
    ``order`` (any, if the batch holds each cell once)."""
    if order is None:
        return cells.select(*CELL_KEY, "value").dropDuplicates(CELL_KEY)
    return (cells.groupBy(*CELL_KEY)
            .agg(F.max_by("value", order).alias("value")))


def write_batch(rows: DataFrame, store: str) -> int:
    """Write ``rows`` as the next batch of ``store`` and return its number.

    Numbers of failed attempts are not used again, so nothing they left can mix
    with a later batch.
    """
    taken = [int(name.partition("=")[2]) for name in subfolders(rows.sparkSession, store, "batch_id=")]
    number = max(taken, default=-1) + 1
    rows.write.parquet(f"{store.rstrip('/')}/batch_id={number}")
    return number


def upsert_cells(cells: DataFrame, store: str, order: str | None = None) -> None:
    """Write one batch of cell upserts, one write per cell.  A null value
    clears its cell."""
    write_batch(one_write_per_cell(cells, order).repartition(*CELL_KEY[:1]), store)


def read_cells(spark: SparkSession, store: str) -> DataFrame:
    """The current value of every cell that has one: the write with the greatest batch."""
    schema = T.StructType(CELL_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    batches = spark.read.schema(schema).parquet(store)
    return (batches.groupBy(*CELL_KEY)
            .agg(F.max_by("value", "batch_id").alias("value"))
            .where(F.col("value").isNotNull()))


def compact(spark: SparkSession, store: str, target: str) -> None:
    """Write the current cells of ``store`` as the first batch of a new store."""
    upsert_cells(read_cells(spark, store), target)


def to_cells(df: DataFrame, row_key: str, fields: dict[str, str],
             family: str = "F1", keep_nulls: bool = False) -> DataFrame:
    """Unpivot typed columns into cells: one per (row_key, qualifier).

    ``fields`` maps qualifier -> column.  A null field gives no cell unless
    ``keep_nulls``; an empty string gives a cell with an empty value.
    """
    stacked = df.select(
        F.col(row_key).alias("row_key"),
        F.explode(F.array(*[
            F.struct(F.lit(q).alias("qualifier"), F.col(c).cast("string").alias("value"))
            for q, c in fields.items()])).alias("cell"))
    cells = stacked.select("row_key", F.lit(family).alias("family"),
                           "cell.qualifier", "cell.value")
    return cells if keep_nulls else cells.where(F.col("value").isNotNull())


def upsert_rows(rows: DataFrame, store: str) -> None:
    """Write one batch of keyed rows (one row per key)."""
    write_batch(rows, store)


def read_latest(spark: SparkSession, store: str, key: list[str], schema: T.StructType) -> DataFrame:
    """Per key, the row of the greatest batch id."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    batches = spark.read.schema(full).parquet(store)
    others = [f.name for f in schema.fields if f.name not in key]
    latest = batches.groupBy(*key).agg(F.max_by(F.struct(*others), "batch_id").alias("r"))
    return latest.select(*key, *[F.col(f"r.{c}").alias(c) for c in others])


def compact_rows(spark: SparkSession, store: str, target: str, key: list[str],
                 schema: T.StructType) -> None:
    """Write the latest row per key of ``store`` as the first batch of a new store."""
    upsert_rows(read_latest(spark, store, key, schema), target)
