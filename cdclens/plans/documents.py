"""Search documents from comma-separated lines, and their bulk export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdclens.functions.tokens import token_map
from cdclens.sinks.outputs import write_bulk
from cdclens.sources.log import DOC_LINES, table_path

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("source", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Load clock of the document jobs when none is given: a fixed instant, so
# reruns produce the same documents.
DEFAULT_CLOCK_MS = 1579017600000
DEFAULT_INDEX = "order_lines"


def read_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The comma-separated lines table, with a fixed schema."""
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(tables, DOC_LINES))


def documents(lines: DataFrame, clock_ms: int) -> DataFrame:
    """One document per non-null line: each distinct token maps to the token
    followed by the clock value; null lines are rejected."""
    doc = token_map(F.col("line"), F.lit(int(clock_ms)))
    return (lines.where(F.col("line").isNotNull())
            .select("line_id", doc.alias("doc"))
            .withColumn("n_fields", F.size("doc")))


def line_documents(spark: SparkSession, tables: str, clock_ms: int = DEFAULT_CLOCK_MS) -> DataFrame:
    """One search document per non-null line, with a fixed load clock."""
    return documents(read_lines(spark, tables), clock_ms)


def bulk_documents(docs: DataFrame, index_name: str) -> DataFrame:
    """Bulk-indexing action and source JSON per document, with the line id as
    the stable document id."""
    action = F.to_json(F.struct(F.struct(F.lit(index_name).alias("_index"),
                                         F.col("line_id").cast("string").alias("_id"))
                                .alias("index")))
    return docs.select("line_id", action.alias("action"), F.to_json("doc").alias("source"))


def document_bulk_export(spark: SparkSession, tables: str, clock_ms: int = DEFAULT_CLOCK_MS,
                         index_name: str = DEFAULT_INDEX, output: str | None = None) -> DataFrame:
    """Line documents in bulk format; given ``output``, written as bulk files
    of alternating action and source lines."""
    out = bulk_documents(line_documents(spark, tables, clock_ms), index_name)
    if output:
        write_bulk(out, output)
    return out
