"""Exact duplicates by naming: equal texts, and only they, end up with the same number.

A text is cut into blocks of a fixed size.  The distinct blocks are numbered,
then the distinct pairs of neighbouring numbers are, and so on, until each
document is one number.  Numbers are hashes, and the texts themselves are looked
at to make sure that no two different ones got the same, so none can be taken
for copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclens.llm.texts import id_and_text, read_documents, saved

BLOCK_BYTES = 4096


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of each row's text with A-Z as a-z; its first block also carries the document's id and digest."""
    for batch in batches:
        row, place, last, docs, digest, blocks = [], [], [], [], [], []
        for number, doc, value in zip(batch.column(2).to_pylist(), batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
            text = value.as_py().lower()  # of bytes, which changes A-Z only
            end = max(0, len(text) - 1) // BLOCK_BYTES
            for k in range(end + 1):
                row.append(number)
                place.append(k)
                last.append(end)
                docs.append(None if k else doc)
                digest.append(None if k else hashlib.sha256(text).hexdigest())
                blocks.append(text[k * BLOCK_BYTES : (k + 1) * BLOCK_BYTES])
        types = [pa.int64(), pa.int32(), pa.int32(), batch.schema.field(0).type, pa.string(), pa.binary()]
        columns = [pa.array(c, t) for c, t in zip((row, place, last, docs, digest, blocks), types, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names=["row", "place", "last", "doc_id", "text_sha256", "content"])


def _number(seed: int, *by: str) -> Column:
    return F.xxhash64(F.lit(seed), *by)


def _named(parts: DataFrame, job: str, *by: str) -> DataFrame:
    """Give every row a number instead of some columns, the same one where they are equal and only there.

    All distinct values are compared with those of the same number; should two
    differ, everything is numbered anew.  Tasks leave out their own repetitions
    first, so a value that many rows share is no burden to the task that gets it.
    """
    for seed in count():
        numbered = parts.withColumn("name", _number(seed, *by))
        clashes = numbered.select("name", *by).distinct().groupBy("name").agg(F.count("*").alias("values")).where("values > 1")
        if saved(clashes, "name_clashes").isEmpty():
            return saved(numbered.drop(*by), job)


def text_names(docs: DataFrame) -> DataFrame:
    """Each row's doc_id and text_sha256, with (level, name) that rows share if their texts are equal but for the case of A-Z.

    ``level`` is how often neighbours were paired, which follows from the length.
    """
    rows = id_and_text(docs).withColumn("row", F.monotonically_increasing_id())
    schema = f"row long, place int, last int, doc_id {dict(docs.dtypes)['doc_id']}, text_sha256 string, content binary"
    first = parts = _named(rows.mapInArrow(_blocks, schema), "block_names", "content")
    longest = first.agg(F.max("last")).first()[0] or 0
    done = []
    for level in range(longest.bit_length() + 1):
        done.append(parts.where("last = 0").select("row", F.lit(level).alias("level"), "name"))
        if level < longest.bit_length():
            half = (F.col("place") / 2).cast("int")
            sides = [F.max(F.when(F.col("place") % 2 == k, F.col("name"))) for k in (0, 1)]
            pairs = parts.where("last > 0").groupBy("row", half.alias("place")).agg(
                F.first((F.col("last") / 2).cast("int")).alias("last"), sides[0].alias("left"), sides[1].alias("right")
            )
            parts = _named(pairs, "pair_names", "left", "right")
    return first.where("place = 0").select("row", "doc_id", "text_sha256").join(reduce(DataFrame.union, done), "row").drop("row")


def exact_copies(docs: DataFrame) -> DataFrame:
    """For each row, the document that stays of those with the same text after lower-casing A-Z.

    That is the largest doc_id of the group (``keep_id``), which has
    ``group_size`` rows.  Null and empty texts are equal.  A null doc_id stays
    only where the group has no other; rows that repeat the doc_id that stays are
    all marked ``kept``.
    """
    names = saved(text_names(docs), "text_names")
    groups = names.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return names.join(groups, ["level", "name"]).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(read_documents(spark, tables))
