"""Words and bytes of document texts, taken from Arrow batches in bounded slices.

The operators on documents read two columns, ``doc_id`` and ``text``; any other
column is left alone.  A null text counts as an empty one everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclens.session import job_dir

SLICE_BYTES = 1 << 20
"""Texts are worked on in slices of about this many bytes; a longer text is a slice of its own."""

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
"""Spark's setting to remove a job's shuffle files as soon as it ends."""

_PRIME = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that the operators read, with null texts as empty ones."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


class Slice(NamedTuple):
    """Some consecutive texts as one run of UTF-8 bytes; text i is data[bounds[i]:bounds[i + 1]]."""

    ids: pa.Array
    data: np.ndarray
    bounds: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], most: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut (doc_id, text) batches into slices of about ``most`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, text = batch.column(0), batch.column(1).cast(pa.large_binary())
        _, offsets, data = text.buffers()
        offsets = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        start = 0
        while start < len(text):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
            yield Slice(ids.slice(start, end - start), data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start])
            start = end


def byte_table(*members: tuple[int, int]) -> np.ndarray:
    """A table over byte values that holds True for the given inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in members:
        table[first : last + 1] = True
    return table


WHITE_SPACE = byte_table((0x20, 0x20), (0x09, 0x0D))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_spans(part: Slice, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in the slice, and for each text the number of its first word (one more at the end)."""
    inside = ~separators[part.data]
    n = len(inside)
    cut = np.zeros(n + 1, bool)
    cut[part.bounds] = True
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, part.bounds)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n + 1, _PRIME, np.uint64), np.full(n + 1, pow(_PRIME, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def word_hashes(part: Slice, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each word; A-Z count as a-z unless told otherwise."""
    data = LOWER[part.data] if fold_case else part.data
    size = max(SLICE_BYTES, 1 << max(1, len(data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def saved(frame: DataFrame, job: str) -> DataFrame:
    """Write the rows to the cluster's shared folder and read them back.

    What follows is computed from these files, so a lost executor costs only
    its own tasks, and a frame that is used twice is computed once.  Its shuffle
    files are of no more use then and go at once, or those of all steps would
    pile up on the executors' disks.
    """
    spark, path = frame.sparkSession, job_dir(frame.sparkSession, job)
    before = spark.conf.get(CLEAN_UP, None)
    spark.conf.set(CLEAN_UP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before) if before else spark.conf.unset(CLEAN_UP)
    return spark.read.schema(frame.schema).parquet(path)
