"""Packing of documents into training sequences of a fixed number of tokens.

Best-fit decreasing: the longest piece first, each into the open sequence that
it fills most tightly.  Which sequence that is depends on lengths alone, so the
layout is decided from the number of pieces of each length (at most as many
numbers as a sequence has tokens), and the pieces then look their places up.
The result is that of packing the whole corpus in one go, at any size.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cdclens.llm.texts import id_and_text, read_documents, saved

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
"""The id that ends every document."""

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Where byte-level vocabularies of this family cut a text into words."""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else one from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    model, letters = json.loads(vocabulary), byte_letters()
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _library(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_str(vocabulary)


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    """The ids of a text's tokens, by the faster of two libraries unless a long stretch of white space is too much for it."""
    try:
        return _encoding(vocabulary).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_library(vocabulary).encode(text, add_special_tokens=False).ids)


def _cut(vocabulary: str, size: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([SEPARATOR], "<u4")
        for batch in batches:
            ids, number, start, length, crc, tokens = [], [], [], [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = np.concatenate([token_ids(text.as_py(), vocabulary).astype("<u4"), end])
                first = len(found) % size or size
                for k, at in enumerate([0, *range(first, len(found), size)]):
                    part = found[at : at + size] if at else found[:first]
                    ids.append(doc)
                    number.append(k)
                    start.append(at)
                    length.append(len(part))
                    crc.append(zlib.crc32(part.tobytes()))
                    if with_ids:
                        tokens.append(part.astype(np.int32))
            columns = [pa.array(ids, batch.schema.field(0).type), pa.array(number, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(tokens, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return pieces


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Each document as pieces of at most ``size`` tokens, its end marked by id 0.

    Only documents longer than ``size`` are cut; all their pieces are full but
    the first.  ``vocabulary`` is the text of a tokenizer's JSON file; names of
    special tokens inside a text count as those tokens.  ``with_ids`` adds the
    ids themselves.
    """
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return id_and_text(docs).mapInArrow(_cut(vocabulary, size, with_ids), schema)


class OpenSequences:
    """Free space of the open sequences, to find the tightest that holds a piece.

    A segment tree over the possible free spaces holds which of them occur;
    sequences with the same free space are kept as ranges of numbers.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.occurs = bytearray(2 * self.leaves)
        self.ranges: dict[int, list[tuple[int, int]]] = {}

    def add(self, free: int, first: int, count: int) -> None:
        if not free or not count:
            return
        self.ranges.setdefault(free, []).append((first, count))
        at = self.leaves + free
        while at and not self.occurs[at]:
            self.occurs[at] = 1
            at //= 2

    def tightest(self, length: int) -> int | None:
        """The smallest free space of at least ``length``."""
        at = self.leaves + length
        while not self.occurs[at]:
            while at & 1:  # a right child: go up until there is something to the right
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.occurs[2 * at] else 2 * at + 1
        return at - self.leaves

    def take(self, free: int, most: int) -> tuple[int, int]:
        """Remove up to ``most`` sequences with this free space: first number and count."""
        first, count = self.ranges[free].pop()
        if count > most:
            self.ranges[free].append((first + most, count - most))
            count = most
        if not self.ranges[free]:
            at = self.leaves + free
            self.occurs[at] = 0
            while at > 1 and not self.occurs[at ^ 1]:
                at //= 2
                self.occurs[at] = 0
        return first, count


def layout(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing for so many pieces of each length.

    Returns rows (length, rank, sequence, each, offset): from this rank on, the
    pieces of this length go to consecutive sequences from ``sequence`` on, each
    taking ``each`` of them from ``offset`` on.  A piece leaves its sequence a
    tighter fit than any other that could hold the next one, so pieces of one
    length fill a sequence before they turn to the next.
    """
    free, rows, opened = OpenSequences(size), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = free.tightest(length)
            each = (room or size) // length
            if room is None:
                first, taken = opened, max(1, left // each)
                opened += taken
            else:
                first, taken = free.take(room, max(1, left // each))
            room = room or size
            each = min(each, left)
            rows.append((length, rank, first, each, size - room))
            free.add(room - each * length, first, taken)
            rank += each * taken
            left -= each * taken
    return rows


def _place(rows: list[tuple[int, int, int, int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    plan = np.array(sorted(rows), np.int64).reshape(-1, 5)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(x).to_numpy() for x in ("length", "rank"))
            at = np.searchsorted(keys, (length << 48) + rank, "right") - 1
            after, (_, _, first, each, offset) = rank - plan[at, 1], plan[at].T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(first + after // each), pa.array(offset + after % each * length)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    return places


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece its sequence and its offset there; other columns stay.

    Pieces of one length are numbered in buckets, so that a length with a third
    of all pieces spreads over many tasks: the buckets are counted first, and
    the counts before a bucket are where its own numbers start.  The driver gets
    the number of pieces of each length, ``size`` rows at most.
    """
    pieces = saved(pieces.drop("sequence_id", "offset", "rank", "bucket"), "token_pieces")
    buckets = max(64, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    counts = saved(pieces.groupBy("length", "bucket").count(), "piece_counts")
    before = counts.select("length", "bucket", (F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")).alias("before"))
    rows = layout({r.length: r.total for r in counts.groupBy("length").agg(F.sum("count").alias("total")).collect()}, size)
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("within", within).join(before, ["length", "bucket"])
    ranked = ranked.select(*(c for c in pieces.columns if c != "bucket"), (F.col("before") + F.col("within")).cast("long").alias("rank"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank")
    return ranked.mapInArrow(_place(rows), f"{kept}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from pieces that were cut ``with_ids`` and packed."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Cut documents into pieces and pack them; an empty table gives an empty one.

    A null or empty text is a document of its end mark alone, and repeated rows
    are packed as often as they occur.
    """
    return pack(token_pieces(docs, vocabulary or read_vocabulary("byte_bpe_50k.json"), size, with_ids), size)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return pack_documents(read_documents(spark, tables))


def packed_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that are left, packed into training sequences."""
    return pack_documents(docs)
