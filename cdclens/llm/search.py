"""Exact ranked search with ball trees over sparse term vectors.

A document's score for an item is an inner product: how much the item weighs each
term times how much of it the document holds.  Documents that lie close together
form a ball around their mean, and no document in it can score more than the
mean does plus the ball's radius times the item's length.  Balls are halved into
smaller ones, the most promising is opened first, and one that can no longer
bring any item a better document is left out with all it holds.  What remains is
scored exactly, in whole numbers.

The items' terms are few, so documents are reduced to these in one pass over their
texts, which also gives the corpus counts that weights need.  Tasks build trees
over blocks of such vectors and carry the best documents found from block to block,
so later blocks are left out more and more.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdclens.llm.texts import byte_table, id_and_text, read_documents, saved, slices, word_hashes, word_spans

TOP = 20
ITEMS_AT_ONCE = 256
LETTERS_AT_ONCE = 1 << 18
"""Items, and letters in them, that a pass over the documents looks for; more items take more passes."""
BLOCK_CELLS = 1 << 22
"""Documents times terms in a tree."""
LEAF = 64
"""Documents in a ball that is not halved any more."""
MARGIN = 1e-3
"""By how much bounds are raised, as a share: far more than rounding can take off them."""

SEPARATORS = ~byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
NO_ID = np.iinfo(np.int64).max


class Items:
    """Items as counts of terms; a term is known by the hash of its letters."""

    def __init__(self, rows: pa.Table):
        self.ids, owners, hashes = rows.column(0).combine_chunks(), [], []
        seen = 0
        for part in slices(iter(rows.to_batches())):
            starts, ends, first = word_spans(part, SEPARATORS)
            hashes.append(word_hashes(part, starts, ends))
            owners.append(seen + np.repeat(np.arange(len(part.ids)), np.diff(first)))
            seen += len(part.ids)
        self.terms, number = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]), return_inverse=True)
        self.counts = np.zeros((seen, len(self.terms)))
        np.add.at(self.counts, (np.concatenate([*owners, np.zeros(0, np.int64)]).astype(int), number), 1)


def _vectors(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maybe = np.zeros(1 << 20, bool)
        maybe[terms >> np.uint64(44)] = True
        for part in slices(batches):
            starts, ends, first = word_spans(part, SEPARATORS)
            words = word_hashes(part, starts, ends)
            at = np.flatnonzero(maybe[words >> np.uint64(44)])
            number = np.minimum(np.searchsorted(terms, words[at]), max(len(terms) - 1, 0))
            known = terms[number] == words[at] if len(terms) else np.zeros(0, bool)
            doc = np.searchsorted(first, at[known], "right") - 1
            cells, counts = np.unique(doc * max(len(terms), 1) + number[known], return_counts=True)
            edges = pa.array(np.searchsorted(cells, np.arange(len(part.ids) + 1) * max(len(terms), 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.ids, pa.array(np.diff(first)), pa.ListArray.from_arrays(edges, pa.array(cells % max(len(terms), 1), pa.int32())), pa.ListArray.from_arrays(edges, pa.array(counts, pa.int32()))],
                names=["doc_id", "n", "terms", "counts"])

    return vectors


class Ball:
    """Documents from ``low`` to ``high`` around a mean."""

    def __init__(self, points: np.ndarray, order: np.ndarray, low: int, high: int):
        own = points[low:high]
        self.low, self.high, self.mean = low, high, own.mean(0)
        away = np.sqrt(np.square(own - self.mean).sum(1))
        self.radius = float(away.max()) * (1 + MARGIN) + MARGIN * float(np.abs(self.mean).max(initial=0))
        self.halves: list[Ball] = []
        if high - low > LEAF:
            one = own[away.argmax()]
            other = own[np.square(own - one).sum(1).argmax()]
            middle = (high - low) // 2
            dealt = np.argpartition(own @ (other - one), middle)
            order[low:high], points[low:high] = order[low:high][dealt], own[dealt]
            self.halves = [Ball(points, order, low, low + middle), Ball(points, order, low + middle, high)]


class Search:
    """The best documents so far for each item."""

    def __init__(self, wanted: np.ndarray, scale: np.ndarray, top: int):
        """wanted: what an item weighs each term, in whole numbers; scale: factors that even out the terms' part in distances."""
        # Sums below 2**53 are exact as doubles, which multiply far faster than whole numbers.
        self.wanted = wanted if wanted.sum(1).max(initial=0) * 1_000_000 < 2**53 else wanted.astype(np.int64)
        self.scale = scale
        self.scaled = (wanted / np.where(scale > 0, scale, 1)).astype(np.float32)
        self.lengths = np.sqrt(np.square(self.scaled.astype(float)).sum(1))
        self.scores = np.zeros((len(wanted), top), np.int64)
        self.docs = np.full((len(wanted), top), NO_ID)
        self.scored = 0

    def bounds(self, ball: Ball, items: np.ndarray) -> np.ndarray:
        """At most so much more than its worst kept document can each item get from the ball."""
        reach = self.scaled[items] @ ball.mean + self.lengths[items] * ball.radius
        return reach * (1 + MARGIN) + 1 - np.maximum(self.scores[items, -1], 1)

    def keep(self, items: np.ndarray, scores: np.ndarray, docs: np.ndarray) -> None:
        better = (scores >= np.maximum(self.scores[items, -1:], 1)).any(1)
        items, scores = items[better], scores[better]
        scores = np.concatenate([self.scores[items], scores], 1)
        docs = np.concatenate([self.docs[items], np.broadcast_to(docs, (len(items), len(docs)))], 1)
        first = np.lexsort((docs, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[items], self.docs[items] = np.take_along_axis(scores, first, 1), np.take_along_axis(docs, first, 1)

    def add(self, held: np.ndarray, docs: np.ndarray) -> None:
        """Look for better documents among these: ``held`` has whole numbers by document and term."""
        order, points = np.arange(len(docs)), held * self.scale.astype(np.float32)
        root, everything = Ball(points, order, 0, len(docs)), np.arange(len(self.wanted))
        waiting = [(0.0, 0, root, everything)]
        opened = 0
        while waiting:
            _, _, ball, items = heapq.heappop(waiting)
            items = items[self.bounds(ball, items) >= 0]
            if not len(items):
                continue
            if not ball.halves:
                own = order[ball.low : ball.high]
                self.scored += len(own) * len(items)
                self.keep(items, (self.wanted[items] @ held[own].T.astype(self.wanted.dtype)).astype(np.int64), docs[own])
            for half in ball.halves:
                opened += 1
                heapq.heappush(waiting, (-float(self.bounds(half, items).max()), opened, half, items))


def _search(wanted: np.ndarray, weights: np.ndarray, documents: int, total: int, top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(wanted, np.sqrt(weights), top)
        rows = max(LEAF, BLOCK_CELLS // max(len(weights), 1))
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                ids, sizes = part.column(0).fill_null(NO_ID).to_numpy(), part.column(1).to_numpy()
                terms, counts = (part.column(k).flatten().to_numpy().astype(np.int64) for k in (2, 3))
                lengths = part.column(2).value_lengths().to_numpy()
                size = np.repeat(75 + (25 * sizes * documents) // max(total, 1), lengths)
                held = np.zeros((part.num_rows, len(weights)), np.float32)
                held[np.repeat(np.arange(part.num_rows), lengths), terms] = (1_000_000_000 * counts) // (1000 * counts + 12 * size)
                found.add(held, ids)
        item, place = np.nonzero(found.scores)
        docs = found.docs[item, place]
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), pa.array(docs, mask=docs == NO_ID), pa.array(found.scores[item, place])], names=["item", "doc_id", "score"])

    return search


def _ranked(docs: DataFrame, rows: pa.Table, item_type: str, top: int) -> DataFrame:
    items, spark = Items(rows), docs.sparkSession
    vectors = saved(id_and_text(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                    .mapInArrow(_vectors(items.terms), "doc_id long, n long, terms array<int>, counts array<int>"), "term_vectors")
    documents, total = vectors.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    frequency = np.zeros(len(items.terms))
    frequency[holding["term"].to_numpy()] = holding["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequency.tolist()], float)
    found = vectors.where(F.size("terms") > 0).mapInArrow(
        _search(items.counts * weights, weights, documents, total, top), "item int, doc_id long, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    names = spark.createDataFrame(pa.table({"item": pa.array(range(len(items.ids)), pa.int32()), "item_id": items.ids}))
    return ranked.join(F.broadcast(names), "item").select(F.col("item_id").cast(item_type).alias("item_id"), "rank", "doc_id", "score")


def ranked_search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents for each item (item_id, text), those with a score only.

    Terms are runs of ASCII letters and digits and of any other characters beyond
    ASCII; only A-Z are lower-cased.  Rare terms weigh more, further occurrences
    less, and long documents are held back.  Of equal scores the lower document id
    comes first.  Null and empty texts hold nothing; repeated documents rank side by
    side, repeated items count once.
    """
    known = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    count, letters = known.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    passes = max(1, -(-count // ITEMS_AT_ONCE), -(-letters // LETTERS_AT_ONCE))
    parts = [known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow() for k in range(passes)]
    item_type = dict(items.dtypes)["item_id"]
    return reduce(DataFrame.union, [_ranked(docs, part, item_type, top) for part in parts])


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranked_search(read_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))
