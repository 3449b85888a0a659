"""Benchmark items that occur in documents, word for word or with small edits.

A random walk along a word sequence (Chakraborty, Goldenberg and Koucký's
embedding) turns edits into few differing positions: at each step it notes the
word it stands on, and that word's hash decides whether it moves on, so two
walks that an edit drives apart soon meet again.  A few steps picked at random
then make a key that two similar passages share with good probability, and
several walks with several keys make a miss unlikely.

Windows in proportion to the items' sizes start at every fourth word of the
documents, and at every word of the items.  Where keys agree, the edit distance
between the whole item and the passage decides.  Items too short for windows are
looked for word for word at every word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclens.llm.texts import byte_table, id_and_text, mix, read_documents, slices, word_hashes, word_spans

STRIDE = 4
LEAST_WORDS = 8
"""A shorter item is found only word for word."""
WINDOWS = (4, 6, 9, 13, 19, 28, 42, 63, 94)
"""Words in a window; an item is looked for with the largest up to half its size."""
WALKS = 4
STEPS_IN_KEY = 4
LEAST_ALIKE = 0.6
"""Share of a window's words that a passage must hold for the whole item to be compared."""
MOST_EDITS = 0.2
"""Words inserted, left out or replaced, as a share of the item's words."""
ITEMS_AT_ONCE = 20_000
"""Items that a pass over the documents looks for; more items take more passes."""

SEPARATORS = ~byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def _plan() -> dict[int, dict[int, list[int]]]:
    """For each walk and step, the window sizes whose keys take that step in."""
    rng = np.random.default_rng(17)
    plan: dict[int, dict[int, list[int]]] = {}
    for walk in range(WALKS):
        plan[walk] = defaultdict(list)
        for size in WINDOWS:
            for step in rng.choice(2 * size - 2, STEPS_IN_KEY, replace=False):
                plan[walk][int(step)].append(size)
    return plan


PLAN = _plan()


def keys(words: np.ndarray, starts: np.ndarray, sizes: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each walk and window size, the keys of the windows that start at these words."""
    padded = np.concatenate([words, np.zeros(2 * max(sizes, default=0) + 1, np.uint64)])
    for walk, steps in PLAN.items():
        turned = mix(padded + np.uint64(walk + 1))
        found = {size: np.full(len(starts), size * WALKS + walk, np.uint64) for size in sizes}
        at = starts.copy()
        for step in range(2 * max(sizes, default=0)):
            here = turned[at]
            for size in steps.get(step, ()):
                if size in found:
                    found[size] = (found[size] ^ here) * np.uint64(0x9E3779B97F4A7C15)
                    found[size] ^= found[size] >> np.uint64(32)
            at += ((here >> np.uint64(step % 61)) & np.uint64(1)).astype(np.int64)
        yield from found.items()


def sequence_keys(words: np.ndarray, size: int) -> np.ndarray:
    """A key of the ``size`` words from each word on."""
    count = max(len(words) - size + 1, 0)
    found = np.zeros(count, np.uint64)
    for k in range(size):
        found = mix(found ^ words[k : k + count]) + np.uint64(k + 1)
    return found


def closest(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The stretch of ``text`` with the least edit distance to ``item``: distance, start and end."""
    places = np.arange(len(text) + 1)
    cost, start = np.zeros(len(text) + 1, np.int64), places.copy()
    scale = len(text) + len(item) + 2  # cost and start travel in one number, so that the least cost brings its start
    best = cost * scale + start
    for i, word in enumerate(item, 1):
        replaced = best[:-1] + (text != word) * scale
        left_out = best + scale
        new = np.concatenate([left_out[:1], np.minimum(replaced, left_out[1:])])
        best = np.minimum.accumulate(new - places * scale) + places * scale
    end = int((best // scale).argmin())
    return int(best[end] // scale), int(best[end] % scale), end


class Items:
    """Benchmark items by the keys of their windows."""

    def __init__(self, rows: pa.Table):
        self.ids, self.words, self.sizes = [], [], set()
        all_keys, places, short = [], [], defaultdict(list)
        for part in slices(iter(rows.to_batches())):
            starts, ends, first = word_spans(part, SEPARATORS)
            hashes = word_hashes(part, starts, ends)
            for i, item in enumerate(part.ids.to_pylist()):
                words = hashes[first[i] : first[i + 1]]
                if len(words) < LEAST_WORDS:
                    if len(words):
                        short[len(words)].append((int(sequence_keys(words, len(words))[0]), len(self.ids)))
                        self.ids.append(item)
                        self.words.append(words)
                    continue
                size = max(s for s in WINDOWS if s <= len(words) // 2)
                offsets = np.arange(len(words) - size + 1)
                for _, found in keys(words, offsets, {size}):
                    all_keys.append(found)
                    places.append(np.stack([np.full(len(offsets), len(self.ids)), offsets]))
                self.sizes.add(size)
                self.ids.append(item)
                self.words.append(words)
        self.short = {size: tuple(map(np.array, zip(*sorted(own), strict=True))) for size, own in short.items()}
        self.keys = np.concatenate([*all_keys, np.zeros(0, np.uint64)])
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.places = self.keys[order], np.concatenate([*places, np.zeros((2, 0), np.int64)], 1)[:, order]
        self.flat = np.concatenate([*self.words, np.zeros(0, np.uint64)])
        self.begins = np.cumsum([0, *map(len, self.words)])
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.keys >> np.uint64(42)] = True

    def exact(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Short items and the places in the words where they begin, in order for each size."""
        for size, (known, numbers) in self.short.items():
            own, known = sequence_keys(words, size), known.astype(np.uint64)
            low, high = (np.searchsorted(known, own, side) for side in ("left", "right"))
            for begin in np.flatnonzero(high > low).tolist():
                for item in numbers[low[begin] : high[begin]].tolist():
                    if np.array_equal(self.words[item], words[begin : begin + size]):
                        yield item, begin

    def alike(self, words: np.ndarray, begin: np.ndarray, own: np.ndarray, size: int) -> np.ndarray:
        """Whether a window of the words holds most words of an item's window."""
        places = np.arange(size)
        theirs = words[np.minimum(begin[:, None] + places, len(words) - 1)]
        return (self.flat[own[:, None] + places][:, :, None] == theirs[:, None, :]).any(2).mean(1) >= LEAST_ALIKE

    def candidates(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Item and place in the words where it would begin, for windows that share a key with it."""
        found = [np.zeros((2, 0), np.int64)]
        for size, own in keys(words, starts, self.sizes):
            maybe = np.flatnonzero(self.seen[own >> np.uint64(42)])
            low, high = (np.searchsorted(self.keys, own[maybe], side) for side in ("left", "right"))
            times = high - low
            at = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            (item, offset), begin = self.places[:, at], np.repeat(starts[maybe], times)
            alike = self.alike(words, begin, self.begins[item] + offset, size)
            found.append(np.stack([item, begin - offset])[:, alike])
        return np.unique(np.concatenate(found, 1), axis=1)


SCHEMA = "first_word long, last_word long, start long, end long, edits int"


def _search(items: Items) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            starts, ends, first = word_spans(part, SEPARATORS)
            words = word_hashes(part, starts, ends)
            counts = np.diff(first)
            windows = -(-counts // STRIDE)
            at = np.repeat(first[:-1] - STRIDE * (np.cumsum(windows) - windows), windows) + STRIDE * np.arange(windows.sum())
            rows: list[tuple] = []
            until: dict[tuple[int, int], int] = {}
            found = items.candidates(words, at)
            owner = np.searchsorted(first, np.clip(found[1], 0, None), "right") - 1
            for (item, begin), doc in zip(found.T.tolist(), owner.tolist(), strict=True):
                own, slack = items.words[item], int(MOST_EDITS * len(items.words[item]))
                doc = max(doc, 0)
                for d in {doc, min(doc + 1, len(counts) - 1)} if begin + slack + STRIDE >= first[doc + 1] or begin < first[doc] else {doc}:
                    low, high = max(begin - slack, first[d], until.get((item, d), 0)), min(begin + len(own) + slack, first[d + 1])
                    text = words[low:high]
                    if high - low < len(own) - slack or np.isin(own, text).sum() < len(own) - slack:
                        continue
                    edits, a, b = closest(own, text)
                    if edits <= slack:
                        until[item, d] = low + b
                        rows.append((d, item, low + a, low + b, edits))
            for item, begin in items.exact(words):
                doc, end = int(np.searchsorted(first, begin, "right")) - 1, begin + len(items.words[item])
                if end <= first[doc + 1] and begin >= until.get((item, doc), 0):
                    until[item, doc] = end
                    rows.append((doc, item, begin, end, 0))
            if rows:
                doc, item, a, b, edits = map(np.array, zip(*rows, strict=True))
                letters = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])  # characters, not bytes
                yield pa.RecordBatch.from_arrays(
                    [part.ids.take(pa.array(doc)), pa.array([items.ids[i] for i in item], items.id_type), *(pa.array(x) for x in (a - first[doc], b - first[doc], letters[starts[a]] - letters[part.bounds[doc]], letters[ends[b - 1]] - letters[part.bounds[doc]])), pa.array(edits, pa.int32())],
                    names=["doc_id", "item_id", *(c.split()[0] for c in SCHEMA.split(", "))],
                )

    return search


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of documents that are a benchmark item (item_id, text) but for small edits.

    Words are compared without case or punctuation.  Each passage has its words
    (``last_word`` exclusive), its characters from ``start`` to ``end`` and the
    words ``edits`` changed.  Items of fewer than eight words are found without
    any edits only.  Nothing is found in null and empty texts.  Repeated rows are found repeatedly,
    repeated items once.
    """
    known = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    passes = -(-known.count() // ITEMS_AT_ONCE)
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(benchmark.dtypes)['item_id']}, {SCHEMA}"
    found = []
    for k in range(max(passes, 1)):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(max(passes, 1))) == k).toArrow()
        items = Items(rows)
        items.id_type = rows.schema.field(0).type
        found.append(id_and_text(docs).mapInArrow(_search(items), schema))
    return reduce(DataFrame.union, found)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items in all documents."""
    return leaks(read_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))


def without_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents without any benchmark item of eight or more words, each row as it was.

    Shorter items ("Yes.") turn up in any text, so they are no reason to drop one.
    """
    found = leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    found = found.where(F.col("last_word") - F.col("first_word") + F.col("edits") >= LEAST_WORDS).select("doc_id").distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]), "left_anti")
