"""Quality scores from a small convolutional network over bytes, in numpy.

Learned filters slide over the bytes of a document.  What they find is averaged
over chunks that overlap by half and together cover the whole text, a second
layer looks at each chunk, its largest answers over all chunks are kept, and
they combine into one probability.  Text that repeats itself, shouts or is
strewn with signs shifts the averages of its chunks, wherever it stands.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclens.llm.texts import id_and_text, read_documents, slices
from cdclens.llm.toxicity import fold

WIDTH = 8
"""Bytes that a filter sees."""
STRIDE = 2
FILTERS = 32
HALF_CHUNK = 64
"""Filter positions in half a chunk: a chunk is 256 bytes and starts 128 after the one before."""
UNITS = 32
BLOCK = 1024
"""Half chunks that are scored at once, so that memory does not grow with a text."""
SAMPLE_DOCUMENTS = 2000
"""Labelled documents to learn from at most: those with the smallest hashes of their ids."""
PASSES = 6
GOOD_FROM = 0.3

BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float32) * 2 - 1
"""A byte as eight inputs of the filters."""


class Network:
    """Weights by layer: filters, chunk units, output; ``backward`` gives their slopes for the document last scored."""

    def __init__(self, weights: list[np.ndarray] | None = None):
        rng = np.random.default_rng(11)
        shapes = [(8 * WIDTH + 1, FILTERS), (FILTERS + 1, UNITS), (UNITS + 1, 1)]
        self.weights = weights or [(rng.standard_normal(s) / np.sqrt(s[0])).astype(np.float32) for s in shapes]

    def chunks(self, data: np.ndarray) -> np.ndarray:
        """Average answer of each filter in each chunk."""
        filters, _, _ = self.weights
        count = max(1, -(-max(len(data) - WIDTH, 0) // STRIDE) + 1)
        padded = np.full((count - 1) * STRIDE + WIDTH, 32, np.uint8)
        padded[: len(data)] = data
        bits = BITS[padded]
        windows = np.lib.stride_tricks.as_strided(bits, (count, 8 * WIDTH), (bits.strides[0] * STRIDE, bits.strides[1]))
        self.windows = windows
        self.found = np.maximum(windows @ filters[:-1] + filters[-1], 0)
        edges = np.arange(0, count, HALF_CHUNK)
        sums = np.add.reduceat(self.found, edges, axis=0)
        sizes = np.diff([*edges, count])[:, None]
        if len(sums) > 1:  # a chunk is a half and the one after it
            sums, sizes = sums[:-1] + sums[1:], sizes[:-1] + sizes[1:]
        self.sizes = sizes
        return sums / sizes

    def logit(self, data: np.ndarray) -> float:
        _, units, output = self.weights
        self.means = self.chunks(data)
        answers = self.means @ units[:-1] + units[-1]
        self.best = answers.argmax(0)
        self.pooled = np.maximum(answers[self.best, np.arange(UNITS)], 0)
        return float(self.pooled @ output[:-1, 0] + output[-1, 0])

    def score(self, data: np.ndarray) -> float:
        """The same as ``logit``, block by block: only the largest answers so far are kept."""
        _, units, output = self.weights
        count = max(1, -(-max(len(data) - WIDTH, 0) // STRIDE) + 1)
        best = np.zeros(UNITS, np.float32)
        for start in range(0, max(1, count - HALF_CHUNK), BLOCK * HALF_CHUNK):
            end = start + (BLOCK + 1) * HALF_CHUNK  # the last chunk needs the half after the block
            means = self.chunks(data[start * STRIDE : (end - 1) * STRIDE + WIDTH])
            best = np.maximum(best, (means @ units[:-1] + units[-1]).max(0))
        return float(best @ output[:-1, 0] + output[-1, 0])

    def backward(self, error: float) -> list[np.ndarray]:
        filters, units, output = self.weights
        to_output = np.append(self.pooled, 1)[:, None] * error
        to_unit = error * output[:-1, 0] * (self.pooled > 0)
        means = self.means[self.best]
        to_units = np.vstack([means.T * to_unit, to_unit])
        to_filters = np.zeros_like(filters)
        chunks = np.zeros_like(self.means)
        np.add.at(chunks, self.best, to_unit[:, None] * units[:-1].T)
        for k in np.unique(self.best[to_unit != 0]):
            at = slice(k * HALF_CHUNK, k * HALF_CHUNK + int(self.sizes[k, 0]))
            back = (self.found[at] > 0) * (chunks[k] / self.sizes[k, 0])
            to_filters[:-1] += self.windows[at].T @ back
            to_filters[-1] += back.sum(0)
        return [to_filters, to_units, to_output]


def fit(texts: list[bytes], labels: list[int], passes: int = PASSES, batch: int = 16) -> Network:
    """Learn by Adam's method over shuffled documents; no texts give an untrained network."""
    network, rng = Network(), np.random.default_rng(5)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in network.weights]
    data, step = [np.frombuffer(t, np.uint8) for t in texts], 0
    steps = passes * -(-len(data) // batch)
    for _ in range(passes):
        order = rng.permutation(len(data))
        for start in range(0, len(order), batch):
            slopes = [np.zeros_like(w) for w in network.weights]
            chosen = order[start : start + batch]
            for i in chosen:
                error = 1 / (1 + np.exp(-np.clip(network.logit(data[i]), -30, 30))) - labels[i]
                for total, slope in zip(slopes, network.backward(error / len(chosen)), strict=True):
                    total += slope
            step += 1
            rate = 0.01 * (1 - step / (steps + 1))
            for weight, slope, moment in zip(network.weights, slopes, moments, strict=True):
                moment[0] = 0.9 * moment[0] + 0.1 * slope
                moment[1] = 0.99 * moment[1] + 0.01 * slope**2
                weight -= (rate * moment[0] / (1 - 0.9**step) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return network


def _score(weights: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(weights)
        for part in slices(batches):
            logits = [network.score(part.data[a:b]) for a, b in zip(part.bounds[:-1], part.bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.ids, pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))), pa.float64())], names=["doc_id", "score"])

    return score


def quality(docs: DataFrame, training: DataFrame, labels: DataFrame, held_out: int = 0, folds: int = 5, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Probability that each document is of good quality.

    The network learns from at most ``sample`` labelled documents (labels:
    doc_id and quality, 0 or 1) outside the held-out fold, which the driver gets
    whole.  Null and empty texts are scored like white space; every row gives
    one row.
    """
    known = labels.where("quality in (0, 1)").where(fold("doc_id", folds) != held_out).select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = id_and_text(training).join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", F.encode("text", "UTF-8").alias("text"), "quality").toArrow().sort_by("doc_id")
    network = fit(rows["text"].to_pylist(), rows["quality"].to_pylist())
    found = id_and_text(docs).mapInArrow(_score(network.weights), f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
    return found.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of all documents, learned from a sample of their labels outside one fold."""
    docs = read_documents(spark, tables)
    return quality(docs, docs, spark.read.parquet(f"{tables}/labels.parquet"))
