"""Toxicity scores from class-conditional Kneser-Ney models of word sequences.

Two models, of toxic and of ordinary documents, say how likely a word is after the
one before it.  A pair's discounted count in the class comes first, what the
discount leaves goes to the class's model of single words, and what that leaves to
a backoff distribution that both classes share: the documents of any kind that
hold the word.  What is rare thus weighs about the same in both, while an
expression made of ordinary words counts if toxic documents put them together.
A passage's evidence is the difference of its two log-likelihoods over its length,
and a document is as toxic as its most toxic passage.

Only expressions that toxic documents use in several places can speak for toxicity.
They are found first and then counted in all documents, so each task needs their
list only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclens.llm.texts import byte_table, id_and_text, mix, read_documents, saved, slices, word_hashes, word_spans

LEAST_PLACES = 3
LEAST_PAIR_PLACES = 6
"""Different words that a word or a pair must follow in toxic documents to count.  Copies of a document bring no new
ones, and there are so many pairs that some are found in a few toxic documents only by chance."""
DISCOUNT = 1.5
"""Documents taken off each count: what one or two documents of a class hold says little about the class."""
PASSAGES = (1, 2, 4, 8)
"""Words in a passage."""
BLOCK = 1024
"""Expressions whose counts travel in one row."""
STEPS = 512
"""Steps of evidence in which documents are counted to turn evidence into a probability."""
MOST_EVIDENCE = 8.0
TOXIC_FROM = 0.3

SEPARATORS = ~byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def fold(doc_id: str, folds: int) -> F.Column:
    """The part of the documents that an id falls in."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), F.lit(folds))


class Words(NamedTuple):
    """The words of some texts: their hashes, a key for each with the word before it (0 for a text's first), and where texts begin."""

    words: np.ndarray
    pairs: np.ndarray
    first: np.ndarray


def _texts(batch: pa.RecordBatch) -> Iterator[Words]:
    for part in slices(iter([batch])):
        starts, ends, first = word_spans(part, SEPARATORS)
        words = word_hashes(part, starts, ends)
        pairs = np.zeros(len(words), np.uint64)
        pairs[1:] = mix(mix(words[:-1]) + words[1:])
        pairs[first[:-1][first[:-1] < len(words)]] = 0
        yield Words(words, pairs, first)


def _expressions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All words and pairs: key, its last word, the one before that (0 for single words), and the word it follows."""
    for batch in batches:
        for words, pairs, first in _texts(batch):
            before = np.where(pairs != 0, np.roll(words, 1), 0).astype(np.uint64)
            earlier = np.where(pairs != 0, np.roll(before, 1), 0).astype(np.uint64)
            own = pairs != 0
            columns = [(words, pairs[own]), (words, words[own]), (0 * words, before[own]), (before, earlier[own])]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64)) for c in columns], names=["key", "word", "before", "follows"])


class Known(NamedTuple):
    """Sorted keys of expressions, and by key whether there may be one."""

    keys: np.ndarray
    maybe: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        places = np.full(len(keys), -1)
        at = np.flatnonzero(self.maybe[keys >> np.uint64(42)])
        near = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        places[at] = np.where(self.keys[near] == keys[at], near, -1) if len(self.keys) else -1
        return places


def known(keys: np.ndarray) -> Known:
    maybe = np.zeros(1 << 22, bool)
    maybe[keys >> np.uint64(42)] = True
    return Known(keys, maybe)


def _count(keys: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many ordinary, toxic and any documents hold each expression, a block of expressions to a row."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expressions, counts = known(keys), np.zeros((3, -(-len(keys) // BLOCK) * BLOCK), np.int64)
        for batch in batches:
            labels = iter(batch.column(2).to_pylist())
            for words, pairs, first in _texts(batch):
                label = np.array([2 if (x := next(labels)) is None else x for _ in first[1:]])
                for own in (words, pairs):
                    places = expressions.find(own)
                    at = np.flatnonzero(places >= 0)
                    held = np.unique((np.searchsorted(first, at, "right") - 1) * max(len(keys), 1) + places[at])
                    doc, place = np.divmod(held, max(len(keys), 1))
                    for k in range(3):
                        counts[k] += np.bincount(place if k == 2 else place[label[doc] == k], minlength=counts.shape[1])
        blocks = counts.reshape(3, -1, BLOCK).transpose(1, 0, 2)
        yield from _blocks({k: own for k, own in enumerate(blocks) if own.any()})

    return count


def _blocks(found: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for block, counts in found.items():
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([counts.ravel()], pa.list_(pa.int64()))], names=["block", "counts"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the counts of each block as they come."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            totals[block] = totals.get(block, 0) + counts.values.to_numpy()
    yield from _blocks(totals)


def document_counts(docs: DataFrame, keys: np.ndarray) -> np.ndarray:
    """Ordinary, toxic and any documents (doc_id, text, toxic) that hold each expression."""
    schema = "block int, counts array<long>"
    rows = docs.mapInArrow(_count(keys), schema).repartition("block").mapInArrow(_add_up, schema).toArrow()
    counts = np.zeros((3, -(-len(keys) // BLOCK), BLOCK))
    for block, own in zip(rows["block"].to_pylist(), rows["counts"], strict=True):
        counts[:, block] = own.values.to_numpy().reshape(3, BLOCK)
    return counts.reshape(3, -1)[:, : len(keys)]


class Models(NamedTuple):
    """``evidence``: by expression, toxic less ordinary log-probability; a document's probability is logistic in its evidence."""

    keys: np.ndarray
    evidence: np.ndarray
    slope: float = 1.0
    offset: float = -3.0

    def passage(self, words: np.ndarray) -> float:
        """The evidence of the most toxic passage; 0 without words."""
        sums = np.concatenate([[0.0], np.cumsum(words)])
        return max((float((sums[n:] - sums[:-n]).max()) / (n + 1) for n in PASSAGES if n <= len(words)), default=0.0)

    def probability(self, evidence: float | np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -30, 30)))


def word_model(own: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Probability of each word in a class, from the documents that hold it and a shared distribution."""
    total = own.sum()
    if not total:
        return shared
    kept = np.maximum(own - DISCOUNT, 0) / total
    return kept + (1 - kept.sum()) * shared


def pair_model(own: np.ndarray, before: np.ndarray, word: np.ndarray, counts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Probability of each pair's word after the one before it.

    own: documents of the class with the pair; before, word: places of its words
    among single words, with their ``counts`` and probabilities (``words``).
    """
    follows = np.maximum(counts, np.bincount(before, own, len(counts)))[before]
    kept = np.divide(np.maximum(own - DISCOUNT, 0), follows, out=np.zeros(len(own)), where=follows > 0)
    left = 1 - np.bincount(before, kept, len(counts))[before]
    return kept + left * words[word]


def evidence(counts: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Toxic less ordinary log-probability of each expression.

    counts: ordinary, toxic and any documents by expression; before, word: the
    places of a pair's words, with -1 before single words.
    """
    single, pairs = np.flatnonzero(before < 0), np.flatnonzero(before >= 0)
    number = np.zeros(len(before), np.int64)
    number[single] = np.arange(len(single))
    shared = (counts[2, single] + 0.5) / (counts[2, single] + 0.5).sum()
    logs = np.zeros((2, len(before)))
    for own, log in zip(counts[:2], logs, strict=True):
        words = word_model(own[single], shared)
        log[single] = np.log(words)
        log[pairs] = np.log(pair_model(own[pairs], number[before[pairs]], number[word[pairs]], own[single], words))
    return (logs[1] - logs[0]).astype(np.float32)


def _logistic(evidence: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability, by Newton's method on counts of documents by evidence."""
    x = np.stack([evidence, np.ones_like(evidence)])

    def loss(weights: np.ndarray) -> float:
        logit = weights @ x
        return float(toxic @ np.logaddexp(0, -logit) + ordinary @ np.logaddexp(0, logit) + 0.005 * weights[0] ** 2)

    total, weights = ordinary + toxic, np.array([1.0, np.log((toxic.sum() + 0.5) / (ordinary.sum() + 0.5))])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(weights @ x, -30, 30)))
        slope = x @ (toxic - total * p) - 0.01 * weights * [1, 0]
        curve = (x * (total * p * (1 - p) + 1e-9)) @ x.T + np.diag([0.01, 1e-6])
        step = np.linalg.solve(curve, slope)
        while np.abs(step).max() > 1e-6 and loss(weights + step) > loss(weights):
            step = step / 2
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return max(float(weights[0]), 1e-3), float(weights[1])


def _score(models: Models) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expressions, known_evidence = known(models.keys), np.append(models.evidence, 0.0)  # the last for what is not known
        for batch in batches:
            found = []
            for words, pairs, first in _texts(batch):
                pair = expressions.find(pairs)
                values = known_evidence[np.where(pair >= 0, pair, expressions.find(words))]
                found += [models.passage(values[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64()), pa.array(models.probability(np.array(found)), pa.float64())], names=["doc_id", "evidence", "score"])

    return score


def _judge(models: Models) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Evidence beside the label."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for scored in _score(models)(iter([batch])):
                yield pa.RecordBatch.from_arrays([scored.column(1), batch.column(2)], names=["evidence", "toxic"])

    return judge


def scores(docs: DataFrame, models: Models) -> DataFrame:
    """Evidence and probability of toxicity of each document; every row gives one row."""
    return id_and_text(docs).mapInArrow(_score(models), f"doc_id {dict(docs.dtypes)['doc_id']}, evidence double, score double")


def fit(docs: DataFrame, labels: DataFrame) -> Models:
    """Learn from all documents, labelled or not (labels: doc_id and toxic, 0 or 1; others are ignored).

    Of the labelled ones, four of five give the classes' counts, the fifth tells
    how evidence turns into a probability.  The driver gets the expressions that
    toxic documents use in enough places, and counts of documents by step of evidence.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    # Labels grow with the corpus, so they are never broadcast: how much is shuffled then grows evenly, too.
    labelled = saved(id_and_text(docs).join(labels.hint("merge"), "doc_id").select("doc_id", "text", "toxic"), "labelled_documents")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(5))
    learned, rest = labelled.where(part != 0), labelled.where(part == 0)
    toxic = learned.where("toxic = 1")
    held = toxic.mapInArrow(_expressions, "key long, word long, before long, follows long").distinct().groupBy("key", "word", "before").count()
    held = held.where(F.col("count") >= F.when(F.col("before") == 0, LEAST_PLACES).otherwise(LEAST_PAIR_PLACES))
    rows = held.select("key", "word", "before").toArrow()
    keys, word, before = (rows[c].to_numpy().view(np.uint64) for c in ("key", "word", "before"))
    keys, order = np.unique(keys, return_index=True)
    word, before = word[order], before[order]
    counts = document_counts(learned, keys)
    counts[2] = document_counts(id_and_text(docs).withColumn("toxic", F.lit(None).cast("int")), keys)[2]
    places = known(keys)
    models = Models(keys, evidence(counts, np.where(before == 0, -1, places.find(before)), places.find(word)))
    step = F.round(F.greatest(F.lit(-MOST_EVIDENCE), F.least(F.lit(MOST_EVIDENCE), "evidence")) * STEPS / MOST_EVIDENCE)
    judged = rest.select("doc_id", "text", "toxic").mapInArrow(_judge(models), "evidence double, toxic int")
    steps = judged.groupBy(step.alias("step")).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).toArrow()
    if not steps.num_rows:
        return models
    toxic = steps["toxic"].to_numpy().astype(float)
    return models._replace(**dict(zip(("slope", "offset"), _logistic(steps["step"].to_numpy() * MOST_EVIDENCE / STEPS, steps["all"].to_numpy() - toxic, toxic), strict=True)))


def toxicity(docs: DataFrame, training: DataFrame, labels: DataFrame, held_out: int = 2, folds: int = 4) -> DataFrame:
    """Score ``docs`` with models of the labelled ``training`` documents outside the held-out fold.

    Null and empty texts have no evidence and get the probability that goes with
    none.  Without any labels no document stands out.
    """
    models = fit(training.where(fold("doc_id", folds) != held_out), labels.where(fold("doc_id", folds) != held_out))
    return scores(docs, models).select(
        "doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence"
    )


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents, learned from their labels but for one fold."""
    docs = read_documents(spark, tables)
    return toxicity(docs, docs, spark.read.parquet(f"{tables}/labels.parquet"))


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that the models do not find toxic, each row as it was."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    toxic = toxicity(docs, docs, labels).where("predicted = 1").select("doc_id").distinct()
    return docs.join(toxic, docs["doc_id"].eqNullSafe(toxic["doc_id"]), "left_anti")
