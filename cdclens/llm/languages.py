"""Languages of documents, as a mixture inferred from n-grams.

Each language is known by how often three bytes in a row occur in it.  A document
is taken as words drawn from several languages, and expectation maximisation
finds the shares that make its words likeliest: given shares, each word is split
among the languages by how likely each makes it, and the split words give new
shares.  More languages always fit better, so each one beyond the first must
raise the likelihood by more than a penalty.  A quoted phrase or a foreign name
then doesn't count, and a text in two languages gets both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclens.llm.texts import LOWER, SLICE_BYTES, Slice, byte_table, id_and_text, read_documents, slices

CELL_BITS = 17
"""Three bytes are counted in one of so many cells for each language."""
SAMPLE_DOCUMENTS = 2000
"""About so many documents of each language are learned from, those with the smallest hashes of their ids; all, if there are fewer."""
SMOOTHING = 2000.0
"""N-grams of all languages together that are added to each one's counts."""
MOST_BYTES = 24
"""A longer word counts as several, since some scripts put no space between words."""
STEPS = 20
PENALTY = 4.0
"""Log-likelihood that another language must bring for each e-fold of words."""
UNKNOWN = "und"

SPACE = 32
LETTERS = np.where(byte_table((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)), LOWER, SPACE).astype(np.uint8)


def pieces(part: Slice) -> Iterator[Slice]:
    """A slice as it is, but a very long text in pieces."""
    if len(part.ids) > 1 or len(part.data) <= 2 * SLICE_BYTES:
        yield part
        return
    for start in range(0, len(part.data), SLICE_BYTES):
        data = part.data[start : start + SLICE_BYTES]
        yield Slice(part.ids, data, np.array([0, len(data)]))


def ngrams(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of the n-grams that end in a word or just after it, their places, and which of them begin a word."""
    letters = LETTERS[part.data]
    before, earlier = np.full((2, len(letters)), SPACE, np.uint8)
    before[1:], earlier[2:] = letters[:-1], letters[:-2]
    first = part.bounds[:-1][part.bounds[:-1] < len(letters)]
    before[first] = earlier[first] = SPACE
    second = first + 1
    earlier[second[second < len(letters)]] = SPACE
    at = np.flatnonzero((letters != SPACE) | (before != SPACE))
    codes = (earlier[at].astype(np.uint32) << 16) | (before[at].astype(np.uint32) << 8) | letters[at]
    cells = (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - CELL_BITS)
    begins = before[at] == SPACE
    word = np.maximum.accumulate(np.where(begins, at, 0))
    return cells, at, begins | ((at - word) % MOST_BYTES == 0) & (letters[at] != SPACE)


class Model(NamedTuple):
    """``likelihood``: log-probability of each cell's n-grams by language, over the three n-grams that each byte is in."""

    languages: list[str]
    likelihood: np.ndarray


def smoothed(languages: list[str], counts: np.ndarray) -> Model:
    """A model from counts by cell and language."""
    shared = counts.sum(1, keepdims=True) + 0.01
    own = counts + SMOOTHING * shared / shared.sum()
    return Model(languages, (np.log(own / own.sum(0)) / 3).astype(np.float32))


def _count(languages: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) << CELL_BITS, np.int64)
        for part in (piece for whole in slices(batches) for piece in pieces(whole)):
            cells, at, _ = ngrams(part)
            language = part.ids.to_numpy()[np.searchsorted(part.bounds, at, "right") - 1]
            counts += np.bincount(cells + (language << CELL_BITS), minlength=len(counts))
        used = np.flatnonzero(counts)
        for own in np.array_split(used, len(used) // 50_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(counts[own])], names=["cell", "n"])

    return count


def fit(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Model:
    """Learn from documents with a language (doc_id, text, lang); the driver gets counts by cell."""
    known = docs.where("lang IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((1 << CELL_BITS, 0), np.float32))
    spark = docs.sparkSession
    rates = spark.createDataFrame([(lang, i, sample / sizes[lang]) for i, lang in enumerate(languages)], "lang string, language long, rate double")
    chosen = known.join(F.broadcast(rates), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("rate") * (1 << 30))
    counted = chosen.select("language", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_count(languages), "cell long, n long")
    rows = counted.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(languages) << CELL_BITS)
    counts[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return smoothed(languages, counts.reshape(len(languages), -1).T)


def word_likelihoods(part: Slice, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each word by language, and the first word of each text (one more at the end).

    In a very long text several words in a row count as one, so that what is kept has a bound.
    """
    found, owners, parts = [], [], list(pieces(part))
    for piece in parts:
        cells, at, begins = ngrams(piece)
        starts = np.flatnonzero(begins)[:: len(parts)]
        if len(starts):
            found.append(np.add.reduceat(model.likelihood[cells], starts, axis=0))
            owners.append(np.searchsorted(piece.bounds, at[starts], "right") - 1)
    if not found:
        return np.zeros((0, len(model.languages)), np.float32), np.zeros(len(part.ids) + 1, np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(owners), np.arange(len(part.ids) + 1))


def mixtures(likelihood: np.ndarray, first: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the languages in texts that all have words, and the log-likelihood with them."""
    sizes = np.diff(first)
    top = likelihood.max(1, keepdims=True)
    likely = np.exp(likelihood - top)
    shares = np.full((len(sizes), likelihood.shape[1]), 1 / likelihood.shape[1], np.float32)
    for _ in range(steps):
        split = likely * np.repeat(shares, sizes, axis=0)
        split /= split.sum(1, keepdims=True)
        shares = np.add.reduceat(split, first[:-1], axis=0) / sizes[:, None]
    mixed = np.log((likely * np.repeat(shares, sizes, axis=0)).sum(1).astype(float)) + top[:, 0]
    return shares, np.add.reduceat(mixed, first[:-1])


def select(likelihood: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text with words, its languages by share (others follow with 0) and the shares."""
    shares, _ = mixtures(likelihood, first)
    alone = np.add.reduceat(likelihood.astype(float), first[:-1], axis=0)
    order = np.argsort(-shares, axis=1, kind="stable")
    best = alone.argmax(1)
    order = np.concatenate([best[:, None], order[order != best[:, None]].reshape(len(best), -1)], 1)
    chosen = np.zeros(shares.shape)
    chosen[:, 0] = 1
    reached, open_texts = alone.max(1), np.arange(len(best))
    sizes = np.diff(first)
    for k in range(2, shares.shape[1] + 1):
        words = np.concatenate([np.arange(first[i], first[i + 1]) for i in open_texts])
        own = np.repeat(order[open_texts, :k], sizes[open_texts], axis=0)
        found, value = mixtures(np.take_along_axis(likelihood[words], own, 1), np.concatenate([[0], np.cumsum(sizes[open_texts])]))
        value -= PENALTY * (k - 1) * np.log(sizes[open_texts] + 1)
        better = value > reached[open_texts]
        open_texts = open_texts[better]
        if not len(open_texts):
            break
        reached[open_texts] = value[better]
        chosen[open_texts, :k] = found[better]
    again = np.argsort(-chosen, axis=1, kind="stable")
    return np.take_along_axis(order, again, 1), np.take_along_axis(chosen, again, 1)


def _predict(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = np.array([*model.languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max(1, 4 * SLICE_BYTES // max(len(names), 4))):
            likelihood, first = word_likelihoods(part, model)
            languages, scores = np.full(len(part.ids), UNKNOWN, object), np.zeros(len(part.ids))
            mixture: list[list[dict]] = [[] for _ in scores]
            worded = np.flatnonzero(np.diff(first))
            if len(worded) and model.languages:
                order, shares = select(likelihood, np.append(first[worded], first[-1]))
                languages[worded], scores[worded] = names[order[:, 0]], shares[:, 0]
                for i, own, share in zip(worded, order, shares, strict=True):
                    mixture[i] = [{"lang": names[k], "share": s} for k, s in zip(own, share.tolist(), strict=True) if s > 0]
            yield pa.RecordBatch.from_arrays(
                [part.ids, pa.array(languages, pa.string()), pa.array(np.minimum(scores, 1)), pa.array(mixture, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))],
                names=["doc_id", "lang_pred", "score", "languages"])

    return predict


def languages(docs: DataFrame, model: Model) -> DataFrame:
    """The main language of each document, its share, and all languages with their shares.

    Null texts and texts without any letter are ``und`` with share 0, as are all
    texts where no language is known.  Every row gives one row.
    """
    spelled = docs.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return id_and_text(spelled).mapInArrow(_predict(model), schema)


def document_languages(spark: SparkSession, tables: str, held_out: int = 1, folds: int = 3) -> DataFrame:
    """Languages of all documents, learned from those outside one fold."""
    docs = read_documents(spark, tables)
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds))
    model = fit(docs.where(fold != held_out))
    return languages(docs, model).select("doc_id", (fold == held_out).alias("held_out"), "lang_pred", "score", "languages")
