"""Words that are spelling variants of more frequent ones.

Two words are near if one letter inserted, deleted or replaced makes one the
other.  As a multiset of letters, a word is a binary vector with a place for each
letter's first, second and further occurrence, and such an edit changes at most
two places.  Arasu, Ganti and Kaushik's PartEnum finds all vectors so close
without comparing everything: the places are dealt into parts, and with two
changes all parts but some two are equal, so every way to leave out two parts
gives a signature, and near words share at least one.  A word that is a letter
longer differs in one place only, so leaving out one part is enough there.
Words that share a signature are compared letter by letter inside the join,
which lets only near ones out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdclens.llm.texts import LOWER, id_and_text, mix, saved

LEAST_LETTERS = 6
LEAST_COUNT = 5
"""Occurrences in all texts from which on a word counts."""
TIMES = 5
"""A near word is a word's form if it occurs at least so many times as often."""
PARTS_OF_EQUAL_LENGTH = 6
PARTS_OF_OTHER_LENGTH = 4
KEPT_WORDS = 400_000
"""Different words that a task counts before it hands them on."""
PIECE = 1 << 20
"""Characters searched for words at once."""

FREQUENT_LETTERS = "eantrisoduhlcmgbpfvwkzyjqx"
"""Letters by frequency; dealt out in turn, they make parts of like weight."""

_WORD = re.compile(f"[a-zÀ-ÿ]{{{LEAST_LETTERS},}}")
_BREAK = re.compile("[^a-zÀ-ÿ]")
_SAME, _LONGER, _SHORTER = range(3)


def lower(text: str) -> str:
    """The text with A-Z as a-z and all else as it is."""
    return text.encode().translate(LOWER.tobytes()).decode()


def words(text: str) -> Iterator[list[str]]:
    """All runs of at least six letters of a lower-cased text, some at a time."""
    start = 0
    while start < len(text):
        gap = _BREAK.search(text, start + PIECE)
        end = gap.start() if gap else len(text)
        yield _WORD.findall(text, start, end)
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def handed_on() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column(1):
            for found in words(lower(text.as_py())):
                counts.update(found)
            if len(counts) > KEPT_WORDS:
                yield handed_on()
                counts.clear()
    yield handed_on()


def frequent_words(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """How often each word of six or more letters occurs in all texts, if at least ``least`` times."""
    counted = id_and_text(docs).mapInArrow(_count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _parts(letters: np.ndarray, starts: np.ndarray, parts: int) -> np.ndarray:
    """For each word and part, a hash of the letters that fall in the part, in whatever order they stand."""
    rank = np.arange(0x110000) if letters.max(initial=0) > 255 else np.arange(256)
    rank[[ord(c) for c in FREQUENT_LETTERS]] = np.arange(len(FREQUENT_LETTERS))
    own, value = rank[letters] % parts, mix(letters.astype(np.uint64) + np.uint64(1))
    return np.stack([np.add.reduceat(np.where(own == k, value, np.uint64(0)), starts) for k in range(parts)])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(0).to_pylist()
        sizes = np.array([len(w) for w in texts], np.uint64)
        letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)

        def signatures(parts: np.ndarray, left_out: int, size: np.ndarray) -> Iterator[np.ndarray]:
            for kept in combinations(range(len(parts)), len(parts) - left_out):
                found = mix(size * np.uint64(4) + np.uint64(left_out))
                for k in kept:
                    found = mix(found ^ parts[k]) + np.uint64(k)
                yield found

        same, other = _parts(letters, starts, PARTS_OF_EQUAL_LENGTH), _parts(letters, starts, PARTS_OF_OTHER_LENGTH)
        for role, found in [(_SAME, signatures(same, 2, sizes)), (_LONGER, signatures(other, 1, sizes)), (_SHORTER, signatures(other, 1, sizes + np.uint64(1)))]:
            for signature in found:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(np.full(len(texts), role, np.int8)), pa.array(signature.view(np.int64))],
                    names=["word", "n", "role", "signature"])


def near_words(counted: DataFrame) -> DataFrame:
    """All pairs of words (word, n) that one edit apart, each in both directions: word, other, other_n."""
    signed = counted.select("word", "n").mapInArrow(_signatures, "word string, n long, role byte, signature long")
    a, b = signed.alias("a"), signed.alias("b")
    same = (F.col("a.role") == _SAME) & (F.col("b.role") == _SAME) & (F.col("a.word") < F.col("b.word"))
    longer = (F.col("a.role") == _LONGER) & (F.col("b.role") == _SHORTER)
    near = F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1
    # Each word has 23 signatures, so a list of words that is small enough to broadcast makes a table that is not.
    pairs = a.join(b.hint("merge"), (F.col("a.signature") == F.col("b.signature")) & (same | longer) & near)
    directions = F.array(F.struct(F.col("a.word").alias("word"), F.col("b.word").alias("other"), F.col("b.n").alias("other_n")),
                         F.struct(F.col("b.word").alias("word"), F.col("a.word").alias("other"), F.col("a.n").alias("other_n")))
    return pairs.select(F.inline(directions)).distinct()


def spelling_variants(docs: DataFrame, least: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """Each frequent word with the form it is a variant of, and the root that forms lead to.

    Words are runs of letters (a-z and U+00C0 to U+00FF, A-Z lower-cased) of at
    least six, found at least ``least`` times in all texts.  ``form`` is the near
    word that occurs most (of equal ones the first in code-point order), if it
    occurs at least ``times`` as often (more than once), else null.  ``root`` is
    the word at the end of the forms, the word itself if it has none.  Null texts
    hold no words; repeated rows count repeatedly.
    """
    counted = saved(frequent_words(docs, least), "word_counts")
    nearest = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("first"))
    is_form = -F.col("first.less") >= times * F.col("n")
    known = counted.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("first.other")).alias("form"), F.when(is_form, -F.col("first.less")).alias("form_n"))
    known = saved(known, "word_forms")
    # Each form occurs ``times`` as often as the word before it, which bounds the way to the root; every join doubles the way gone.
    most = known.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.ceil(math.log(max(most / least, 1), times)) + 1)
    roots = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word_roots")
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
