"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from cdclens.llm import search
from cdclens.llm.spelling import lower

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranking(docs: list[tuple], items: list[tuple], top: int = 20) -> list[tuple]:
    terms = [(doc, Counter(TERM.findall(lower(text or "")))) for doc, text in docs]
    count, total = sum(1 for _, t in terms if t), sum(t.total() for _, t in terms)
    holding = Counter(term for _, own in terms for term in own)
    out = []
    for item, text in set(items):
        wanted = Counter(TERM.findall(lower(text or "")))
        scored = []
        for doc, own in terms:
            size = 100 - 25 + (25 * own.total() * count) // total if total else 0
            score = sum(n * math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * ((1_000_000_000 * own[t]) // (1000 * own[t] + 12 * size))
                        for t, n in wanted.items() if t in own)
            if score > 0:
                scored.append((-score, doc is None, doc))
        out += [(item, rank, doc, -less) for rank, (less, _, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


def found(frame) -> list[tuple]:
    return sorted(map(tuple, frame.select("item_id", "rank", "doc_id", "score").collect()), key=str)


def test_all_documents(spark, tables):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{tables}/{t}.parquet").select(c, "text").collect()] for t, c in [("documents", "doc_id"), ("benchmark", "item_id")])
    assert found(search.benchmark_matches(spark, tables)) == ranking(docs, items)


def test_many_blocks_ties_and_odd_rows(spark, monkeypatch):
    rng = random.Random(3)
    words = ["alpha", "Beta", "beta", "ÉTÉ", "été", "x1", "y-z", "漢字", "the", "the"]
    texts = [None, "", " .,", *[" ".join(rng.choices(words, k=rng.choice([1, 3, 3, 9, 400]))) for _ in range(700)]]
    docs = [*enumerate(texts * 2), (5, "beta beta"), (None, "beta")]
    items = [(1, "beta beta été"), (2, "the THE"), (3, None), (4, "unknown"), (1, "beta beta été"), (5, "漢字 y z X1")]
    frame = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, rank int").repartition(3)
    wanted = spark.createDataFrame(items, "item_id int, text string")
    want = ranking(docs, items)
    assert found(search.ranked_search(frame, wanted)) == want
    monkeypatch.setattr(search, "ITEMS_AT_ONCE", 2)
    assert found(search.ranked_search(frame, wanted)) == want
    assert not found(search.ranked_search(frame.limit(0), wanted)) and not found(search.ranked_search(frame, wanted.limit(0)))


def test_balls_leave_documents_out():
    """Groups of alike documents: many are never scored, and the best are found all the same."""
    rng = np.random.default_rng(2)
    held = np.repeat(rng.integers(0, 2, (40, 30)) * 500_000, 100, axis=0) + rng.integers(0, 1000, (4000, 30))
    wanted = rng.integers(0, 2, (25, 30)) * 900.0
    for factor in (1, 10**9):  # the larger sums need whole numbers
        tree = search.Search(wanted * factor // 100, np.ones(30), 5)
        for part in np.array_split(np.arange(4000), 4):
            tree.add(held[part].astype(np.float32), part)
        scores = (wanted.astype(np.int64) * factor // 100) @ held.T
        best = np.argsort(-scores, axis=1, kind="stable")[:, :5]
        assert np.array_equal(tree.docs, best) and np.array_equal(tree.scores, np.take_along_axis(scores, best, 1))
        assert tree.scored < 0.7 * 4000 * 25
