"""Near duplicates against comparing all pairs."""

from __future__ import annotations

import random
import re

import pytest

from cdclens.llm import neighbours

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def expected(rows: list[tuple]) -> dict:
    sets = {}
    for doc, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}

    def top(d):
        while group[d] != d:
            d = group[d]
        return d

    holders: dict = {}
    for d, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(d)
    for pair in {(a, b) for ds in holders.values() for a in ds for b in ds if a < b}:
        a, b = pair
        common = len(sets[a] & sets[b])
        if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((top(a), top(b)))
            group[high] = low
    return {d: (len(s), top(d)) for d, s in sets.items()}


def found(frame) -> dict:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in frame.collect()}


@pytest.mark.parametrize("seed", range(2))
def test_families_chains_and_common_passages(spark, seed):
    rng = random.Random(seed)
    passage = [f"p{i}" for i in range(40)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "One TWO"), (905, "one two three"), (906, "É É É É É É"), (907, "é é é é é é")]
    for family in range(12):
        words = [f"w{rng.randrange(60 if family % 2 else 5000)}" for _ in range(rng.choice([6, 20, 60, 150]))]
        for _ in range(rng.choice([1, 2, 5, 25])):
            rows.append((len(rows), " ".join(words + passage * (rng.random() < 0.4))))
            for _ in range(rng.choice([0, 1, 2, 3])):
                words = [*words]
                words[rng.randrange(len(words))] = f"x{rng.randrange(9999)}"
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, node int")
    assert found(neighbours.near_duplicates(docs)) == expected(rows)


def test_at_most_one_of_two_outliers_is_compared_with_every_copy(spark, monkeypatch):
    words = [f"w{i}" for i in range(400)]
    rows = [(0, " ".join(words))]
    for copy in range(1, 31):
        rows.append((copy, " ".join([*words[: copy * 12], f"x{copy}", *words[copy * 12 + 1 :]])))
    outlier = [f"y{i}" if i % 23 == 11 else w for i, w in enumerate(words)]
    rows += [(98, " ".join(outlier)), (99, " ".join([*outlier, "z"]))]
    between, pairs = neighbours._between, []

    def counted(*frames):
        found = between(*frames)
        pairs.append(found.count())
        return found

    monkeypatch.setattr(neighbours, "_between", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(neighbours.near_duplicates(docs)) == expected(rows)
    assert pairs[0] <= 31


def test_outliers_are_not_compared_with_the_copies_around_their_hub(spark, monkeypatch):
    words = [f"w{i}" for i in range(400)]
    rows = [(0, " ".join(words))]
    for copy in range(1, 31):
        rows.append((copy, " ".join([*words[: copy * 12], f"x{copy}", *words[copy * 12 + 1 :]])))
    for kind in range(6):  # two outliers of each kind have their own words in common
        outlier = [f"y{kind}.{i}" if i % 23 == 3 * kind else w for i, w in enumerate(words)]
        rows += [(100 + kind, " ".join(outlier)), (200 + kind, " ".join([*outlier[:-kind or None], "z"]))]
    between, pairs = neighbours._between, []

    def counted(*frames):
        found = between(*frames)
        pairs.append(found.count())
        return found

    monkeypatch.setattr(neighbours, "_between", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(neighbours.near_duplicates(docs)) == expected(rows)
    assert pairs[0] <= len(rows)


def test_copies_linked_only_by_what_they_change_alike(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(120)]
    rows = [(0, " ".join(words))]
    for doc in range(1, 90):  # some are similar to the first text, others only to one another
        copy = [*words]
        for i in rng.sample(range(0, 120, 6), rng.choice([1, 2, 4, 5, 6])):
            copy[i] = rng.choice(["", f"u{i}", f"v{rng.randrange(999)}"])
        rows.append((doc, " ".join(copy[: rng.choice([120, 120, 110, 100])])))
    assert found(neighbours.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == expected(rows)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (3, None)], "doc_id long, text string")
    assert sorted(map(tuple, neighbours.near_duplicates(docs).collect())) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3)]
    assert neighbours.near_duplicates(docs.limit(0)).count() == 0


def test_all_documents(spark, tables):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    assert found(neighbours.document_near_duplicates(spark, tables)) == expected(rows)
