"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from cdclens.llm import spelling


def edits_of_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(texts: list[str | None]) -> list[tuple]:
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", spelling.lower(t or "")) if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= 5}
    near = {w: [v for v in counts if edits_of_one(w, v)] for w in counts}
    forms = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    forms = {w: f if f and counts[f] >= 5 * counts[w] else None for w, f in forms.items()}
    out = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.append((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return sorted(out, key=str)


def test_chains_ties_and_odd_rows(spark):
    rng = random.Random(8)
    words = {"abcdef": 5, "abcdefg": 26, "abcdefgh": 140, "abcdefghi": 705, "abcdefgz": 26, "aabbcc": 9, "ccbbaa": 9, "aabbcd": 50, "ÀÉÎÕÜß": 6, "ÀÉÎÕÜÿ": 40,
             "short": 99, "àéîõüß": 2, "zzzzzz": 5, "zzzzzzz": 25, "zzzzzzzz": 5, "zzzzzxz": 25, "onlyfour": 4}
    run = [w for w, n in words.items() for _ in range(n)]
    rng.shuffle(run)
    texts = [None, "", "1234567", *[" ".join(run[i::9]).upper() if i % 2 else "-".join(run[i::9]) for i in range(9)], "q" * 5000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    assert sorted(map(tuple, spelling.spelling_variants(docs).collect()), key=str) == variants(texts)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_random_words(spark):
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("abé", k=rng.choice([6, 7, 8]))) for _ in range(300)) for _ in range(20)]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    assert sorted(map(tuple, spelling.spelling_variants(docs).collect()), key=str) == variants(texts)


def test_long_texts_in_pieces(monkeypatch):
    text = "first " + "letters" * 50 + " and others; " * 40
    whole = [w for found in spelling.words(text) for w in found]
    monkeypatch.setattr(spelling, "PIECE", 7)
    assert [w for found in spelling.words(text) for w in found] == whole


def test_all_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert sorted(map(tuple, spelling.spelling_variants(docs).collect()), key=str) == variants([r.text for r in docs.select("text").collect()])


def test_signatures_are_not_broadcast(spark, scratch, capsys):
    spark.createDataFrame([("abcdef", 5), ("abcdeg", 30)], "word string, n long").write.parquet(f"{scratch}/words")
    near = spelling.near_words(spark.read.parquet(f"{scratch}/words"))
    near.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
    assert sorted(map(tuple, near.collect())) == [("abcdef", "abcdeg", 30), ("abcdeg", "abcdef", 5)]
