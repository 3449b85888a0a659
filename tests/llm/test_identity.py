"""Exact copies against grouping whole texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from cdclens.llm import identity

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def expected(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc, text in rows:
        groups[(text or "").translate(LOWER)].append(doc)
    out = []
    for doc, text in rows:
        plain = (text or "").translate(LOWER)
        keep = max((d for d in groups[plain] if d is not None), default=None)
        out.append((doc, keep, len(groups[plain]), doc == keep, hashlib.sha256(plain.encode()).hexdigest()))
    return sorted(out, key=str)


def test_lengths_around_blocks_and_odd_rows(spark, monkeypatch):
    texts = [None, "", "a", "A", "É", "é"]
    for n in (4095, 4096, 4097, 8192, 8193, 20_000, 40_961):
        texts += ["x" * n, "X" * n, "x" * (n - 1) + "y", "y" + "x" * (n - 1)]
    rows = [*enumerate(texts), (2, "a"), (2, "other"), (None, "alone"), (None, "a")]
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, name int")
    assert sorted(map(tuple, identity.exact_copies(docs).collect()), key=str) == expected(rows)
    assert identity.exact_copies(docs.limit(0)).count() == 0


def test_copies_are_not_gathered_by_their_text(spark, monkeypatch):
    plans, save = [], identity.saved

    def saved(frame, job):
        plans.append(frame._jdf.queryExecution().optimizedPlan().toString())
        return save(frame, job)

    monkeypatch.setattr(identity, "saved", saved)
    rows = [(d, "Same " * 2000) for d in range(300)]
    found = identity.exact_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)
    assert plans and not [p for p in plans if re.search(r"Join .*content#", p)]


def test_different_texts_with_one_number_are_told_apart(spark, monkeypatch):
    number = identity._number
    monkeypatch.setattr(identity, "_number", lambda seed, *by: number(seed, *by) if seed else F.lit(7).cast("long"))
    rows = [(1, "a"), (2, "b"), (3, "A"), (4, "x" * 9000), (5, "x" * 8999), (6, "X" * 9000)]
    found = identity.exact_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)


def test_all_documents(spark, tables):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    assert sorted(map(tuple, identity.document_copies(spark, tables).collect()), key=str) == expected(rows)
