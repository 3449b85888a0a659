"""Licence scan against plain search for phrases and for the longest shared runs."""

from __future__ import annotations

import random
import re

from cdclens.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def contains(text: list, run: list) -> bool:
    return any(text[i : i + len(run)] == run for i in range(len(text) - len(run) + 1))


def test_runs_are_the_longest_that_a_text_contains():
    rng = random.Random(3)
    for _ in range(300):
        templates = {str(k): [" ".join(rng.choices("abcd", k=rng.randrange(1, 12))) for _ in range(2)] for k in range(3)}
        scanner = licenses.LicenseScanner(templates, {})
        text = [w.encode() for w in rng.choices("abcde", k=30)]
        known = [t for _, t in scanner.texts]
        expected = []
        for start in range(len(text)):
            end = max((e for e in range(start, len(text) + 1) if any(contains(t, text[start:e]) for t in known)), default=start)
            if end - start >= scanner.shortest and not (expected and expected[-1][0] + expected[-1][1] >= end):
                expected.append((start, end - start))
        assert [(s, n) for s, n, _ in scanner.runs(text)] == expected


def test_quotations_with_small_changes(spark):
    notice = licenses.TEMPLATES["apache-2.0"][1]
    docs = [
        (1, "Intro. " + notice.replace("may not use", "must never ever use") + " Rest."),
        (2, "permission is hereby GRANTED, free of charge"),
        (3, None),
        (4, "# MIT\n License; the mit license"),
        (5, "ALL  RIGHTS -- reserved"),
        (6, "mit-licenses and admit license"),
    ]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, labels string")
    rows = {r.doc_id: r for r in licenses.license_scan(frame).collect()}
    assert rows[1].labels == "apache,apache-2.0" and rows[1].spans[-1].cover > 0.8
    assert (rows[2].labels, rows[2].n_base, rows[2].first_word, rows[2].score) == ("", 0, None, 0.0)
    assert (rows[3].n_words, rows[3].labels) == (0, "")
    assert (rows[4].n_base, rows[4].first_word, rows[4].last_word, rows[4].base_labels) == (2, 0, 3, "mit")
    assert (rows[5].labels, rows[5].base_labels) == ("all-rights-reserved", "")
    assert rows[6].n_base == 0
    assert licenses.license_scan(frame.limit(0)).count() == 0


def test_quotations_from_the_middle_and_end_of_licences():
    scanner = licenses.LicenseScanner(licenses.TEMPLATES, {}, licenses.whole_texts())
    for label, text in licenses.whole_texts():
        known = licenses.words(text.encode())
        for start in (len(known) // 2, len(known) - 60):
            found = scanner.spans([b"before", *known[start : start + 60], b"after"])
            assert label in {s.label for s in found}, (label, start)
    for label, notices in licenses.TEMPLATES.items():
        for notice in notices:
            assert {s.label for s in scanner.spans(licenses.words(notice.encode()))} == {label}
    prose = "The city council met on Tuesday to discuss the terms of the new contract and the use of public land, subject to the conditions of the law."
    assert scanner.spans(licenses.words(prose.encode())) == []


def test_phrases_in_all_documents(spark, tables):
    text = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    for r in licenses.document_licenses(spark, tables).collect():
        words = WORD.findall(text[r.doc_id].translate(LOWER))
        named = sorted((i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())
        places = [i for i, _ in named] or [None]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(named), places[0], places[-1])
        assert r.base_labels == ",".join(sorted({label for _, label in named}))
        assert {*r.base_labels.split(",")} - {""} <= {*r.labels.split(",")} and 0 <= r.score <= 1
