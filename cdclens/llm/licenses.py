"""Licence scan: which licence texts and notices a document quotes, and how much of them.

The texts are compiled into one suffix automaton over words.  Reading a document
through it gives, after each word, the longest run of words up to there that
some licence text contains.  Long runs that continue the same text are chained.
A short notice is reported if its words are covered well enough, a whole licence
text if any passage of it is quoted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cdclens.llm.texts import byte_table, id_and_text, read_documents

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
"""Phrases that name a licence, and its label."""

TEMPLATES = {
    "all-rights-reserved": ["All rights reserved."],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "agpl-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "cc-by-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "lgpl-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "gpl-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "mit-text": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software",
    ],
}
"""Notices and opening passages of common licences, by label."""

SHORTEST_RUN = 3
"""Words that a run must have to count, or all words of a shorter text."""
LEAST_COVER = 0.8
"""Share of a notice that must be quoted."""
LEAST_QUOTED = 20
"""Words of a whole licence text that must be quoted."""
WHOLE_RUN = 5
"""Words that a run must have to count for a whole licence text, which holds many common phrases."""
LARGEST_GAP = 8
"""Words that a quotation may leave out or put in between two runs."""

_LETTERS = ~byte_table((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
_TO_WORDS = bytes((b + 32 if 65 <= b <= 90 else b) if _LETTERS[b] or 65 <= b <= 90 else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z as a-z."""
    return text.translate(_TO_WORDS).split()


@lru_cache(maxsize=1)
def whole_texts() -> tuple[tuple[str, str], ...]:
    """Label and text of the licences in the package's ``license_texts``; a name's part after _ tells variants of a licence apart."""
    found = (f for f in files("cdclens.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt"))
    return tuple((f.name.removesuffix(".txt").split("_")[0], f.read_text("utf-8")) for f in sorted(found, key=lambda f: f.name))


class Span(NamedTuple):
    """Words ``start`` to ``end`` (exclusive) of a document that quote a licence text, and the share of that text they cover."""

    label: str
    start: int
    end: int
    cover: float


class SuffixAutomaton:
    """All word runs of several texts; each state knows where in which text its runs first end."""

    def __init__(self, texts: list[list[bytes]]):
        self.moves: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [set()]
        for number, text in enumerate(texts):
            last = 0
            for at, word in enumerate(text):
                last = self._extend(last, word)
                self.ends[last].add((number, at + 1))
        for state in sorted(range(1, len(self.moves)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, moves: dict[bytes, int], link: int) -> int:
        self.moves.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.moves) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for the runs of ``state`` followed by the word, apart from longer runs that end like them."""
        target = self.moves[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        own = self._state(self.length[state] + 1, dict(self.moves[target]), self.link[target])
        self.link[target] = own
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = own
            state = self.link[state]
        return own

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.moves[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new


class LicenseScanner:
    def __init__(self, templates: dict[str, list[str]], phrases: dict[str, str], whole: tuple[tuple[str, str], ...] = ()):
        self.texts = [(label, words(t.encode())) for label, texts in sorted(templates.items()) for t in texts]
        self.notices = len(self.texts)
        self.texts += [(label, words(t.encode())) for label, t in whole]
        self.least_run = [min(SHORTEST_RUN, len(t)) for _, t in self.texts[: self.notices]] + [WHOLE_RUN] * len(whole)
        self.least_words = [LEAST_COVER * len(t) for _, t in self.texts[: self.notices]] + [LEAST_QUOTED] * len(whole)
        self.automaton = SuffixAutomaton([t for _, t in self.texts])
        self.shortest = min([SHORTEST_RUN, *(len(t) for _, t in self.texts)])
        self.phrases = [(tuple(p.encode().split()), label) for p, label in phrases.items()]
        self.last_words = {p[-1] for p, _ in self.phrases}

    def runs(self, text: list[bytes]) -> list[tuple[int, int, int]]:
        """Longest runs that licence texts contain: first word, words, automaton state."""
        moves, link, lengths, found = self.automaton.moves, self.automaton.link, self.automaton.length, []
        first, state, length = moves[0], 0, 0
        for at, word in enumerate(text):
            if not length and word not in first:
                continue
            if word not in moves[state]:
                if length >= self.shortest:
                    found.append((at - length, length, state))
                while state > 0 and word not in moves[state]:
                    state = link[state]
                    length = lengths[state]
                if word not in moves[state]:
                    continue
            state = moves[state][word]
            length += 1
        if length >= self.shortest:
            found.append((len(text) - length, length, state))
        return found

    def spans(self, text: list[bytes]) -> list[Span]:
        """Chains of runs that follow each other in the same licence text, where they cover enough of it.

        Licences share much of their wording, so a chain gives way to one around
        it that covers more words, unless it is a notice word for word.
        """
        open_chains: dict[int, tuple[int, int, int, int]] = {}  # by licence text: first word, end, end in the licence text, words covered
        found = []

        def close(number: int) -> None:
            start, end, _, covered = open_chains.pop(number)
            label, template = self.texts[number]
            if covered >= self.least_words[number]:
                found.append((Span(label, start, end, covered / len(template)), covered, number < self.notices))

        def best(span: Span, covered: int, notice: bool) -> bool:
            if notice and covered == span.end - span.start and span.cover == 1:
                return True
            around = (o for o in found if o[0].start <= span.start and o[0].end >= span.end)
            return not any(words > covered or words == covered and o.cover > span.cover and (short and notice or o.label == span.label) for o, words, short in around)

        for start, length, state in self.runs(text):
            end = start + length
            places: dict[int, list[int]] = {}
            for number, place in self.automaton.ends[state]:
                if length >= self.least_run[number]:
                    places.setdefault(number, []).append(place)
            for number, ends in places.items():
                chain = open_chains.get(number)
                if chain:
                    _, until, reached, covered = chain
                    later = [p for p in ends if reached < p <= reached + length + LARGEST_GAP]
                    if later and start <= until + LARGEST_GAP:
                        place = min(later)
                        open_chains[number] = chain[0], end, place, covered + min(length, place - reached)
                        continue
                    close(number)
                open_chains[number] = start, end, min(ends), length
        for number in [*open_chains]:
            close(number)
        return sorted((f[0] for f in found if best(*f)), key=lambda s: (s.start, s.end, s.label))

    def named(self, text: list[bytes]) -> list[tuple[int, str]]:
        """Where the phrases stand: first word and label."""
        found = []
        for last in self.last_words:
            at = -1
            for _ in range(text.count(last)):
                at = text.index(last, at + 1)
                found += [(at + 1 - len(p), label) for p, label in self.phrases if at + 1 >= len(p) and tuple(text[at + 1 - len(p) : at + 1]) == p]
        return sorted(found)


@lru_cache(maxsize=2)
def _scanner(templates: tuple, phrases: tuple) -> LicenseScanner:
    return LicenseScanner({k: [*v] for k, v in templates}, dict(phrases), whole_texts())


SCHEMA = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans array<struct<label: string, start: long, end: long, cover: double>>"


def _scan(templates: tuple, phrases: tuple) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    span = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("cover", pa.float64())]))
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), span]
    names = [part.split()[0] for part in SCHEMA.split(", ", 7)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(templates, phrases)
        for batch in batches:
            rows = []
            for value in batch.column(1).cast(pa.binary()):
                text = words(value.as_py())
                named, spans = scanner.named(text), scanner.spans(text)
                base = {label for _, label in named}
                places = [at for at, _ in named] or [None]
                score = max([float(bool(named)), *(min(1.0, s.cover) for s in spans)])
                rows.append((len(text), len(named), places[0], places[-1], ",".join(sorted(base)), ",".join(sorted(base | {s.label for s in spans})), score, [s._asdict() for s in spans]))
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=["doc_id", *names])

    return scan


def license_scan(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Licences that each document names or quotes.

    ``n_words`` counts its words; ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels`` tell of the phrases that name a licence, ``spans`` of quoted
    licence texts, ``labels`` of both.  ``score`` is 1 for a named licence, else
    the largest share of a licence text that is quoted, else 0.  A null or empty
    text has no words and no labels ('').  Every row gives one row.
    """
    key = tuple((k, tuple(v)) for k, v in templates.items()), tuple(phrases.items())
    return id_and_text(docs).mapInArrow(_scan(*key), f"doc_id {dict(docs.dtypes)['doc_id']}, {SCHEMA}")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences named or quoted in all documents."""
    return license_scan(read_documents(spark, tables))
