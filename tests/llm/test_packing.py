"""Token pieces against the tokenizer library, and the layout against packing one piece at a time."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cdclens.llm import packing

# Made-up texts with odd characters, special names and lengths around the sequence size.
TEXTS = [None, "", " ", "a", "It's 12 o'clock,  isn't it?\n\n  Yes!", "x <|endoftext|> y", "ŉ ǅ Σς İ 日本語 🙂🙂 ́a", "word " * 70, "tail " * 64, "\x00\t\x1f", "aaaa" * 300]


def one_by_one(lengths: list[int], size: int) -> Counter:
    """Free space left in each sequence when every piece looks at all open ones."""
    free: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [x for x in free if x >= length]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else size) - length)
    return Counter(free)


@pytest.mark.parametrize("seed", range(30))
def test_layout_is_best_fit_decreasing(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(4, 70))
    lengths = rng.integers(1, size + 1, int(rng.integers(1, 300))).tolist() + [size // 3 or 1] * int(rng.integers(0, 200))
    free: dict[int, int] = {}
    counts = Counter(lengths)
    rows = packing.layout(counts, size)
    for (length, rank, first, each, offset), after in zip(rows, [*rows[1:], None], strict=True):
        until = after[1] if after and after[0] == length else counts[length]
        for k in range(until - rank):
            at = first + k // each
            assert size - free.get(at, size) == offset + k % each * length
            free[at] = free.get(at, size) - length
    assert Counter(free.values()) == one_by_one(lengths, size)


def test_pieces_and_sequences(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, "a", "y")], "doc_id long, text string, sequence_id string")
    vocabulary = packing.read_vocabulary("byte_bpe_50k.json")
    packed = packing.pack_documents(docs, vocabulary, size=64, with_ids=True)
    rows = packed.collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}
    for i, ids in expected.items():
        parts = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        copies = 2 if i == 3 else 1
        assert [x for r in parts for x in r.ids] == ids * copies
        assert all(r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in parts)
        assert all(r.length == 64 for r in parts[1:]) or copies == 2
        assert [r.start for r in parts] == np.cumsum([0, *(r.length for r in parts[:-1])]).tolist() or copies == 2
    whole = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert sum(map(len, whole.values())) == sum(r.length for r in rows) and max(map(len, whole.values())) <= 64
    assert all(whole[r.sequence_id][r.offset : r.offset + r.length] == r.ids for r in rows)


def test_long_white_space():
    vocabulary = packing.read_vocabulary("byte_bpe_50k.json")
    text = "a" + " " * 2_000_000 + "b"
    assert packing.token_ids(text, vocabulary).tolist() == Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_all_documents(spark, tables):
    packed = packing.packed_documents(spark, tables)
    total = packed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"), F.count_distinct("offset").alias("places"), F.count("*").alias("pieces"))
    assert total.where("used > 2048 or used != end or places != pieces").count() == 0
    lengths = [r.length for r in packed.collect()]
    assert total.count() == sum(one_by_one(lengths, 2048).values())
