"""Benchmark search against a plain edit distance, on passages that the tests plant."""

from __future__ import annotations

import random

from cdclens.llm import contamination


def distance(item: list[str], text: list[str]) -> int:
    """Fewest edits that turn the item into some stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j - 1] + (word != other), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(words: list[str], edits: int, rng: random.Random) -> list[str]:
    words = [*words]
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.randrange(2)] = [f"new{rng.randrange(999)}"] * rng.randrange(2)
    return words


def test_planted_passages(spark):
    rng = random.Random(3)

    def some_words(n: int) -> list[str]:
        return [f"w{rng.randrange(2000)}" for _ in range(n)]

    items = {i: some_words(rng.choice([12, 20, 45, 110])) for i in range(60)}
    docs, planted = {}, {}
    for doc in range(240):
        text = some_words(rng.randrange(300))
        if doc % 4:
            item, edits = rng.randrange(60), doc % 4 - 1
            planted[doc, item] = edits
            at = rng.randrange(len(text) + 1)
            text[at:at] = edited(items[item], edits * len(items[item]) // 20, rng)
        docs[doc] = text
    rows = contamination.leaks(
        spark.createDataFrame([(d, ", ".join(t).upper()) for d, t in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string"),
    ).collect()
    found = {(r.doc_id, r.item_id): r for r in rows}
    assert {pair for pair, edits in planted.items() if not edits} <= found.keys()
    assert len(planted.keys() & found.keys()) >= 0.97 * len(planted)
    for (doc, item), r in found.items():
        assert r.edits == distance(items[item], docs[doc]) <= contamination.MOST_EDITS * len(items[item])
        assert ", ".join(docs[doc])[r.start : r.end] == ", ".join(docs[doc][r.first_word : r.last_word])


def test_odd_rows_and_no_rows(spark):
    item = "one two three four five six seven eight nine ten"
    benchmark = spark.createDataFrame([("a", item), ("a", item), ("b", None), ("c", ""), ("d", "too short")], "item_id string, text string")
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, f"É. {item}", None), (3, f"É. {item}", None), (None, item, "x"), (4, "too short", "x")], "doc_id long, text string, item_id string")
    found = sorted((r.doc_id or 0, r.item_id, r.start, r.edits) for r in contamination.leaks(docs, benchmark).collect())
    assert found == [(0, "a", 0, 0), (3, "a", 3, 0), (3, "a", 3, 0), (4, "d", 0, 0)]
    assert contamination.leaks(docs.limit(0), benchmark).count() == 0
    assert contamination.leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_word_for_word(spark):
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "What is the capital of France?"), (3, "Abracadabra!"), (4, "...")], "item_id long, text string")
    texts = ["Quiz: who wrote HAMLET, who wrote Hamlet", "who wrote", "Hamlet. What is the capital of France", "what is the old capital of France", "abracadabra", "who wrote Macbeth"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.last_word, r.edits) for r in contamination.leaks(docs, items).collect()}
    assert found == {(0, 1, 1, 4, 0), (0, 1, 4, 7, 0), (2, 2, 1, 7, 0), (4, 3, 0, 1, 0)}


def test_only_documents_with_items_go(spark, tmp_path):
    item = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"see {item} there"), (2, "clean"), (2, "clean"), (None, None), (3, "")], "doc_id long, text string")
    kept = contamination.without_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(["(2, 'clean')", "(2, 'clean')", "(None, None)", "(3, '')"])


def test_short_items_drop_no_document(spark, scratch):
    item = "one two three four five six seven eight"
    spark.createDataFrame([(1, "Yes."), (2, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "oh yes indeed"), (2, f"so {item} it is"), (3, None), (None, "yes")], "doc_id long, text string")
    assert sorted([r.doc_id for r in contamination.without_leaks(spark, docs, scratch).collect()], key=str) == [1, 3, None]
