"""Removal of repeated passages on small made-up corpora."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cdclens.llm import repeats


def prose(rng: random.Random, words: int) -> str:
    out = []
    for _ in range(words):
        out.append("".join(rng.choices("abcdefghij", k=rng.randrange(2, 8))) + rng.choice(["", "", "", "", ",", ".", ".\n"]))
    return " ".join(out).rstrip(" .,\n") + "."


def test_passages_within_lines(spark):
    rng = random.Random(4)
    passages = [prose(rng, 60) for _ in range(4)]
    rows, plain = [], {}
    for i in range(60):
        before, after = prose(rng, 80), prose(rng, 80)
        inside = passages[i % 4] if i % 3 else ""
        plain[i] = (before, inside, after)
        rows.append((i, f"{before} {inside} {after}", i))
    docs = spark.createDataFrame([*rows, (100, None, 0), (101, "", 0), (102, "short.", 0), (103, "short.", 0)], "doc_id long, text string, removed_words int")
    found = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    assert len(found) == 64 and found[100].text is None and found[103].text == "short."
    seen = set()
    for i, (before, inside, after) in plain.items():
        text = found[i].text
        assert set(before.split()[:-1]) <= set(text.split()) and set(after.split()[1:]) <= set(text.split())
        if inside and inside in seen:
            assert 30 <= found[i].removed_words <= 62 and inside[-150:] not in text
        else:
            assert text == rows[i][1] and found[i].removed_words == 0
        seen.add(inside)


def test_passages_without_punctuation(spark):
    """A passage is found wherever it was pasted, in texts of one long clause and in scripts without spaces; all texts are made up."""
    rng = random.Random(8)

    def clause(words: int) -> str:
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(3, 9))) for _ in range(words))

    rows, passages = [], [clause(50) for _ in range(20)]
    for i in range(40):
        rows.append((i, f"{clause(rng.randrange(40))} x{i} {passages[i % 20]} y{i} {clause(rng.randrange(40))}"))
    han = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(60)) for _ in range(3)]
    rows += [(100, han[0] + "\uFF0C" + han[1]), (101, han[2] + "\u3002" + han[1])]
    found = {r.doc_id: r for r in repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i in range(20):
        assert found[i].removed_words == 0 and found[i + 20].removed_words == 50
        assert found[i + 20].text == rows[i + 20][1].replace(passages[i] + " ", "")
    assert found[100].removed_words == 0 and (found[101].text, found[101].removed_words) == (han[2] + "\u3002", 60)


def test_copies_and_repetition_within_a_document(spark):
    rng = random.Random(6)
    text, twice = prose(rng, 100), prose(rng, 100)
    docs = spark.createDataFrame([(5, text), (2, text), (9, f"{twice}\n{twice}"), (5, text)], "doc_id long, text string")
    found = sorted((r.doc_id, r.text, r.removed_words) for r in repeats.without_repeats(docs).collect())
    assert found[0] == (2, text, 0) and found[1] == found[2] == (5, "", 100)
    assert found[3][1].strip() == twice and found[3][2] == 100
    kept = repeats.with_first_copies(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [2, 9]
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_first_copies_stay_in_all_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = repeats.documents_without_repeats(spark, tables)
    both = found.join(docs.withColumnRenamed("text", "old"), "doc_id").collect()
    assert len(both) >= docs.select("doc_id").distinct().count()
    assert all(r.text == r.old for r in both if not r.removed_words)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_short_neighbours_stay_and_names_may_clash(spark):
    """Each of two short passages has an earlier copy in another document, but no copy is long; all texts are made up."""
    rng = random.Random(12)

    def clause(words: int) -> str:
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(3, 9))) for _ in range(words))

    one, two, long = clause(28), clause(28), clause(400)
    rows = [(1, f"{clause(40)} {one} {clause(40)}"), (2, f"{clause(40)} {two} {clause(40)}"), (3, f"{clause(9)} {one} {two} {clause(9)}"), (4, long), (5, long + " " + "spam " * 3000)]
    docs = spark.createDataFrame([(i, t, i, str(i), -i) for i, t in rows], "doc_id long, text string, row int, hashes string, own_0 int")
    found = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    assert all(found[i].text == t and found[i].removed_words == 0 for i, t in rows[:4])
    assert 3360 <= found[5].removed_words < 3400 and not set(found[5].text.split()) - {"spam"}
    assert all((r.row, r.hashes, r.own_0) == (i, str(i), -i) for i, r in found.items())


def brute_force(texts: dict[int, str], least: int) -> dict[int, set[int]]:
    """Numbers of the words in runs of ``least`` words that also stand in an earlier document."""
    seen, found = set(), {}
    for i in sorted(texts):
        words = texts[i].split(" ")
        runs = [tuple(words[k : k + least]) for k in range(len(words) - least + 1)]
        found[i] = {k + j for k, run in enumerate(runs) if run in seen for j in range(least)}
        seen |= set(runs)
    return found


def test_same_as_brute_force(spark):
    """Passages of 50 to 90 made-up words pasted anywhere are deleted to the word, and nothing else is."""
    rng = random.Random(21)

    def clause(words: int) -> str:
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(4, 9))) for _ in range(words))

    passages = [clause(rng.randrange(50, 90)) for _ in range(40)]
    texts = {i: " ".join([clause(rng.randrange(1, 60)), rng.choice(passages), clause(rng.randrange(1, 60)), rng.choice(passages[:5]), clause(3)]) for i in range(150)}
    first = {}
    for i in list(texts):  # a passage twice in one document is another test's matter
        texts[i] = texts[i] if all(texts[i].count(p) < 2 for p in passages) else clause(20)
        first[i] = texts[i].split(" ")
    inside = brute_force(texts, repeats.LEAST_WORDS)
    found = repeats.without_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    for r in found:
        assert r.text.split() == [w for k, w in enumerate(first[r.doc_id]) if k not in inside[r.doc_id]]


def test_stretches_that_overlap_are_deleted_once(spark):
    rng = random.Random(3)
    rows = []
    for i in range(50):
        starts = sorted(rng.randrange(80) for _ in range(rng.randrange(1, 9)))
        rows.append((i, [(a, a + rng.randrange(1, 21)) for a in starts]))
    table = spark.createDataFrame(rows, "i int, stretches array<struct<start:int,end:int>>")
    for r in table.select("stretches", repeats._gaps("stretches", F.lit(100)).alias("gaps")).collect():
        left = [k for gap in r.gaps for k in range(gap.start, gap.end)]
        assert left == [k for k in range(100) if not any(a <= k < b for a, b in r.stretches)]
