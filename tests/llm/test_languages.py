"""Language mixtures against plain expectation maximisation, and on held-out documents."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pytest

from cdclens.llm import languages

ENGLISH = "the house was built on the hill and the people there would often walk down to the river in the morning "
GERMAN = "das haus wurde auf dem hügel gebaut und die leute gingen dort am morgen oft hinunter zum fluss "
CHINESE = "房子建在山上那里的人们早上经常走到河边去看看他们的船和鱼"


@pytest.fixture(scope="module")
def model(spark):
    docs = [(i, text * 5, lang) for i, (lang, text) in enumerate([("en", ENGLISH), ("de", GERMAN), ("zh", CHINESE)] * 3)] + [(99, "???", None)]
    return languages.fit(spark.createDataFrame(docs, "doc_id long, text string, lang string"))


def test_mixtures_and_odd_rows(spark, model):
    texts = [ENGLISH, GERMAN, CHINESE, ENGLISH * 6 + GERMAN * 3, GERMAN * 3 + CHINESE * 30, "the", None, "", "12 – 34 …", ENGLISH * 50_000]
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)] + [(0, GERMAN, "xx")], "doc_id long, text string, score string")
    rows = languages.languages(docs, model).orderBy("doc_id", "lang_pred").collect()
    assert [r.lang_pred for r in rows] == ["de", "en", "de", "zh", "en", "zh", "en", "und", "und", "und", "en"]
    assert [{x.lang for x in r.languages} for r in rows[4:6]] == [{"en", "de"}, {"de", "zh"}]
    assert abs(rows[4].score - 2 / 3) < 0.1 and all(r.score == 0 for r in rows[7:10])
    assert languages.languages(docs.limit(0), model).count() == 0


def test_nothing_known(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert {(r.lang_pred, r.score) for r in languages.languages(docs, languages.fit(docs)).collect()} == {("und", 0.0)}


def test_shares_like_plain_expectation_maximisation():
    rng = np.random.default_rng(4)
    likelihood, first = rng.normal(-20, 4, (60, 3)).astype(np.float32), np.array([0, 1, 25, 60])
    shares, values = languages.mixtures(likelihood, first)
    for k in range(3):
        words = np.exp(likelihood[first[k] : first[k + 1]].astype(float))
        own = np.full(3, 1 / 3)
        for _ in range(languages.STEPS):
            own = np.mean([w * own / (w @ own) for w in words], axis=0)
        assert np.allclose(shares[k], own, atol=1e-3) and np.isclose(values[k], np.log(words @ own).sum(), atol=1e-2)


def test_long_texts_in_pieces(model, monkeypatch):
    from cdclens.llm.texts import Slice
    import pyarrow as pa
    data = np.frombuffer((ENGLISH * 300 + GERMAN * 100).encode(), np.uint8)
    part = Slice(pa.array([1]), data, np.array([0, len(data)]))
    whole = languages.word_likelihoods(part, model)[0]
    monkeypatch.setattr(languages, "SLICE_BYTES", 4096)
    pieces = languages.word_likelihoods(part, model)[0]
    assert len(pieces) < len(whole) / 5 and np.allclose(pieces.sum(0), whole.sum(0), rtol=0.01)


def test_held_out_documents(spark, tables):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang", "text").collect()}
    rows = languages.document_languages(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    judged = [docs[r.doc_id].lang == r.lang_pred for r in rows if r.held_out and docs[r.doc_id].lang and docs[r.doc_id].text]
    assert np.mean(judged) > 0.95
