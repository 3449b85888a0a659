"""The quality network's slopes, and its accuracy on held-out documents that the tests make up."""

from __future__ import annotations

import random

import numpy as np

from cdclens.llm import quality


def test_slopes():
    rng = np.random.default_rng(0)
    network = quality.Network([w.astype(float) for w in quality.Network().weights])
    data = rng.integers(32, 127, 1500).astype(np.uint8)
    network.logit(data)
    for weight, slope in zip(network.weights, network.backward(1.0), strict=True):
        for _ in range(8):
            at = tuple(rng.integers(0, s) for s in weight.shape)
            own, results = weight[at], []
            for change in (1e-5, -1e-5):
                weight[at] = own + change
                results.append(network.logit(data))
            weight[at] = own
            assert np.isclose((results[0] - results[1]) / 2e-5, slope[at], rtol=1e-2, atol=1e-5)


def test_every_byte_is_in_a_chunk():
    network = quality.Network()
    for n in (0, 1, 8, 9, 200, 257, 5000):
        text = np.full(n, 97, np.uint8)
        plain = network.logit(text)
        assert np.isfinite(plain) and network.windows.shape[0] * quality.STRIDE + quality.WIDTH - quality.STRIDE >= n


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    rows = []
    for i in range(700):
        words = ["".join(rng.choices("abcdefghijkl", k=rng.randrange(2, 9))) for _ in range(rng.randrange(10, 150))]
        good = int(rng.random() < 0.6)
        rows.append((i, " ".join(words) if good else "## ".join(words).upper(), good))  # made-up junk
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in rows] + [(None, None, 1), (800, "", 1), (3, rows[3][1], 1)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, g) for i, _, g in rows] + [(3, rows[3][2]), (None, 0), (800, None)], "doc_id long, quality int")
    found = quality.quality(docs, docs, labels, sample=300).collect()
    assert len(found) == 703 and all(0 <= r.score <= 1 for r in found)
    truth = {i: g for i, _, g in rows}
    assert np.mean([r.predicted == truth[r.doc_id] for r in found if r.held_out and r.doc_id in truth]) > 0.95
    assert quality.quality(docs.limit(0), docs.limit(0), labels.limit(0)).count() == 0


def test_blocks_score_like_the_whole():
    """Scores do not depend on the blocks that a long text is worked through in; the bytes are made up."""
    network, rng = quality.Network(), np.random.default_rng(3)
    block = quality.BLOCK * quality.HALF_CHUNK * quality.STRIDE
    for size in (0, 1, 7, 8, 127, 135, 300, block, block + 134, block + 135, block + 300, 3 * block + 77):
        data = rng.integers(32, 127, size, dtype=np.uint8)
        assert abs(network.score(data) - network.logit(data)) < 1e-4
