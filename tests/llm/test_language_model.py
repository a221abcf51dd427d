"""The masked language model: exact counts, probabilities that add up, gradients, word order."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from kilnwise.llm import language_model as lm
from tests.llm.conftest import prose


def _random_net(seed: int) -> lm.Net:
    return lm.Net.of_flat(np.random.default_rng(seed).normal(0, 0.3, len(lm.start_net(lm.vocabulary(*[np.zeros(0, dtype=np.int64)] * 3)).flat())))


def test_chances_of_all_places_add_up():
    around = np.tile([5, 0, 9, 4000, 2, 77], (lm.PLACES, 1))
    assert np.exp(lm.log_chances(_random_net(1), around, np.arange(lm.PLACES))).sum() == pytest.approx(1, abs=1e-4)


def test_gradients_are_slopes():
    net, rng = _random_net(2), np.random.default_rng(3)
    around, places = rng.integers(0, lm.PLACES, (50, len(lm.OFFSETS))), rng.integers(1, lm.PLACES, 50)
    found = lm.gradients(net, around, places)
    c, m = divmod(int(places[0]), lm.MEMBERS)
    for part, at in ((0, (around[4, 1], 6)), (1, (2, 3)), (2, (c, 5)), (3, (c,)), (4, (c, m, 7)), (5, (c, m))):
        losses = []
        for move in (0.01, -0.01):
            weights = [w.copy() for w in net]
            weights[part][at] += move
            losses.append(-lm.log_chances(lm.Net(*weights), around, places).sum())
        assert found[part][at] == pytest.approx((losses[0] - losses[1]) / 0.02, abs=0.02)


def test_rare_words_keep_their_own_counts(spark):
    """More distinct words than places: scores equal a word-by-word calculation from exact counts."""
    texts = [prose(i, 150) + " common common" for i in range(60)] + [None, "", "common", prose(3, 150)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(4)
    counts = lm.count_words(docs)
    words = Counter(w for t in texts for w in (t or "").split())
    assert sorted(r.n for r in counts.collect()) == sorted(words.values()) and len(words) > lm.PLACES
    net, vocab = lm.fit(docs, counts, own=20)
    hashes = {w: int(lm.lexer.words([w]).hashes.view(np.int64)[0]) for w in words}
    place = {w: int(vocab.places(np.array([h]))[0][0]) for w, h in hashes.items()}
    mass = Counter()
    for w, n in words.items():
        mass[place[w]] += n
    got = {r.doc_id: r for r in lm.score_with(docs, counts, net, vocab).collect()}
    assert len(got) == len(texts)
    for i in (0, 7, 59, 60, 61, 62, 63):
        line = (texts[i] or "").split()
        padded = [0] * 3 + [place[w] for w in line] + [0] * 3
        want = 0.0
        for at, w in enumerate(line, 3):
            around = np.array([[padded[at + o] for o in lm.OFFSETS]])
            want += lm.log_chances(net, around, np.array([place[w]]))[0] + np.log(words[w] / mass[place[w]])
        assert got[i].n_words == len(line) and got[i].log_likelihood == pytest.approx(want, abs=1e-2)


def test_word_order_matters(spark, odd_docs, no_docs):
    line = "the cat sat on the mat and the dog lay by the old door".split()
    docs = spark.createDataFrame([(i, " ".join(line[i % 7 :] + line * 8)) for i in range(300)], "doc_id long, text string")
    net, vocab = lm.fit(docs, lm.count_words(docs), epochs=2)
    turned = line * 4
    np.random.default_rng(0).shuffle(turned)
    _, sums, *_ = lm.score(net, vocab, [" ".join(line * 4), " ".join(turned)])
    assert sums[0] > sums[1]
    rows = lm.score_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all((r.mean_log_probability is None) == (r.n_words == 0) for r in rows)
    assert lm.score_documents(no_docs).count() == 0
