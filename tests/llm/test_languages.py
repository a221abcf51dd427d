"""Language identification against a plain version of the same model, and on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from kilnwise.llm import language_id

ENGLISH = "the old house by the river has been empty for years and nobody knows who owned it before the war".split()
GERMAN = "das alte haus am fluss steht seit jahren leer und niemand weiß wem es vor dem krieg gehört hat über".split()


def sentence(words: list[str], seed: int, n: int = 12) -> str:
    return " ".join(random.Random(seed).choices(words, k=n))


def plain_code_length(texts: list[str], text: str) -> float:
    """Prediction by partial matching with exclusion, byte by byte."""
    order = language_id.ORDER
    after: dict[bytes, Counter] = defaultdict(Counter)
    for t in texts:
        data = b" " * order + t.encode() + b" " * order
        for i in range(order, len(data)):
            for n in range(order + 1):
                after[data[i - n : i]][data[i]] += 1
    data, total = b" " * order + text.encode() + b" " * order, 0.0
    for i in range(order, len(data)):
        excluded: set[int] = set()
        for n in range(order, -1, -1):
            seen = {b: c for b, c in after[data[i - n : i]].items() if b not in excluded}
            if data[i] in seen:
                total += math.log((sum(seen.values()) + len(seen)) / seen[data[i]])
                break
            if seen:
                total += math.log((sum(seen.values()) + len(seen)) / len(seen))
            excluded |= set(after[data[i - n : i]])
        else:
            total += math.log(256 - len(excluded))
    return total


def test_code_lengths_match_the_plain_model(monkeypatch):
    monkeypatch.setattr(language_id, "CHUNK", 37)
    trees, samples = [], []
    for words in (ENGLISH, GERMAN):
        texts = [sentence(words, i, i % 9 + 1) for i in range(30)]
        trees.append(language_id.context_tree(*language_id.count_grams(texts)))
        samples.append(texts)
    model = language_id.Model(["en", "de"], trees)
    tests = [sentence(ENGLISH, 99), sentence(GERMAN, 98), "", "qqq zzz", "überfluss", "x" * 100, ENGLISH[0]]
    got = language_id.text_lengths(model, tests)
    want = [[plain_code_length(s, t) for s in samples] for t in tests]
    assert np.allclose(got, want, rtol=1e-4)


def test_languages_of_unseen_texts(spark, odd_docs, no_docs):
    rows = [(i, sentence((ENGLISH, GERMAN)[i % 2], i), ("en", "de")[i % 2]) for i in range(200)]
    rows += [(900, None, "en"), (901, sentence(ENGLISH, 5), None), (None, "", "de")]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["de", "en"]
    new = [(i, sentence((ENGLISH, GERMAN)[i % 2], 1000 + i).upper(), "?") for i in range(100)] + [(100, " 12, 3!", "?"), (101, None, "?"), (102, "", "?")]
    got = language_id.with_language(spark.createDataFrame(new, "doc_id long, text string, score string"), model)
    assert got.columns == ["doc_id", "text", "lang_pred", "score"]
    found = {r.doc_id: (r.lang_pred, r.score) for r in got.collect()}
    assert all(found[i][0] == ("en", "de")[i % 2] and 0.5 < found[i][1] <= 1 for i in range(100))
    assert found[100] == found[101] == found[102] == ("und", 0.0)
    assert language_id.with_language(odd_docs, model).count() == odd_docs.count()
    assert language_id.with_language(no_docs, model).count() == 0
    untaught = language_id.with_language(odd_docs, language_id.fit(no_docs))
    assert {tuple(r) for r in untaught.select("lang_pred", "score").collect()} == {("und", 0.0)}


@pytest.mark.parametrize("chars", [500, 10**6])
def test_training_text_is_bounded(spark, chars):
    rows = [(i, sentence(ENGLISH, i), "en") for i in range(400)]
    tree = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), chars).trees[0]
    total = sum(len(r[1]) + language_id.ORDER for r in rows)
    assert np.exp(tree[0].seen[0]) == pytest.approx(min(total, chars), rel=0.7 if chars == 500 else 1e-3)
