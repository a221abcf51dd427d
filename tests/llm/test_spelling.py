"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kilnwise.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int], times: int) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}
    rows = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return rows


@pytest.mark.parametrize("most_words,most_chars", [(20_000, 200), (3, 200), (20_000, 2)])
def test_variants_match_all_pairs(spark, monkeypatch, most_words, most_chars):
    # Small limits cut the parts down to single characters.
    monkeypatch.setattr(spelling, "MOST_WORDS", most_words)
    monkeypatch.setattr(spelling, "MOST_CHARS", most_chars)
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(400)} | {"a" * 300, "a" * 301, "a" * 150 + "b" + "a" * 149}
    counts = {w: rng.choice([1, 2, 5, 30, 200, 2000]) for w in words}
    table = spark.createDataFrame([*counts.items(), (None, 4)], "word string, n long")
    got = {tuple(r) for r in spelling.spelling_variants(table, 5).collect()}
    assert got == plain_variants(counts, 5)


def test_vocabulary_counts_runs_of_letters(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "Straßen straßen STRAßEN, x-ray÷y"), (2, None), (3, ""), (4, "ÉTÉétéa " * 5)], "doc_id long, text string")
    words = Counter(r.word for r in spelling.words_of(docs).collect())
    assert words == Counter({"straßen": 3, "x": 1, "ray÷y": 1, "ÉtÉétéa": 5})
    assert {tuple(r) for r in spelling.vocabulary(spelling.words_of(docs), 6, 3).collect()} == {("straßen", 3), ("ÉtÉétéa", 5)}
    known = spelling.vocabulary(spelling.words_of(odd_docs), 1, 1)
    found = spelling.spelling_variants(known)
    assert found.count() == known.count() and found.where(F.col("root").isNull()).count() == 0
    assert spelling.spelling_variants(spelling.vocabulary(spelling.words_of(no_docs))).count() == 0
